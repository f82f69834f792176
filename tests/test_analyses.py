"""The four questions and their variants against brute-force answers, plus plan checks."""

import pytest
from pyspark.sql import functions as F

from crimelens.plans import income, precincts, quality, victims, weapons
from crimelens.sources.mo_codes import mo_codes
from crimelens.sources.tables import crime_extract, crime_reports, stations, zip_census, zip_income
from tests import brute


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(params=["small", "odd"])
def base(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_victim_age_groups(spark, base):
    df = victims.victim_age_groups(crime_reports(spark, base))
    rows = df.collect()
    assert {r.age_group: r.victim_count for r in rows} == brute.victim_age_groups(base)
    counts = [r.victim_count for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_udf_banding_equals_native(spark, base):
    crimes = crime_reports(spark, base)
    native = victims.victim_age_groups(crimes).collect()
    udf = victims.victim_age_groups(crimes, use_udf=True).collect()
    assert native == udf


def test_closed_rates_and_gapped_ranks(spark, base):
    crimes = crime_reports(spark, base)
    want = brute.closed_rates(base)
    got = {(r.year, r.precinct): (r.total_cases, r.closed_cases, r.closed_case_rate)
           for r in precincts.closed_rates(crimes).collect()}
    assert got.keys() == want.keys()
    for k, (t, c, rate) in want.items():
        assert got[k][:2] == (t, c) and got[k][2] == pytest.approx(rate, rel=1e-12)
    top = precincts.top_precincts_rank(crimes).collect()
    assert {(r.year, r.precinct, r.rank) for r in top} == brute.ranks(want, 3)
    keys = [(r.year is not None, r.year or 0, r.rank) for r in top]  # NULL year first
    assert keys == sorted(keys)


def test_three_tie_rules_differ_only_as_specified(spark, base):
    crimes = crime_reports(spark, base)
    dense = precincts.top_precincts_dense(spark, crimes).collect()
    assert all(r.precinct is not None for r in dense)
    strict = precincts.top_precincts_strict(crimes).collect()
    per_year = {}
    for r in strict:
        per_year.setdefault(r.year, []).append(r.rank)
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 3 for v in per_year.values())
    assert all(r.year is not None and r.precinct == r.precinct.strip() for r in strict)


def test_weapon_incident_distance(spark, base):
    df = weapons.weapon_incident_distance(crime_reports(spark, base), stations(spark, base), mo_codes(spark, base))
    got = {r.division: (r.average_distance, r.incident_count) for r in df.collect()}
    want = brute.weapon_incident_distance(base)
    assert got.keys() == want.keys()
    for k, (avg, n) in want.items():
        assert got[k][1] == n
        assert got[k][0] == pytest.approx(avg, rel=1e-9)


def test_weapon_distance_udf_equals_native(spark, base):
    args = (crime_reports(spark, base), stations(spark, base), mo_codes(spark, base))
    native = {r.division: (r.average_distance, r.incident_count) for r in weapons.weapon_incident_distance(*args).collect()}
    udf = {r.division: (r.average_distance, r.incident_count) for r in weapons.weapon_incident_distance_udf(*args).collect()}
    assert native.keys() == udf.keys()
    for k in native:
        assert native[k][1] == udf[k][1]
        assert native[k][0] == pytest.approx(udf[k][0], rel=1e-9)


def test_income_per_capita(spark, base):
    df = income.income_per_capita(zip_census(spark, base), zip_income(spark, base))
    got = sorted(((r.zip_code, r.income_per_capita) for r in df.collect()), key=repr)
    want = sorted(brute.income_per_capita(base), key=repr)
    assert len(got) == len(want)
    for (gz, gv), (wz, wv) in zip(got, want):
        assert gz == wz
        assert (gv is None and wv is None) or gv == pytest.approx(wv, rel=1e-12)
    values = [r.income_per_capita for r in df.collect()]
    known = [v for v in values if v is not None]
    assert known == sorted(known, reverse=True) and values[: len(known)] == known  # NULLs last


def test_income_top_drops_unreadable_and_caps(spark, base):
    df = income.income_per_capita_top(zip_census(spark, base), zip_income(spark, base))
    rows = df.collect()
    assert len(rows) <= 20 and all(r.income_per_capita is not None for r in rows)
    assert "TakeOrderedAndProject" in plan_of(df)


def test_merge_keeps_later_version_and_is_idempotent(spark, base, scratch):
    earlier, later = crime_extract(spark, base, "2010_2019"), crime_extract(spark, base, "2020_2025")
    table = f"{scratch}/reports"
    first = {r.dr_no: r for r in quality.upsert_reports(spark, table, earlier, later).collect()}
    later_ids = {r.dr_no for r in later.select("dr_no").collect()}
    all_ids = later_ids | {r.dr_no for r in earlier.select("dr_no").collect()}
    assert first.keys() == all_ids
    assert all(first[i].from_later_extract == (i in later_ids) for i in all_ids)
    candidates = {}
    for label, df in (("e", earlier), ("l", later)):
        for r in df.select("dr_no", "status_desc").collect():
            candidates.setdefault((label, r.dr_no), set()).add(r.status_desc)
    for i, r in first.items():
        assert r.status_desc in candidates[("l" if r.from_later_extract else "e", i)]
    again = {r.dr_no: r for r in quality.upsert_reports(spark, table, earlier, later).collect()}
    assert again == first


def test_native_plans_stay_in_the_jvm_and_prune(spark, small_dir):
    crimes = crime_reports(spark, small_dir)
    q1 = victims.victim_age_groups(crimes)
    plan = plan_of(q1)
    assert "ArrowEval" not in plan and "BatchEvalPython" not in plan
    assert "GreaterThanOrEqual(vict_age,1)" in plan  # pushed into the Parquet scan
    assert "ReadSchema: struct<crm_cd_desc:string,vict_age:int>" in plan  # two columns read
    q4 = weapons.weapon_incident_distance(crimes, stations(spark, small_dir), mo_codes(spark, small_dir))
    plan = plan_of(q4)
    assert "ArrowEval" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "IsNotNull(lat)" in plan and "Not(EqualTo(lat,0.0))" in plan
    q2 = precincts.top_precincts_rank(crimes)
    assert "WindowGroupLimit" in plan_of(q2)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    crimes = crime_reports(spark, small_dir)
    codes, st = mo_codes(spark, small_dir), stations(spark, small_dir)
    a = sorted(weapons.weapon_incident_distance(crimes, st, codes).collect())
    b = sorted(weapons.weapon_incident_distance(crimes.repartition(13, "dr_no"), st, codes).collect())
    assert [(r.division, r.incident_count) for r in a] == [(r.division, r.incident_count) for r in b]
    for x, y in zip(a, b):
        assert x.average_distance == pytest.approx(y.average_distance, rel=1e-9)
