"""Forms of one question that must agree, results under both ANSI settings, and properties."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crimelens.functions.geo import haversine_km
from crimelens.operators.joins import semi_join_codes, with_code_matches
from crimelens.plans import income, precincts, victims, weapons
from crimelens.plans.precincts import _ranked
from crimelens.sources.mo_codes import mo_codes
from crimelens.sources.tables import crime_reports, stations, zip_census, zip_income

SLOW = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def answers(spark, base):
    crimes = crime_reports(spark, base)
    return {
        "q1": sorted(victims.victim_age_groups(crimes).collect()),
        "q2": sorted(precincts.top_precincts_rank(crimes).collect(), key=repr),
        "q2_strict": sorted(precincts.top_precincts_strict(crimes).collect(), key=repr),
        "q3": sorted(income.income_per_capita(zip_census(spark, base), zip_income(spark, base)).collect(), key=repr),
        "q4": sorted(weapons.weapon_incident_distance(crimes, stations(spark, base), mo_codes(spark, base)).collect()),
    }


def test_same_answers_under_both_ansi_settings(spark, odd_dir):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = answers(spark, odd_dir)
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = answers(spark, odd_dir)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert strict == lenient


def test_sql_form_equals_dataframe_form(spark, odd_dir):
    crimes = crime_reports(spark, odd_dir)
    sql = precincts.top_precincts_dense(spark, crimes).collect()
    frame = _ranked(crimes, "non_null_area", "dense_rank", "rank", 3).collect()
    assert [tuple(r) for r in sql] == [tuple(r) for r in frame]


def test_csv_form_equals_parquet_form(spark, odd_dir, scratch):
    census, inc = zip_census(spark, odd_dir), zip_income(spark, odd_dir)
    census.write.option("header", True).option("escape", '"').csv(f"{scratch}/census.csv")
    inc.write.option("header", True).option("escape", '"').csv(f"{scratch}/income.csv")
    from_csv = income.income_per_capita_from_csv(spark, f"{scratch}/census.csv", f"{scratch}/income.csv").collect()
    from_parquet = income.income_per_capita(census, inc).collect()
    assert sorted(from_csv, key=repr) == sorted(from_parquet, key=repr)


def test_closed_case_rates_lie_between_0_and_100(spark, odd_dir):
    for policy in precincts.POLICIES:
        rates = precincts.closed_rates(crime_reports(spark, odd_dir), policy)
        bad = rates.where((F.col("closed_case_rate") < 0) | (F.col("closed_case_rate") > 100)).count()
        assert bad == 0


coordinate = st.tuples(st.floats(-89.9, 89.9), st.floats(-179.9, 179.9))


@SLOW
@given(st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=20))
def test_distance_is_symmetric_and_zero_on_itself(spark, pairs):
    rows = [(a[0], a[1], b[0], b[1]) for a, b in pairs]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = df.select(
        haversine_km("lat1", "lon1", "lat2", "lon2").alias("ab"),
        haversine_km("lat2", "lon2", "lat1", "lon1").alias("ba"),
        haversine_km("lat1", "lon1", "lat1", "lon1").alias("aa"),
    ).collect()
    for r in got:
        assert r.ab == pytest.approx(r.ba, rel=1e-9, abs=1e-9)
        assert r.aa == 0.0
        assert 0.0 <= r.ab <= 6371.0 * math.pi + 1e-6


code_text = st.lists(
    st.tuples(st.sampled_from(["0100", "0200", "0300", "01000", "", "x"]), st.sampled_from([" ", "  ", "\t", " ", "　"])),
    max_size=6,
).map(lambda parts: "".join(c + s for c, s in parts))


@SLOW
@given(st.lists(st.one_of(st.none(), code_text), min_size=1, max_size=15))
def test_code_semi_join_matches_brute_force(spark, texts):
    wanted = {"0100", "0200"}
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, codes string")
    codes = spark.createDataFrame([(c,) for c in sorted(wanted)], "code string")
    expect = sorted(i for i, t in enumerate(texts) if t is not None and wanted & set(t.split()))
    for limit in (512, 0):
        kept = semi_join_codes(rows, "codes", codes, inline_limit=limit)
        assert sorted(r.id for r in kept.collect()) == expect
        counted = with_code_matches(rows, "codes", codes, inline_limit=limit).collect()
        assert {r.id: r.matched_codes for r in counted} == {
            i: len(wanted & set(t.split())) if t is not None else 0 for i, t in enumerate(texts)
        }
