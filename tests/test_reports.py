"""Reports, quality counts and streams on small hand-made rows with answers worked out by hand."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from crimelens.functions.udfs import has_code_udf
from crimelens.plans import income, precincts, profiles, quality, weapons
from crimelens.plans.analyses import run_all_analyses
from crimelens.sources.ingest import Source, default_manifest, read_source
from crimelens.sources.tables import CRIME_SCHEMA
from crimelens.streaming.incidents import append_incidents, crime_stream, run_weapon_distance

DAY = "01/05/2021 12:00:00 AM"


def crimes(spark, *rows, **extra):
    """Crime rows with the given columns, all others NULL."""
    given = spark.createDataFrame([tuple(r.get(f.name) for f in CRIME_SCHEMA) for r in rows], CRIME_SCHEMA)
    return given.withColumns({k: F.lit(v) for k, v in extra.items()})


def located(number, area, codes, lat=34.0, lon=-118.0):
    return {"dr_no": number, "area_name": area, "mocodes": codes, "lat": lat, "lon": lon, "date_occ": DAY}


def posts(spark, *names):
    return spark.createDataFrame([(n, -118.0, 34.0) for n in names], "division string, x double, y double")


def dictionary(spark, *pairs):
    return spark.createDataFrame(pairs, "code string, description string")


def test_rate_lists_are_sorted_by_rate_then_name(spark):
    rows = [("B", "UNK"), ("B", "Arrest"), ("A ", "Arrest"), ("C", "UNK"), ("A", "UNK"), ("", "UNK"), ("D", None)]
    found = precincts.precinct_rate_lists_by_year(
        crimes(spark, *[{"date_occ": DAY, "area_name": a, "status_desc": s} for a, s in rows])
    ).collect()
    assert [(r.year, r.precincts, r.rates) for r in found] == [(2021, ["A", "B", "C"], [50.0, 50.0, 0.0])]


def test_report_marks_precincts_that_every_variant_lists(spark):
    rows = [("A", "Arrest"), ("B", "UNK"), (None, "Arrest")]
    df = crimes(spark, *[{"date_occ": DAY, "area_name": a, "status_desc": s} for a, s in rows])
    found = {(r.variant, r.precinct, r["rank"], r.in_all) for r in precincts.top_precincts_report(spark, df).collect()}
    assert found == {
        ("rank", "A", 1, True), ("rank", None, 1, False), ("rank", "B", 3, True),
        ("dense", "A", 1, True), ("dense", "B", 2, True), ("strict", "A", 1, True), ("strict", "B", 2, True),
    }


def test_occurrence_years_count_late_reports(spark):
    rows = [(DAY, "02/04/2021 12:00:00 AM"), (DAY, "02/05/2021 12:00:00 AM"), (DAY, None), ("n/a", DAY)]
    df = crimes(spark, *[{"date_occ": o, "date_rptd": r} for o, r in rows], extract="x")
    found = {(r.extract, r.year, r["rows"], r.late_rows) for r in precincts.occurrence_years_by_extract(df).collect()}
    assert found == {("x", 2021, 3, 1), ("x", None, 1, 0)}


def test_names_match_stations_by_plain_spaces_only(spark):
    df = crimes(spark, located(1, " midtown ", "1"), located(2, "\xa0Midtown", "1", lat=0.0), located(3, "\xa0midtown", "1"), located(4, None, "1"))
    found = {tuple(r) for r in weapons.unmatched_area_names(df, posts(spark, "Midtown")).collect()}
    assert found == {("\xa0MIDTOWN", 2, 1), (None, 1, 1)}
    spellings = weapons.station_key_collisions(posts(spark, "Midtown", "MIDTOWN ", "Harbor")).collect()
    assert [tuple(r) for r in spellings] == [("MIDTOWN", 2, ["MIDTOWN ", "Midtown"])]


def test_weapon_reports_per_division(spark):
    codes = dictionary(spark, ("1", "handgun"), ("1", "toy"), ("2", "begs"), ("3", "weapon"), ("3", "weapon"))
    df = crimes(spark, located(1, "A", "1 3"), located(2, "a", "2"), located(3, "A", None), located(4, "A", "1", lat=35.0), located(5, "A", "1", lat=None))
    stations = posts(spark, "A")
    assert [tuple(r) for r in weapons.mo_dictionary_conflicts(codes).collect()] == [("1", 2, 2, True)]
    assert [tuple(r) for r in weapons.weapon_share_by_division(df, stations, codes).collect()] == [("A", 4, 2, 50.0)]
    by_year = weapons.weapon_incidents_by_year_division(df, stations, codes).first()
    assert (by_year.year, by_year.division, by_year.incident_count) == (2021, "A", 2)
    assert by_year.average_distance == pytest.approx(111.19 / 2, abs=0.01)
    every = weapons.located_incident_distance_by_division(df, stations).first()
    assert (every.incident_count, every.max_distance) == (4, pytest.approx(111.19, abs=0.01))
    counts = {tuple(r) for r in weapons.mo_code_frequency(crimes(spark, located(1, "A", "1 1 9"), located(2, "A", "2")), codes).collect()}
    assert counts == {("1", 1, True, True), ("9", 1, False, False), ("2", 1, True, False)}


def test_user_function_splits_codes_like_the_native_form(spark):
    shared = spark.sparkContext.broadcast(frozenset({"1"}))
    df = spark.createDataFrame([("1\x1c2",), ("2\xa01",), ("2\t1 ",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(has_code_udf(shared)("c")).collect()] == [False, True, True, False, False]


def test_unknown_victim_codes_in_any_case(spark):
    df = crimes(spark, *[{"area": 1, "vict_sex": s, "vict_descent": "h"} for s in ("x", "X ", None, "-", "f", "F")])
    assert {tuple(r) for r in profiles.victim_profile_by_area(df).collect()} == {(1, "unknown", "H", 4), (1, "F", "H", 2)}


def test_zip_codes_on_one_side(spark):
    census = spark.createDataFrame([(1,), (2,)], "zip_code long")
    rows = spark.createDataFrame([(2,), (3,), (3,), (None,)], "zip_code long")
    assert {tuple(r) for r in income.zip_coverage(census, rows).collect()} == {(1, "census_only", 0), (3, "income_only", 2), (None, "income_only", 1)}


def test_defect_counts(spark, scratch):
    good = located(1, "A", "1") | {"status_desc": "UNK", "vict_age": 30}
    df = crimes(spark, good, good, good, good | {"dr_no": 2, "area_name": " A"}, good | {"dr_no": 3, "date_occ": "n/a", "lat": 0.0}, extract="x")
    found = {(r.defect, r["rows"]) for r in quality.validate_crime_reports(df, f"{scratch}/quarantine").collect()}
    assert found == {("repeated_row", 2), ("padded_area", 1), ("bad_date", 1), ("no_location", 1)}
    stored = spark.read.parquet(f"{scratch}/quarantine")
    assert sorted(r.dr_no for r in stored.collect()) == [1, 1, 2, 3]
    many = df.limit(1).crossJoin(spark.range(10_000)).drop("id")
    assert quality.validate_crime_reports(many, f"{scratch}/many").first()["rows"] == 9_999


def test_merge_follows_a_corrected_extract(spark, scratch):
    earlier = spark.createDataFrame([(1, "IC"), (2, "IC"), (3, "AA")], "dr_no long, status string")
    merged = lambda earlier, later: {
        r.dr_no: r.status for r in quality.upsert_reports(spark, f"{scratch}/corrected", earlier, spark.createDataFrame(later, earlier.schema)).collect()
    }
    assert merged(earlier, [(1, "IC")]) == {1: "IC", 2: "IC", 3: "AA"}
    assert merged(earlier, [(1, "AO")]) == {1: "AO", 2: "IC", 3: "AA"}
    assert merged(earlier.where("dr_no < 3"), [(2, "AA")]) == {1: "IC", 2: "AA", 3: "AA"}


def test_merge_keeps_columns_of_either_extract(spark, scratch):
    earlier = crimes(spark, {"dr_no": 1, "status": "IC"}, {"dr_no": 2, "status": "IC"}, beat="b")
    later = crimes(spark, {"dr_no": 1, "status": "AA"}, {"dr_no": 3, "status": "AA"}, unit="u")
    for _ in range(2):  # merging the same extracts again changes nothing
        found = quality.upsert_reports(spark, f"{scratch}/reports", earlier, later).collect()
        assert {(r.dr_no, r.status, r.beat, r.unit) for r in found} == {(1, "AA", None, "u"), (2, "IC", "b", None), (3, "AA", None, "u")}


def test_incremental_ingest_keeps_undeclared_columns(spark, scratch):
    crimes(spark, {"dr_no": 1}, beat="b").write.parquet(f"{scratch}/a")
    crimes(spark, {"dr_no": 2}).write.parquet(f"{scratch}/b")
    found = append_incidents(crime_stream(spark, {"a": f"{scratch}/a", "b": f"{scratch}/b"}), f"{scratch}/out").collect()
    assert {(r.extract, r.dr_no, r.beat) for r in found} == {("a", 1, "b"), ("b", 2, None)}


def test_weapon_stream_with_many_codes_and_a_restart(spark, scratch):
    codes = dictionary(spark, *[(str(n), "handgun") for n in range(600)])
    stations = posts(spark, "A", "B")
    rows = [located(n, "AB"[n % 2], f"{n % 900} x", lat=34 + n / 1000) for n in range(1, 1000)]
    for part in range(3):
        crimes(spark, *rows[part::3]).write.mode("append").parquet(f"{scratch}/in")
        stream = crime_stream(spark, {"x": f"{scratch}/in"}, max_files_per_trigger=2)
        found = run_weapon_distance(stream, stations, codes, f"{scratch}/out")
        batch = weapons.weapon_incident_distance(spark.read.parquet(f"{scratch}/in"), stations, codes)
        want = {r.division: (r.incident_count, pytest.approx(r.average_distance)) for r in batch.collect()}
        assert {r.division: (r.incident_count, r.average_distance) for r in found.collect()} == want


def test_csv_line_breaks_inferred_types_and_malformed_records(spark, scratch):
    def written(name, text):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
        return f"{scratch}/{name}.csv"

    df = read_source(spark, Source(written("free", 'id,code,note\n1,0100,"two\nlines, ""quoted"""\n2,0200,x\n'), fmt="csv", multiline=True))
    assert dict(df.dtypes) == {"id": "int", "code": "int", "note": "string"}
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 100, 'two\nlines, "quoted"'), (2, 200, "x")]
    with pytest.raises(Py4JJavaError, match="Malformed"):
        read_source(spark, Source(written("bad", "fid,division,location,prec,x,y\none,A,here,1,0.5,0.5\n"), fmt="csv", schema="police_stations")).collect()


def test_all_analyses_report_every_table_and_answer(spark, small_dir, scratch):
    found = {(r.step, r.name): r["rows"] for r in run_all_analyses(spark, default_manifest(small_dir), scratch).collect()}
    assert len(found) == 10 and all(n > 0 for n in found.values())
    assert found["ingest", "police_stations"] == spark.read.parquet(f"{small_dir}/police_stations.parquet").count()
    assert found["analysis", "victim_age_groups"] == 4


def test_nearest_station_of_any_division(spark):
    stations = spark.createDataFrame(
        [(3, "B", -118.0, 34.0), (2, "b ", -118.0, 34.0), (1, "A", -118.0, 35.0), (4, None, None, None)], "fid long, division string, x double, y double"
    )
    df = crimes(spark, located(1, "a", "1"), located(2, None, "1", lat=34.9), located(3, "B", "1", lat=0.0), located(4, "B", "1"))
    found = {r.dr_no: tuple(r)[2:] for r in weapons.nearest_station_distance(df, stations).collect()}
    assert found == {
        1: (2, "b ", 0.0, pytest.approx(111.19, abs=0.01)),
        2: (1, "A", pytest.approx(11.119, abs=0.001), None),
        4: (2, "b ", 0.0, 0.0),
    }
    in_blocks = {r.dr_no: tuple(r)[2:] for r in weapons.nearest_station_distance(df, stations, block=1).collect()}
    assert in_blocks == found


def test_status_pairs_count_reports_once(spark):
    rows = lambda *pairs: crimes(spark, *[{"dr_no": n, "status_desc": s} for n, s in pairs])
    earlier = rows((1, "UNK "), (1, "UNK"), (2, None), (3, "UNK"), (None, "UNK"))
    later = rows((1, "Arrest"), (1, "UNK"), (2, "Arrest"), (4, "UNK"), (None, "UNK"))
    found = {tuple(r) for r in quality.status_transitions(earlier, later).collect()}
    assert found == {("UNK", "Arrest", 1), ("UNK", "UNK", 1), (None, "Arrest", 1)}
