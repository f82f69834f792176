"""Streaming jobs: files arriving in parts give the batch answer, once, across restarts."""

import pytest
from pyspark.sql import functions as F

from crimelens.plans.precincts import closed_rates
from crimelens.plans.victims import victim_age_group_counts
from crimelens.plans.weapons import distance_by_group, weapon_distance_rows
from crimelens.sources.mo_codes import mo_codes
from crimelens.sources.tables import CRIME_EXTRACTS, crime_reports, stations, table_path
from crimelens.streaming.incidents import (
    append_incidents,
    closed_rates_stream,
    crime_stream,
    run_aggregate,
    run_weapon_distance,
    victim_age_groups_stream,
    weapon_distance_so_far,
)


def land_in_parts(spark, small_dir, target, parts=3):
    """Split each extract into ``parts`` files, landed one part per call of the returned function."""
    pieces = {}
    for label, name in CRIME_EXTRACTS.items():
        df = spark.read.parquet(table_path(small_dir, name)).withColumn("__part", F.abs(F.hash("dr_no")) % parts)
        pieces[label] = df
    sources = {label: f"{target}/{label}" for label in CRIME_EXTRACTS}

    def land(i):
        for label, df in pieces.items():
            df.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append").parquet(sources[label])

    return sources, land


def test_incremental_ingest_is_exactly_once(spark, small_dir, scratch):
    sources, land = land_in_parts(spark, small_dir, f"{scratch}/landing")
    out = f"{scratch}/ingest"
    land(0)
    n0 = append_incidents(crime_stream(spark, sources), out).count()
    assert append_incidents(crime_stream(spark, sources), out).count() == n0  # rerun adds nothing
    land(1)
    land(2)
    final = append_incidents(crime_stream(spark, sources), out)
    assert final.count() == crime_reports(spark, small_dir).count()
    assert n0 < final.count()


def test_streaming_aggregates_equal_batch(spark, small_dir, scratch):
    sources, land = land_in_parts(spark, small_dir, f"{scratch}/landing")
    land(0)
    run_aggregate(closed_rates_stream(crime_stream(spark, sources)), "rates_test", f"{scratch}/rates")
    run_aggregate(victim_age_groups_stream(crime_stream(spark, sources)), "ages_test", f"{scratch}/ages")
    land(1)
    land(2)
    rates = run_aggregate(closed_rates_stream(crime_stream(spark, sources)), "rates_test", f"{scratch}/rates")
    ages = run_aggregate(victim_age_groups_stream(crime_stream(spark, sources)), "ages_test", f"{scratch}/ages")
    batch = crime_reports(spark, small_dir)
    want = {(r.year, r.precinct): (r.total_cases, r.closed_cases) for r in closed_rates(batch).collect()}
    got = {(r.year, r.precinct): (r.total_cases, r.closed_cases) for r in rates.collect()}
    assert got == want
    assert sorted(ages.collect()) == sorted(victim_age_group_counts(batch).collect())


def test_a_running_stream_keeps_a_readable_weapon_distance(spark, small_dir, scratch):
    codes, posts = mo_codes(spark, small_dir), stations(spark, small_dir)
    rows = spark.read.parquet(f"{small_dir}/crime_reports_2020_2025.parquet").select("dr_no", "area_name", "mocodes", "lat", "lon")
    source = f"{scratch}/arriving"
    rows.limit(0).write.parquet(source)
    query = run_weapon_distance(spark.readStream.schema(rows.schema).parquet(source), posts, codes, f"{scratch}/out", once=False)
    try:
        for part in (0, 1):
            rows.where(F.col("dr_no") % 2 == part).write.mode("append").parquet(source)
            query.processAllAvailable()
            found = {r.division: r[1:] for r in weapon_distance_so_far(spark, f"{scratch}/out").collect()}
            arrived = spark.read.parquet(source)
            want = distance_by_group(weapon_distance_rows(arrived, posts, codes), ["division"]).collect()
            assert want and found == {r.division: (pytest.approx(r.average_distance), r.incident_count) for r in want}
    finally:
        query.stop()
