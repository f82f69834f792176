"""Positions for incidents that were filed without usable coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.text import address_key
from crimelens.operators.joins import broadcast_if_small
from crimelens.plans.weapons import located
from crimelens.sources.tables import crime_reports


def recovered_locations(reports: DataFrame) -> DataFrame:
    """``dr_no, lat, lon, source``: every row with its own position or one found from other incidents.

    A row without a position takes the one most often given for its division
    and address (of equally frequent ones the lowest latitude, then longitude),
    else the mean position of its reporting district, else none. ``source`` says
    which: ``given``, ``address``, ``district`` or ``none``. Exchanged
    coordinates are put right first.

    Rows with a position pass straight through. Only addresses that some row
    needs are counted, and counted per task before they are shuffled.
    """
    rows = reports.select("dr_no", "area", "rpt_dist_no", "location", "lat", "lon")
    swapped = ~F.col("lat").between(-90, 90)
    given = located(rows).select(
        "dr_no", "area", "rpt_dist_no", "location",
        F.when(swapped, F.col("lon")).otherwise(F.col("lat")).alias("lat"),
        F.when(swapped, F.col("lat")).otherwise(F.col("lon")).alias("lon"),
    )
    has_position = F.coalesce((F.col("lat") != 0) & (F.col("lon") != 0), F.lit(False))
    lost = rows.where(~has_position).select("dr_no", "area", "rpt_dist_no", address_key("location").alias("address"))

    needed = broadcast_if_small(lost.where("address is not null").select("area", "address").distinct())
    at_address = (
        given.withColumn("address", address_key("location"))
        .join(needed, ["area", "address"], "left_semi")
        .groupBy("area", "address", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("area", "address")
        .agg(F.min(F.struct((-F.col("n")).alias("n"), "lat", "lon")).alias("usual"))
    )
    districts = given.groupBy("rpt_dist_no").agg(F.struct(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).alias("middle"))
    source = F.when(F.col("usual").isNotNull(), "address").when(F.col("middle").isNotNull(), "district").otherwise("none")
    found = lost.join(at_address, ["area", "address"], "left").join(broadcast_if_small(districts), "rpt_dist_no", "left")
    return given.select("dr_no", "lat", "lon", F.lit("given").alias("source")).union(
        found.select("dr_no", F.coalesce("usual.lat", "middle.lat"), F.coalesce("usual.lon", "middle.lon"), source)
    )


def recovered_locations_job(spark: SparkSession, base: str) -> DataFrame:
    return recovered_locations(crime_reports(spark, base))
