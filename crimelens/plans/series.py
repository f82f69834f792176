"""Burglary series: reports close in place and time that share a way of working."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.dates import strict_date
from crimelens.functions.geo import EARTH_RADIUS_KM, haversine_km
from crimelens.functions.text import contains_phrase, tokens
from crimelens.operators.components import connected_components
from crimelens.plans.weapons import located
from crimelens.sources.storage import stored
from crimelens.sources.tables import crime_reports

MAX_KM = 0.4
MAX_DAYS = 28
# Sides of the cells in which candidates meet, in multiples of the limits: larger ones compare more, smaller ones copy more.
CELL = 3


def _cells(value: Column, reach: float, side: float) -> Column:
    """Every cell of one axis that ``value`` plus or minus ``reach`` touches."""
    return F.sequence(F.floor((value - reach) / side), F.floor((value + reach) / side))


def linked_series(reports: DataFrame, max_km: float = MAX_KM, max_days: int = MAX_DAYS) -> DataFrame:
    """``dr_no, series_id, series_size``: the series that each of the ``reports`` belongs to.

    Two reports are linked when rows of theirs lie at most ``max_km`` and
    ``max_days`` apart and share a modus-operandi code; a series is everything
    that links connect, named after its smallest report number. Rows without a
    readable date or a location don't count.

    Places are points in space, so cells work the same at every latitude. Rows
    that share a code and a cell too small for two of them to be too far apart
    are linked to the first of them, never to each other, so a hot address costs
    one link per report. Between such groups, only different places and days are
    compared, in larger cells.
    """
    phi, lam = F.radians("lat"), F.radians("lon")
    rows = stored(
        located(reports)
        .select("dr_no", strict_date("date_occ").alias("on"), "lat", "lon", tokens("mocodes").alias("codes"))
        .where("on is not null")
        .withColumns(
            {
                "day": F.unix_date("on"),
                "x": EARTH_RADIUS_KM * F.cos(phi) * F.cos(lam),
                "y": EARTH_RADIUS_KM * F.cos(phi) * F.sin(lam),
                "z": EARTH_RADIUS_KM * F.sin(phi),
            }
        )
        .drop("on")
        .distinct(),
        "series-rows",
    )
    side = 0.999 * max_km / 3**0.5  # no two points of such a cube are further apart than max_km
    close = ["code", *(F.floor(F.col(c) / side).alias(f"close_{c}") for c in "xyz"), F.floor(F.col("day") / (max_days + 1)).alias("close_day")]
    held = rows.withColumn("code", F.explode("codes")).select("dr_no", "lat", "lon", "day", "x", "y", "z", *close)
    keys = ["code", "close_x", "close_y", "close_z", "close_day"]
    first = stored(held.groupBy(*keys).agg(F.min("dr_no").alias("group")), "series-groups")
    grouped = stored(held.join(first, keys).drop(*keys[1:]), "series-grouped")

    spots = grouped.select("code", "group", "lat", "lon", "day", "x", "y", "z").distinct()
    wide, long = CELL * max_km, CELL * max_days
    home = spots.select("code", "group", "lat", "lon", "day", *(F.floor(F.col(c) / wide).alias(c) for c in "xyz"), F.floor(F.col("day") / long).alias("t"))
    near = spots.select("code", F.col("group").alias("group2"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), F.col("day").alias("day2"), "x", "y", "z")
    for axis in "xyz":
        near = near.withColumn(axis, F.explode(_cells(F.col(axis), max_km, wide)))
    near = near.withColumn("t", F.explode(_cells(F.col("day2"), max_days, long)))
    between = (
        home.join(near, ["code", "x", "y", "z", "t"])
        .where((F.col("group") < F.col("group2")) & (F.abs(F.col("day") - F.col("day2")) <= max_days))
        .where(haversine_km("lat", "lon", "lat2", "lon2") <= max_km)
        .select(F.col("group").alias("a"), F.col("group2").alias("b"))
    )
    found = connected_components(grouped.select(F.col("dr_no").alias("a"), F.col("group").alias("b")).union(between))
    series = rows.select("dr_no").distinct().join(found.withColumnRenamed("id", "dr_no"), "dr_no", "left")
    series = stored(series.select("dr_no", F.coalesce("component", "dr_no").alias("series_id")), "series")
    sizes = series.groupBy("series_id").agg(F.count(F.lit(1)).alias("series_size"))
    return series.join(sizes, "series_id").select("dr_no", "series_id", "series_size")


def linked_burglary_series_job(spark: SparkSession, base: str) -> DataFrame:
    """Likely burglary series over both extracts."""
    return linked_series(crime_reports(spark, base).where(contains_phrase("crm_cd_desc", "burglary")))
