"""Where and when incidents cluster: hot-spot cells, surges by week, and sites for further stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.functions.dates import strict_date
from crimelens.functions.geo import EARTH_RADIUS_KM, haversine_km
from crimelens.operators.joins import broadcast_if_small
from crimelens.plans.weapons import located
from crimelens.sources.storage import stored
from crimelens.sources.tables import crime_reports, stations

BASELINE_WEEKS = 52
SURGE_SDS = 3
SITES = 5
KM_PER_DEGREE = EARTH_RADIUS_KM * 3.141592653589793 / 180
# Means that differ by less are ties.
KM_DIGITS = 9


def hundredths(degrees: str) -> Column:
    """Hundredths of a degree, rounded down on the decimal value: 33.3 gives 3330."""
    return F.floor(F.col(degrees).cast("decimal(20,12)") * 100).cast("int")


def incident_cells(reports: DataFrame) -> DataFrame:
    """``cell_lat, cell_lon, incident_count``: incidents per occupied cell of a hundredth by a hundredth degree."""
    placed = located(reports).where(F.col("lat").between(-90, 90))
    return placed.groupBy(hundredths("lat").alias("cell_lat"), hundredths("lon").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("incident_count")
    )


def hot_spots(reports: DataFrame) -> DataFrame:
    """Every occupied cell with the Getis-Ord Gi* score of its neighbourhood.

    A high score means that the cell and its eight neighbours hold more incidents
    than their number lets expect. Empty cells take no part. The score is NULL
    where it can't tell anything: for a single cell, for equal counts, and where
    all cells are neighbours. Incidents are counted once; all else works on cells.
    """
    cells = stored(incident_cells(reports), "cells")
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    spread = cells.select(F.explode(steps).alias("up"), "*").select(F.explode(steps).alias("right"), "*")
    around = spread.groupBy((F.col("cell_lat") + F.col("up")).alias("cell_lat"), (F.col("cell_lon") + F.col("right")).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("k"), F.sum("incident_count").alias("s")
    )
    n, mean, sd = cells.agg(F.count(F.lit(1)), F.avg("incident_count"), F.stddev_pop("incident_count")).first()
    k = F.col("k").cast("double")
    below = F.lit(sd) * F.sqrt((n * k - k * k) / F.lit(float(max(n - 1, 1))))
    score = F.when(below > 0, (F.col("s") - k * F.lit(mean)) / below)
    return cells.join(around, ["cell_lat", "cell_lon"]).select("cell_lat", "cell_lon", "incident_count", score.alias("z_score"))


HOT_SPOTS_SQL = """
WITH cells AS (
  SELECT CAST(floor(CAST(lat AS DECIMAL(20,12)) * 100) AS INTEGER) AS cell_lat,
         CAST(floor(CAST(lon AS DECIMAL(20,12)) * 100) AS INTEGER) AS cell_lon, count(*) AS incident_count
  FROM (SELECT lat, lon FROM crime_reports_2010_2019 UNION ALL SELECT lat, lon FROM crime_reports_2020_2025)
  WHERE lat <> 0 AND lon <> 0 AND lat BETWEEN -90 AND 90 GROUP BY 1, 2
), overall AS (SELECT count(*) AS n, avg(incident_count) AS m, stddev_pop(incident_count) AS s FROM cells
), around AS (
  SELECT a.cell_lat, a.cell_lon, any_value(a.incident_count) AS incident_count, count(*) AS k, sum(b.incident_count) AS total
  FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1 GROUP BY 1, 2
)
SELECT cell_lat, cell_lon, incident_count,
       CASE WHEN n > 1 AND s > 0 AND n > k THEN (total - k * m) / (s * sqrt((n * k - k * k) / (n - 1))) END AS z_score
FROM around, overall
"""


def weekly_surges(reports: DataFrame, weeks: int = BASELINE_WEEKS, sds: int = SURGE_SDS) -> DataFrame:
    """Division weeks with more than ``sds`` standard deviations above the mean of the ``weeks`` before.

    A report counts once a week. Every division has a count for every week of the
    whole table, 0 included; weeks start on Monday. The comparison is made on
    whole numbers, so no week is flagged or missed by rounding.
    """
    dated = reports.select("area", "dr_no", F.trunc(strict_date("date_occ"), "week").alias("week_start")).where("week_start is not null")
    counts = stored(dated.distinct().groupBy("area", "week_start").agg(F.count("dr_no").alias("n")), "weeks")
    ends = counts.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    every = F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start")
    calendar = counts.select("area").distinct().join(F.broadcast(ends)).select("area", every)
    before = Window.partitionBy("area").orderBy("week_start").rowsBetween(-weeks, -1)
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    judged = (
        calendar.join(counts, ["area", "week_start"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumns({"past": F.count(F.lit(1)).over(before), "total": F.sum("n").over(before), "squares": F.sum(F.col("n") * F.col("n")).over(before)})
        .where(F.col("past") == weeks)
        .withColumn("above", exact("n") * weeks - exact("total"))
        .withColumn("spread", exact("squares") * weeks - exact("total") * exact("total"))
    )
    surge = (F.col("above") > 0) & (F.col("above") * F.col("above") * (weeks - 1) > F.col("spread") * (sds * sds * weeks))
    return judged.where(surge).select(
        "area",
        "week_start",
        F.col("n").alias("incident_count"),
        (F.col("total") / weeks).cast("double").alias("baseline_mean"),
        F.sqrt(F.col("spread").cast("double") / (weeks * (weeks - 1))).alias("baseline_sd"),
    )


WEEKLY_SURGES_SQL = """
WITH dated AS (
  SELECT DISTINCT area, dr_no, CAST(date_trunc('week', try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS week_start
  FROM (SELECT area, dr_no, date_occ FROM crime_reports_2010_2019 UNION ALL SELECT area, dr_no, date_occ FROM crime_reports_2020_2025)
  WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL
), calendar AS (
  SELECT area, CAST(unnest(generate_series(first, last, INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM (SELECT DISTINCT area FROM dated), (SELECT min(week_start) AS first, max(week_start) AS last FROM dated)
), counts AS (
  SELECT area, week_start, count(dr_no) AS n FROM calendar LEFT JOIN dated USING (area, week_start) GROUP BY 1, 2
), judged AS (
  SELECT *, count(*) OVER past AS weeks, avg(n) OVER past AS baseline_mean, stddev_samp(n) OVER past AS baseline_sd
  FROM counts WINDOW past AS (PARTITION BY area ORDER BY week_start ROWS BETWEEN 52 PRECEDING AND 1 PRECEDING)
)
SELECT area, week_start, n AS incident_count, baseline_mean, baseline_sd FROM judged
WHERE weeks = 52 AND n > baseline_mean + 3 * baseline_sd
"""


def new_sites(reports: DataFrame, station_rows: DataFrame, sites: int = SITES) -> DataFrame:
    """Up to ``sites`` cell centres that, added one after another, shorten the mean way to a station most.

    Incidents stand at the centre of their cell. A site only matters to cells
    that it is closer to than any present station, so those pairs are worked out
    once, found by rows of latitude that the present distance reaches. Each step
    adds up the pairs' gains and shortens the distances kept per cell. Ties go to
    the lowest latitude, then longitude. It ends early when no site helps.

    Returns ``step, site_lat, site_lon, mean_distance_km``. Without a station or
    an incident there is nothing to shorten and the result is empty.
    """
    spark = reports.sparkSession
    schema = "step int, site_lat double, site_lon double, mean_distance_km double"
    centre = lambda c: ((F.col(c) * 10 + 5) / 1000.0).alias(c.replace("cell_", ""))
    cells = stored(incident_cells(reports).select("cell_lat", "cell_lon", centre("cell_lat"), centre("cell_lon"), "incident_count"), "cells")
    posts = station_rows.where("x is not null and y is not null").select(F.col("y").alias("sy"), F.col("x").alias("sx"))
    # Every cell is measured against every station: two lists that a city, not its incidents, makes long.
    nearest = cells.join(broadcast_if_small(posts)).groupBy("cell_lat", "cell_lon").agg(F.min(haversine_km("lat", "lon", "sy", "sx")).alias("km"))
    nearest = stored(cells.join(nearest, ["cell_lat", "cell_lon"]), "nearest")
    reach = F.ceil(F.col("km") / KM_PER_DEGREE * 100).cast("int")
    site = cells.select(F.col("cell_lat").alias("site_row"), F.col("cell_lon").alias("site_column"), F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"))
    pairs = (
        nearest.withColumn("site_row", F.explode(F.sequence(F.greatest(F.lit(-9000), F.col("cell_lat") - reach), F.least(F.lit(9000), F.col("cell_lat") + reach))))
        .join(broadcast_if_small(site), "site_row")
        .withColumn("site_km", haversine_km("lat", "lon", "site_lat", "site_lon"))
        .where("site_km < km")
        .select("cell_lat", "cell_lon", "site_row", "site_column", "site_lat", "site_lon", "site_km")
    )
    pairs = stored(pairs, "site-pairs")
    mean = F.sum(F.col("km") * F.col("incident_count")) / F.sum("incident_count")
    incidents = nearest.agg(F.sum("incident_count")).first()[0]
    found = []
    for step in range(1, sites + 1):
        gain = F.sum((F.col("km") - F.col("site_km")) * F.col("incident_count")) / F.lit(incidents)
        best = (
            pairs.join(nearest.select("cell_lat", "cell_lon", "km", "incident_count"), ["cell_lat", "cell_lon"])
            .where("site_km < km")
            .groupBy("site_row", "site_column", "site_lat", "site_lon")
            .agg(F.round(gain, KM_DIGITS).alias("gain"))
            .where("gain > 0")
            .orderBy(F.desc("gain"), "site_row", "site_column")
            .first()
        )
        if best is None:
            break
        closer = F.least("km", haversine_km("lat", "lon", F.lit(best["site_lat"]), F.lit(best["site_lon"])))
        nearest = stored(nearest.withColumn("km", closer), "nearest")
        found.append((step, best["site_lat"], best["site_lon"], nearest.agg(mean).first()[0]))
    return spark.createDataFrame(found, schema)


def hot_spot_cells_job(spark: SparkSession, base: str) -> DataFrame:
    return hot_spots(crime_reports(spark, base))


def weekly_surge_alerts_job(spark: SparkSession, base: str) -> DataFrame:
    return weekly_surges(crime_reports(spark, base))


def new_station_sites_job(spark: SparkSession, base: str) -> DataFrame:
    return new_sites(crime_reports(spark, base), stations(spark, base))
