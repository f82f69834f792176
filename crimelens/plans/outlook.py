"""Incident counts that aren't on file yet: weeks to come, and reports still to be filed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.functions.dates import strict_date
from crimelens.sources.storage import stored
from crimelens.sources.tables import crime_reports

# Weeks forecast, and the length of the blocks in which the past is looked at.
QUARTER = 13
YEAR = 52
# Past quarters in which both ways to forecast are compared.
TRIALS = 8


def _dated(reports: DataFrame) -> DataFrame:
    """``area, dr_no, occurred, reported`` of the rows whose dates can both be read."""
    rows = reports.select("area", "dr_no", strict_date("date_occ").alias("occurred"), strict_date("date_rptd").alias("reported"))
    return rows.where("occurred is not null and reported is not null")


def weekly_forecast(reports: DataFrame) -> DataFrame:
    """Forecast and actual incidents of every division for the last 13 full weeks on file.

    The forecast lies between the division's weekly mean over the year before
    and its count in the same week a year earlier. Where between them is decided
    by the past: the share that would have erred least over the eight quarters
    before, for all divisions together. It uses only what had been reported
    before the first forecast week, so it shows what the method could have known.

    Reports are counted in one pass; all else works on counts per division and
    week. Without a full week the result is empty.

    Returns ``area, week_start, actual_count, forecast_count``.
    """
    rows = _dated(reports)
    latest = rows.agg(F.max("occurred")).first()[0]
    if latest is None:
        return rows.sparkSession.createDataFrame([], "area int, week_start date, actual_count long, forecast_count double")
    after = latest - timedelta(days=(latest.weekday() + 1) % 7 - 1)
    start = after - timedelta(weeks=QUARTER)

    # Weeks are numbered from the first forecast week, which is 0.
    week = F.floor(F.datediff("occurred", F.lit(start)) / 7).cast("int").alias("week")
    known = (F.min("reported") < F.lit(start)) & (F.col("week") < 0)
    counts = (
        rows.groupBy("area", "dr_no", week)
        .agg(known.alias("known"))
        .groupBy("area", "week")
        .agg(F.count(F.lit(1)).alias("actual"), F.count_if("known").alias("known"))
    )
    counts = stored(counts, "weekly-counts")
    oldest = -QUARTER * TRIALS - YEAR
    calendar = counts.where("known > 0").select("area").distinct().select("area", F.explode(F.sequence(F.lit(oldest), F.lit(QUARTER - 1))).alias("week"))
    by_week = Window.partitionBy("area").orderBy("week")
    quarter = F.floor(F.col("week") / QUARTER)
    year_before = Window.partitionBy("area").orderBy("quarter").rangeBetween(-YEAR // QUARTER, -1)
    basis = (
        calendar.join(counts, ["area", "week"], "left")
        .fillna(0, ["actual", "known"])
        .withColumn("quarter", quarter)
        .withColumn("mean", F.sum("known").over(year_before) / YEAR)
        .withColumn("last_year", F.lag("known", YEAR).over(by_week))
        .where(F.col("week") >= -QUARTER * TRIALS)
    )
    basis = stored(basis, "weekly-basis")
    apart = F.col("mean") - F.col("last_year")
    fit = F.try_divide(F.sum((F.col("known") - F.col("last_year")) * apart), F.sum(apart * apart))
    share = basis.where("week < 0").agg(fit).first()[0]
    share = 1.0 if share is None else min(1.0, max(0.0, share))
    return basis.where("week >= 0").select(
        "area",
        F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"),
        F.col("actual").alias("actual_count"),
        (F.col("last_year") + apart * share).alias("forecast_count"),
    )


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def late_report_nowcast(reports: DataFrame) -> DataFrame:
    """Incidents on file per month of occurrence, and how many to expect once late reports are in.

    The chain-ladder method: how much the reports of earlier months grew from one
    month of delay to the next tells how much recent months will still grow. A
    report counts once a month, at its shortest delay. Rows that occurred before
    the first month of reporting, or after they were reported, are left out.

    Everything after the first count works on months and delays, a few thousand
    rows at most. Returns ``month, reported_count, expected_count``.
    """
    rows = _dated(reports).select("dr_no", _month_number("occurred").alias("month"), _month_number("reported").alias("reported"))
    first, last = rows.agg(F.min("reported"), F.max("reported")).first()
    if first is None:
        return rows.sparkSession.createDataFrame([], "month date, reported_count long, expected_count double")
    delays = (
        rows.where((F.col("month") >= first) & (F.col("month") <= F.col("reported")))
        .groupBy("month", "dr_no")
        .agg(F.min(F.col("reported") - F.col("month")).alias("delay"))
        .groupBy("month", "delay")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    delays = stored(delays, "delays")
    by_delay = Window.partitionBy("month").orderBy("delay")
    grown = (
        delays.select("month").distinct()
        .select("month", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("month"))).alias("delay"))
        .join(delays, ["month", "delay"], "left")
        .withColumn("filed", F.coalesce(F.sum("n").over(by_delay), F.lit(0)))
        .withColumn("next", F.lead("filed").over(by_delay))
    )
    grown = stored(grown, "grown")
    factor = F.coalesce(F.try_divide(F.sum("next"), F.sum("filed")), F.lit(1.0)).alias("factor")
    factors = grown.where("next is not null").groupBy("delay").agg(factor)
    on_file = grown.where("next is null").select("month", F.col("filed").alias("reported_count"))
    ahead = F.when(F.col("month") > first, F.sequence(F.lit(last) - F.col("month"), F.lit(last - first - 1)))
    growth = F.product(F.coalesce("factor", F.lit(1.0)))
    return (
        on_file.select("*", F.explode_outer(ahead).alias("delay"))
        .join(factors, "delay", "left")
        .groupBy("month", "reported_count")
        .agg(growth.alias("growth"))
        .select(
            F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
            "reported_count",
            (F.col("reported_count") * F.col("growth")).alias("expected_count"),
        )
    )


def weekly_incident_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return weekly_forecast(crime_reports(spark, base))


def late_report_nowcast_job(spark: SparkSession, base: str) -> DataFrame:
    return late_report_nowcast(crime_reports(spark, base))
