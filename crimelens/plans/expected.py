"""Counts held against what the mix of offenses lets expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.bands import closed_flag
from crimelens.functions.dates import lenient_year
from crimelens.functions.text import strip_space, tokens
from crimelens.operators.joins import broadcast_if_small
from crimelens.operators.ranking import top_k_per_group
from crimelens.sources.mo_codes import mo_codes
from crimelens.sources.tables import crime_reports


def offense_signatures(reports: DataFrame, codes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` modus-operandi codes that each offense has most often beyond expectation.

    Expected is what an offense would have if codes were spread over all reports
    alike. Excess is compared in whole numbers, so equal ones are ties, broken by
    code. Only counts per offense and code are joined, never reports.
    """
    coded = reports.select("crm_cd", tokens("mocodes").alias("codes")).where(F.size("codes") > 0)
    per_offense = coded.groupBy("crm_cd").agg(F.count(F.lit(1)).alias("reports"))
    total = per_offense.agg(F.sum("reports").alias("total"))
    seen = coded.select("crm_cd", F.explode("codes").alias("code")).groupBy("crm_cd", "code").agg(F.count(F.lit(1)).alias("incident_count"))
    per_code = seen.groupBy("code").agg(F.sum("incident_count").alias("carrying"))
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    excess = exact("incident_count") * exact("total") - exact("reports") * exact("carrying")
    counted = seen.join(per_offense, "crm_cd").join(per_code, "code").join(F.broadcast(total)).withColumn("excess", excess)
    best = top_k_per_group(counted.where("excess > 0"), ["crm_cd"], [F.desc("excess"), F.col("code")], k, "row_number")
    meanings = codes.groupBy("code").agg(F.array_sort(F.collect_set("description")).alias("descriptions"))
    return best.join(broadcast_if_small(meanings), "code", "left").select(
        "crm_cd",
        "rank",
        "code",
        "incident_count",
        (F.col("reports").cast("double") * F.col("carrying") / F.col("total")).alias("expected_count"),
        F.coalesce("descriptions", F.array().cast("array<string>")).alias("descriptions"),
    )


def adjusted_closed_rates(reports: DataFrame) -> DataFrame:
    """Closed cases per year and precinct beside those that its offense mix lets expect.

    Each case is expected to be closed as often as cases of its offense are in
    that year anywhere. ``adjusted_rate`` is the year's closed-case rate times
    closed over expected cases; NULL where none is expected. Rows without a year,
    a precinct name or a status don't count.
    """
    kept = reports.where("status_desc is not null").select(
        lenient_year("date_occ").alias("year"), strip_space("area_name").alias("precinct"), "crm_cd", closed_flag(strip_space("status_desc")).alias("closed")
    )
    counts = kept.groupBy("year", "precinct", "crm_cd").agg(F.count(F.lit(1)).alias("n"), F.sum("closed").alias("closed"))
    counts = counts.where("year is not null and precinct <> ''")
    offense = counts.groupBy(F.col("year").alias("same_year"), F.col("crm_cd").alias("same_offense")).agg((F.sum("closed") / F.sum("n")).alias("share"))
    overall = counts.groupBy("year").agg((F.sum("closed") / F.sum("n") * 100).alias("year_rate"))
    alike = (F.col("year") == F.col("same_year")) & F.col("crm_cd").eqNullSafe(F.col("same_offense"))
    expected = (
        counts.join(offense, alike)
        .groupBy("year", "precinct")
        .agg(F.sum("n").alias("total_cases"), F.sum("closed").alias("closed_cases"), F.sum(F.col("n") * F.col("share")).alias("expected_closed"))
    )
    return expected.join(overall, "year").select(
        "year", "precinct", "total_cases", "closed_cases", "expected_closed",
        (F.try_divide(F.col("closed_cases").cast("double"), F.col("expected_closed")) * F.col("year_rate")).alias("adjusted_rate"),
    )


def offense_mo_signature_job(spark: SparkSession, base: str) -> DataFrame:
    return offense_signatures(crime_reports(spark, base), mo_codes(spark, base))


def closed_rate_offense_adjusted_job(spark: SparkSession, base: str) -> DataFrame:
    return adjusted_closed_rates(crime_reports(spark, base))
