"""Incident records for the public, in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.functions.bands import age_band
from crimelens.functions.dates import strict_date
from crimelens.functions.text import strip_space
from crimelens.plans.curation import current_reports_at
from crimelens.sources.storage import job_dir, stored

# Reports that must share all published traits.
CROWD = 5
# Traits in the order in which they are withheld, last first; area and year are always published.
TRAITS = ("area", "year", "age_group", "sex", "descent", "month")
ALWAYS_PUBLISHED = 2
# Raw facts that the release is made from.
RELEASED_FROM = ("area", "date_occ", "vict_age", "vict_sex", "vict_descent", "crm_cd")


def _trait_code(col: str) -> Column:
    code = F.upper(strip_space(col))
    return F.when(code.isNull() | code.isin("", "-"), "X").otherwise(code)


def public_release(reports: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Reports with as many traits as at least ``crowd`` of them share; the others stay unpublished.

    Level 1 publishes every trait. Each further level withholds one more and
    judges only reports that no level before it published. A level publishes or
    keeps back all reports that agree in every trait together, so levels are
    found on the distinct combinations, whose number the calendar and the
    divisions bound, and only then looked up for each report.

    Returns the traits (withheld ones NULL), ``crm_cd`` and ``level``.
    """
    day = strict_date("date_occ")
    traits = reports.select(
        "area", F.year(day).alias("year"), age_band("vict_age").alias("age_group"), _trait_code("vict_sex").alias("sex"),
        _trait_code("vict_descent").alias("descent"), F.month(day).alias("month"), "crm_cd",
    )
    # Read twice: to count, and to look levels up.
    traits = stored(traits, "release-traits")
    # All levels group within an area and year, so one shuffle serves them all.
    combined = traits.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).repartition("area", "year")
    combined = combined.withColumn("level", F.lit(None).cast("int"))
    shown = range(len(TRAITS), ALWAYS_PUBLISHED - 1, -1)
    for level, width in enumerate(shown, start=1):
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*TRAITS[:width]))
        combined = combined.withColumn("left", left).withColumn("level", F.coalesce("level", F.when(F.col("left") >= crowd, level)))
    levels = combined.where("level is not null").select(*(F.col(c).alias(f"of_{c}") for c in TRAITS), "level")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in TRAITS]
    # Trait number i (from 0) is shown up to level len(TRAITS) - i.
    published = [F.when(F.col("level") <= len(TRAITS) - i, F.col(c)).alias(c) if i >= ALWAYS_PUBLISHED else F.col(c) for i, c in enumerate(TRAITS)]
    return traits.join(levels, same).select(*published, "crm_cd", "level").select(
        "year", "month", "area", "age_group", "sex", "descent", "crm_cd", "level"
    )


def public_incident_release_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the release, in place of an earlier one, and return it as written."""
    table = f"{job_dir(spark, 'public_incident_release', base)}/release"
    release = public_release(current_reports_at(spark, base, RELEASED_FROM))
    release.write.mode("overwrite").parquet(table)
    return spark.read.schema(release.schema).parquet(table)
