"""One entry point for the whole batch workload: ingest, then the four questions.

``run_all_analyses`` converts every raw table of a manifest into a curated
Parquet table, answers the four questions from the curated tables and writes
each answer to its own folder. It returns one row per written table or answer
with its row count, read back from what was written, so the caller can see
that every step produced output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.plans.income import income_per_capita
from crimelens.plans.precincts import top_precincts_rank
from crimelens.plans.victims import victim_age_groups
from crimelens.plans.weapons import weapon_incident_distance
from crimelens.sources.ingest import Source, default_manifest, ingest_tables, write_table
from crimelens.sources.storage import job_dir
from crimelens.sources.tables import MO_CODE_LINES, crime_reports, stations, table_path, zip_census, zip_income

# Folder name of each answer under the output folder.
ANALYSES = (
    "victim_age_groups",
    "top_precincts_by_year",
    "income_per_capita",
    "weapon_incident_distance",
)


def analyses(spark: SparkSession, curated_base: str) -> dict[str, DataFrame]:
    """The four answers over curated tables, whose dictionary is stored as parsed pairs."""
    crimes = crime_reports(spark, curated_base)
    codes = spark.read.parquet(table_path(curated_base, MO_CODE_LINES))
    return {
        "victim_age_groups": victim_age_groups(crimes),
        "top_precincts_by_year": top_precincts_rank(crimes),
        "income_per_capita": income_per_capita(zip_census(spark, curated_base), zip_income(spark, curated_base)),
        "weapon_incident_distance": weapon_incident_distance(crimes, stations(spark, curated_base), codes),
    }


def run_all_analyses(
    spark: SparkSession, manifest: Mapping[str, Source], out_base: str
) -> DataFrame:
    """Ingest ``manifest`` under ``<out_base>/curated`` and write the answers under ``<out_base>/results``.

    Returns (step, name, rows): one row per curated table and per answer.
    """
    curated = f"{out_base.rstrip('/')}/curated"
    results = f"{out_base.rstrip('/')}/results"
    written = ingest_tables(spark, manifest, curated).select(
        F.lit("ingest").alias("step"), F.col("table").alias("name"), "rows"
    )
    counts = [written]
    for name, df in analyses(spark, curated).items():
        path = table_path(results, name)
        write_table(df, path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("analysis").alias("step"), F.lit(name).alias("name"), "rows"
            )
        )
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def run_all_analyses_job(spark: SparkSession, base: str) -> DataFrame:
    return run_all_analyses(spark, default_manifest(base), job_dir(spark, "run_all_analyses", base))
