"""Incident analyses kept current as crime files arrive (Structured Streaming).

Each extract is a folder (or a single file) that new Parquet files land in.
A file stream source lists it, remembers in its checkpoint which files it has
taken, and hands every new file to exactly one micro-batch, so a stop at any
point followed by a restart neither skips nor repeats a file.

Running aggregates keep one state row per group (years x precincts, divisions,
age bands), never one per incident, so the state stays small however much
data passes through. Each batch replaces the result table with the full,
updated aggregate (``complete`` output mode). Re-running a batch after a
failure writes the same table again, which makes the sink idempotent.

The appending ingest uses Spark's file sink, whose commit log lists the files
of finished batches; readers of the table see only those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crimelens.plans.precincts import closed_rates
from crimelens.plans.victims import victim_age_group_counts
from crimelens.plans.weapons import weapon_distance_rows
from crimelens.sources.mo_codes import mo_codes
from crimelens.sources.storage import job_dir
from crimelens.sources.tables import CRIME_EXTRACTS, CRIME_SCHEMA, stations, table_path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _with_own_columns(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """``schema`` and, behind it, the columns that only the files under ``path`` have."""
    p, fs = _hadoop_fs(spark, path)
    if not fs.exists(p) or (fs.getFileStatus(p).isDirectory() and not fs.listStatus(p)):
        return schema
    return T.StructType([*schema, *(f for f in spark.read.parquet(path).schema if f.name not in schema.names)])


def arriving_files(spark: SparkSession, path: str, schema=CRIME_SCHEMA, max_files_per_trigger: int | None = None):
    """A stream of the Parquet files under ``path`` with ``schema``.

    ``path`` is normally a folder that files arrive in. A table stored as one
    file is watched through its folder with a file-name filter, which file
    stream sources accept where a plain file path is refused.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    p, fs = _hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def crime_stream(
    spark: SparkSession, sources: Mapping[str, str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """Both extracts as one stream, with a leading ``extract`` column naming each row's source.

    Columns beyond the declared ones are carried along when the files already
    there at the start have them.
    """
    parts = []
    for label, path in sources.items():
        files = arriving_files(spark, path, _with_own_columns(spark, path, CRIME_SCHEMA), max_files_per_trigger)
        parts.append(files.select(F.lit(label).alias("extract"), "*"))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def crime_sources(base: str) -> dict[str, str]:
    """Extract label -> location of that extract's files under ``base``."""
    return {label: table_path(base, name) for label, name in CRIME_EXTRACTS.items()}


def _replace_table(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_aggregate(
    result: DataFrame, name: str, out_dir: str, once: bool = True
) -> DataFrame | StreamingQuery:
    """Run the streaming aggregate ``result``, keeping ``<out_dir>/result`` current.

    Progress and state live in ``<out_dir>/checkpoint``; a restart over the
    same folder resumes where the last finished batch stopped. With ``once``
    the query processes what has arrived and stops (``availableNow``), and
    the result table is returned; otherwise the running query is returned.
    """
    spark = result.sparkSession
    table = f"{out_dir}/result"
    writer = (
        result.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(_replace_table(table))
    )
    if not once:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(table)


def append_incidents(stream: DataFrame, out_dir: str, once: bool = True) -> DataFrame | StreamingQuery:
    """Append every arriving crime row, once, to the Parquet table ``<out_dir>/table``.

    Returns the table, or the running query when ``once`` is false.
    """
    spark = stream.sparkSession
    table = f"{out_dir}/table"
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .option("path", table)
    )
    if not once:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.option("mergeSchema", True).parquet(table)


def closed_rates_stream(stream: DataFrame) -> DataFrame:
    """Running total, closed count and closed-case rate per strict year and raw area name."""
    return closed_rates(stream, "keep_all")


def victim_age_groups_stream(stream: DataFrame) -> DataFrame:
    """Running aggravated-assault victim count per age band, unknown ages left out."""
    return victim_age_group_counts(stream)


def run_weapon_distance(
    stream: DataFrame, station_rows: DataFrame, codes: DataFrame, out_dir: str, once: bool = True
) -> DataFrame | StreamingQuery:
    """Weapon-incident count and mean station distance per division, over all files so far.

    Every micro-batch runs the same operators as the batch job, so any number of
    weapon codes will do, adds its sums per division to those of the batch before
    it, and stores the totals under its batch id. A batch that is run again
    replaces its own totals. With ``once`` false the running query is returned;
    ``weapon_distance_so_far`` reads its result at any time.
    """
    spark, totals = stream.sparkSession, f"{out_dir}/totals"

    def add(batch: DataFrame, batch_id: int) -> None:
        rows = weapon_distance_rows(batch, station_rows, codes).groupBy("division").agg(
            F.sum("distance_km").alias("distance"),
            F.count("distance_km").alias("measured"),
            F.count(F.lit(1)).alias("incidents"),
        )
        if batch_id > 0:
            before = spark.read.schema(rows.schema).parquet(f"{totals}/batch={batch_id - 1}")
            rows = before.union(rows).groupBy("division").agg(*(F.sum(c).alias(c) for c in rows.columns[1:]))
        # One file, so that readers see all divisions of a batch or none.
        rows.repartition(1).write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")

    writer = stream.writeStream.queryName("weapon_distance").option("checkpointLocation", f"{out_dir}/totals-progress").foreachBatch(add)
    if not once:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return weapon_distance_so_far(spark, out_dir)


def weapon_distance_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The result of ``run_weapon_distance`` after the last finished micro-batch."""
    totals = spark.read.parquet(f"{out_dir}/totals")
    last = totals.agg(F.max("batch")).first()[0]
    return totals.where(F.col("batch") == last).select(
        "division", F.try_divide("distance", "measured").alias("average_distance"), F.col("incidents").alias("incident_count")
    )


# Columns reported by the incremental ingest; the stored table keeps every column.
INCREMENTAL_COLUMNS = (
    "extract", "dr_no", "date_occ", "area_name", "crm_cd_desc", "mocodes", "vict_age", "status_desc", "lat", "lon",
)


# Every row of both extracts once, tagged with its extract.
INGEST_INCREMENTAL_SQL = f"""
SELECT '2010_2019' AS extract, {', '.join(INCREMENTAL_COLUMNS[1:])} FROM crime_reports_2010_2019
UNION ALL
SELECT '2020_2025' AS extract, {', '.join(INCREMENTAL_COLUMNS[1:])} FROM crime_reports_2020_2025
"""


def ingest_incremental_job(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "ingest_crime_extracts_incremental", base)
    return append_incidents(crime_stream(spark, crime_sources(base)), out).select(*INCREMENTAL_COLUMNS)


def stream_closed_rates_job(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "stream_closed_rate_by_year_precinct", base)
    return run_aggregate(closed_rates_stream(crime_stream(spark, crime_sources(base))), "closed_rates", out)


def stream_victim_age_groups_job(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "stream_victim_age_groups", base)
    return run_aggregate(victim_age_groups_stream(crime_stream(spark, crime_sources(base))), "victim_age_groups", out)


def stream_weapon_distance_job(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "stream_weapon_incident_distance", base)
    return run_weapon_distance(crime_stream(spark, crime_sources(base)), stations(spark, base), mo_codes(spark, base), out)
