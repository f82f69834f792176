"""Addresses struck again within a month, kept current as reports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crimelens.functions.dates import strict_date
from crimelens.functions.text import address_key
from crimelens.operators.joins import broadcast_if_small
from crimelens.sources.storage import job_dir
from crimelens.streaming.incidents import crime_sources, crime_stream

QUIET_DAYS = 30
# Sightings that one task works on at once, about; more of them make more tasks, not larger ones.
ROWS_AT_ONCE = 1_000_000


def spells(sightings: DataFrame, quiet_days: int = QUIET_DAYS, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Runs of reports at one address with no more than ``quiet_days`` between neighbours.

    ``sightings`` has ``address, day, dr_no``; repeated rows change nothing. Only
    spells with two or more report numbers are returned, as ``address,
    first_date, last_date, report_count``. Spells are found on the distinct days
    of an address, so one that fills a large part of the table is still a short
    list; its reports are then counted wherever they lie. The number of tasks
    follows from the number of sightings, so none needs more memory as they grow.
    """
    tasks = 1 + sightings.count() // rows_at_once
    sightings = sightings.repartition(tasks, "address", "day")
    by_day = Window.partitionBy("address").orderBy("day")
    opens = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > quiet_days, F.lit(True))
    days = (
        sightings.select("address", "day").distinct()
        .repartition(tasks, "address")
        .withColumn("opens", opens)
        .withColumn("first_date", F.max(F.when(F.col("opens"), F.col("day"))).over(by_day))
        .drop("opens")
        .repartition(tasks, "address", "day")
    )
    dated = sightings.join(days, ["address", "day"]).repartition(tasks, "address", "first_date", "dr_no")
    per_report = dated.groupBy("address", "first_date", "dr_no").agg(F.max("day").alias("day"))
    counted = per_report.groupBy("address", "first_date").agg(F.max("day").alias("last_date"), F.count("dr_no").alias("report_count"))
    return counted.where("report_count > 1")


def run_repeat_addresses(stream: DataFrame, out_dir: str, once: bool = True) -> DataFrame | StreamingQuery:
    """Keep the list of repeatedly struck addresses under ``out_dir`` current.

    Every micro-batch stores its reports, works out the spells of the addresses
    it touches from all their reports so far, and takes the other addresses from
    the list before it. So a late report may extend a spell or join two, and the
    order of arrival doesn't matter. Each batch writes under its own id; one that
    is run again after a stop replaces only what it wrote itself. With ``once``
    false the running query is returned; ``repeat_addresses_so_far`` reads the
    list at any time.
    """
    spark = stream.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(address_key("location").alias("address"), strict_date("date_occ").alias("day"), "dr_no")
        new = new.where("address is not null and day is not null")
        own = f"{out_dir}/sightings/batch={batch_id}"
        new.write.mode("overwrite").parquet(own)
        seen = spark.read.schema(f"address string, day date, dr_no {new.schema['dr_no'].dataType.simpleString()}, batch long")
        seen = seen.parquet(f"{out_dir}/sightings").where(F.col("batch") <= batch_id)
        touched = broadcast_if_small(spark.read.schema(new.schema).parquet(own).select("address").distinct())
        listed = spells(seen.drop("batch").join(touched, "address", "left_semi"))
        if batch_id > 0:
            before = spark.read.schema(listed.schema).parquet(f"{out_dir}/list/batch={batch_id - 1}")
            listed = before.join(touched, "address", "left_anti").unionByName(listed)
        listed.write.mode("overwrite").parquet(f"{out_dir}/list/batch={batch_id}")
        # Readers turn to a list only once it is whole.
        spark.range(batch_id, batch_id + 1).write.mode("overwrite").parquet(f"{out_dir}/finished/batch={batch_id}")

    writer = stream.writeStream.queryName("repeat_addresses").option("checkpointLocation", f"{out_dir}/progress").foreachBatch(update)
    if not once:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return repeat_addresses_so_far(spark, out_dir)


def repeat_addresses_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The list after the last finished micro-batch."""
    last = spark.read.schema("id long").parquet(f"{out_dir}/finished").agg(F.max("id")).first()[0]
    return spark.read.parquet(f"{out_dir}/list/batch={last}")


def stream_repeat_addresses_job(spark: SparkSession, base: str) -> DataFrame:
    return run_repeat_addresses(crime_stream(spark, crime_sources(base)), job_dir(spark, "stream_repeat_addresses", base))
