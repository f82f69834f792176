"""Data-quality jobs over the incident extracts: defect accounting and report merging.

``validate_crime_reports`` counts, per extract, the rows each analysis would
drop or mis-group and sets the defective rows aside in a quarantine table.
``merge_reports`` keeps one current row per report number, letting the later
extract's re-issue replace the earlier version, as an idempotent upsert into
a versioned Parquet table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.dates import strict_date
from crimelens.functions.text import is_blank, strip_space, unicode_space_sql
from crimelens.plans.income import defect_counts
from crimelens.sources.storage import job_dir
from crimelens.sources.tables import CRIME_EXTRACTS, crime_extract, crime_reports, union_by_name

CRIME_DEFECTS = (
    "bad_date",
    "bad_area",
    "padded_area",
    "bad_status",
    "no_location",
    "unknown_age",
    "repeated_row",
)

# Copies of a row that one array holds at most while they are written out.
COPIES_PER_RUN = 4096

_RAW = """(SELECT '2010_2019' AS extract, * FROM crime_reports_2010_2019
           UNION ALL SELECT '2020_2025', * FROM crime_reports_2020_2025)"""

# DuckDB form of the defect counts.
VALIDATE_CRIME_REPORTS_SQL = unicode_space_sql(f"""
WITH grouped AS (
    SELECT *, count(*) AS copies FROM {_RAW} GROUP BY ALL
), flagged AS (
    SELECT extract, copies,
           try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NULL AS bad_date,
           area_name IS NULL OR NOT regexp_matches(area_name, '\\S') AS bad_area,
           area_name IS NOT NULL AND area_name <> regexp_replace(area_name, '^\\s+|\\s+$', '', 'g') AS padded_area,
           status_desc IS NULL AS bad_status,
           lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0 AS no_location,
           vict_age IS NULL OR vict_age <= 0 AS unknown_age
    FROM grouped
)
SELECT extract, 'bad_date' AS defect, sum(copies)::BIGINT AS rows FROM flagged WHERE bad_date GROUP BY 1
UNION ALL SELECT extract, 'bad_area', sum(copies)::BIGINT FROM flagged WHERE bad_area GROUP BY 1
UNION ALL SELECT extract, 'padded_area', sum(copies)::BIGINT FROM flagged WHERE padded_area GROUP BY 1
UNION ALL SELECT extract, 'bad_status', sum(copies)::BIGINT FROM flagged WHERE bad_status GROUP BY 1
UNION ALL SELECT extract, 'no_location', sum(copies)::BIGINT FROM flagged WHERE no_location GROUP BY 1
UNION ALL SELECT extract, 'unknown_age', sum(copies)::BIGINT FROM flagged WHERE unknown_age GROUP BY 1
UNION ALL SELECT extract, 'repeated_row', sum(copies - 1)::BIGINT FROM flagged WHERE copies > 1 GROUP BY 1
""")

# DuckDB form of the merge: per report number the later extract wins, and
# among rows of equal priority the largest row (NULL below any value, columns
# compared in table order) is kept.
_MERGE_ORDER = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no", "crm_cd",
        "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent", "premis_cd",
        "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc", "location",
        "cross_street", "lat", "lon",
    )
)
MERGE_REISSUED_REPORTS_SQL = f"""
SELECT dr_no, from_later_extract, date_occ, area_name, status, status_desc FROM (
    SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY from_later_extract DESC, {_MERGE_ORDER}) AS pick
    FROM (SELECT false AS from_later_extract, * FROM crime_reports_2010_2019
          UNION ALL SELECT true, * FROM crime_reports_2020_2025)
) WHERE pick = 1
"""


def row_defects(rows: DataFrame) -> dict[str, Column]:
    """The per-row defect tests, by defect name."""
    lat, lon = F.col("lat"), F.col("lon")
    area = F.col("area_name")
    return {
        "bad_date": strict_date("date_occ").isNull(),
        "bad_area": is_blank(area),
        "padded_area": area.isNotNull() & (area != strip_space(area)),
        "bad_status": F.col("status_desc").isNull(),
        "no_location": lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0),
        "unknown_age": F.col("vict_age").isNull() | (F.col("vict_age") <= 0),
    }


def crime_defects(tagged: DataFrame) -> DataFrame:
    """Every defective row of each extract with its ``defects`` list.

    Identical rows of one extract are counted first (one shuffle on all columns,
    with partial counts per task) and then written out again. The first is judged
    by its values alone; each later one also has the defect ``repeated_row``.
    Copies come back in runs of ``COPIES_PER_RUN``, so that a row repeated any
    number of times never makes a long array.
    """
    copies = tagged.groupBy(*tagged.columns).agg(F.count(F.lit(1)).alias("__copies"))
    runs = copies.withColumn("__run", F.explode(F.expr(f"sequence(0L, (__copies - 1) div {COPIES_PER_RUN})")))
    first = F.col("__run") * COPIES_PER_RUN + 1
    last = F.least(F.col("__copies"), first + (COPIES_PER_RUN - 1))
    rows = runs.withColumn("__copy", F.explode(F.sequence(first, last)))
    tests = row_defects(rows) | {"repeated_row": F.col("__copy") > 1}
    names = F.filter(F.array(*[F.when(t, F.lit(n)) for n, t in tests.items()]), lambda x: x.isNotNull())
    return rows.withColumn("defects", names).where(F.size("defects") > 0).drop("__copies", "__run", "__copy")


def validate_crime_reports(tagged: DataFrame, quarantine_path: str) -> DataFrame:
    """Write defective rows to ``quarantine_path`` and count rows per extract and defect.

    ``tagged`` is both extracts with an ``extract`` column. The counts are read
    back from the written quarantine table, which also cuts the lineage.
    """
    crime_defects(tagged).write.mode("overwrite").parquet(quarantine_path)
    return defect_counts(tagged.sparkSession.read.parquet(quarantine_path), ("extract",))


# ---- report merge -------------------------------------------------------

MERGE_COLUMNS = ("dr_no", "from_later_extract", "date_occ", "area_name", "status", "status_desc")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of ``table`` whose write finished (their ``_SUCCESS`` marker exists)."""
    root, fs = _hadoop_path(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/version={version:06d}"


def merge_reports(current: DataFrame | None, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row per ``dr_no``: the later extract's row when it has one, else the earlier's.

    ``current`` is an earlier merge result (or None); it only counts for report
    numbers that neither input has any more, so a corrected extract replaces what
    it said before and merging again changes nothing. Among rows of equal priority the largest row value wins, which collapses exact
    repeats and makes the choice deterministic.

    Columns that only one of the inputs has are kept, NULL for the others' rows.

    One shuffle on ``dr_no``. The maximum of a row struct is a sort-based
    aggregate with a partial step before the shuffle, so a report number
    repeated any number of times leaves each task as one row and cannot skew
    the reduce side.
    """
    parts = [
        earlier.select(F.lit(False).alias("from_later_extract"), "*"),
        later.select(F.lit(True).alias("from_later_extract"), "*"),
    ]
    parts = [p.withColumn("__given", F.lit(True)) for p in parts]
    rows = union_by_name(parts if current is None else [*parts, current.withColumn("__given", F.lit(False))])
    others = [c for c in rows.columns if c not in ("dr_no", "from_later_extract", "__given")]
    best = F.max(F.struct("__given", "from_later_extract", *others)).alias("__best")
    merged = rows.groupBy("dr_no").agg(best)
    return merged.select("dr_no", "__best.from_later_extract", *[F.col(f"__best.{c}").alias(c) for c in others])


def upsert_reports(spark: SparkSession, table: str, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge both extracts into the versioned table at ``table`` and return the new version.

    The newest committed version is read, merged with the inputs and written
    as the next version; a failed write leaves no ``_SUCCESS`` marker and is
    ignored by the next run, so readers always see a complete version.
    """
    versions = committed_versions(spark, table)
    current = spark.read.parquet(version_path(table, versions[-1])) if versions else None
    nxt = (versions[-1] + 1) if versions else 0
    merge_reports(current, earlier, later).write.mode("overwrite").parquet(version_path(table, nxt))
    return spark.read.parquet(version_path(table, nxt))


def status_transitions(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Reports per pair of case statuses before and after their re-issue.

    Statuses are compared without outer white space; NULL is one of its own. A
    report with several statuses in an extract counts under each of its pairs.
    Only number and status are read, and repeats go before the join.
    """
    statuses = lambda df, name: df.where(F.col("dr_no").isNotNull()).select("dr_no", strip_space("status_desc").alias(name)).distinct()
    pairs = statuses(earlier, "from_status").join(statuses(later, "to_status"), "dr_no")
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("report_count"))


# DuckDB form of the status pairs.
STATUS_TRANSITIONS_SQL = unicode_space_sql("""
SELECT regexp_replace(a.status_desc, '^\\s+|\\s+$', '', 'g') AS from_status,
       regexp_replace(b.status_desc, '^\\s+|\\s+$', '', 'g') AS to_status, count(DISTINCT dr_no) AS report_count
FROM crime_reports_2010_2019 a JOIN crime_reports_2020_2025 b USING (dr_no)
GROUP BY 1, 2
""")


def status_transitions_job(spark: SparkSession, base: str) -> DataFrame:
    earlier, later = (crime_extract(spark, base, label) for label in CRIME_EXTRACTS)
    return status_transitions(earlier, later)


def validate_crime_reports_job(spark: SparkSession, base: str) -> DataFrame:
    quarantine = f"{job_dir(spark, 'validate_crime_reports', base)}/quarantine"
    return validate_crime_reports(crime_reports(spark, base, with_extract=True), quarantine)


def merge_reissued_reports_job(spark: SparkSession, base: str) -> DataFrame:
    table = f"{job_dir(spark, 'merge_reissued_reports', base)}/reports"
    labels = list(CRIME_EXTRACTS)
    merged = upsert_reports(spark, table, crime_extract(spark, base, labels[0]), crime_extract(spark, base, labels[1]))
    return merged.select(*MERGE_COLUMNS)
