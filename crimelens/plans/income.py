"""Income per person by ZIP code, and the checks around the census/income join.

The measure is the estimated median household income divided by the mean
household size (population / households). Census and income are small
dimension tables of fixed size, so Spark broadcasts them by its own size
estimate; nothing here depends on that choice for correctness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.money import parse_currency, per_capita
from crimelens.operators.joins import join_null_safe
from crimelens.sources.storage import job_dir
from crimelens.sources.tables import CENSUS_SCHEMA, INCOME_SCHEMA, conform, zip_census, zip_income

TOP_N = 20

_INCOME = "TRY_CAST(trim(replace(replace(estimated_median_income, '$', ''), ',', '')) AS DOUBLE)"
_PER_CAPITA = "income / (total_population::DOUBLE / total_households::DOUBLE)"

# DuckDB forms of the income questions, over the tables as views.
PARSE_MEDIAN_INCOME_SQL = f"""
SELECT zip_code, community, estimated_median_income, {_INCOME} AS income FROM zip_income
"""

CENSUS_INCOME_JOIN_SQL = """
SELECT c.zip_code, c.total_population, c.total_households, i.community, i.estimated_median_income
FROM zip_census c JOIN zip_income i ON c.zip_code = i.zip_code
"""

CENSUS_INCOME_JOIN_NULL_SAFE_SQL = """
SELECT coalesce(c.zip_code, i.zip_code) AS zip_code, c.total_population, c.total_households,
       i.community, i.estimated_median_income
FROM zip_census c JOIN zip_income i ON c.zip_code IS NOT DISTINCT FROM i.zip_code
"""

INCOME_PER_CAPITA_SQL = f"""
SELECT zip_code, {_PER_CAPITA} AS income_per_capita
FROM (SELECT c.zip_code, c.total_population, c.total_households, {_INCOME} AS income
      FROM zip_census c JOIN zip_income i ON c.zip_code = i.zip_code)
WHERE total_population > 0 AND total_households > 0
ORDER BY income_per_capita DESC NULLS LAST, zip_code
"""

INCOME_PER_CAPITA_TOP_SQL = f"""
SELECT zip_code, {_PER_CAPITA} AS income_per_capita
FROM (SELECT coalesce(c.zip_code, i.zip_code) AS zip_code, c.total_population, c.total_households, i.income
      FROM zip_census c
      JOIN (SELECT zip_code, {_INCOME} AS income FROM zip_income) i
        ON c.zip_code IS NOT DISTINCT FROM i.zip_code
      WHERE i.income IS NOT NULL)
WHERE total_population > 0 AND total_households > 0
ORDER BY income_per_capita DESC, zip_code
LIMIT 20
"""

ZIP_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT zip_code FROM zip_census WHERE zip_code IS NOT NULL),
     i AS (SELECT zip_code, count(*) AS n FROM zip_income GROUP BY zip_code)
SELECT c.zip_code, 'census_only' AS side, 0::BIGINT AS income_rows
FROM c WHERE c.zip_code NOT IN (SELECT zip_code FROM i WHERE zip_code IS NOT NULL)
UNION ALL
SELECT i.zip_code, 'income_only', i.n FROM i
WHERE i.zip_code IS NULL OR i.zip_code NOT IN (SELECT zip_code FROM c)
"""

VALIDATE_INCOME_ROWS_SQL = f"""
WITH flagged AS (
    SELECT zip_code IS NULL AS null_zip,
           {_INCOME} IS NULL AS unreadable_income,
           zip_code IS NOT NULL AND count(*) OVER (PARTITION BY zip_code) > 1 AS repeated_zip
    FROM zip_income
)
SELECT 'null_zip' AS defect, count(*) AS rows FROM flagged WHERE null_zip
UNION ALL SELECT 'unreadable_income', count(*) FROM flagged WHERE unreadable_income
UNION ALL SELECT 'repeated_zip', count(*) FROM flagged WHERE repeated_zip
"""


def parse_median_income(income: DataFrame) -> DataFrame:
    """Every income row with its currency text read as a number (NULL if unreadable)."""
    return income.select(
        "zip_code", "community", "estimated_median_income", parse_currency("estimated_median_income").alias("income")
    )


def census_income_join(census: DataFrame, income: DataFrame) -> DataFrame:
    """Census rows paired with every income row of the same non-NULL ZIP code."""
    return census.join(income, "zip_code", "inner").select(
        "zip_code", "total_population", "total_households", "community", "estimated_median_income"
    )


def census_income_join_null_safe(census: DataFrame, income: DataFrame) -> DataFrame:
    """As ``census_income_join``, but a NULL ZIP code matches a NULL ZIP code."""
    return join_null_safe(census, income, "zip_code").select(
        "zip_code", "total_population", "total_households", "community", "estimated_median_income"
    )


def _with_per_capita(joined: DataFrame) -> DataFrame:
    valid = joined.where((F.col("total_population") > 0) & (F.col("total_households") > 0))
    return valid.select(
        F.col("zip_code").cast("bigint").alias("zip_code"),
        per_capita("income", "total_population", "total_households").alias("income_per_capita"),
    )


def income_per_capita(census: DataFrame, income: DataFrame) -> DataFrame:
    """Income per person for every joined census/income row with people and households.

    A NULL or unreadable income stays as a NULL result. Sorted by the measure,
    highest first, NULLs last, then by ZIP code.
    """
    parsed = income.select("zip_code", parse_currency("estimated_median_income").alias("income"))
    joined = census.select("zip_code", "total_population", "total_households").join(parsed, "zip_code")
    return _with_per_capita(joined).orderBy(F.desc_nulls_last("income_per_capita"), "zip_code")


def income_per_capita_top(census: DataFrame, income: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` highest incomes per person, unreadable incomes dropped, NULL ZIPs matching.

    ``orderBy`` + ``limit`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps only its ``n`` best rows, so nothing is sorted globally.
    """
    parsed = income.select("zip_code", parse_currency("estimated_median_income").alias("income")).where(
        F.col("income").isNotNull()
    )
    joined = join_null_safe(census.select("zip_code", "total_population", "total_households"), parsed, "zip_code")
    return _with_per_capita(joined).orderBy(F.desc("income_per_capita"), "zip_code").limit(n)


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Delimited text with a header row, standard quoting and types inferred from the text."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def income_per_capita_from_csv(spark: SparkSession, census_path: str, income_path: str) -> DataFrame:
    """Income per person computed straight from delimited text of both tables.

    The inferred types are brought to the declared ones first (an inferred
    ZIP column may come back as ``int``), then the rules are those of
    ``income_per_capita``.
    """
    census = conform(read_delimited(spark, census_path), CENSUS_SCHEMA)
    income = conform(read_delimited(spark, income_path), INCOME_SCHEMA)
    return income_per_capita(census, income)


def zip_coverage(census: DataFrame, income: DataFrame) -> DataFrame:
    """ZIP codes present in only one table, with the income rows each has.

    Both sides are reduced to one row per ZIP before a full outer join, so the
    join never sees repeated keys. NULL ZIPs of the income table come out as one
    ``income_only`` row with their count.
    """
    c = census.where(F.col("zip_code").isNotNull()).select("zip_code", F.lit(True).alias("in_census")).distinct()
    i = income.groupBy("zip_code").agg(F.count(F.lit(1)).alias("income_rows"))
    both = c.join(i, c["zip_code"].eqNullSafe(i["zip_code"]), "full_outer").select(
        F.coalesce(c["zip_code"], i["zip_code"]).alias("zip_code"), c["in_census"], i["income_rows"]
    )
    one_side = both.where(F.col("in_census").isNull() | F.col("income_rows").isNull())
    return one_side.select(
        "zip_code",
        F.when(F.col("in_census").isNull(), "income_only").otherwise("census_only").alias("side"),
        F.coalesce(F.col("income_rows"), F.lit(0)).cast("bigint").alias("income_rows"),
    )


INCOME_DEFECTS = ("null_zip", "unreadable_income", "repeated_zip")


def income_defects(income: DataFrame) -> DataFrame:
    """Income rows with at least one defect and the list of their defect names.

    Repeats are found from a per-ZIP count joined back on the ZIP code, which
    Spark plans as a broadcast or a shuffle join by size.
    """
    counts = income.where(F.col("zip_code").isNotNull()).groupBy("zip_code").agg(F.count(F.lit(1)).alias("__n"))
    tagged = income.join(counts, "zip_code", "left")
    tests = {
        "null_zip": F.col("zip_code").isNull(),
        "unreadable_income": parse_currency("estimated_median_income").isNull(),
        "repeated_zip": F.coalesce(F.col("__n") > 1, F.lit(False)),
    }
    names = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in tests.items()]), lambda x: x.isNotNull()
    )
    out = tagged.select(*[F.col(c) for c in income.columns], names.alias("defects"))
    return out.where(F.size("defects") > 0)


def defect_counts(quarantine: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per defect (and ``keys``) from a quarantine table of ``defects`` lists."""
    found = quarantine.select(*keys, F.explode("defects").alias("defect"))
    return found.groupBy(*keys, "defect").agg(F.count(F.lit(1)).alias("rows"))


def validate_income_rows(income: DataFrame, quarantine_path: str) -> DataFrame:
    """Write defective income rows to ``quarantine_path`` and count rows per defect.

    The counts are read back from the written quarantine table, so the input is
    scanned once and the count job starts from the stored result.
    """
    income_defects(income).write.mode("overwrite").parquet(quarantine_path)
    stored = income.sparkSession.read.parquet(quarantine_path)
    return defect_counts(stored)


def parse_median_income_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_median_income(zip_income(spark, base))


def census_income_join_job(spark: SparkSession, base: str) -> DataFrame:
    return census_income_join(zip_census(spark, base), zip_income(spark, base))


def census_income_join_null_safe_job(spark: SparkSession, base: str) -> DataFrame:
    return census_income_join_null_safe(zip_census(spark, base), zip_income(spark, base))


def income_per_capita_job(spark: SparkSession, base: str) -> DataFrame:
    return income_per_capita(zip_census(spark, base), zip_income(spark, base))


def income_per_capita_top_job(spark: SparkSession, base: str) -> DataFrame:
    return income_per_capita_top(zip_census(spark, base), zip_income(spark, base))


def zip_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    return zip_coverage(zip_census(spark, base), zip_income(spark, base))


def validate_income_rows_job(spark: SparkSession, base: str) -> DataFrame:
    quarantine = f"{job_dir(spark, 'validate_income_rows', base)}/quarantine"
    return validate_income_rows(zip_income(spark, base), quarantine)
