"""Closed-case rates per occurrence year and precinct, and yearly precinct rankings.

Three rule sets answer the "top precincts per year" question:

* ``keep_all``: strict date pattern (unparsable dates form a NULL year), the area
  name exactly as typed (NULL, blank and padded names are groups of their own),
  a NULL status counts as closed, ranks with gaps.
* ``non_null_area``: as ``keep_all`` but NULL area names are left out; dense ranks.
  This one is written in SQL over named views.
* ``clean``: year taken leniently from the third ``/`` field, names and statuses
  stripped of outer white space, rows with unusable values dropped; one
  position per precinct.

Every variant aggregates first (one row per year and precinct, with map-side
partial counts) and ranks afterwards, so the window only ever sees the small
aggregated table, partitioned by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.functions.bands import OPEN_STATUSES, closed_flag
from crimelens.functions.dates import lenient_year, strict_date, strict_year
from crimelens.functions.text import strip_space, unicode_space_sql
from crimelens.operators.ranking import rank_within, top_k_per_group
from crimelens.operators.rates import rate_by_group
from crimelens.sources.tables import crime_reports

POLICIES = ("keep_all", "non_null_area", "clean")
TOP_K = 3

_ALL = "(SELECT * FROM crime_reports_2010_2019 UNION ALL SELECT * FROM crime_reports_2020_2025)"
_STRICT_YEAR = "CAST(year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER)"
_LENIENT_YEAR = "TRY_CAST(substr(split_part(date_occ, '/', 3), 1, 4) AS INTEGER)"

# DuckDB forms of the row-level parses and of each rate table.
PARSE_OCCURRENCE_YEAR_SQL = f"""
SELECT dr_no, date_occ,
       CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS occurred_date,
       {_STRICT_YEAR} AS year
FROM {_ALL}
"""

PARSE_LENIENT_YEAR_SQL = f"""
SELECT dr_no, date_occ, {_LENIENT_YEAR} AS year FROM {_ALL}
"""

CLOSED_CASE_FLAG_SQL = f"""
SELECT dr_no, status_desc,
       CASE WHEN status_desc IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END AS is_closed
FROM {_ALL}
"""

CLOSED_RATE_BY_YEAR_PRECINCT_SQL = f"""
SELECT {_STRICT_YEAR} AS year, area_name AS precinct,
       count(*) AS total_cases,
       CAST(sum(CASE WHEN status_desc IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END) AS BIGINT) AS closed_cases,
       sum(CASE WHEN status_desc IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END)::DOUBLE / count(*) * 100
           AS closed_case_rate
FROM {_ALL}
GROUP BY 1, 2
"""

CLOSED_RATE_BY_YEAR_PRECINCT_CLEAN_SQL = unicode_space_sql(f"""
WITH cleaned AS (
    SELECT {_LENIENT_YEAR} AS year,
           regexp_replace(area_name, '^\\s+|\\s+$', '', 'g') AS precinct,
           regexp_replace(status_desc, '^\\s+|\\s+$', '', 'g') AS status
    FROM {_ALL}
)
SELECT year, precinct, count(*) AS total_cases,
       CAST(sum(CASE WHEN status IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END) AS BIGINT) AS closed_cases,
       sum(CASE WHEN status IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END)::DOUBLE / count(*) * 100
           AS closed_case_rate
FROM cleaned
WHERE year IS NOT NULL AND precinct IS NOT NULL AND precinct <> '' AND status IS NOT NULL
GROUP BY 1, 2
""")

PRECINCT_RANK_BY_YEAR_SQL = f"""
SELECT year, precinct, closed_case_rate,
       CAST(rank() OVER (PARTITION BY year ORDER BY closed_case_rate DESC) AS INTEGER) AS rank
FROM ({CLOSED_RATE_BY_YEAR_PRECINCT_SQL})
"""

PRECINCT_DENSE_RANK_BY_YEAR_SQL = f"""
SELECT year, precinct, closed_case_rate,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY closed_case_rate DESC) AS INTEGER) AS rank
FROM ({CLOSED_RATE_BY_YEAR_PRECINCT_SQL})
WHERE precinct IS NOT NULL
"""

PRECINCT_POSITION_BY_YEAR_SQL = f"""
SELECT year, precinct, closed_case_rate,
       CAST(row_number() OVER (PARTITION BY year ORDER BY closed_case_rate DESC, precinct) AS INTEGER)
           AS position
FROM ({CLOSED_RATE_BY_YEAR_PRECINCT_CLEAN_SQL})
"""

TOP_PRECINCTS_RANK_SQL = f"SELECT * FROM ({PRECINCT_RANK_BY_YEAR_SQL}) WHERE rank <= 3 ORDER BY year, rank, precinct"

TOP_PRECINCTS_DENSE_SQL = (
    f"SELECT * FROM ({PRECINCT_DENSE_RANK_BY_YEAR_SQL}) WHERE rank <= 3 ORDER BY year, rank, precinct"
)

TOP_PRECINCTS_STRICT_SQL = f"""
SELECT year, precinct, closed_case_rate, position AS rank
FROM ({PRECINCT_POSITION_BY_YEAR_SQL})
WHERE position <= 3
ORDER BY year, rank
"""

TOP_PRECINCTS_REPORT_SQL = f"""
WITH variants AS (
    SELECT 'rank' AS variant, * FROM ({TOP_PRECINCTS_RANK_SQL})
    UNION ALL SELECT 'dense', * FROM ({TOP_PRECINCTS_DENSE_SQL})
    UNION ALL SELECT 'strict', * FROM ({TOP_PRECINCTS_STRICT_SQL})
)
SELECT variant, year, precinct, closed_case_rate, rank,
       count(DISTINCT variant) OVER (PARTITION BY year, precinct) = 3 AS in_all
FROM variants
"""

OCCURRENCE_YEARS_BY_EXTRACT_SQL = """
WITH tagged AS (
    SELECT '2010_2019' AS extract, date_occ, date_rptd FROM crime_reports_2010_2019
    UNION ALL SELECT '2020_2025', date_occ, date_rptd FROM crime_reports_2020_2025
), parsed AS (
    SELECT extract,
           CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS occurred,
           CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS reported
    FROM tagged
)
SELECT extract, CAST(year(occurred) AS INTEGER) AS year, count(*) AS rows,
       count(*) FILTER (WHERE reported - occurred > 30) AS late_rows
FROM parsed
GROUP BY 1, 2
"""


def parse_occurrence_year(incidents: DataFrame) -> DataFrame:
    """Each incident's occurrence date and year under the strict pattern."""
    d = strict_date("date_occ")
    return incidents.select("dr_no", "date_occ", d.alias("occurred_date"), F.year(d).alias("year"))


def parse_lenient_year(incidents: DataFrame) -> DataFrame:
    """Each incident's year from the third ``/`` field of its occurrence date."""
    return incidents.select("dr_no", "date_occ", lenient_year("date_occ").alias("year"))


def closed_case_flag(incidents: DataFrame) -> DataFrame:
    """Each incident marked closed (1) or open (0) from its exact status text."""
    return incidents.select("dr_no", "status_desc", closed_flag("status_desc").alias("is_closed"))


def rate_rows(incidents: DataFrame, policy: str = "keep_all", open_statuses=OPEN_STATUSES) -> DataFrame:
    """(year, precinct, is_closed) per counted row under one of the rule sets.

    Under ``clean`` a row without a status is not counted; rows whose year or
    precinct is unusable (NULL, or a blank name) are still returned here and
    only form groups of their own, marked by ``usable``, which ``closed_rates``
    drops after the aggregation. The flag shares its parses with the
    projected columns, so each parse runs once per row instead of once in a
    filter and again in the projection.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown row policy {policy!r}; expected one of {POLICIES}")
    if policy == "clean":
        year, precinct = lenient_year("date_occ"), strip_space("area_name")
        return incidents.where(F.col("status_desc").isNotNull()).select(
            year.alias("year"),
            precinct.alias("precinct"),
            closed_flag(strip_space("status_desc"), open_statuses).alias("is_closed"),
            (year.isNotNull() & precinct.isNotNull() & (precinct != "")).alias("usable"),
        )
    rows = incidents.where(F.col("area_name").isNotNull()) if policy == "non_null_area" else incidents
    return rows.select(
        strict_year("date_occ").alias("year"),
        F.col("area_name").alias("precinct"),
        closed_flag("status_desc", open_statuses).alias("is_closed"),
    )


def closed_rates(incidents: DataFrame, policy: str = "keep_all") -> DataFrame:
    """Total, closed and closed-case rate per year and precinct, no cut-off."""
    keep = "usable" if policy == "clean" else None
    return rate_by_group(rate_rows(incidents, policy), ["year", "precinct"], "is_closed", keep_when=keep)


def _ranked(incidents: DataFrame, policy: str, method: str, out_col: str, k: int | None) -> DataFrame:
    rates = closed_rates(incidents, policy).select("year", "precinct", "closed_case_rate")
    args = (["year"], [F.desc("closed_case_rate")])
    kwargs = dict(method=method, out_col=out_col, tiebreak=[F.asc("precinct")])
    if k is None:
        return rank_within(rates, *args, **kwargs)
    return top_k_per_group(rates, *args, k, **kwargs).orderBy("year", out_col, "precinct")


def precinct_rank_by_year(incidents: DataFrame) -> DataFrame:
    """Every precinct ranked within its year, ties sharing a rank with gaps."""
    return _ranked(incidents, "keep_all", "rank", "rank", None)


def precinct_dense_rank_by_year(incidents: DataFrame) -> DataFrame:
    """Every non-NULL precinct ranked within its year with dense ranks."""
    return _ranked(incidents, "non_null_area", "dense_rank", "rank", None)


def precinct_position_by_year(incidents: DataFrame) -> DataFrame:
    """Every cleaned precinct numbered within its year; equal rates by precinct."""
    return _ranked(incidents, "clean", "row_number", "position", None)


def top_precincts_rank(incidents: DataFrame, k: int = TOP_K) -> DataFrame:
    """Yearly precincts with rank at most ``k``, gapped ranks, every row kept."""
    return _ranked(incidents, "keep_all", "rank", "rank", k)


def top_precincts_strict(incidents: DataFrame, k: int = TOP_K) -> DataFrame:
    """Yearly top ``k`` cleaned precincts, exactly one row per position."""
    return _ranked(incidents, "clean", "row_number", "rank", k)


# Places of the precincts in the view of yearly closed-case rates, down to place ``k``.
BEST_PLACES_SPARK_SQL = """
WITH places AS (
    SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY closed_case_rate DESC) AS place FROM precinct_closed_rates
)
SELECT year, precinct, closed_case_rate, place AS rank FROM places WHERE place <= :k ORDER BY year, place, precinct
"""


def top_precincts_dense(spark: SparkSession, incidents: DataFrame, k: int = TOP_K) -> DataFrame:
    """Yearly precincts with dense rank at most ``k``, NULL precincts left out, in SQL.

    The rates are those of ``closed_rates``, offered to SQL as the view
    ``precinct_closed_rates``.
    """
    closed_rates(incidents, "non_null_area").createOrReplaceTempView("precinct_closed_rates")
    return spark.sql(BEST_PLACES_SPARK_SQL, args={"k": k})


def top_precincts_report(spark: SparkSession, incidents: DataFrame, k: int = TOP_K) -> DataFrame:
    """The three yearly top lists side by side, flagging rows present in all three."""
    variants = (
        top_precincts_rank(incidents, k).select(F.lit("rank").alias("variant"), "*"),
        top_precincts_dense(spark, incidents, k).select(F.lit("dense").alias("variant"), "*"),
        top_precincts_strict(incidents, k).select(F.lit("strict").alias("variant"), "*"),
    )
    rows = variants[0].unionByName(variants[1]).unionByName(variants[2])
    w = Window.partitionBy("year", "precinct")
    return rows.withColumn("in_all", F.size(F.collect_set("variant").over(w)) == 3)


def precinct_rate_lists_by_year(incidents: DataFrame) -> DataFrame:
    """One row per year: cleaned precincts by rate descending and their rates.

    Each list holds one entry per precinct of the year, so its length is bounded
    by the number of precincts, not by the number of incidents.
    """
    rates = closed_rates(incidents, "clean")
    entry = F.struct(F.negative("closed_case_rate").alias("neg_rate"), F.col("precinct"), F.col("closed_case_rate"))
    lists = rates.groupBy("year").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return lists.select(
        "year",
        F.transform("entries", lambda e: e["precinct"]).alias("precincts"),
        F.transform("entries", lambda e: e["closed_case_rate"]).alias("rates"),
    )


def occurrence_years_by_extract(incidents_with_extract: DataFrame, late_days: int = 30) -> DataFrame:
    """Rows per extract and strict occurrence year, and how many were reported late."""
    occurred = strict_date("date_occ")
    late = F.datediff(strict_date("date_rptd"), occurred) > late_days
    return incidents_with_extract.groupBy("extract", F.year(occurred).alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )


def parse_occurrence_year_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_occurrence_year(crime_reports(spark, base))


def parse_lenient_year_job(spark: SparkSession, base: str) -> DataFrame:
    return parse_lenient_year(crime_reports(spark, base))


def closed_case_flag_job(spark: SparkSession, base: str) -> DataFrame:
    return closed_case_flag(crime_reports(spark, base))


def closed_rates_job(spark: SparkSession, base: str) -> DataFrame:
    return closed_rates(crime_reports(spark, base), "keep_all")


def closed_rates_clean_job(spark: SparkSession, base: str) -> DataFrame:
    return closed_rates(crime_reports(spark, base), "clean")


def precinct_rank_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    return precinct_rank_by_year(crime_reports(spark, base))


def precinct_dense_rank_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    return precinct_dense_rank_by_year(crime_reports(spark, base))


def precinct_position_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    return precinct_position_by_year(crime_reports(spark, base))


def top_precincts_rank_job(spark: SparkSession, base: str) -> DataFrame:
    return top_precincts_rank(crime_reports(spark, base))


def top_precincts_dense_job(spark: SparkSession, base: str) -> DataFrame:
    return top_precincts_dense(spark, crime_reports(spark, base))


def top_precincts_strict_job(spark: SparkSession, base: str) -> DataFrame:
    return top_precincts_strict(crime_reports(spark, base))


def top_precincts_report_job(spark: SparkSession, base: str) -> DataFrame:
    return top_precincts_report(spark, crime_reports(spark, base))


def precinct_rate_lists_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    return precinct_rate_lists_by_year(crime_reports(spark, base))


def occurrence_years_by_extract_job(spark: SparkSession, base: str) -> DataFrame:
    return occurrence_years_by_extract(crime_reports(spark, base, with_extract=True))
