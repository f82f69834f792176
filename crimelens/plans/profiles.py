"""Profiles of the incident table: reporting delay, victim make-up, closure by offense, time of day.

``report_delay_by_area`` measures how long incidents take to be reported,
per division number and report year. Late reports move incidents into
earlier occurrence years after those years' rates were first computed, so
the delay says how stable the yearly precinct rankings are.
``victim_profile_by_area`` counts victims per division by sex and descent
code, the demographic companion of the age-group count.
``closed_rate_by_offense`` gives the closed-case rate per occurrence year and
offense code, which tells whether a precinct's rank comes from its offense
mix. ``incidents_by_hour`` counts incidents per division and hour of day,
keeping the over-used 12:00 entry apart from genuine noon reports.

Both are single aggregations keyed by the division number (never NULL), with
map-side partial aggregation, so the hot division costs one partial row per
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.bands import OPEN_STATUSES, closed_flag
from crimelens.functions.dates import strict_date, strict_year
from crimelens.functions.text import strip_space, unicode_space_sql
from crimelens.operators.rates import rate_by_group
from crimelens.sources.tables import crime_reports

# A report filed more than this many days after the occurrence counts as late.
LATE_REPORT_DAYS = 30
# Victim sex and descent codes that mean "not known".
UNKNOWN_CODES: tuple[str, ...] = ("X", "-")
UNKNOWN = "unknown"

_ALL = "(SELECT * FROM crime_reports_2010_2019 UNION ALL SELECT * FROM crime_reports_2020_2025)"

# DuckDB forms of both profiles.
REPORT_DELAY_BY_AREA_SQL = f"""
WITH dated AS (
    SELECT area,
           CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS reported,
           CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS occurred
    FROM {_ALL}
), delays AS (
    SELECT area, CAST(year(reported) AS INTEGER) AS report_year,
           CAST(date_diff('day', occurred, reported) AS INTEGER) AS delay
    FROM dated
)
SELECT area, report_year, count(*) AS rows, count(delay) AS dated_rows,
       avg(delay) AS mean_delay_days, max(delay) AS max_delay_days,
       count(*) FILTER (WHERE delay > {LATE_REPORT_DAYS}) AS late_rows,
       count(*) FILTER (WHERE delay < 0) AS reported_before_occurred
FROM delays
GROUP BY 1, 2
"""

_CODE = """CASE WHEN {c} IS NULL OR upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IN ('', 'X', '-') THEN 'unknown'
            ELSE upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) END"""

VICTIM_PROFILE_BY_AREA_SQL = unicode_space_sql(f"""
SELECT area, {_CODE.format(c='vict_sex')} AS victim_sex, {_CODE.format(c='vict_descent')} AS victim_descent,
       count(*) AS victim_count
FROM {_ALL}
GROUP BY 1, 2, 3
""")


CLOSED_RATE_BY_OFFENSE_SQL = f"""
SELECT CAST(year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year, crm_cd,
       count(*) AS total_cases,
       CAST(sum(CASE WHEN status_desc IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END) AS BIGINT) AS closed_cases,
       sum(CASE WHEN status_desc IN ('UNK', 'Invest Cont') THEN 0 ELSE 1 END)::DOUBLE / count(*) * 100
           AS closed_case_rate
FROM {_ALL}
GROUP BY 1, 2
"""

INCIDENTS_BY_HOUR_SQL = f"""
SELECT area,
       CASE WHEN time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60 THEN CAST(time_occ // 100 AS INTEGER) END AS hour,
       count(*) AS incident_count, count(*) FILTER (WHERE time_occ = 1200) AS exact_noon
FROM {_ALL}
GROUP BY 1, 2
"""


def report_delay_by_area(incidents: DataFrame, late_days: int = LATE_REPORT_DAYS) -> DataFrame:
    """Per division number and report year: rows, dated rows and the reporting delay in days.

    The delay is report date minus occurrence date; rows whose occurrence
    date does not parse count in ``rows`` but not in the delay figures. A
    negative delay (reported before it occurred) is kept and counted apart.
    """
    reported, occurred = strict_date("date_rptd"), strict_date("date_occ")
    rows = incidents.select(
        "area", F.year(reported).alias("report_year"), F.datediff(reported, occurred).alias("delay")
    )
    return rows.groupBy("area", "report_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("delay").alias("dated_rows"),
        F.avg("delay").alias("mean_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count(F.when(F.col("delay") > late_days, 1)).alias("late_rows"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("reported_before_occurred"),
    )


def victim_code(col: str) -> Column:
    """A one-letter victim code upper-cased and stripped; NULL, blank, ``X`` and ``-`` become ``unknown``."""
    code = F.upper(strip_space(col))
    return F.when(code.isNull() | code.isin("", *UNKNOWN_CODES), F.lit(UNKNOWN)).otherwise(code)


def victim_profile_by_area(incidents: DataFrame) -> DataFrame:
    """Victims per division number, sex code and descent code; every row counts."""
    return incidents.groupBy(
        "area", victim_code("vict_sex").alias("victim_sex"), victim_code("vict_descent").alias("victim_descent")
    ).agg(F.count(F.lit(1)).alias("victim_count"))


def closed_rate_by_offense(incidents: DataFrame, open_statuses=OPEN_STATUSES) -> DataFrame:
    """Rows, closed rows and closed-case rate per strict occurrence year and offense code.

    The status rule is the one of the precinct rates: exactly ``UNK`` or
    ``Invest Cont`` is open, anything else (NULL included) closed.
    """
    rows = incidents.select(
        strict_year("date_occ").alias("year"), "crm_cd", closed_flag("status_desc", open_statuses).alias("is_closed")
    )
    return rate_by_group(rows, ["year", "crm_cd"], "is_closed")


def incidents_by_hour(incidents: DataFrame) -> DataFrame:
    """Incidents per division number and hour of day (``time_occ`` is HHMM).

    ``exact_noon`` counts the rows typed as exactly 1200, a value used when the
    time is not known, so a reader can discount that spike in hour 12.
    Times outside 0000-2359 give a NULL hour.
    """
    t = F.col("time_occ")
    hour = F.when((t >= 0) & (t <= 2359) & (t % 100 < 60), (t / 100).cast("int"))
    return incidents.groupBy("area", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count(F.when(t == 1200, 1)).alias("exact_noon"),
    )


def report_delay_by_area_job(spark: SparkSession, base: str) -> DataFrame:
    return report_delay_by_area(crime_reports(spark, base))


def victim_profile_by_area_job(spark: SparkSession, base: str) -> DataFrame:
    return victim_profile_by_area(crime_reports(spark, base))


def closed_rate_by_offense_job(spark: SparkSession, base: str) -> DataFrame:
    return closed_rate_by_offense(crime_reports(spark, base))


def incidents_by_hour_job(spark: SparkSession, base: str) -> DataFrame:
    return incidents_by_hour(crime_reports(spark, base))
