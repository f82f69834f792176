"""Victims of aggravated assault by age group, and the related row-level views.

The question: across both extracts, how many victims of incidents whose offense
mentions "aggravated assault" fall in each age band, unknown ages left out.
The plan is scan -> pushed filter (age >= 1) -> substring test -> band ->
partial count -> shuffle of at most one row per band and task -> final count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.bands import AGE_BANDS, UNKNOWN_AGE, age_band, known_age
from crimelens.functions.dates import strict_year
from crimelens.functions.text import contains_phrase, strip_space, unicode_space_sql
from crimelens.functions.udfs import age_band_udf
from crimelens.sources.tables import crime_reports

# Offense text that selects the incidents of the age-group question.
AGGRAVATED_ASSAULT = "aggravated assault"

# DuckDB form of the age-group count, over the two extracts as views.
VICTIM_AGE_GROUPS_SQL = """
SELECT CASE WHEN vict_age BETWEEN 1 AND 17 THEN 'children'
            WHEN vict_age BETWEEN 18 AND 24 THEN 'young_adults'
            WHEN vict_age BETWEEN 25 AND 64 THEN 'adults'
            ELSE 'elderly' END AS age_group,
       count(*) AS victim_count
FROM (SELECT * FROM crime_reports_2010_2019 UNION ALL SELECT * FROM crime_reports_2020_2025)
WHERE contains(lower(crm_cd_desc), 'aggravated assault') AND vict_age >= 1
GROUP BY 1
ORDER BY victim_count DESC, age_group
"""

AGGRAVATED_ASSAULT_ROWS_SQL = """
SELECT dr_no, crm_cd_desc, vict_age
FROM (SELECT * FROM crime_reports_2010_2019 UNION ALL SELECT * FROM crime_reports_2020_2025)
WHERE contains(lower(crm_cd_desc), 'aggravated assault')
"""

VICTIM_AGE_BAND_SQL = """
SELECT dr_no, vict_age,
       CASE WHEN vict_age BETWEEN 1 AND 17 THEN 'children'
            WHEN vict_age BETWEEN 18 AND 24 THEN 'young_adults'
            WHEN vict_age BETWEEN 25 AND 64 THEN 'adults'
            WHEN vict_age >= 65 THEN 'elderly'
            ELSE 'unknown' END AS age_group
FROM (SELECT * FROM crime_reports_2010_2019 UNION ALL SELECT * FROM crime_reports_2020_2025)
"""

VICTIM_AGE_GROUPS_BY_YEAR_AREA_SQL = unicode_space_sql("""
SELECT CAST(year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year,
       nullif(upper(regexp_replace(area_name, '^\\s+|\\s+$', '', 'g')), '') AS precinct,
       CASE WHEN vict_age BETWEEN 1 AND 17 THEN 'children'
            WHEN vict_age BETWEEN 18 AND 24 THEN 'young_adults'
            WHEN vict_age BETWEEN 25 AND 64 THEN 'adults'
            ELSE 'elderly' END AS age_group,
       count(*) AS victim_count
FROM (SELECT * FROM crime_reports_2010_2019 UNION ALL SELECT * FROM crime_reports_2020_2025)
WHERE contains(lower(crm_cd_desc), 'aggravated assault') AND vict_age >= 1
GROUP BY 1, 2, 3
""")

VICTIM_AGE_GROUPS_BY_OFFENSE_SQL = unicode_space_sql("""
SELECT crm_cd,
       upper(regexp_replace(crm_cd_desc, '^\\s+|\\s+$', '', 'g')) AS offense,
       CASE WHEN vict_age BETWEEN 1 AND 17 THEN 'children'
            WHEN vict_age BETWEEN 18 AND 24 THEN 'young_adults'
            WHEN vict_age BETWEEN 25 AND 64 THEN 'adults'
            WHEN vict_age >= 65 THEN 'elderly'
            ELSE 'unknown' END AS age_group,
       count(*) AS victim_count
FROM (SELECT * FROM crime_reports_2010_2019 UNION ALL SELECT * FROM crime_reports_2020_2025)
GROUP BY 1, 2, 3
""")


def aggravated_assault_rows(incidents: DataFrame, phrase: str = AGGRAVATED_ASSAULT) -> DataFrame:
    """Incidents whose offense text contains ``phrase``, case ignored."""
    return incidents.where(contains_phrase("crm_cd_desc", phrase)).select("dr_no", "crm_cd_desc", "vict_age")


def victim_age_band(incidents: DataFrame) -> DataFrame:
    """Every incident with its victim's age band, ``unknown`` included."""
    return incidents.select("dr_no", "vict_age", age_band("vict_age").alias("age_group"))


def victim_age_groups(
    incidents: DataFrame,
    phrase: str = AGGRAVATED_ASSAULT,
    bands: Sequence[tuple[str, int, int | None]] = AGE_BANDS,
    use_udf: bool = False,
) -> DataFrame:
    """Victims per age band among incidents matching ``phrase``, unknown ages left out.

    With ``use_udf`` the banding runs as a pandas UDF instead of a native
    expression; unknown ages are still dropped natively first, so the UDF sees
    only rows that are counted.
    """
    counted = victim_age_group_counts(incidents, phrase, bands, use_udf)
    return counted.orderBy(F.desc("victim_count"), "age_group")


def victim_age_group_counts(
    incidents: DataFrame,
    phrase: str = AGGRAVATED_ASSAULT,
    bands: Sequence[tuple[str, int, int | None]] = AGE_BANDS,
    use_udf: bool = False,
) -> DataFrame:
    """The unordered age-band counts of ``victim_age_groups``; also valid on a stream."""
    rows = incidents.where(known_age("vict_age", bands) & contains_phrase("crm_cd_desc", phrase))
    band = age_band_udf(bands)("vict_age") if use_udf else age_band("vict_age", bands)
    counted = rows.groupBy(band.alias("age_group")).agg(F.count(F.lit(1)).alias("victim_count"))
    return counted.where(F.col("age_group") != UNKNOWN_AGE)


def victim_age_groups_by_year_area(incidents: DataFrame, phrase: str = AGGRAVATED_ASSAULT) -> DataFrame:
    """Victims per occurrence year, normalised precinct and age band."""
    precinct = F.upper(strip_space("area_name"))
    rows = incidents.where(known_age("vict_age") & contains_phrase("crm_cd_desc", phrase))
    return rows.groupBy(
        strict_year("date_occ").alias("year"),
        F.when(precinct != "", precinct).alias("precinct"),
        age_band("vict_age").alias("age_group"),
    ).agg(F.count(F.lit(1)).alias("victim_count"))


def victim_age_groups_by_offense(incidents: DataFrame) -> DataFrame:
    """Victims per offense code, normalised offense text and age band (unknown kept)."""
    return incidents.groupBy(
        "crm_cd",
        F.upper(strip_space("crm_cd_desc")).alias("offense"),
        age_band("vict_age").alias("age_group"),
    ).agg(F.count(F.lit(1)).alias("victim_count"))


def aggravated_assault_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return aggravated_assault_rows(crime_reports(spark, base))


def victim_age_band_job(spark: SparkSession, base: str) -> DataFrame:
    return victim_age_band(crime_reports(spark, base))


def victim_age_groups_job(spark: SparkSession, base: str) -> DataFrame:
    return victim_age_groups(crime_reports(spark, base))


def victim_age_groups_udf_job(spark: SparkSession, base: str) -> DataFrame:
    return victim_age_groups(crime_reports(spark, base), use_udf=True)


def victim_age_groups_by_year_area_job(spark: SparkSession, base: str) -> DataFrame:
    return victim_age_groups_by_year_area(crime_reports(spark, base))


def victim_age_groups_by_offense_job(spark: SparkSession, base: str) -> DataFrame:
    return victim_age_groups_by_offense(crime_reports(spark, base))
