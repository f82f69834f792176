"""Weapon incidents, their distance to the division's station, and related checks.

The question: per police division, how many located incidents carry a gun or
weapon modus-operandi code, and how far are they on average from that
division's own station.

Plan shape: the weapon codes come from the parsed dictionary (a few hundred
rows) and are matched against each incident's code tokens without shuffling
the incidents; the station list is size-checked and broadcast, so the hot
division costs no join skew; the final aggregation is partial per task, then
one shuffle of at most one row per division and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.dates import strict_year
from crimelens.functions.geo import haversine_km
from crimelens.functions.text import contains_any, normalize_key, raw_tokens, tokens, unicode_space_sql
from crimelens.functions.udfs import has_code_udf, haversine_udf
from crimelens.operators.joins import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    join_on_normalized_name,
    semi_join_codes,
    small_code_list,
    with_code_matches,
)
from crimelens.sources.mo_codes import mo_codes, parse_mo_codes
from crimelens.sources.tables import crime_reports, mo_code_lines, stations

# Description fragments that make a modus-operandi code a weapon code.
WEAPON_WORDS: tuple[str, ...] = ("gun", "weapon")
# Stations whose distances are held for one incident at a time.
STATIONS_PER_BLOCK = 10_000

_ALL = "(SELECT * FROM crime_reports_2010_2019 UNION ALL SELECT * FROM crime_reports_2020_2025)"
_PARSED = unicode_space_sql("""(SELECT regexp_extract(line, '^\\s*(\\S+)\\s+(\\S.*)$', 1) AS code,
                     regexp_extract(line, '^\\s*(\\S+)\\s+(\\S.*)$', 2) AS description
              FROM mo_code_lines WHERE regexp_matches(line, '^\\s*(\\S+)\\s+(\\S.*)$'))""")
_WEAPON_CODES = f"""(SELECT DISTINCT code FROM {_PARSED}
                     WHERE contains(lower(description), 'gun') OR contains(lower(description), 'weapon'))"""
_TOKENS = unicode_space_sql("list_distinct(regexp_extract_all(mocodes, '\\S+'))")
_LOCATED = "lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0"
_KEY = "trim(upper({}), ' ')"
_HAVERSINE = """(6371.0 * 2 * atan2(sqrt(least(hh, 1.0)), sqrt(1 - least(hh, 1.0))))"""
_H = """(pow(sin(radians(s.y - c.lat) / 2), 2)
         + cos(radians(c.lat)) * cos(radians(s.y)) * pow(sin(radians(s.x - c.lon) / 2), 2))"""

# DuckDB forms of the weapon and distance questions.
WEAPON_CODE_SET_SQL = f"SELECT code FROM {_WEAPON_CODES}"

LOCATED_INCIDENTS_SQL = f"SELECT dr_no, area_name, lat, lon FROM {_ALL} WHERE {_LOCATED}"

MO_CODE_TOKENS_SQL = f"""
SELECT dr_no, list_sort({_TOKENS}) AS codes, CAST(len({_TOKENS}) AS INTEGER) AS code_count FROM {_ALL}
"""

WEAPON_INCIDENTS_SQL = f"""
SELECT dr_no, area_name, mocodes, lat, lon, matched_codes FROM (
    SELECT *, CAST(len(list_intersect({_TOKENS}, (SELECT list(code) FROM {_WEAPON_CODES}))) AS INTEGER)
              AS matched_codes
    FROM {_ALL}
) WHERE matched_codes > 0
"""

INCIDENT_STATION_DISTANCE_SQL = f"""
SELECT dr_no, area_name, division, {_HAVERSINE} AS distance_km
FROM (SELECT c.dr_no, c.area_name, s.division, {_H} AS hh
      FROM (SELECT * FROM {_ALL} WHERE {_LOCATED}) c
      JOIN police_stations s ON {_KEY.format('c.area_name')} = {_KEY.format('s.division')})
"""

_WEAPON_DISTANCE_ROWS = f"""
SELECT c.date_occ, s.division, {_H} AS hh
FROM (SELECT * FROM {_ALL}
      WHERE {_LOCATED}
        AND len(list_intersect({_TOKENS}, (SELECT list(code) FROM {_WEAPON_CODES}))) > 0) c
JOIN police_stations s ON {_KEY.format('c.area_name')} = {_KEY.format('s.division')}
"""

WEAPON_INCIDENT_DISTANCE_SQL = f"""
SELECT division, avg({_HAVERSINE}) AS average_distance, count(*) AS incident_count
FROM ({_WEAPON_DISTANCE_ROWS})
GROUP BY division
ORDER BY incident_count DESC, division
"""

WEAPON_INCIDENTS_BY_YEAR_DIVISION_SQL = f"""
SELECT CAST(year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year, division,
       count(*) AS incident_count, avg({_HAVERSINE}) AS average_distance
FROM ({_WEAPON_DISTANCE_ROWS})
GROUP BY 1, 2
"""

LOCATED_INCIDENT_DISTANCE_BY_DIVISION_SQL = f"""
SELECT division, count(*) AS incident_count, avg(distance_km) AS average_distance,
       max(distance_km) AS max_distance
FROM ({INCIDENT_STATION_DISTANCE_SQL})
GROUP BY division
"""

WEAPON_SHARE_BY_DIVISION_SQL = f"""
WITH rows AS (
    SELECT s.division,
           len(list_intersect({_TOKENS}, (SELECT list(code) FROM {_WEAPON_CODES}))) > 0 AS is_weapon
    FROM (SELECT * FROM {_ALL} WHERE {_LOCATED}) c
    JOIN police_stations s ON {_KEY.format('c.area_name')} = {_KEY.format('s.division')}
)
SELECT division, count(*) AS located_count, count(*) FILTER (WHERE is_weapon) AS weapon_count,
       (count(*) FILTER (WHERE is_weapon))::DOUBLE / count(*) * 100 AS weapon_share
FROM rows GROUP BY division
"""

MO_CODE_FREQUENCY_SQL = f"""
WITH tokens AS (SELECT unnest({_TOKENS}) AS code FROM {_ALL})
SELECT code, count(*) AS incident_count,
       code IN (SELECT code FROM {_PARSED}) AS known,
       code IN (SELECT code FROM {_WEAPON_CODES}) AS is_weapon
FROM tokens GROUP BY code
"""

UNMATCHED_AREA_NAMES_SQL = f"""
SELECT {_KEY.format('area_name')} AS name_key, count(*) AS incident_count,
       count(*) FILTER (WHERE {_LOCATED}) AS located_count
FROM {_ALL}
WHERE {_KEY.format('area_name')} IS NULL
   OR {_KEY.format('area_name')} NOT IN (SELECT {_KEY.format('division')} FROM police_stations)
GROUP BY 1
"""

MO_DICTIONARY_CONFLICTS_SQL = f"""
SELECT code, count(DISTINCT description) AS description_count, count(*) AS line_count,
       bool_or(contains(lower(description), 'gun') OR contains(lower(description), 'weapon')) AS any_weapon
FROM {_PARSED}
GROUP BY code
HAVING count(DISTINCT description) > 1
"""

STATION_KEY_COLLISIONS_SQL = f"""
SELECT {_KEY.format('division')} AS name_key, count(*) AS station_rows,
       list_sort(list_distinct(list(division))) AS spellings
FROM police_stations
GROUP BY 1
HAVING count(*) > 1
"""


def weapon_codes(codes: DataFrame, words: Sequence[str] = WEAPON_WORDS) -> DataFrame:
    """Distinct dictionary codes with a description containing any of ``words``.

    Plain substring search, case ignored: a code listed twice qualifies when
    either of its descriptions does.
    """
    return codes.where(contains_any("description", words)).select("code").distinct()


def located(incidents: DataFrame) -> DataFrame:
    """Incidents whose latitude and longitude are both present and non-zero.

    The four comparisons are pushed into the Parquet scan.
    """
    return incidents.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    )


def mo_code_tokens(incidents: DataFrame) -> DataFrame:
    """Each incident's distinct codes sorted as text, and how many there are."""
    codes = tokens("mocodes")
    return incidents.select("dr_no", codes.alias("codes"), F.size(codes).alias("code_count")).withColumn(
        "code_count", F.when(F.col("codes").isNotNull(), F.col("code_count"))
    )


def weapon_incidents(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incidents with at least one weapon code token, once each, and how many matched."""
    marked = with_code_matches(incidents, "mocodes", weapon_codes(codes), out_col="matched_codes")
    return marked.where(F.col("matched_codes") > 0)


def with_station_distance(incidents: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Located incidents joined to every station of their division, with ``distance_km``."""
    station_cols = station_rows.select("division", F.col("x").alias("__sx"), F.col("y").alias("__sy"))
    joined = join_on_normalized_name(located(incidents), station_cols, "area_name", "division")
    return joined.withColumn("distance_km", haversine_km("lat", "lon", "__sy", "__sx")).drop("__sx", "__sy")


def incident_station_distance(incidents: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Each located incident with its own division's station and the distance to it."""
    return with_station_distance(incidents, station_rows).select("dr_no", "area_name", "division", "distance_km")


def distance_by_group(rows: DataFrame, keys: Sequence[str], distance: str = "distance_km") -> DataFrame:
    """Mean distance and row count per ``keys``; NULL distances count but stay out of the mean."""
    return rows.groupBy(*keys).agg(
        F.avg(distance).alias("average_distance"), F.count(F.lit(1)).alias("incident_count")
    )


def weapon_distance_rows(incidents: DataFrame, station_rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Located weapon incidents joined to their division's stations, with ``distance_km``.

    The location filter reaches the Parquet scan, the weapon test runs in the
    same stage against the fetched code set, and the station list is a
    size-checked broadcast, so the incidents are never shuffled before the
    final aggregation.
    """
    return with_station_distance(semi_join_codes(located(incidents), "mocodes", weapon_codes(codes)), station_rows)


def weapon_incident_distance(incidents: DataFrame, station_rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Per division: weapon incidents and their mean distance to the division's station."""
    rows = weapon_distance_rows(incidents, station_rows, codes)
    return (
        distance_by_group(rows, ["division"])
        .select("division", "average_distance", "incident_count")
        .orderBy(F.desc("incident_count"), "division")
    )


def weapon_incident_distance_udf(
    incidents: DataFrame,
    station_rows: DataFrame,
    codes: DataFrame,
    max_shared_codes: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """``weapon_incident_distance`` with code test and distance as pandas UDFs.

    The weapon codes are shared with every worker as a broadcast variable; more
    than ``max_shared_codes`` of them are matched by a join instead. The native location filter runs first, so the UDFs see
    located rows only.
    """
    wanted = small_code_list(weapon_codes(codes), "code", max_shared_codes)
    if wanted is None:
        rows = semi_join_codes(located(incidents), "mocodes", weapon_codes(codes))
    else:
        shared = incidents.sparkSession.sparkContext.broadcast(frozenset(wanted))
        rows = located(incidents).where(has_code_udf(shared)("mocodes"))
    station_cols = broadcast_if_small(
        station_rows.select("division", F.col("x").alias("__sx"), F.col("y").alias("__sy"))
    )
    key = "__name_key"
    joined = rows.withColumn(key, normalize_key("area_name")).join(
        station_cols.withColumn(key, normalize_key("division")), key
    )
    measured = joined.withColumn("distance_km", haversine_udf()("lat", "lon", "__sy", "__sx"))
    return (
        distance_by_group(measured, ["division"])
        .select("division", "average_distance", "incident_count")
        .orderBy(F.desc("incident_count"), "division")
    )


def weapon_incidents_by_year_division(
    incidents: DataFrame, station_rows: DataFrame, codes: DataFrame
) -> DataFrame:
    """Weapon incidents and mean station distance per occurrence year and division."""
    rows = weapon_distance_rows(incidents, station_rows, codes).withColumn("year", strict_year("date_occ"))
    return distance_by_group(rows, ["year", "division"]).select("year", "division", "incident_count", "average_distance")


def located_incident_distance_by_division(incidents: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Per division: every located incident matched to its station, mean and largest distance."""
    rows = with_station_distance(incidents, station_rows)
    return rows.groupBy("division").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.avg("distance_km").alias("average_distance"),
        F.max("distance_km").alias("max_distance"),
    )


def weapon_share_by_division(incidents: DataFrame, station_rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Per division: located incidents, weapon incidents among them and their share."""
    marked = with_code_matches(incidents, "mocodes", weapon_codes(codes), out_col="__m")
    rows = with_station_distance(marked, station_rows)
    agg = rows.groupBy("division").agg(
        F.count(F.lit(1)).alias("located_count"),
        F.count(F.when(F.col("__m") > 0, 1)).alias("weapon_count"),
    )
    return agg.withColumn(
        "weapon_share", F.try_divide(F.col("weapon_count").cast("double"), F.col("located_count")) * 100
    )


def mo_code_frequency(incidents: DataFrame, codes: DataFrame, words: Sequence[str] = WEAPON_WORDS) -> DataFrame:
    """Incidents per distinct code token, and whether the code is known and a weapon code.

    Token counts are aggregated first (partial per task), so the lookup join
    sees one row per distinct token, never one per incident. The dictionary
    is reduced to one row per code carrying its weapon flag, so a single
    size-checked broadcast answers both questions.
    """
    counts = (
        incidents.select(F.explode(F.array_distinct(raw_tokens("mocodes"))).alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("incident_count"))
    )
    flags = codes.groupBy("code").agg(F.max(contains_any("description", words)).alias("is_weapon"))
    return counts.join(broadcast_if_small(flags), "code", "left").select(
        "code",
        "incident_count",
        F.col("is_weapon").isNotNull().alias("known"),
        F.coalesce("is_weapon", F.lit(False)).alias("is_weapon"),
    )


def unmatched_area_names(incidents: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Normalised area names that match no station, with incidents and located incidents lost.

    Incidents are reduced to one row per name first; the anti-join then runs
    against the (size-checked, broadcast) station keys.
    """
    is_located = F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    names = incidents.groupBy(normalize_key("area_name").alias("name_key")).agg(
        F.count(F.lit(1)).alias("incident_count"), F.count(F.when(is_located, 1)).alias("located_count")
    )
    keys = station_rows.select(normalize_key("division").alias("name_key")).distinct()
    return names.join(broadcast_if_small(keys), names["name_key"] == keys["name_key"], "left_anti")


def mo_dictionary_conflicts(codes: DataFrame, words: Sequence[str] = WEAPON_WORDS) -> DataFrame:
    """Codes listed with two or more different descriptions."""
    agg = codes.groupBy("code").agg(
        F.count_distinct("description").alias("description_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.max(contains_any("description", words)).alias("any_weapon"),
    )
    return agg.where(F.col("description_count") > 1)


def station_key_collisions(station_rows: DataFrame) -> DataFrame:
    """Normalised station names shared by several station rows, with their spellings."""
    agg = station_rows.groupBy(normalize_key("division").alias("name_key")).agg(
        F.count(F.lit(1)).alias("station_rows"),
        F.array_sort(F.collect_set("division")).alias("spellings"),
    )
    return agg.where(F.col("station_rows") > 1)


def nearest_station_distance(incidents: DataFrame, station_rows: DataFrame, block: int = STATIONS_PER_BLOCK) -> DataFrame:
    """Each located incident's nearest station of any division, and the distance to its own division's.

    Stations travel to the incidents, which are neither shuffled nor multiplied:
    in one list per ``block`` stations, each measured where the incidents are
    read. Ties go to the lowest ``fid``; without a station of its own division an
    incident has a NULL ``own_distance_km``.
    """
    posts = station_rows.select("fid", "division", normalize_key("division").alias("key"), "x", "y")
    blocks = max(1, -(-posts.count() // block))
    rows = located(incidents).select("dr_no", "area_name", "lat", "lon", normalize_key("area_name").alias("area_key"))
    for number in range(blocks):
        part = posts.where(F.pmod(F.xxhash64("fid", "x", "y"), F.lit(blocks)) == number)
        listed = part.agg(F.collect_list(F.struct("fid", "division", "key", "x", "y")).alias("posts"))
        measured = F.transform(
            "posts",
            lambda s: F.struct(haversine_km("lat", "lon", s["y"], s["x"]).alias("km"), *[s[c].alias(c) for c in ("fid", "division", "key")]),
        )
        near = F.filter("near", lambda s: s["km"].isNotNull())
        rows = rows.join(F.broadcast(listed)).withColumn("near", measured).withColumn("near", near).drop("posts")
        here = F.array_min("near")
        here_own = F.array_min(F.filter("near", lambda s: s["key"] == F.col("area_key")))["km"]
        rows = rows.withColumns(
            {
                "nearest": F.least("nearest", here) if number else here,
                "own_distance_km": F.least("own_distance_km", here_own) if number else here_own,
            }
        ).drop("near")
    return rows.select(
        "dr_no",
        "area_name",
        F.col("nearest.fid").alias("nearest_fid"),
        F.col("nearest.division").alias("nearest_division"),
        F.col("nearest.km").alias("nearest_distance_km"),
        "own_distance_km",
    )


def nearest_station_distance_job(spark: SparkSession, base: str) -> DataFrame:
    return nearest_station_distance(crime_reports(spark, base), stations(spark, base))


def weapon_code_set_job(spark: SparkSession, base: str) -> DataFrame:
    return weapon_codes(mo_codes(spark, base))


def located_incidents_job(spark: SparkSession, base: str) -> DataFrame:
    return located(crime_reports(spark, base)).select("dr_no", "area_name", "lat", "lon")


def mo_code_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    return mo_code_tokens(crime_reports(spark, base))


def weapon_incidents_job(spark: SparkSession, base: str) -> DataFrame:
    rows = weapon_incidents(crime_reports(spark, base), mo_codes(spark, base))
    return rows.select("dr_no", "area_name", "mocodes", "lat", "lon", "matched_codes")


def incident_station_distance_job(spark: SparkSession, base: str) -> DataFrame:
    return incident_station_distance(crime_reports(spark, base), stations(spark, base))


def weapon_incident_distance_job(spark: SparkSession, base: str) -> DataFrame:
    return weapon_incident_distance(crime_reports(spark, base), stations(spark, base), mo_codes(spark, base))


def weapon_incident_distance_udf_job(spark: SparkSession, base: str) -> DataFrame:
    return weapon_incident_distance_udf(crime_reports(spark, base), stations(spark, base), mo_codes(spark, base))


def weapon_incidents_by_year_division_job(spark: SparkSession, base: str) -> DataFrame:
    return weapon_incidents_by_year_division(
        crime_reports(spark, base), stations(spark, base), mo_codes(spark, base)
    )


def located_incident_distance_by_division_job(spark: SparkSession, base: str) -> DataFrame:
    return located_incident_distance_by_division(crime_reports(spark, base), stations(spark, base))


def weapon_share_by_division_job(spark: SparkSession, base: str) -> DataFrame:
    return weapon_share_by_division(crime_reports(spark, base), stations(spark, base), mo_codes(spark, base))


def mo_code_frequency_job(spark: SparkSession, base: str) -> DataFrame:
    return mo_code_frequency(crime_reports(spark, base), mo_codes(spark, base))


def unmatched_area_names_job(spark: SparkSession, base: str) -> DataFrame:
    return unmatched_area_names(crime_reports(spark, base), stations(spark, base))


def mo_dictionary_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    return mo_dictionary_conflicts(parse_mo_codes(mo_code_lines(spark, base)))


def station_key_collisions_job(spark: SparkSession, base: str) -> DataFrame:
    return station_key_collisions(stations(spark, base))
