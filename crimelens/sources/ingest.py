"""Ingest: raw tables and text files into curated columnar (Parquet) tables.

Every writer replaces its earlier output (``mode('overwrite')``), so a rerun
over the same input yields the same rows, never a second copy. Readers apply
the declared schema; columns the schema does not name pass through unchanged.
Nothing here shuffles: each table is a scan followed by a write, split into as
many tasks as the input has file splits.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.text import unicode_space_sql
from crimelens.sources.delimited import spans_lines
from crimelens.sources.mo_codes import declared, parse_mo_codes, read_mo_text
from crimelens.sources.storage import job_dir
from crimelens.sources.tables import (
    read_parquet,
    CRIME_EXTRACTS,
    MO_CODE_LINES,
    SCHEMAS,
    conform,
    table_path,
)

# Marker for a NULL field in delimited crime text.
CSV_NULL_MARKER = "\\N"

# The two extracts as stored, each row tagged with the extract it came from.
INGEST_CRIME_EXTRACTS_SQL = """
SELECT '2010_2019' AS extract, * FROM crime_reports_2010_2019
UNION ALL
SELECT '2020_2025' AS extract, * FROM crime_reports_2020_2025
"""

# Rows written per table of the default manifest; the dictionary counts its parsed pairs.
INGEST_ALL_RAW_TABLES_SQL = unicode_space_sql("""
SELECT 'crime_reports_2010_2019' AS "table", count(*) AS rows FROM crime_reports_2010_2019
UNION ALL SELECT 'crime_reports_2020_2025', count(*) FROM crime_reports_2020_2025
UNION ALL SELECT 'police_stations', count(*) FROM police_stations
UNION ALL SELECT 'zip_census', count(*) FROM zip_census
UNION ALL SELECT 'zip_income', count(*) FROM zip_income
UNION ALL SELECT 'mo_code_lines', count(*) FROM mo_code_lines WHERE regexp_matches(line, '^\\s*(\\S+)\\s+(\\S.*)$')
""")


@dataclass(frozen=True)
class Source:
    """One manifest entry: where a raw table is and how it is stored.

    ``fmt`` is ``parquet``, ``csv`` (header, doubled-quote escaping) or
    ``text`` (one record per line). ``schema`` names a declared schema of the
    table catalogue; ``parse`` names a parser applied before writing
    (``mo_codes`` turns dictionary lines into code/description pairs).

    A csv without a ``schema`` gets the types that its values have. With
    ``multiline``, quoted csv fields may hold line breaks. If any does, each file is
    read by one task, so such extracts should come as many files; otherwise even a
    single large file is shared among tasks. A csv record that does not fit its
    schema stops the ingest.
    """

    path: str
    fmt: str = "parquet"
    schema: str | None = None
    parse: str | None = None
    multiline: bool = False


def read_source(spark: SparkSession, src: Source) -> DataFrame:
    """Read one manifest entry with its declared schema applied."""
    schema = SCHEMAS.get(src.schema) if src.schema else None
    if src.fmt == "parquet":
        df = read_parquet(spark, src.path)
    elif src.fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"').option("nullValue", CSV_NULL_MARKER)
        reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        reader = reader.option("multiLine", src.multiline and spans_lines(spark, src.path)).option("mode", "FAILFAST")
        df = (reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(src.path)
    elif src.fmt == "text":
        df = read_mo_text(spark, src.path)
    else:
        raise ValueError(f"unknown source format {src.fmt!r}")
    if schema is not None:
        df = conform(df, schema)
    if src.parse == "mo_codes":
        df = declared(parse_mo_codes(df))
    elif src.parse is not None:
        raise ValueError(f"unknown parser {src.parse!r}")
    return df


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing what an earlier run wrote there."""
    df.write.mode("overwrite").parquet(path)


def default_manifest(raw_base: str) -> dict[str, Source]:
    """The six raw tables under their own names; the dictionary stored parsed."""
    out = {
        name: Source(table_path(raw_base, name), schema=name)
        for name in (*CRIME_EXTRACTS.values(), "police_stations", "zip_census", "zip_income")
    }
    out[MO_CODE_LINES] = Source(table_path(raw_base, MO_CODE_LINES), schema=MO_CODE_LINES, parse="mo_codes")
    return out


def ingest_tables(spark: SparkSession, manifest: Mapping[str, Source], out_base: str) -> DataFrame:
    """Write every manifest entry to ``<out_base>/<name>.parquet``; rows written per table.

    The tables are written side by side, so small ones don't leave a cluster
    idle. Each count is computed by Spark from the written table (a footer-level
    count for Parquet), and the per-table counts form one small DataFrame.
    """
    with ThreadPoolExecutor(max(1, len(manifest))) as pool:
        write = lambda entry: write_table(read_source(spark, entry[1]), table_path(out_base, entry[0]))
        list(pool.map(write, manifest.items()))
    counts = []
    for name in manifest:
        path = table_path(out_base, name)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        ))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def ingest_crime_extracts(spark: SparkSession, sources: Mapping[str, Source], out_base: str) -> DataFrame:
    """Write each crime extract to its own curated table and read both back.

    ``sources`` maps an extract label (``2010_2019``, ``2020_2025``) to its raw
    source. The result has a leading ``extract`` column naming the table each
    row came from, then the declared columns, then any extra input columns.
    """
    parts = []
    for label, src in sources.items():
        path = table_path(out_base, CRIME_EXTRACTS[label])
        write_table(read_source(spark, src), path)
        parts.append(spark.read.parquet(path).select(F.lit(label).alias("extract"), "*"))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def crime_sources(raw_base: str, fmt: str = "parquet", suffix: str = ".parquet") -> dict[str, Source]:
    """Sources of both crime extracts under ``raw_base`` in format ``fmt``."""
    base = raw_base.rstrip("/")
    return {
        label: Source(f"{base}/{name}{suffix}", fmt=fmt, schema=name, multiline=fmt == "csv")
        for label, name in CRIME_EXTRACTS.items()
    }


def ingest_single(spark: SparkSession, name: str, raw_base: str, out_base: str) -> DataFrame:
    """Write one raw table under its own name and return the written rows."""
    path = table_path(out_base, name)
    write_table(read_source(spark, Source(table_path(raw_base, name), schema=name)), path)
    return spark.read.parquet(path)


def ingest_mo_codes(spark: SparkSession, lines: Source, out_path: str) -> DataFrame:
    """Parse the dictionary lines into (code, description) and store them; both required."""
    src = Source(lines.path, fmt=lines.fmt, schema=MO_CODE_LINES if lines.fmt != "text" else None, parse="mo_codes")
    write_table(read_source(spark, src), out_path)
    return spark.read.parquet(out_path)


# Columns reported by the delimited-text ingest; the stored tables keep every column.
CRIME_CSV_COLUMNS = (
    "extract", "dr_no", "date_occ", "area_name", "crm_cd_desc", "mocodes", "vict_age", "status_desc",
    "location", "lat", "lon",
)


def ingest_crime_csv(spark: SparkSession, csv_base: str, out_base: str) -> DataFrame:
    """Ingest both extracts delivered as delimited text under ``csv_base``.

    Files are ``<name>.csv`` (a file or a folder of part files) with a header,
    comma separators, doubled quotes inside quoted fields and ``\\N`` for NULL.
    Fields may hold line breaks. They are read with the declared schema, so no
    inference pass runs, and stored as one Parquet table per extract.
    """
    out = ingest_crime_extracts(spark, crime_sources(csv_base, fmt="csv", suffix=".csv"), out_base)
    return out.select(*CRIME_CSV_COLUMNS)


def ingest_crime_extracts_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest_crime_extracts(spark, crime_sources(base), job_dir(spark, "ingest_crime_extracts", base))


def ingest_police_stations_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest_single(spark, "police_stations", base, job_dir(spark, "ingest_police_stations", base))


def ingest_zip_census_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest_single(spark, "zip_census", base, job_dir(spark, "ingest_zip_census", base))


def ingest_zip_income_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest_single(spark, "zip_income", base, job_dir(spark, "ingest_zip_income", base))


def ingest_mo_codes_job(spark: SparkSession, base: str) -> DataFrame:
    out = table_path(job_dir(spark, "ingest_mo_codes", base), "mo_codes")
    return ingest_mo_codes(spark, Source(table_path(base, MO_CODE_LINES)), out)


def ingest_all_raw_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return ingest_tables(spark, default_manifest(base), job_dir(spark, "ingest_all_raw_tables", base))
