"""Table catalogue: declared schemas and readers for the raw and curated tables.

Every table lives as ``<base>/<name>.parquet`` (a file or a folder of part files).
Readers apply the declared schema by casting the columns they know and passing
any other column through untouched, so an extract that gains a column keeps it.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The two period extracts of the incident table, keyed by the extract label.
CRIME_EXTRACTS: dict[str, str] = {
    "2010_2019": "crime_reports_2010_2019",
    "2020_2025": "crime_reports_2020_2025",
}
STATIONS = "police_stations"
MO_CODE_LINES = "mo_code_lines"
ZIP_CENSUS = "zip_census"
ZIP_INCOME = "zip_income"

CRIME_SCHEMA = T.StructType(
    [
        T.StructField("dr_no", T.LongType()),
        T.StructField("date_rptd", T.StringType()),
        T.StructField("date_occ", T.StringType()),
        T.StructField("time_occ", T.IntegerType()),
        T.StructField("area", T.IntegerType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("rpt_dist_no", T.IntegerType()),
        T.StructField("crm_cd", T.IntegerType()),
        T.StructField("crm_cd_desc", T.StringType()),
        T.StructField("mocodes", T.StringType()),
        T.StructField("vict_age", T.IntegerType()),
        T.StructField("vict_sex", T.StringType()),
        T.StructField("vict_descent", T.StringType()),
        T.StructField("premis_cd", T.IntegerType()),
        T.StructField("premis_desc", T.StringType()),
        T.StructField("weapon_used_cd", T.IntegerType()),
        T.StructField("weapon_desc", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("status_desc", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("cross_street", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

STATION_SCHEMA = T.StructType(
    [
        T.StructField("fid", T.LongType()),
        T.StructField("division", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("prec", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

CENSUS_SCHEMA = T.StructType(
    [
        T.StructField("zip_code", T.LongType()),
        T.StructField("total_population", T.LongType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("total_males", T.LongType()),
        T.StructField("total_females", T.LongType()),
        T.StructField("total_households", T.LongType()),
        T.StructField("average_household_size", T.DoubleType()),
    ]
)

INCOME_SCHEMA = T.StructType(
    [
        T.StructField("zip_code", T.LongType()),
        T.StructField("community", T.StringType()),
        T.StructField("estimated_median_income", T.StringType()),
    ]
)

MO_LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

# Parsed modus-operandi dictionary; both fields are required.
MO_CODES_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType(), nullable=False),
        T.StructField("description", T.StringType(), nullable=False),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    **{name: CRIME_SCHEMA for name in CRIME_EXTRACTS.values()},
    STATIONS: STATION_SCHEMA,
    ZIP_CENSUS: CENSUS_SCHEMA,
    ZIP_INCOME: INCOME_SCHEMA,
    MO_CODE_LINES: MO_LINES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` the declared types.

    Declared columns are cast (``try_cast``, so dirty text becomes NULL rather
    than failing the job) when their stored type differs, declared columns that
    are missing are added as NULL, and undeclared columns keep their place and
    values.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    if all(present.get(f.name) == f.dataType for f in schema.fields):
        return df
    cols: list[Column] = []
    for name, dtype in present.items():
        field = next((f for f in schema.fields if f.name == name), None)
        if field is None or field.dataType == dtype:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).try_cast(field.dataType).alias(name))
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


# Footer schemas of single-file tables, keyed by path, modification time and length.
_FILE_SCHEMAS: dict[tuple[str, int, int], T.StructType] = {}
_FILE_SCHEMA_LIMIT = 1024


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """``spark.read.parquet(path)``, reusing the stored schema of an unchanged single file.

    Inferring a schema reads a footer on every call. For a table stored as one
    file, the schema read last time is given to the reader again as long as
    the file's modification time and length are the same, so a rewritten file
    is inferred afresh. Folders of part files are always inferred, since new
    part files may arrive without the folder looking changed.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        status = fs.getFileStatus(hpath)
    except Py4JJavaError:
        return spark.read.parquet(path)
    if status.isDirectory():
        return spark.read.parquet(path)
    key = (path, status.getModificationTime(), status.getLen())
    schema = _FILE_SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        if len(_FILE_SCHEMAS) >= _FILE_SCHEMA_LIMIT:
            _FILE_SCHEMAS.clear()
        _FILE_SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema applied."""
    df = read_parquet(spark, table_path(base, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def crime_extract(spark: SparkSession, base: str, label: str) -> DataFrame:
    """One period extract of the incident table."""
    return read_table(spark, base, CRIME_EXTRACTS[label])


def crime_reports(spark: SparkSession, base: str, with_extract: bool = False) -> DataFrame:
    """Both extracts as one table (``UNION ALL`` by column name, repeats kept).

    With ``with_extract`` a leading ``extract`` column names the source table.
    The union is two scans side by side, so it adds no shuffle, and filters and
    projections written after it still reach each Parquet scan.
    """
    parts = []
    for label in CRIME_EXTRACTS:
        df = crime_extract(spark, base, label)
        if with_extract:
            df = df.select(F.lit(label).alias("extract"), "*")
        parts.append(df)
    return union_by_name(parts)


def union_by_name(parts: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` that pairs columns by name, whatever their position."""
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_by_position(parts: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` that pairs columns by position; the first input names them."""
    out = parts[0]
    for df in parts[1:]:
        out = out.union(df)
    return out


def stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, STATIONS)


def zip_census(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ZIP_CENSUS)


def zip_income(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ZIP_INCOME)


def mo_code_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, MO_CODE_LINES)
