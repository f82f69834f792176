"""The modus-operandi code dictionary: raw text lines -> (code, description).

A line is ``<code><white space><description>``. Blank lines and lines holding
only a code are skipped; leading white space is dropped, trailing white space
stays with the description, and repeated or conflicting lines are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.functions.text import is_blank, split_first, unicode_space_sql
from crimelens.sources.tables import MO_CODES_SCHEMA, mo_code_lines

OUTCOMES = ("blank", "code_only", "parsed")

PARSE_MO_CODES_SQL = unicode_space_sql("""
SELECT regexp_extract(line, '^\\s*(\\S+)\\s+(\\S.*)$', 1) AS code,
       regexp_extract(line, '^\\s*(\\S+)\\s+(\\S.*)$', 2) AS description
FROM mo_code_lines
WHERE regexp_matches(line, '^\\s*(\\S+)\\s+(\\S.*)$')
""")

VALIDATE_MO_DICTIONARY_SQL = unicode_space_sql("""
SELECT CASE WHEN NOT regexp_matches(line, '\\S') THEN 'blank'
            WHEN regexp_matches(line, '^\\s*(\\S+)\\s+(\\S.*)$') THEN 'parsed'
            ELSE 'code_only' END AS outcome,
       count(*) AS lines
FROM mo_code_lines
GROUP BY 1
""")


def line_outcome(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Each line with its code, description and parse outcome."""
    code, description = split_first(line_col)
    outcome = (
        F.when(is_blank(line_col), "blank").when(code == "", "code_only").otherwise("parsed")
    )
    return lines.select(
        F.col(line_col).alias("line"), code.alias("code"), description.alias("description"), outcome.alias("outcome")
    )


def parse_mo_codes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(code, description) pairs of the parsable lines, both fields non-NULL."""
    parsed = line_outcome(lines, line_col).where(F.col("outcome") == "parsed")
    return parsed.select(
        F.col("code").alias("code"), F.col("description").alias("description")
    ).where(F.col("code").isNotNull() & F.col("description").isNotNull())


def read_mo_text(spark: SparkSession, path: str) -> DataFrame:
    """Dictionary delivered as a text file, one record per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def mo_codes(spark: SparkSession, base: str) -> DataFrame:
    """Parsed dictionary of the raw line table under ``base``."""
    return parse_mo_codes(mo_code_lines(spark, base))


def validate_mo_dictionary(lines: DataFrame) -> DataFrame:
    """Lines per outcome; the counts sum to the input and 'parsed' to the parsed rows."""
    return line_outcome(lines).groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"))


def declared(df: DataFrame) -> DataFrame:
    """The parsed pairs under the dictionary's declared schema, both fields required.

    Rows with a NULL field are filtered out first; the ``coalesce`` that follows
    never changes a value and only lets Spark see both columns as non-nullable,
    so the written Parquet file declares them as required.
    """
    required = F.col("code").isNotNull() & F.col("description").isNotNull()
    cols = [F.coalesce(F.col(f.name), F.lit("")).alias(f.name) for f in MO_CODES_SCHEMA.fields]
    return df.where(required).select(*cols).to(MO_CODES_SCHEMA)


def validate_mo_dictionary_job(spark: SparkSession, base: str) -> DataFrame:
    return validate_mo_dictionary(mo_code_lines(spark, base))
