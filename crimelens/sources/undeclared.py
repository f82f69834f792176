"""Delimited files without a schema: types from the values, stored as columnar tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crimelens.sources.delimited import spans_lines

INTEGER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The types that a column may get, narrowest first, and the form of their values.
TYPES = (("int", INTEGER), ("bigint", INTEGER), ("double", NUMBER))
# Rows that suggest the types; all rows are then checked.
FIRST_ROWS = 1000


def read_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Delimited text with a header, every field as exact text; fields may hold commas, quotes and line breaks."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", spans_lines(spark, path)).option("mode", "FAILFAST")
    return reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def _narrowest(value: Column) -> Column:
    """The place in ``TYPES`` of the first type that can hold a value, past the end if none can; NULL for an empty field."""
    place = F.when(value.isNull(), None)
    for n, (kind, form) in enumerate(TYPES):
        place = place.when(value.rlike(form) & value.try_cast(kind).isNotNull(), n)
    return place.otherwise(len(TYPES))


def _facts(columns: list[str], text: Collection[str] = ()) -> list[Column]:
    """What ``_types`` needs to know of all rows, as aggregates.

    A type holds every value that a narrower one holds, so the widest of the
    values' types is the column's. Columns in ``text`` are known to hold a value
    that fits no type, so their other values aren't tested.
    """
    facts = []
    for n, name in enumerate(columns):
        value = F.when(F.col(f"`{name}`") != "", F.col(f"`{name}`"))
        place = F.lit(len(TYPES)) if name in text else _narrowest(value)
        facts += [F.count(value).alias(f"filled{n}"), F.max(place).alias(f"type{n}")]
    return facts


def _types(columns: list[str], found: Mapping[str, int | None]) -> dict[str, tuple[str, int]]:
    kinds = [kind for kind, _ in TYPES] + ["string"]
    place = lambda n: len(TYPES) if found[f"type{n}"] is None else found[f"type{n}"]
    return {name: (kinds[place(n)], found[f"filled{n}"]) for n, name in enumerate(columns)}


def inferred_types(rows: DataFrame) -> dict[str, tuple[str, int]]:
    """Each column's type and how many of its fields are filled.

    The type is the first of ``TYPES`` that every filled field fits, else
    ``string``, also for a column without any. One pass over all rows, whatever
    their order.
    """
    return _types(rows.columns, rows.agg(*_facts(rows.columns)).first().asDict())


def _typed(types: Mapping[str, tuple[str, int]]) -> list[Column]:
    """Every column with its type; NULL for an empty field and for what the type can't hold."""
    return [F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).try_cast(kind).alias(c) for c, (kind, _) in types.items()]


def store_typed(rows: DataFrame, path: str) -> dict[str, tuple[str, int]]:
    """Write text columns to ``path`` with their ``inferred_types``, which are returned.

    The first rows suggest the types. All rows are held against them while they
    are written, so that the text is parsed once. If later rows need another
    type, the table is written again with the right ones.
    """
    first = rows.sparkSession.createDataFrame(rows.head(FIRST_ROWS), rows.schema)
    expected, seen = inferred_types(first), Observation()
    text = [c for c, (kind, filled) in expected.items() if kind == "string" and filled]
    rows.observe(seen, *_facts(rows.columns, text)).select(_typed(expected)).write.mode("overwrite").parquet(path)
    types = _types(rows.columns, seen.get)
    if any(types[c][0] != expected[c][0] for c in types):
        rows.select(_typed(types)).write.mode("overwrite").parquet(path)
    return types


def ingest_undeclared(spark: SparkSession, files: Mapping[str, str], out_base: str) -> DataFrame:
    """Store each of ``files`` (table name to path) as ``<out_base>/<name>.parquet`` with the types its values have.

    Empty fields become NULL. Earlier output is replaced.

    Returns ``table, column, position, type, filled_rows``, one row per column.
    """
    report = []
    for table, path in files.items():
        types = store_typed(read_untyped(spark, path), f"{out_base}/{table}.parquet")
        report += [(table, c, at, kind, filled) for at, (c, (kind, filled)) in enumerate(types.items(), 1)]
    return spark.createDataFrame(report, "table string, column string, position int, type string, filled_rows long")
