"""Delimited text whose quoted fields may hold line breaks."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# A quoted field with doubled quotes inside, or a plain one without any.
_FIELD = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
WHOLE_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether any record of the comma-separated files at ``path`` may reach over a line's end.

    If each line by itself is a whole record, Spark can cut the files anywhere
    between lines and share even a single large one among many tasks. Otherwise
    each file must be read by one task. When in doubt (a carriage return, a line of
    spaces only or a stray quote) the answer is yes.
    """
    line = F.col("value")
    whole = line.rlike(WHOLE_RECORD) & ((line == "") | line.rlike(r"[^\x00-\x20]"))
    return bool(spark.read.option("lineSep", "\n").text(path).agg(F.bool_or(~whole)).first()[0])
