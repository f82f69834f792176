"""Steps that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crimelens.sources.storage import shared_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

# Slices that one group's rows are spread over when they are numbered.
NUMBERING_SLICES = 256


def scratch_path(spark, label: str) -> str:
    """A new folder name in the session's shared folder, used by no other run."""
    return f"{shared_dir(spark)}/crimelens/llm/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage: later steps reread files that every executor can
    reach, so a lost executor costs no recomputation of what came before.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, LOWER)


def token_count(text: Column) -> Column:
    """Words and single punctuation marks in ``text``; NULL counts as empty.

    A stand-in for a tokenizer's count that needs no vocabulary: a letter or
    digit run is one token and so is every other visible character.
    """
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]")), F.lit(0)).cast("long")


def numbered(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    out_col: str,
    slices: int = NUMBERING_SLICES,
) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps.

    A window over a whole group would put a hot group into one task. Here the
    hash of the ``order`` columns deals each group over ``slices``; each slice
    is numbered by itself and shifted by the rows of the slices before it. The
    order is therefore random but the same in every run. Rows equal in all
    ``order`` columns may swap numbers. ``group`` columns must not be NULL.
    """
    keys = [*group, "__slice"]
    dealt = df.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    before = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select(*keys, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    within = Window.partitionBy(*keys).orderBy(*order)
    return (
        dealt.withColumn("__at", F.row_number().over(within) - 1)
        .join(starts, keys)
        .withColumn(out_col, (F.col("__start") + F.col("__at")).cast("long"))
        .drop("__slice", "__at", "__start")
    )
