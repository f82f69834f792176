"""Ranking within groups and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANKERS = {
    "rank": F.rank,  # ties share a rank and leave gaps: 1, 1, 3
    "dense_rank": F.dense_rank,  # ties share a rank without gaps: 1, 1, 2
    "row_number": F.row_number,  # one distinct position per row: 1, 2, 3
}


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    method: str = "rank",
    out_col: str = "rank",
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Add ``out_col`` ranking rows of each partition by ``order``.

    ``tiebreak`` columns are appended to the ordering only for ``row_number``:
    inside ``rank`` or ``dense_rank`` they would split the ties those functions
    exist to keep.
    """
    ordering = list(order) + (list(tiebreak) if method == "row_number" else [])
    w = Window.partitionBy(*partition).orderBy(*ordering)
    return df.withColumn(out_col, RANKERS[method]().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    method: str = "rank",
    out_col: str = "rank",
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Rows whose rank is at most ``k``. ``rank`` and ``dense_rank`` may keep more than k.

    The rank filter lets Spark plan a ``WindowGroupLimit`` before the shuffle, so
    each task forwards at most k rows (plus ties) per group.
    """
    ranked = rank_within(df, partition, order, method, out_col, tiebreak)
    return ranked.where(F.col(out_col) <= k)
