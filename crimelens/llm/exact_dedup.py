"""Exact duplicates by content hash, confirmed byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.common import ascii_lower, stored
from crimelens.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if_small, fits
from crimelens.sources.tables import table_path


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "min") -> DataFrame:
    """One row per document: the copy of its text that stays, and the group's size.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts
    as empty. ``keep`` says whether the smallest (``min``) or largest (``max``)
    id of a group stays.

    Hashes are counted first, and only texts whose 128-bit content hash repeats
    are sent on and compared byte for byte, so the shuffle carries few texts
    where few repeat. Each task merges the copies it has read before it sends
    them. Groups then meet their rows without moving those of the largest
    groups: one text may fill a third of the table.

    Rows with a NULL id belong to their group, but never stay in place of a row
    with an id. Rows that share both text and id count one by one in
    ``group_size`` and share the decision. An empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    if keep not in ("min", "max"):
        raise ValueError(f"keep must be 'min' or 'max', not {keep!r}")
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    normal = docs.select(F.col(id_col).alias("doc_id"), text.alias("normal"), F.sha2(text, 256).alias("text_sha256"))
    content_hash = F.substring("text_sha256", 1, 32).alias("content_hash")
    hashes = stored(normal.select("doc_id", "text_sha256"), "text-hashes")
    repeated = hashes.groupBy(content_hash).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("content_hash")
    repeated = stored(repeated, "repeated-hashes")
    stays = F.min("doc_id") if keep == "min" else F.max("doc_id")
    groups = (
        normal.select("*", content_hash)
        .join(broadcast_if_small(repeated), "content_hash", "left_semi")
        .groupBy("content_hash", "normal")
        .agg(stays.alias("keep_id"), F.count(F.lit(1)).alias("group_size"), F.first("text_sha256").alias("text_sha256"))
        .where("group_size > 1")
        .select("text_sha256", "keep_id", "group_size")
    )
    return with_groups(hashes, stored(groups, "text-groups")).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def with_groups(hashes: DataFrame, groups: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Each row of ``hashes`` with its group, if it has one.

    Up to ``max_rows`` groups are broadcast. Of more, those with at least their
    ``max_rows``-th part of all rows are: there can't be more than ``max_rows``
    of them. What is left to shuffle has no hash that many rows share.
    """
    if fits(groups, max_rows):
        return hashes.join(F.broadcast(groups), "text_sha256", "left")
    large = F.col("group_size") >= hashes.count() / max_rows
    hot = F.broadcast(groups.where(large))
    others = hashes.join(hot, "text_sha256", "left_anti").join(groups.where(~large), "text_sha256", "left")
    return hashes.join(hot, "text_sha256").unionByName(others)


def exact_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table; the largest id of each group stays."""
    return exact_duplicates(spark.read.parquet(table_path(base, "documents")), keep="max")


# States the same result on the documents table, for comparison.
EXACT_DUPLICATES_SQL = """
WITH normal AS (
  SELECT doc_id,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY body)
"""
