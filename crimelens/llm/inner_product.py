"""Exact top-k search by inner product over norm-sorted, rotated vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.llm.common import stored
from crimelens.sources.tables import table_path

# Queries that one pass over the vectors answers; they and their bounds are sent to every task.
QUERIES_PER_PASS = 8_192
# Longest vectors, whose scores give every query its first lower bound.
HEAD_VECTORS = 2_048
# Leading rotated dimensions that are multiplied before the rest is bounded.
LEADING = 16
_EMPTY = np.iinfo(np.int64).min


def _gram(width: int):
    """Sums of products of all pairs of dimensions, one partial matrix per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    return run


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _merge_top(k: int, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, best_ids: np.ndarray, best: np.ndarray) -> None:
    """Fold found (query, id, score) rows into the best ``k`` of each query; ties go to the smaller id."""
    touched = np.unique(queries)
    q = np.concatenate([queries, np.repeat(touched, k)])
    i = np.concatenate([ids, best_ids[touched].ravel()])
    s = np.concatenate([scores, best[touched].ravel()])
    order = np.lexsort((i, -s, q))
    q, i, s = q[order], i[order], s[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    top = place < k
    best_ids[q[top], place[top]] = i[top]
    best[q[top], place[top]] = s[top]


def _search(query_ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, floors: np.ndarray, k: int):
    """Best ``k`` vectors of one task for every query, given each query's lower bound ``floors``."""
    turned = queries @ rotation
    norms = np.linalg.norm(queries, axis=1)
    lead, rest = turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)
    width = queries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        best = np.full((len(queries), k), -np.inf)
        for batch in batches:
            for start in range(0, len(batch), 2_048):
                part = batch.slice(start, 2_048)
                ids, x = part.column(0).to_numpy(), _matrix(part.column(1), width)
                x_turned = x @ rotation
                x_lead, x_rest = x_turned[:, :LEADING], np.linalg.norm(x_turned[:, LEADING:], axis=1)
                longest = np.linalg.norm(x, axis=1).max()
                bound = np.maximum(floors, best[:, -1])
                open_queries = np.flatnonzero(norms * longest * (1 + 1e-9) + 1e-6 >= bound)
                for at in range(0, len(open_queries), 1_024):
                    q = open_queries[at : at + 1_024]
                    most = lead[q] @ x_lead.T + rest[q, None] * x_rest[None, :]
                    likely = most * (1 + 1e-9 * np.sign(most)) + 1e-6 >= bound[q, None]
                    if likely.mean() > 0.02:
                        scores = queries[q] @ x.T
                        row, col = np.nonzero(likely & (scores >= bound[q, None]))
                        found = scores[row, col]
                    else:
                        row, col = np.nonzero(likely)
                        found = np.einsum("ij,ij->i", queries[q[row]], x[col])
                        good = found >= bound[q[row]]
                        row, col, found = row[good], col[good], found[good]
                    other = ids[col] != query_ids[q[row]]
                    if other.any():
                        _merge_top(k, q[row[other]], ids[col[other]], found[other], best_ids, best)
        row, col = np.nonzero(np.isfinite(best))
        for at in range(0, len(row), 65_536):
            r, c = row[at : at + 65_536], col[at : at + 65_536]
            columns = [pa.array(query_ids[r]), pa.array(best_ids[r, c]), pa.array(best[r, c].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def top_inner_products(
    vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every row where ``queries`` holds.

    Components become whole numbers, ``floor(scale * x)``, so scores are exact
    and ties are real; ties go to the smaller id. The table is sorted by
    descending vector length. A singular value decomposition turns the axes so
    that the first few carry most of each product: with those multiplied, the
    Cauchy-Schwarz inequality bounds the rest, and only pairs whose bound
    reaches the query's present k-th score are multiplied in full. The longest
    vectors give every query that score before the search starts.

    Queries are answered in passes of about ``QUERIES_PER_PASS``; each task
    returns at most ``k`` rows per query.

    Vectors that are NULL, empty or hold a NULL or non-finite component take no
    part, nor do those whose dimension is not the most common one (the larger of
    equally common ones). An id never matches itself, also not in a repeated
    row. A query with fewer than ``k`` other vectors gets all of them; an empty
    table gives an empty result.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``.
    """
    spark = vectors.sparkSession
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    usable = vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(vector_col) > 0)).select(
        F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks")
    )
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(
        usable.withColumn("length", length).repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id"),
        "vectors",
    )
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.range(0).selectExpr("id as query_id", "cast(id as int) as rank", "id as vec_id", "id as score")
    width = common["width"]
    rows = rows.where(F.size("vector") == width)
    cells = rows.select("vector").mapInArrow(_gram(width), "cell long, value double").groupBy("cell").agg(F.sum("value").alias("v"))
    gram = np.zeros(width * width)
    for r in cells.collect():
        gram[r["cell"]] = r["v"]
    rotation = np.linalg.svd(gram.reshape(width, width))[0]
    head = rows.orderBy(F.desc("length"), "vec_id").limit(HEAD_VECTORS).select("vec_id", "vector").collect()
    head_ids, head_x = np.array([r["vec_id"] for r in head]), np.array([r["vector"] for r in head])
    asking = rows.where("asks")
    passes = max(1, math.ceil(asking.count() / QUERIES_PER_PASS))
    found = None
    for number in range(passes):
        chunk = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).select("vec_id", "vector").collect()
        if not chunk:
            continue
        ids, x = np.array([r["vec_id"] for r in chunk]), np.array([r["vector"] for r in chunk])
        ids, first = np.unique(ids, return_index=True)
        x = x[first]
        floors = np.full(len(ids), -np.inf)
        if len(head_ids) > k:
            for at in range(0, len(ids), 1_024):
                scores = x[at : at + 1_024] @ head_x.T
                scores[ids[at : at + 1_024, None] == head_ids[None, :]] = -np.inf
                floors[at : at + 1_024] = np.partition(scores, -k, axis=1)[:, -k]
        part = rows.select("vec_id", "vector").mapInArrow(
            _search(ids, x, rotation, floors, k), "query_id long, vec_id long, score long"
        )
        found = part if found is None else found.union(part)
    if found is None:
        return spark.range(0).selectExpr("id as query_id", "cast(id as int) as rank", "id as vec_id", "id as score")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_inner_products_job(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for every id divisible by 20."""
    return top_inner_products(spark.read.parquet(table_path(base, "embeddings")), F.col("vec_id") % 20 == 0)


# States the same result on the embeddings table, for comparison.
TOP_INNER_PRODUCTS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS x
  FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.x, c.x)::BIGINT AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER best AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 20
"""
