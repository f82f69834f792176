"""Length buckets with the least padding, and token-budget batches inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.common import numbered, stored, token_count
from crimelens.sources.tables import table_path


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` upper bounds that minimise the total padding of ``histogram``.

    ``histogram`` maps a sequence length to the number of sequences. A sequence
    is padded to the smallest bound that holds it; the last bound is the
    largest length. Dynamic programming over the distinct lengths gives the
    optimum; of equal optima the one with fewer bounds is taken.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), dtype=np.float64)
    counts = np.array([histogram[int(n)] for n in lengths], dtype=np.float64)
    rows = np.concatenate([[0.0], np.cumsum(counts)])
    tokens = np.concatenate([[0.0], np.cumsum(counts * lengths)])
    # padding[i, j]: lengths i..j-1 padded to length j-1.
    top = np.concatenate([[0.0], lengths])
    padding = top[None, :] * (rows[None, :] - rows[:, None]) - (tokens[None, :] - tokens[:, None])
    padding[np.tril_indices(len(rows))] = np.inf
    best = padding[0].copy()
    best[0] = 0.0
    choices: list[np.ndarray] = []
    costs = [best[-1]]
    for _ in range(1, min(buckets, len(lengths))):
        total = best[:, None] + padding
        choices.append(total.argmin(axis=0))
        best = total.min(axis=0)
        costs.append(best[-1])
    used, end, bounds = int(np.argmin(costs)), len(lengths), []
    for step in range(used, -1, -1):
        bounds.append(int(lengths[end - 1]))
        end = int(choices[step - 1][end]) if step else 0
    return bounds[::-1]


def pack_batches(
    docs: DataFrame,
    tokens: Column,
    id_col: str = "doc_id",
    max_length: int = 2048,
    buckets: int = 8,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Cut documents into training sequences and pack those of like length into batches.

    A document longer than ``max_length`` tokens becomes consecutive sequences
    of at most that length, so no token is lost. The histogram of all sequence
    lengths (at most ``max_length + 1`` rows) gives the bucket bounds with the
    least padding. Inside a bucket every batch holds as many sequences, padded
    to the bound, as fit ``batch_tokens``; only a bucket's last batch may hold
    fewer.

    A NULL or zero token count gives one sequence of length 0 in the smallest
    bucket. Repeated rows each get their sequences. An empty table gives an
    empty result.

    Returns ``doc_id, piece, first_token, length, bucket_length, batch, place``:
    the sequence's number in its document, the token it starts at, its length
    and the length it is padded to, its batch within the bucket and its row there.
    """
    if batch_tokens < max_length:
        raise ValueError("batch_tokens must hold at least one sequence of max_length")
    count = F.greatest(F.coalesce(tokens, F.lit(0)).cast("long"), F.lit(0))
    pieces = F.greatest(F.ceil(F.col("tokens") / max_length), F.lit(1))
    sequences = stored(
        docs.select(F.col(id_col).alias("doc_id"), count.alias("tokens"))
        .select("doc_id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece") * max_length).alias("first_token"),
            F.least(F.col("tokens") - F.col("piece") * max_length, F.lit(max_length)).cast("int").alias("length"),
        ),
        "sequences",
    )
    histogram = {r["length"]: r["count"] for r in sequences.groupBy("length").count().collect()}
    bounds = best_boundaries(histogram, buckets) or [max_length]
    bucket = F.lit(bounds[-1])
    for bound in reversed(bounds[:-1]):
        bucket = F.when(F.col("length") <= bound, bound).otherwise(bucket)
    placed = numbered(
        sequences.withColumn("bucket_length", bucket), ["bucket_length"], ["doc_id", "piece", "length"], "number"
    )
    per_batch = F.floor(F.lit(batch_tokens) / F.greatest(F.col("bucket_length"), F.lit(1)))
    return placed.select(
        "doc_id",
        "piece",
        "first_token",
        "length",
        "bucket_length",
        F.floor(F.col("number") / per_batch).cast("long").alias("batch"),
        F.pmod(F.col("number"), per_batch).cast("int").alias("place"),
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Documents as batches of 65,536 tokens from sequences of up to 2,048."""
    return pack_batches(docs, token_count(F.col("text")))


def pack_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Training batches of the whole ``documents`` table."""
    return pack_documents(spark.read.parquet(table_path(base, "documents")))
