"""Lines that many documents repeat, kept in one of them; documents can be added and taken out again."""

from __future__ import annotations

import hashlib
import random
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimelens.llm.common import stored
from crimelens.operators.joins import broadcast_if_small
from crimelens.sources.tables import table_path

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Distinct lines that one shard, and so one task, should hold at most; sets the number of shards of a new index.
LINES_PER_SHARD = 500_000
SPACE = b" \t\n\x0b\x0c\r"

SLOTS = 4  # fingerprints in a bucket
MAX_MOVES = 200
FULL = 0.8  # share of the slots that a new filter plans to fill


class CuckooFilter:
    """A multiset of 16-bit fingerprints that also forgets.

    A fingerprint lies in one of two buckets of ``SLOTS`` slots, each of which
    gives the other's place. ``count`` is never below the number of times that a
    value was added and not removed; it may be above it.
    """

    def __init__(self, slots: array):
        self.slots = slots
        self.mask = len(slots) // SLOTS - 1

    @classmethod
    def for_values(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(0, int(n / (SLOTS * FULL))).bit_length()
        return cls(array("H", bytes(2 * SLOTS * buckets)))

    def _buckets(self, value: int) -> tuple[int, int, int]:
        mark = (value & 0xFFFF) or 1
        first = (value >> 16) & self.mask
        return mark, first, first ^ (mark * 0x5BD1E995 & self.mask)

    def _put(self, bucket: int, mark: int) -> bool:
        for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not self.slots[at]:
                self.slots[at] = mark
                return True
        return False

    def add(self, value: int) -> bool:
        """Add ``value`` once; false, with nothing changed, if there is no room."""
        mark, first, second = self._buckets(value)
        if self._put(first, mark) or self._put(second, mark):
            return True
        moved, bucket, rng = [], second, random.Random(value)
        for _ in range(MAX_MOVES):
            at = bucket * SLOTS + rng.randrange(SLOTS)
            moved.append((at, self.slots[at]))
            self.slots[at], mark = mark, self.slots[at]
            bucket ^= mark * 0x5BD1E995 & self.mask
            if self._put(bucket, mark):
                return True
        for at, mark in reversed(moved):
            self.slots[at] = mark
        return False

    def remove(self, value: int) -> bool:
        """Take ``value`` out once; false if it isn't there."""
        mark, first, second = self._buckets(value)
        for bucket in (first, second):
            for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.slots[at] == mark:
                    self.slots[at] = 0
                    return True
        return False

    def count(self, values: np.ndarray) -> np.ndarray:
        """How often each of ``values`` was added, or more."""
        table = np.frombuffer(self.slots, np.uint16).reshape(-1, SLOTS)
        marks = np.maximum(values & np.uint64(0xFFFF), np.uint64(1))
        first = (values >> np.uint64(16)) & np.uint64(self.mask)
        second = first ^ (marks * np.uint64(0x5BD1E995) & np.uint64(self.mask))
        hits = (table[first] == marks[:, None]).sum(axis=1)
        return hits + np.where(first == second, 0, (table[second] == marks[:, None]).sum(axis=1))


class LineIndex(NamedTuple):
    """Which documents hold which lines. All three tables are exact but for ``filters``.

    ``references``: ``line, doc_id``, a line's 128-bit hash once for every
    document that holds it. ``counts``: ``shard, line, documents, last_doc``.
    ``filters``: ``shard, slots``, cuckoo filters (one or more per shard) that
    hold each line once per document, up to ``min_documents`` times.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_documents: int


def line_key(line: bytes) -> bytes:
    """A line as it is compared: without outer white space, A-Z lower-cased."""
    return line.strip(SPACE).lower()


def _hash(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars)


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``line, doc_id``: each line that is long enough, once per row that holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, owners = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = {line_key(x) for x in (text.as_py() or "").encode("utf-8", "replace").split(b"\n")}
                found = [_hash(k) for k in keys if _long_enough(k, min_chars)]
                lines += found
                owners += [doc] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.array(owners, pa.int64())], ["line", "doc_id"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "line binary, doc_id long")


def _values(lines: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each hash as a number."""
    joined = b"".join(x[:8] for x in lines.to_pylist())
    return np.frombuffer(joined, np.uint64)


def _read_filters(table: pa.Table) -> list[CuckooFilter]:
    return [CuckooFilter(array("H", slots)) for slots in table.column("slots").to_pylist()]


def _changed_filters(changes: DataFrame, filters: DataFrame) -> DataFrame:
    """``filters`` after each line's number of entries went from ``before`` to ``after``."""

    def run(lines: pa.Table, old: pa.Table) -> pa.Table:
        tables = _read_filters(old)
        if lines.num_rows:
            shard = lines.column("shard")[0].as_py()
            more = np.asarray(lines.column("after")) - np.asarray(lines.column("before"))
            values = _values(lines.column("line")).tolist()
            for value, n in zip(values, more.tolist()):
                for _ in range(-n):
                    any(t.remove(value) for t in tables)
            wanted = [v for v, n in zip(values, more.tolist()) for _ in range(n)]
            while wanted:
                wanted = [v for v in wanted if not any(t.add(v) for t in tables[-1:])]
                if wanted:
                    tables.append(CuckooFilter.for_values(len(wanted)))
        else:
            shard = old.column("shard")[0].as_py()
        return pa.table({"shard": pa.array([shard] * len(tables), pa.int32()), "slots": [t.slots.tobytes() for t in tables]})

    return changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(run, "shard int, slots binary")


def _with_counts(index: LineIndex, references: DataFrame, counts: DataFrame) -> LineIndex:
    """``index`` with new exact tables and with filters that follow the change of the counts."""
    counts = stored(counts, "line-counts")
    entries = lambda n: F.least(F.coalesce(F.sum(n), F.lit(0)), F.lit(min(index.min_documents, SLOTS))).cast("int")
    both = index.counts.select("shard", "line", F.col("documents").alias("old"), F.lit(0).alias("new")).union(
        counts.select("shard", "line", F.lit(0), "documents")
    )
    changes = both.groupBy("shard", "line").agg(entries("old").alias("before"), entries("new").alias("after")).where("before <> after")
    filters = stored(_changed_filters(changes, index.filters), "line-filters")
    return index._replace(references=references, counts=counts, filters=filters)


def _counted(references: DataFrame, shards: int) -> DataFrame:
    shard = F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int").alias("shard")
    return references.groupBy(shard, "line").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last_doc"))


def index_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, shards: int | None = None) -> LineIndex:
    """A new index of the lines of ``docs`` (``doc_id, text``).

    ``shards`` should suit the size that the index will grow to; without it, it suits ``docs``.
    """
    spark = docs.sparkSession
    references = stored(_lines(docs, min_chars).distinct(), "line-references")
    shards = shards or 1 + references.count() // LINES_PER_SHARD
    empty = LineIndex(
        references=references,
        counts=spark.createDataFrame([], "shard int, line binary, documents long, last_doc long"),
        filters=spark.createDataFrame([], "shard int, slots binary"),
        shards=shards,
        min_chars=min_chars,
        min_documents=min_documents,
    )
    return _with_counts(empty, references, _counted(references, shards))


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """``index`` with the lines of ``docs`` added. Lines of a document that it has already change nothing.

    Counts are added up where they are; old references are only looked at for documents that come again.
    """
    found = stored(_lines(docs, index.min_chars).distinct(), "line-references")
    again = index.references.join(broadcast_if_small(found.select("doc_id").distinct()), "doc_id", "left_semi")
    fresh = stored(found.join(again, ["line", "doc_id"], "left_anti"), "line-references")
    counts = (
        index.counts.union(_counted(fresh, index.shards))
        .groupBy("shard", "line")
        .agg(F.sum("documents").alias("documents"), F.max("last_doc").alias("last_doc"))
    )
    return _with_counts(index, index.references.union(fresh), counts)


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """``index`` as if the documents in ``ids`` (``doc_id``) had never been added; their texts aren't needed."""
    left = stored(index.references.join(broadcast_if_small(ids.select("doc_id").distinct()), "doc_id", "left_anti"), "line-references")
    return _with_counts(index, left, _counted(left, index.shards))


def repeated_lines(index: LineIndex, lines: DataFrame) -> DataFrame:
    """``line, last_doc`` of the ``lines`` that at least ``min_documents`` documents hold.

    The filters rule out nearly all other lines; the exact counts decide on the rest.
    """
    least = min(index.min_documents, SLOTS)

    def probe(lines: pa.Table, filters: pa.Table) -> pa.Table:
        values = _values(lines.column("line"))
        held = sum((t.count(values) for t in _read_filters(filters)), np.zeros(len(values), np.int64))
        return lines.select(["line"]).filter(pa.array(held >= least))

    shard = F.pmod(F.xxhash64("line"), F.lit(index.shards)).cast("int").alias("shard")
    asked = lines.select(shard, "line").distinct().groupBy("shard")
    maybe = asked.cogroup(index.filters.groupBy("shard")).applyInArrow(probe, "line binary")
    return maybe.join(index.counts.where(F.col("documents") >= index.min_documents), "line").select("line", "last_doc")


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the lines in its list."""
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, drops in zip(batch.column(1), batch.column(2)):
            text, drops = text.as_py() or "", drops.as_py()
            lines = text.split("\n")
            if drops:
                drops = set(drops)
                kept = [x for x in lines if _hash(line_key(x.encode("utf-8", "replace"))) not in drops]
                text = "\n".join(kept)
            texts.append(text)
            totals.append(len(lines))
            dropped.append(len(lines) - len(kept) if drops else 0)
        columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])


def without_repeated_lines(index: LineIndex, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` or more documents of the ``index`` hold.

    The document with the largest id that holds such a line keeps it. ``lines``
    are the lines of ``docs`` (``line, doc_id``) where they are at hand already.

    Texts are split at line feeds only. A NULL text is one empty line, which is
    too short to go. Rows that share an id count as one document and lose the
    same lines. Rows with a NULL id aren't counted and keep all lines.

    Returns ``doc_id, text, n_lines, n_dropped``; ``n_lines`` counts before dropping.
    """
    lines = stored(_lines(docs, index.min_chars), "lines") if lines is None else lines
    repeated = stored(repeated_lines(index, lines), "repeated-lines")
    drops = (
        lines.join(broadcast_if_small(repeated), "line")
        .where("doc_id <> last_doc")
        .groupBy("doc_id")
        .agg(F.collect_set("line").alias("drops"))
    )
    # Each document meets its own list in a shuffle by id; only the lists are held in memory.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id is not null").join(drops.hint("shuffle_hash"), "doc_id", "left")
    unknown = texts.where("doc_id is null").withColumn("drops", F.lit(None).cast("array<binary>"))
    return known.union(unknown).mapInArrow(_cleaned, "doc_id long, text string, n_lines long, n_dropped long")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that they repeat among themselves; see ``without_repeated_lines``."""
    index = index_lines(docs, min_chars, min_documents)
    return without_repeated_lines(index, docs, index.references)


def drop_repeated_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Line counts and the digest of what is left of every text of the ``documents`` table."""
    cleaned = drop_repeated_lines(spark.read.parquet(table_path(base, "documents")))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


# States the same result on the documents table, for comparison.
REPEATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), repeated AS (
  SELECT key, max(doc_id) AS last_doc FROM keyed WHERE length(key) >= 20
  GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
  SELECT doc_id, place, line, last_doc IS NOT NULL AND doc_id <> last_doc AS goes FROM keyed LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
