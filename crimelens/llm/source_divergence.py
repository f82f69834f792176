"""How the vocabulary of each source of a corpus differs from the other sources of its language."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.llm.common import LOWER, UPPER, stored
from crimelens.operators.ranking import top_k_per_group
from crimelens.sources.tables import table_path

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Shares are whole numbers of this many parts; SMOOTHING is added to every count.
PARTS = 1_000_000_000
SMOOTHING = 5

TERMS_PER_BLOCK = 50_000  # kept terms in one transducer
PASS_BYTES = 32_000_000  # transducers that the tasks of one pass over the text hold
MOST_TERMS = 1_000_000  # different terms that a task holds
MATRIX_CELLS = 1_000_000  # shares of sources that are compared at once

# Letters and all bytes of non-ASCII characters stay, A-Z lower-cased; all else separates terms.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode())
)


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class Transducer:
    """Sorted terms as a minimal acyclic automaton that gives each term its place among them.

    Equal endings share their states. An arc carries the number of terms that
    sort before everything behind it, so the sum along a term's path is its place.
    Arcs lie in three arrays, sorted by state and byte.
    """

    def __init__(self, data: bytes):
        self.keys, self.targets, self.before = np.frombuffer(data, np.int64).reshape(3, -1)

    @staticmethod
    def build(terms: list[bytes]) -> bytes:
        """The arcs for ``terms``, which are distinct, sorted and not empty."""
        register: dict[tuple, int] = {}
        sizes: list[int] = []
        # States of the last term that may still get arcs: whether a term ends there, and the arcs so far.
        path: list[list] = [[False, []]]

        def close(depth: int) -> None:
            while len(path) > depth:
                ends, arcs = path.pop()
                state = (ends, *arcs)
                if state not in register:
                    register[state] = len(sizes)
                    sizes.append(ends + sum(sizes[target] for _, target in arcs))
                if path:
                    path[-1][1][-1] = (path[-1][1][-1][0], register[state])

        last = b""
        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
            close(shared + 1)
            for byte in term[shared:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            last = term
        close(0)
        rows, ending = [], {number for (ends, *_), number in register.items() if ends}
        root = len(sizes) - 1
        for (ends, *arcs), number in register.items():
            before = int(ends)
            for byte, target in arcs:
                rows.append(((root - number) << 8 | byte, (root - target) << 1 | (target in ending), before))
                before += sizes[target]
        return np.array(sorted(rows), np.int64).reshape(-1, 3).T.tobytes()

    def places(self, terms: list[bytes]) -> np.ndarray:
        """For each of ``terms``, how many sort before it, or -1 if it isn't in the automaton.

        All terms take their next arc at once; a term drops out where it has none.
        """
        letters = np.frombuffer(b"".join(terms), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, terms), np.int64, len(terms)))
        at = np.concatenate([[0], ends[:-1]])
        state, place = np.zeros(len(terms), np.int64), np.zeros(len(terms), np.int64)
        going = np.flatnonzero(at < ends)
        while len(going):
            keys = state[going] >> 1 << 8 | letters[at[going]]
            arc = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = self.keys[arc] == keys
            state[going[~known]] = 0
            going, arc = going[known], arc[known]
            state[going] = self.targets[arc]
            place[going] += self.before[arc]
            at[going] += 1
            going = going[at[going] < ends[going]]
        return np.where(state & 1, place, -1)


def _ordinals(blocks: list[tuple[bytes, int, Transducer]], terms: list[bytes]) -> np.ndarray:
    """The ordinals of ``terms`` in their language, whose ``blocks`` are in order; -1 for terms that aren't kept."""
    firsts = [first for first, _, _ in blocks]
    block = np.fromiter((bisect_right(firsts, t) - 1 for t in terms), np.int64, len(terms))
    out = np.full(len(terms), -1)
    for number, (_, start, transducer) in enumerate(blocks):
        own = np.flatnonzero(block == number)
        if len(own):
            places = transducer.places([terms[i] for i in own])
            out[own] = np.where(places >= 0, places + start, -1)
    return out


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the documents that the task reads each term occurs, per language."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            columns = [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(2)):
            counts[lang].update(set(terms_of(text.as_py())))
        if sum(map(len, counts.values())) > MOST_TERMS:
            yield from rows()
            counts.clear()
    yield from rows()


def _built_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each term with its place in its block, and one row per block with its transducer; terms arrive sorted."""
    found: dict[str, list[bytes]] = defaultdict(list)
    for batch in batches:
        for lang, term in zip(*(c.to_pylist() for c in batch.columns)):
            found[lang].append(term)
    block = TaskContext.get().partitionId()
    for lang, terms in found.items():
        n = len(terms) + 1
        columns = [
            pa.array([lang] * n, pa.string()),
            pa.array([block] * n, pa.int32()),
            pa.array([*range(n - 1), n - 1], pa.int64()),
            pa.array([*terms, terms[0]], pa.binary()),
            pa.array([None] * (n - 1) + [Transducer.build(terms)], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "block", "place", "term", "arcs"])


def _recounted(blocks: list):
    """How often each source has each term of ``blocks``, by ordinal."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(list)
        for b in blocks:
            found[b["lang"]].append((bytes(b["term"]), b["start"], Transducer(bytes(b["arcs"]))))
        for own in found.values():
            own.sort(key=lambda b: b[0])
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), n in counts.items():
                ordinals = _ordinals(found[lang], list(n))
                kept = ordinals >= 0
                times = np.fromiter(n.values(), np.int64, len(n))[kept]
                columns = [pa.array([lang] * len(times), pa.string()), pa.array([source] * len(times), pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ordinals[kept]), pa.array(times)], ["lang", "source", "ordinal", "n"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if lang in found:
                    counts[lang, source].update(terms_of(text.as_py()))
            if sum(map(len, counts.values())) > MOST_TERMS:
                yield from rows()
        yield from rows()

    return run


def _distances(rows: pa.Table) -> pa.Table:
    """Summed differences between every two sources over one block of terms.

    A row without an ordinal gives a source's share of a term that it lacks.
    """
    source, ordinal, share = rows.column("source").to_pylist(), rows.column("at").to_pylist(), np.asarray(rows.column("share"))
    names = {s: i for i, s in enumerate(s for s, o in zip(source, ordinal) if o is None)}
    shares = np.zeros((len(names), rows.column("width")[0].as_py()), np.int64)
    at = np.fromiter((names[s] for s in source), np.int64, len(source))
    lacking = np.fromiter((o is None for o in ordinal), bool, len(ordinal))
    shares[at[lacking]] = share[lacking, None]
    shares[at[~lacking], np.array([o for o in ordinal if o is not None], np.int64)] = share[~lacking]
    totals = np.stack([np.abs(shares - own).sum(axis=1) for own in shares])
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    names = np.array(list(names), object)
    lang = rows.column("lang")[0].as_py()
    return pa.table(
        {
            "lang": pa.array([lang] * len(one), pa.string()),
            "source": pa.array(names[one], pa.string()),
            "item": pa.array(names[other], pa.string()),
            "value": totals[one, other],
        }
    )


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all counts in ``PARTS``, rounded down, plus one; exact at any size."""
    exact = lambda c: c.cast("decimal(20,0)")
    up, down = exact(n + SMOOTHING) * exact(F.lit(PARTS)), exact(total + terms * SMOOTHING)
    return ((up - up % down) / down).cast("long") + 1


def vocabulary(texts: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """The terms that enough documents of a language have, in order, and their transducers.

    Returns ``lang, ordinal, term`` and ``block, lang, start, term, arcs`` (the
    first term of a block and its ordinal). Blocks are ranges of the sorted terms, so
    none grows with the vocabulary.
    """
    counted = texts.mapInArrow(_document_counts, "lang string, term binary, n long")
    kept = stored(counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("lang", "term"), "terms")
    blocks = 1 + kept.count() // TERMS_PER_BLOCK
    built = stored(
        kept.repartitionByRange(blocks, "lang", "term").sortWithinPartitions("lang", "term")
        .mapInArrow(_built_blocks, "lang string, block int, place long, term binary, arcs binary"),
        "transducers",
    )
    before = Window.partitionBy("lang").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = built.where("arcs is not null").select("lang", "block", F.coalesce(F.sum("place").over(before), F.lit(0)).alias("start"))
    starts = stored(starts, "block-starts")
    terms = built.where("arcs is null").join(starts, ["lang", "block"]).select("lang", (F.col("start") + F.col("place")).alias("ordinal"), "term")
    return terms, built.where("arcs is not null").join(starts, ["lang", "block"]).select("block", "lang", "start", "term", "arcs")


def _term_counts(texts: DataFrame, transducers: DataFrame) -> DataFrame:
    """``lang, source, ordinal, n``: all texts streamed through the transducers, as many at a time as fit a task."""
    sizes = transducers.groupBy("block").agg(F.sum(F.length("arcs"))).orderBy("block").collect()
    passes, room = [], 0
    for block, size in sizes or [(0, 0)]:
        if room < size or not passes:
            passes.append([block, block])
            room = PASS_BYTES
        passes[-1][1] = block
        room -= size
    counts = []
    for first, last in passes:
        blocks = transducers.where(F.col("block").between(first, last)).collect()
        found = texts.mapInArrow(_recounted(blocks), "lang string, source string, ordinal long, n long")
        counts.append(found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")))
    out = counts[0]
    for more in counts[1:]:
        out = out.union(more)
    return stored(out, "term-counts")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart, and which terms stand out in each.

    ``docs`` has ``lang, source, text``. Terms are runs of letters and non-ASCII
    characters, A-Z lower-cased; those in at least ``min_documents`` documents
    of a language are compared. A term's share is its smoothed part of all
    counts in billionths. ``part = 'pair'`` sums the differences in share between
    ``source`` and another one, ``item``. ``part = 'term'`` lists the ``top_terms``
    terms whose share exceeds the language's most. Ranks go by ``value``, then
    by the item's bytes, for which terms' ordinals stand.

    NULLs in the three columns count as empty. Repeated rows count each time. A
    language without compared terms has pairs at distance 0. An empty table
    gives an empty result.

    Returns ``lang, source, part, item, value, rank``.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    texts = docs.select(text("lang"), text("source"), text("text").cast("binary").alias("text"))
    terms, transducers = vocabulary(texts, min_documents)
    counts = _term_counts(texts, transducers)
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (
        texts.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("terms", F.lit(0)).alias("terms"))
    )
    sources = Window.partitionBy("lang")
    width = F.greatest(F.lit(1), F.least(F.lit(4096), F.floor(F.lit(MATRIX_CELLS) / F.count(F.lit(1)).over(sources)))).alias("width")
    groups = stored(groups.select("*", width), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    last = F.greatest(F.lit(0), F.floor((F.col("terms") - 1) / F.col("width")))
    columns = lambda at, share: ["lang", "source", "block", at.alias("at"), share.alias("share"), F.least("width", F.col("terms") - F.col("block") * F.col("width")).alias("width")]
    lacking = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    none = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0).cast("long")
    present = shares.withColumn("block", F.floor(F.col("ordinal") / F.col("width")))
    cells = lacking.select(*columns(F.lit(None).cast("long"), none)).union(
        present.select(*columns(F.col("ordinal") % F.col("width"), F.col("share")))
    )
    apart = cells.groupBy("lang", "block").applyInArrow(_distances, "lang string, source string, item string, value long")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = (
        apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    )

    overall = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n"))
    per_lang = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    usual = overall.join(per_lang, "lang").select("lang", "ordinal", _share(F.col("n"), F.col("total"), F.col("terms")).alias("usual"))
    above = shares.join(usual, ["lang", "ordinal"]).withColumn("value", F.col("share") - F.col("usual")).where("value > 0")
    best = top_k_per_group(above, ["lang", "source"], [F.desc("value"), F.col("ordinal")], top_terms, "row_number")
    named = best.join(terms, ["lang", "ordinal"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank"
    )
    return pairs.union(named)


def source_divergence_job(spark: SparkSession, base: str) -> DataFrame:
    """Divergence of the sources of the ``documents`` table."""
    return source_divergence(spark.read.parquet(table_path(base, "documents")))
