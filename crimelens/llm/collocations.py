"""Collocations: phrases whose words occur together far more often than chance, with exact counts."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crimelens.llm.common import LOWER, UPPER, stored
from crimelens.sources.tables import table_path

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
NO_LANGUAGE = "und"

# Punctuation and line breaks that end a piece of text; no phrase reaches across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
# Every break becomes this byte, which no UTF-8 text has.
BREAK = b"\xff"
_CLEAN = bytes.maketrans(UPPER.encode() + BREAKS, LOWER.encode() + BREAK * len(BREAKS))

CHUNK_BYTES = 2_000_000  # text that is counted at once
MOST_WORDS = 300_000  # different words, and different phrases, that a task holds
MOST_PAIRS = 2_000_000  # different word pairs that a task holds before it hands its summary on
BATCH_ROWS = 200_000  # rows that a task hands on at once
TASKS_PER_CORE = 2  # of passes that hand on each frequent phrase once per task
COUNTERS = 1 << 12  # counters that one summary should have
SUMMARIES = 16  # per task; many small ones spread more evenly over the tasks
# Bits of the filter that tells tasks which short phrases may be frequent: 8 MB at any size of the corpus.
FILTER_BITS = 1 << 26


def _seen(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word among ``numbers`` and how often it occurs."""
    n = np.bincount(numbers)
    n[:1] = 0
    return np.flatnonzero(n), n[n > 0]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class _Words:
    """Numbers and 64-bit hashes for the words of a task; number 0 is a break."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[BREAK]
        self.hashes = np.zeros(1, np.uint64)

    def read(self, text: bytes) -> tuple[list[bytes], np.ndarray]:
        """The words and breaks of a text, and their numbers."""
        words = text.translate(_CLEAN).replace(BREAK, b" " + BREAK + b" ").split()
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) > len(self.hashes):
            new = reversed([*islice(reversed(self.numbers), len(self.numbers) - len(self.hashes))])
            data = b"".join(hashlib.blake2b(w, digest_size=8).digest() for w in new)
            self.hashes = np.concatenate([self.hashes, np.frombuffer(data, np.uint64)])
        return words, numbers

    def pairs(self, lang: str, first: np.ndarray | int, second: np.ndarray) -> np.ndarray:
        """A hash of each pair of words, the same in every task; a word after a break stands for itself."""
        seed = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
        return _mixed((self.hashes[first] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[second]) ^ seed)

    def triples(self, pairs: np.ndarray, third: np.ndarray) -> np.ndarray:
        """A hash of each three words, from that of the first two."""
        return _mixed(pairs * np.uint64(0x9E3779B97F4A7C15) + self.hashes[third])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined by a break, up to about ``CHUNK_BYTES`` at once."""
    waiting: dict[str, list[bytes]] = defaultdict(list)
    held: Counter = Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            waiting[lang].append(text)
            held[lang] += len(text)
            if held[lang] > CHUNK_BYTES:
                yield lang, b"\n".join(waiting.pop(lang))
                del held[lang]
    for lang, texts in waiting.items():
        yield lang, b"\n".join(texts)


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with the sum of its counts."""
    every = np.concatenate(keys)
    order = np.argsort(every)
    every = every[order]
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(every)), bool), every[1:] != every[:-1]]))
    sums = np.add.reduceat(np.concatenate(counts)[order], starts) if len(starts) else np.empty(0, np.int64)
    return every[starts], sums.astype(np.int64)


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters over any number of keys.

    When there are more, all of them lose as much as the first that doesn't fit
    has, and those at zero go. A key's true count is at most its counter plus
    ``lost``, which stays below the sum of all counts divided by ``capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys.append(keys)
        self.counts.append(counts)
        self.waiting += len(keys)
        if self.waiting > 4 * self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts = merged(self.keys, self.counts)
        if len(keys) > self.capacity:
            cut = int(np.partition(counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += cut
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts, self.waiting = [keys], [counts], 0

    def at_least(self, n: int) -> np.ndarray:
        """Every key that may have been counted ``n`` times; none that was is missing."""
        self.merge()
        return self.keys[0][self.counts[0] + self.lost >= n]


def _summed(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Hashes and their counts, summed up as far as a task's memory allows."""
    keys, counts, held = [], [], 0

    def rows() -> Iterator[pa.RecordBatch]:
        pair, n = merged(keys, counts)
        for at in range(0, len(pair), BATCH_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(x[at : at + BATCH_ROWS]) for x in (pair, n)], ["pair", "n"])

    for hashes, n in found:
        keys.append(hashes.view(np.int64))
        counts.append(n)
        held += len(n)
        if held > MOST_PAIRS:
            pair, n = merged(keys, counts)
            keys, counts, held = [pair], [n], len(pair)
            if held > MOST_PAIRS // 2:
                yield from rows()
                keys, counts, held = [], [], 0
    if keys:
        yield from rows()


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and each pair of neighbouring words occurs in what the task reads."""

    def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = _Words()
        for lang, text in _chunks(batches):
            if len(words.numbers) > MOST_WORDS:
                words = _Words()
            numbers = words.read(text)[1]
            whole = (numbers[:-1] > 0) & (numbers[1:] > 0)
            yield np.unique(words.pairs(lang, numbers[:-1][whole], numbers[1:][whole]), return_counts=True)
            single, times = _seen(numbers)
            yield words.pairs(lang, 0, single), times

    return _summed(found())


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter holds each hash."""
    place = hashes % np.uint64(FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _likely_triples(words: _Words, bits: np.ndarray, lang: str, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each word starts a pair that passes the filter; where two such pairs follow each other, and the hashes of these three words."""
    hashes = words.pairs(lang, numbers[:-1], numbers[1:])
    pair = _passes(bits, hashes) & (numbers[:-1] > 0) & (numbers[1:] > 0)
    starts = np.flatnonzero(pair[:-1] & pair[1:])
    return pair, starts, words.triples(hashes[starts], numbers[starts + 2])


def _triple_counts(bits: np.ndarray):
    """How often three words in a row occur, if both of their pairs pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            words = _Words()
            for lang, text in _chunks(batches):
                if len(words.numbers) > MOST_WORDS:
                    words = _Words()
                yield np.unique(_likely_triples(words, bits, lang, words.read(text)[1])[2], return_counts=True)

        return _summed(found())

    return run


def _frequent_pairs(capacity: int, min_count: int):
    """The pairs that may reach ``min_count``, from one summary per part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            part, pair, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            order = np.argsort(part, kind="stable")
            starts = np.flatnonzero(np.diff(part[order], prepend=-1))
            for rows in np.split(order, starts[1:]) if len(order) else []:
                summaries.setdefault(int(part[rows[0]]), Summary(capacity)).add(pair[rows], n[rows].astype(np.int64))
        for summary in summaries.values():
            yield pa.RecordBatch.from_arrays([pa.array(summary.at_least(min_count))], ["pair"])

    return run


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each pair's place; the bitmaps are made on the executors and never exceed ``FILTER_BITS``."""
    place = F.pmod("pair", F.lit(FILTER_BITS))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    maps = pairs.groupBy((F.floor(place / 32768)).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")
    )
    for row in maps.toLocalIterator():
        start = row["block"] * 4096
        bits[start : start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _likely(counted: DataFrame, min_count: int, label: str) -> np.ndarray:
    """A filter that every hash in ``counted`` (``pair, n``) passes whose counts reach ``min_count``.

    There is one Misra-Gries summary per part of the hashes. Its capacity exceeds the
    part's mass divided by ``min_count``, so every frequent hash survives.
    """
    # No count needs to be told from min_count, so one pair can't fill a summary.
    counted = stored(counted.withColumn("n", F.least("n", F.lit(min_count))), label)
    mass = counted.agg(F.sum("n")).first()[0] or 0
    parts = 1 + mass // (min_count * COUNTERS)
    dealt = counted.select(F.pmod(F.xxhash64("pair"), F.lit(parts)).cast("int").alias("part"), "pair", "n")
    largest = dealt.groupBy("part").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0
    together = dealt.repartition(1 + parts // SUMMARIES, "part")
    return _pair_filter(together.mapInArrow(_frequent_pairs(1 + largest // min_count, min_count), "pair long"))


def _phrase_counts(bits: np.ndarray, max_words: int):
    """Exact counts of the words and pairs that pass the filter, of phrases all of whose triples do, and of all words.

    A phrase can't occur more often than any shorter one in it, so no frequent one is left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = _Words(), Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            left = iter(counts.items())
            while part := [*islice(left, BATCH_ROWS)]:
                langs, sizes, phrases = zip(*(key for key, _ in part))
                columns = [pa.array(langs), pa.array(sizes, pa.int32()), pa.array(phrases, pa.binary()), pa.array([n for _, n in part], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])

        for lang, text in _chunks(batches):
            if len(words.numbers) > MOST_WORDS:
                words = _Words()
            read, numbers = words.read(text)
            counts[lang, 0, b""] += int(np.count_nonzero(numbers))
            single, n = _seen(numbers)
            often = _passes(bits, words.pairs(lang, 0, single))
            first = np.zeros(len(words.numbers), np.int64)
            first[numbers] = np.arange(len(numbers))
            for start, times in zip(first[single[often]].tolist(), n[often].tolist()):
                counts[lang, 1, read[start]] += times
            pair, starts, hashes = _likely_triples(words, bits, lang, numbers)
            triple = np.zeros(len(numbers), bool)
            triple[starts[_passes(bits, hashes)]] = True
            own, starts = numbers, np.flatnonzero(pair)
            for size in range(2, max_words + 1):
                # Phrases are numbered anew at each length, so a longer one is a shorter one and a word.
                if size > 2:
                    starts = starts[starts + size <= len(numbers)]
                    starts = starts[triple[starts + size - 3]]
                keys = own[starts] << 32 | numbers[starts + size - 1]
                _, first, number, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
                for start, times in zip(starts[first].tolist(), n.tolist()):
                    counts[lang, size, b" ".join(read[start : start + size])] += times
                own = np.zeros(len(numbers), np.int64)
                own[starts] = number
            if len(counts) > MOST_WORDS:
                yield from rows()
                counts.clear()
        if counts:
            yield from rows()

    return run


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, words, phrase, n``: every phrase of 1 to ``max_words`` words found ``min_count`` times in a language.

    The first pass finds words and word pairs that may be frequent, the second
    three words in a row made of such pairs. The last pass counts exactly what is
    left: such words and pairs, and longer phrases made of such triples only. Rows
    with ``words = 0`` hold a language's number of words.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    bits = _likely(texts.mapInArrow(_pair_counts, "pair long, n long"), min_count, "pair-counts")
    # Nearly every task meets nearly every frequent phrase, so more tasks than keep the cores busy only hand on more rows.
    texts = texts.coalesce(TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism)
    if max_words > 2:
        bits = bits | _likely(texts.mapInArrow(_triple_counts(bits), "pair long, n long"), min_count, "triple-counts")
    counts = texts.mapInArrow(_phrase_counts(bits, max_words), "lang string, words int, phrase binary, n long")
    return (
        counts.groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= min_count) | (F.col("words") == 0))
    )


def _exact(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, absorb_percent: int = 100, top: int = TOP
) -> DataFrame:
    """Each language's ``top`` phrases by how much more often they occur than their parts would by chance.

    ``docs`` has ``lang`` and ``text``. A phrase is cut in two at every word; with
    ``a`` its count, ``l`` and ``r`` those of the two parts and ``n`` the
    language's number of words, the cut with the lowest ``1000 a n / (l r)``
    gives the score (rounded down; the earliest of equal cuts). Phrases that
    occur inside a longer one in at least ``absorb_percent`` of all cases go.
    Ties in score are broken by ``a``, then by the phrase's bytes.

    NULL texts are empty and a NULL language is ``und``. Repeated rows count each
    time. An empty table, or one without frequent phrases, gives an empty result.
    Scores are exact: products are taken with 38 digits.

    Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    counts = stored(frequent_phrases(docs, min_count, max_words), "phrases")
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    known = counts.where("words > 0")
    phrases = known.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    longer = phrases.where("words > 2")
    without_first = F.expr("substring(phrase, locate(' ', phrase) + 1)")
    without_last = F.expr("substring_index(phrase, ' ', words - 1)")
    inside = (
        longer.select("lang", without_first.alias("phrase"), "a")
        .union(longer.select("lang", without_last.alias("phrase"), "a"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("covered"))
    )
    whole = phrases.join(inside, ["lang", "phrase"], "left").where(
        F.col("covered").isNull() | (F.col("covered") * 100 < F.col("a") * absorb_percent)
    )
    cut = whole.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    products = scored.withColumns({"up": _exact(F.col("a")) * 1000 * _exact(F.col("total")), "down": _exact(F.col("l")) * _exact(F.col("r"))})
    lowest = F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r", "total")).alias("cut")
    best = products.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), F.col("score").cast("long").alias("score")
    )


def collocations_job(spark: SparkSession, base: str) -> DataFrame:
    """Collocations per language of the ``documents`` table."""
    return collocations(spark.read.parquet(table_path(base, "documents")))
