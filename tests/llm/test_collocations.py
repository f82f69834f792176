import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from crimelens.llm import collocations as module
from crimelens.llm.collocations import Summary, collocations


def by_hand(rows, least, max_words=5, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        covered = {
            (q[i : i + n], b) for q, b in often.items() for n in range(2, len(q)) for i in range(len(q) - n + 1)
        }
        scored = []
        for phrase, a in often.items():
            if (phrase, a) in covered:
                continue
            cuts = []
            for k in range(1, len(phrase)):
                left, right = found[phrase[:k]], found[phrase[k:]]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, n long")


# Made-up texts: a few words in every order, so that phrases overlap, nest and tie.
def made_up(n, seed=3):
    rng = random.Random(seed)
    words = ["the", "The", "old", "mill", "ÉTÉ", "été", "river", "a", "a", "x" * 70, " "]
    ends = [" ", "  ", "\t", ". ", ",", "\n", "; ", "\r\n"]
    join = lambda: "".join(w for _ in range(30) for w in (rng.choice(words), rng.choices(ends, [20, 1, 1, 1, 1, 1, 1, 1])[0]))
    rows = [(rng.choice(["en", "fr", None]), join()) for _ in range(n)]
    return rows + [("en", None), (None, ""), ("de", "one short text"), ("en", "new york city hall " * 40)] + [("en", "New York")] * 9


def test_equals_counting_everything(spark):
    rows = made_up(60)
    got = collocations(frame(spark, rows).repartition(5), min_count=8)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 8)
    few = collocations(frame(spark, rows), min_count=8, max_words=3, top=4)
    assert sorted(map(tuple, few.collect())) == by_hand(rows, 8, 3, 4)


def test_small_summaries_lose_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(module, "COUNTERS", 2)
    monkeypatch.setattr(module, "CHUNK_BYTES", 500)
    monkeypatch.setattr(module, "MOST_PAIRS", 20)
    monkeypatch.setattr(module, "MOST_WORDS", 15)
    rows = made_up(40, seed=4)
    assert sorted(map(tuple, collocations(frame(spark, rows).repartition(3), min_count=12).collect())) == by_hand(rows, 12)


def test_nothing_frequent_and_empty_table(spark):
    assert collocations(frame(spark, [("en", "a few words"), ("en", None)])).collect() == []
    assert collocations(frame(spark, [])).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    big = spark.range(1).select(F.lit(9_000_000_000_000_000).alias("x"))
    up = module._exact(F.col("x")) * 1000 * module._exact(F.col("x") + 7)
    down = module._exact(F.col("x") - 1) * module._exact(F.lit(3))
    row = big.select(up.alias("up"), down.alias("down")).selectExpr("up div down as q").first()
    x = 9_000_000_000_000_000
    assert row["q"] == 1000 * x * (x + 7) // ((x - 1) * 3)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(100, 5000, 20_000), np.repeat([1, 2, 3], 400)])
    rng.shuffle(keys)
    summary = Summary(len(keys) // 300 + 1)
    for part in np.array_split(keys, 40):
        summary.add(*np.unique(part, return_counts=True))
    kept = summary.at_least(300)
    assert {1, 2, 3} <= set(kept.tolist()) and len(kept) <= summary.capacity and summary.lost < 300


def test_phrases_of_rare_triples_are_not_handed_on(spark, monkeypatch):
    # Made-up text: each pair of its eight words is frequent, and no three words in a row are.
    rng = random.Random(5)
    text = " ".join(rng.choice("abcdefgh") for _ in range(20_000)) + "\n" + "new york city hall\n" * 100
    texts = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text.encode()])], ["lang", "text"])
    count = lambda run, label: module._likely(spark.createDataFrame(pa.Table.from_batches(run(iter([texts])))), 100, label)
    bits = count(module._pair_counts, "pairs")
    bits = bits | count(module._triple_counts(bits), "triples")
    monkeypatch.setattr(module, "BATCH_ROWS", 10)
    found = [*module._phrase_counts(bits, 5)(iter([texts]))]
    assert max(len(batch) for batch in found) == 10
    longer = {r["phrase"] for batch in found for r in batch.to_pylist() if r["words"] > 2}
    assert longer == {b"new york city", b"york city hall", b"new york city hall"}
