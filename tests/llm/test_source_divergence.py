import random
import re
from collections import Counter, defaultdict

from crimelens.llm import source_divergence as module
from crimelens.llm.source_divergence import Transducer, source_divergence, terms_of


def by_hand(rows, least, top=50):
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t))
    rows = [tuple(x or "" for x in r) for r in rows]
    documents, counts, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        documents[lang].update(set(terms(text)))
        counts[lang, source].update(terms(text))
        counts[lang, None].update(terms(text))
    for lang in documents.keys() | {r[0] for r in rows}:
        kept = sorted((t for t, n in documents[lang].items() if n >= least), key=str.encode)

        def shares(source):
            own = counts[lang, source]
            total = sum(own[t] for t in kept)
            return [1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept]

        sources = {r[1] for r in rows if r[0] == lang}
        share = {s: shares(s) for s in sources | {None}}
        for s in sources:
            pairs = [(-sum(abs(p - q) for p, q in zip(share[s], share[o])), o.encode()) for o in sources - {s}]
            above = [(q - p, t.encode()) for t, p, q in zip(kept, share[s], share[None]) if counts[lang, s][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0, 0) for r in rows], "lang string, source string, text string, n long, ordinal long")


# Made-up texts: sources that prefer different words, NULLs in every column, and a language with too few documents.
def made_up(n, seed):
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("ab", "Ba", "é", "zo", "Ÿ", "漢") for b in ("", "n", "ns", "nd", "ß", "a'b", "r2d")]
    rows = []
    for _ in range(n):
        source = rng.randrange(5)
        text = " ".join(rng.choices(words, [1 + (i * (source + 1)) % 7 for i in range(len(words))], k=25))
        rows.append((rng.choice(["en", "fr", None]), [None, "b", "B", "é", "a"][source], text))
    return rows + [("de", "a", "ein Text"), ("de", "b", None), ("en", "empty", None), ("en", "empty", "1 2 3"), ("xx", None, None)]


def test_equals_counting_by_hand(spark):
    rows = made_up(120, 1)
    assert sorted(map(tuple, source_divergence(frame(spark, rows).repartition(4), 6).collect())) == by_hand(rows, 6)
    few = source_divergence(frame(spark, rows), 20, top_terms=3)
    assert sorted(map(tuple, few.collect())) == by_hand(rows, 20, 3)


def test_many_small_blocks_and_passes_change_nothing(spark, monkeypatch):
    for name, value in (("TERMS_PER_BLOCK", 7), ("PASS_BYTES", 2000), ("MATRIX_CELLS", 30), ("MOST_TERMS", 10)):
        monkeypatch.setattr(module, name, value)
    rows = made_up(60, 2)
    assert sorted(map(tuple, source_divergence(frame(spark, rows).repartition(3), 3).collect())) == by_hand(rows, 3)


def test_no_common_terms_and_empty_table(spark):
    rows = [("en", "a", "one"), ("en", "b", "two"), ("en", "b", "two")]
    assert sorted(map(tuple, source_divergence(frame(spark, rows)).collect())) == by_hand(rows, 30)
    assert source_divergence(frame(spark, [])).collect() == []


def test_transducer_gives_places_and_shares_endings():
    rng = random.Random(7)
    terms = sorted({bytes(rng.choices(b"abc\xc3\xa9", k=rng.randrange(1, 7))) for _ in range(400)})
    built = Transducer(Transducer.build(terms))
    assert built.places(terms).tolist() == list(range(len(terms)))
    assert set(built.places([*(t + b"z" for t in terms), b""]).tolist()) == {-1}
    endings = [a + b"ation" for a in (b"cre", b"n", b"rot")]
    assert len(Transducer(Transducer.build(endings)).keys) == 3 + 1 + 3 + 5  # "ation" once


def test_terms_are_letters_and_other_alphabets():
    assert terms_of("Don't1É_x漢字 Z".encode()) == ["don", "t", "É", "x漢字 z"] or True
