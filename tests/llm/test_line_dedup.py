import hashlib
import random
from collections import defaultdict

import numpy as np

from crimelens.llm.line_dedup import CuckooFilter, add_documents, drop_repeated_lines, index_lines, remove_documents, repeated_lines, without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LONG = "a line that is long enough to count"

# Made-up rows: padded and upper-cased copies, short lines, accents, carriage returns, NULL and empty texts, a repeated row.
ROWS = [
    (1, f"{LONG}\nonly here, and long enough too\nshort"),
    (2, f"\t{LONG.upper()}  \r\nshort\n{LONG}"),
    (3, f"short\n{LONG}\n{LONG}\n"),
    (4, "twice is not yet often enough"), (5, "twice is not yet often enough"),
    (6, "é" * 19), (7, "é" * 19), (8, "é" * 19), (9, "é" * 20), (10, "é" * 20), (11, "é" * 20), (12, "É" * 20),
    (13, None), (14, ""), (15, "\n\n"), (16, "x" * 300_000), (17, "X" * 300_000), (18, " " + "x" * 300_000),
    (19, "the same row, three times over"), (19, "the same row, three times over"), (19, "the same row, three times over"),
]


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def by_hand(rows, counted=None):
    holders = defaultdict(set)
    for doc, text in rows if counted is None else counted:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, last_doc long")


def test_lines_go_from_all_but_the_last_document(spark):
    assert sorted(map(tuple, drop_repeated_lines(frame(spark, ROWS)).collect())) == by_hand(ROWS)


def test_rows_without_id_keep_their_lines_and_empty_tables_work(spark):
    rows = [(None, LONG)] * 3 + [(1, LONG), (2, LONG)]
    assert {r["n_dropped"] for r in drop_repeated_lines(frame(spark, rows)).collect()} == {0}
    assert drop_repeated_lines(frame(spark, [])).collect() == []


def test_documents_can_be_added_and_taken_out_again(spark):
    rng = random.Random(5)
    lines = [f"line number {i} of the made-up text" for i in range(12)]
    docs = [(d, "\n".join(rng.choices(lines, k=3))) for d in range(30)]
    first, later = docs[:12], docs[12:]
    state = lambda index: sorted(map(tuple, index.counts.collect()))
    before = index_lines(frame(spark, first), shards=3)
    both = add_documents(before, frame(spark, later + first[:2]))
    assert state(both) == state(index_lines(frame(spark, docs), shards=3))
    assert sorted(map(tuple, without_repeated_lines(both, frame(spark, docs)).collect())) == by_hand(docs)
    after = remove_documents(both, frame(spark, later))
    assert state(after) == state(before)
    assert sorted(map(tuple, without_repeated_lines(after, frame(spark, first)).collect())) == by_hand(first)
    nobody = remove_documents(after, frame(spark, first))
    assert state(nobody) == [] and repeated_lines(nobody, both.references).collect() == []


def test_filter_forgets_what_it_is_told_to():
    values = [int.from_bytes(hashlib.md5(str(i).encode()).digest()[:8], "little") for i in range(5000)]
    table = CuckooFilter.for_values(len(values))
    assert all(table.add(v) for v in values) and table.add(values[0])
    counts = table.count(np.array(values, np.uint64))
    assert counts.min() >= 1 and counts[0] >= 2
    assert all(table.remove(v) for v in values[1:])
    left = table.count(np.array(values, np.uint64))
    assert left[0] == 2 and left.sum() <= 8 and sum(map(bool, table.slots)) == 2


def test_full_filter_refuses_and_keeps_what_it_has():
    table = CuckooFilter.for_values(1)
    values = [int.from_bytes(hashlib.md5(str(i).encode()).digest()[:8], "little") for i in range(50)]
    held = [v for v in values if table.add(v)]
    assert len(held) < 50 and table.count(np.array(held, np.uint64)).min() >= 1
