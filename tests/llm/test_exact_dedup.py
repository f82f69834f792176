import hashlib
from collections import defaultdict

import pytest

from crimelens.llm.exact_dedup import exact_duplicates, with_groups

# Made-up rows: case variants, accents, NULL and empty texts, and repeated rows.
ROWS = [
    (1, "Same text"), (2, "same TEXT"), (3, "same text "), (4, "É"), (5, "é"), (6, None), (7, ""), (8, " "),
    (9, "x" * 200_000), (10, "X" * 200_000), (11, "alone"), (11, "alone"), (12, "line\nbreak"), (13, "LINE\nBREAK"),
]


def by_hand(rows, pick):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lower(text)].append(doc_id)
    return sorted(
        (i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )


@pytest.mark.parametrize("keep,pick", [("min", min), ("max", max)])
def test_groups_equal_those_found_by_hand(spark, keep, pick):
    found = exact_duplicates(spark.createDataFrame(ROWS, "doc_id long, text string"), keep=keep)
    assert sorted(map(tuple, found.collect())) == by_hand(ROWS, pick)


def test_columns_of_the_same_names_do_not_disturb(spark):
    docs = spark.createDataFrame([(1, "a", "x", 5), (2, "A", "y", 6)], "doc_id long, text string, normal string, keep_id int")
    assert sorted((r.doc_id, r.keep_id) for r in exact_duplicates(docs).collect()) == [(1, 1), (2, 1)]


def test_a_row_without_an_id_gives_way_to_one_with(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(docs).collect()} == {(None, 3, False), (3, 3, True), (None, None, True)}


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_more_groups_than_may_be_broadcast(spark):
    rows = [(n, "hot") for n in range(20)] + [(20, "a"), (21, "a"), (22, "b"), (23, "b"), (24, "alone")]
    groups = spark.createDataFrame([("hot", 0, 20), ("a", 20, 2), ("b", 22, 2)], "text_sha256 string, keep_id long, group_size long")
    found = with_groups(spark.createDataFrame(rows, "doc_id long, text_sha256 string"), groups, max_rows=2)
    first = {"hot": 0, "a": 20, "b": 22}
    assert sorted((r.doc_id, r.keep_id) for r in found.collect()) == [(n, first.get(t)) for n, t in rows]
