from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crimelens.llm.sharding import kd_shards


def deal(spark, rows, **how):
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int, shard int")
    return kd_shards(docs, {"source": F.col("source"), "length": F.col("n")}, F.col("n"), **how).collect()


def check(found, shards):
    """Slots run from 0 without gaps; returns the bytes of every shard."""
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        assert 0 <= r.shard < shards
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return [sizes[s] for s in range(shards)]


@pytest.mark.parametrize("shards", [1, 7, 16])
def test_shards_are_nearly_equal_with_a_hot_source(spark, shards):
    rows = [(i, "hot" if i % 3 else f"s{i % 11}", 1 + i * i % 97, 0) for i in range(3000)]
    found = deal(spark, rows, shards=shards)
    assert sorted(r.doc_id for r in found) == list(range(3000))
    sizes = check(found, shards)
    assert max(sizes) - min(sizes) <= 2 * 97


def test_one_value_for_all_rows_is_still_divided(spark):
    sizes = check(deal(spark, [(i, "s", 10, 0) for i in range(800)], shards=8), 8)
    assert max(sizes) - min(sizes) <= 20


def test_the_number_of_shards_follows_the_target_size(spark):
    sizes = check(deal(spark, [(i, f"s{i % 5}", 10, 0) for i in range(1000)], target_bytes=1000), 10)
    assert max(sizes) <= 1020


def test_like_metadata_stays_together(spark):
    found = deal(spark, [(i, f"s{i % 4}", 10, 0) for i in range(400)], shards=4)
    places = defaultdict(set)
    for r in found:
        places[r.doc_id % 4].add(r.shard)
    assert sum(map(len, places.values())) <= 8


def test_odd_rows(spark):
    rows = [(1, None, None, 0), (None, None, 5, 0), (2, "a", 3, 0), (2, "a", 3, 0)]
    found = deal(spark, rows, shards=6)
    assert len(found) == 4
    check(found, 6)
    assert deal(spark, [], shards=6) == []
    with pytest.raises(ValueError):
        deal(spark, rows)
