import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crimelens.llm.packing import best_boundaries, pack_batches


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())


@pytest.mark.parametrize("seed", range(20))
def test_bounds_pad_no_more_than_any_other_choice(seed):
    rng = random.Random(seed)
    histogram = {rng.randrange(40): rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))}
    lengths, buckets = sorted(histogram), rng.randrange(1, 5)
    found = best_boundaries(histogram, buckets)
    assert found == sorted(set(found)) and len(found) <= buckets and found[-1] == lengths[-1]
    choices = [c for k in range(1, buckets + 1) for c in combinations(lengths, k) if c[-1] == lengths[-1]]
    assert padding(histogram, found) == min(padding(histogram, c) for c in choices)


def test_every_token_is_in_one_place_of_a_full_batch(spark):
    rng = random.Random(5)
    sizes = {i: rng.choice([0, 3, 17, 64, 65, 200, 1000]) for i in range(400)}
    docs = spark.createDataFrame([(i, n, 0) for i, n in sizes.items()], "doc_id long, n long, length int")
    found = pack_batches(docs, F.col("n"), max_length=64, buckets=3, batch_tokens=256).collect()
    pieces, batches = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append((r.first_token, r.length))
        batches[r.bucket_length, r.batch].append(r.place)
        assert r.length <= r.bucket_length <= 64
    for i, n in sizes.items():
        assert [t for first, length in sorted(pieces[i]) for t in range(first, first + length)] == list(range(n))
    assert len({b for b, _ in batches}) <= 3
    for (bucket, number), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        last = number == max(n for b, n in batches if b == bucket)
        assert last or len(places) == 256 // max(bucket, 1)
        assert len(places) * bucket <= 256


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, 5)], "doc_id long, n long")
    found = pack_batches(docs, F.col("n")).collect()
    assert sorted((r.doc_id or 0, r.length) for r in found) == [(0, 5), (1, 0), (1, 0)]
    assert pack_batches(docs.limit(0), F.col("n")).collect() == []
    with pytest.raises(ValueError):
        pack_batches(docs, F.col("n"), max_length=10, batch_tokens=5)
