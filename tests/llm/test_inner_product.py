import math
import random

import pytest
from pyspark.sql import functions as F

from crimelens.llm import inner_product
from crimelens.llm.inner_product import top_inner_products

SCHEMA = "vec_id long, embedding array<float>"


def by_hand(rows, k):
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    out = []
    for q, a in whole:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)
            out += [(q, n, i, -s) for n, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("head", [4, 2048])
@pytest.mark.parametrize("per_pass", [30, 8192])
def test_equals_all_products(spark, monkeypatch, head, per_pass):
    monkeypatch.setattr(inner_product, "HEAD_VECTORS", head)
    monkeypatch.setattr(inner_product, "QUERIES_PER_PASS", per_pass)
    rng = random.Random(7)
    # Few distinct values, so that many scores tie; halves are exact as float.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.5, 0.25]) * (8 if i % 17 == 0 else 1) for _ in range(24)]) for i in range(400)]
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 7)


def test_unusable_vectors_take_no_part(spark):
    good = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.5])]
    bad = [(5, None), (6, [1.0, None]), (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, []), (10, [1.0]), (None, [1.0, 1.0])]
    found = top_inner_products(spark.createDataFrame(good + bad, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(good, 20)


def test_empty_table_and_single_row(spark):
    for rows in ([], [(5, [1.0])], [(1, [1.0]), (2, [1.0])]):
        assert top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
