"""Highest inner products against all products in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.llm import vector_search
from chartlake.llm.vector_search import nearest_by_product, whole_components

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k, step=5):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = Counter()
    for at, (i, v) in enumerate(kept):
        if i % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for other, (j, w) in enumerate(kept) if other != at)
            out.update((i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1))
    return out


def found(spark, rows, k):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("values", whole_components("embedding", 64))
    return Counter(map(tuple, nearest_by_product(df, F.col("vec_id") % 5 == 0, k).select("query_id", "rank", "vec_id", "score").collect()))


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with copies, ties, other lengths and unusable values."""
    pick = random.Random(3)
    single = lambda: float(np.float32(pick.gauss(0, 0.13)))
    out = [(i, [single() for _ in range(12)], None) for i in range(900)]
    out += [(1000 + i, list(out[40][1]), "copy") for i in range(40)] + [out[5], out[5]]
    return [*out, (2000, None, None), (2005, [0.5, None], None), (2010, [float("nan")] * 12, None), (2015, [float("inf")], None),
            (None, [0.5] * 12, None), (2020, [], None), (2025, [0.5, -0.5], None), (2030, [1.0] * 15, None)]


def test_equals_all_products(spark, rows):
    assert found(spark, rows, 20) == brute_force(rows, 20)


def test_small_shards_are_merged(spark, rows, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", 15 * 50)
    monkeypatch.setattr(vector_search, "FIRST_VECTORS", 10)
    assert found(spark, rows, 3) == brute_force(rows, 3)


def test_fewer_vectors_than_wanted(spark):
    rows = [(0, [0.5, 0.25], None), (3, [0.1, 0.1], None), (4, [-0.1, 0.1], None)]
    assert found(spark, rows, 20) == brute_force(rows, 20)
    assert found(spark, rows[:1], 20) == found(spark, [], 20) == Counter()


def test_pruning_keeps_exact_results():
    pick = np.random.default_rng(4)
    vectors = pick.integers(-30, 30, (3000, 24))
    own = np.arange(0, 3000, 50)
    for size in (1, 2**40):  # the second needs whole numbers beyond floating point
        at, vector, score = vector_search.best_products(vectors[own] * size, vectors * size, own, np.arange(3000), 7)
        products = (vectors[own].astype(object) * size) @ (vectors.T.astype(object) * size)
        want = [(q, v) for q in range(len(own)) for v in sorted((v for v in range(3000) if v != own[q]), key=lambda v: (-products[q, v], v))[:7]]
        assert list(zip(at.tolist(), vector.tolist())) == want
        assert score.tolist() == [products[q, v] for q, v in want]
