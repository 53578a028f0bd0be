"""Vector search against all inner products."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxspark.llm import nearest_vectors
from fxspark.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain(rows, k, is_query):
    ok = [(i, v) for i, v, _ in rows if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    whole = [(i, [int(np.floor(float(np.float32(x)) * 256)) for x in v]) for i, v in ok]
    out = []
    for query, q in whole:
        if is_query(query):
            found = sorted((-sum(a * b for a, b in zip(q, v, strict=False)), i) for i, v in whole if i != query)
            out += [(query, rank, i, -score) for rank, (score, i) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [8192, 4])
def test_search_equals_all_products(spark, monkeypatch, at_once):
    monkeypatch.setattr(nearest_vectors, "QUERIES_AT_ONCE", at_once)
    pick = random.Random(3)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(10)], "x") for i in range(200)]
    # Many equal vectors, so that ties reach far beyond the best five.
    rows += [(i, rows[0][1], "x") for i in range(200, 300)]
    rows += [(300, None, "x"), (301, [1.0, None], "x"), (302, [float("nan")] * 10, "x"), (303, [float("inf")], "x")]
    rows += [(310, [], "x"), (320, [0.5], "x"), (None, [1.0] * 10, "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(map(tuple, nearest(df, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain(rows, 5, lambda i: i % 10 == 0)


def test_search_with_few_or_no_vectors(spark):
    rows = [(0, [1.0, 2.0], "x"), (1, [1.0, -2.0], "x"), (2, [0.0, 1.0], "x")]
    got = sorted(map(tuple, nearest(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()))
    assert got == plain(rows, 5, lambda i: True) and len(got) == 6
    assert nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    assert nearest(spark.createDataFrame(rows, SCHEMA), F.lit(False)).collect() == []
