"""Vector operators against brute force, on small vectors made up for the tests."""


import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import pivot_search
from kestrel.llm.hard_negatives import Mining, hard_negatives
from kestrel.llm.pivot_search import nearest_vectors

ROWS = "vec_id long, embedding array<float>, label int, score string"


def made(n, width, seed, centres=12):
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=(centres, width))
    vectors = (middle[rng.integers(0, centres, n)] + rng.normal(scale=0.3, size=(n, width))).astype(np.float32)
    vectors[: n // 8] = vectors[0]  # many equal vectors, so that scores tie
    rows = [(i, v.tolist(), int(rng.integers(0, 4)), "mine") for i, v in enumerate(vectors)]
    odd = [(n, None, 1, "x"), (n + 1, [None] + [1.0] * (width - 1), 1, "x"), (n + 2, [float("nan")] * width, 1, "x"), (n + 3, [], 1, "x"),
           (None, [1.0] * width, 1, "x"), (n + 4, [2.0], None, "x"), (-20, [1.5] * width, 2, "x"), rows[3], rows[20]]
    return rows, odd


def brute(rows):
    width = max(len(v) for _, v, *_ in rows if v)
    good = {i: (np.array([*v, *[0] * (width - len(v))], float), label) for i, v, label, _ in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    return {i: (np.floor(v * 256).astype(np.int64), label) for i, (v, label) in good.items()}


@pytest.mark.parametrize("annulus", [16_384, 60])
def test_nearest_vectors(spark, monkeypatch, annulus):
    monkeypatch.setattr(pivot_search, "ANNULUS", annulus)
    monkeypatch.setattr(pivot_search, "QUERIES", annulus // 4)
    rows, odd = made(1500, 8, 5)
    df = spark.createDataFrame(rows + odd, ROWS)
    got = {}
    for r in nearest_vectors(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    known = brute(rows + odd)
    want = {}
    for q in known:
        if q % 20 == 0:
            best = sorted((-int(known[q][0] @ v), i) for i, (v, _) in known.items() if i != q)[:5]
            want[q] = [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert {q: sorted(x) for q, x in got.items()} == want


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(20, [1.0, 2.0], 0, ""), (1, [0.5, 0.5], 1, ""), (40, None, 1, "")], ROWS)
    assert [tuple(r) for r in nearest_vectors(df, F.col("vec_id") == 20).collect()] == [(20, 1, 1, 256 * 128 + 512 * 128)]
    for none in (df.limit(0), df.where("vec_id = 40"), df.where("vec_id = 20")):
        assert nearest_vectors(none, F.lit(True)).count() == 0
        assert hard_negatives(none, F.lit(True)).count() == 0


def test_hard_negatives(spark):
    rows, odd = made(900, 6, 8, centres=3)
    df = spark.createDataFrame(rows + odd, ROWS)
    got = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0, Mining(3, 4, 20, 95)).collect())
    known = {i: x for i, x in brute(rows + odd).items() if x[1] is not None}
    want = []
    for a, (vector, label) in known.items():
        if a % 10 == 0:
            ranked = sorted((-int(vector @ v), i, own == label) for i, (v, own) in known.items() if i != a)
            for ps, p, _ in [x for x in ranked if x[2]][:3]:
                fit = [(n, ns) for ns, n, same in ranked if not same and 20 * -ps <= 100 * -ns <= 95 * -ps][:4]
                want += [(a, p, k + 1, n, -ps, -ns) for k, (n, ns) in enumerate(fit)]
    assert got == sorted(want) and len(want) > 500
