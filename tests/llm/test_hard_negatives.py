import math

import numpy as np
from pyspark.sql import functions as F

from gridwind.llm import hard_negatives
from gridwind.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _expected(rows, every):
    """The same search by a plain loop over all rows."""
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], k) for i, v, k, _ in rows
            if k is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, v, label in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, k) for i, w, k in rows
                        if i != a and len(v) == len(w))
        for p, i, _ in [x for x in scored if x[2] == label][:5]:
            hard = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p]
            out += [(a, i, n + 1, j, -p, -s) for n, (s, j, _) in enumerate(hard[:5])]
    return sorted(out)


def _rows(n, seed=3):
    rng = np.random.default_rng(seed)
    centers = rng.standard_normal((3, 20))
    x = centers[rng.integers(0, 3, n)] + 0.6 * rng.standard_normal((n, 20))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return [(i, v.tolist(), int(k), "clash") for i, (v, k) in enumerate(zip(x, rng.integers(0, 4, n)))]


def test_negatives_equal_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "ROWS", 50)
    rows = _rows(400)
    # Copies that tie, and rows that take no part or have another length.
    rows += [(400 + i, rows[0][1], i % 4, None) for i in range(40)]
    rows += [(450, None, 1, None), (460, [], 1, None), (470, [1.0, None], 1, None),
             (480, [math.nan] * 20, 1, None), (490, [math.inf] * 20, 1, None), (500, rows[5][1], None, None),
             (510, [0.5, 0.5], 1, None), (511, [0.5, 0.25], 1, None), (512, [0.5, 0.25], 2, None),
             (520, [0.0] * 20, 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, mine_negatives(docs, F.col("vec_id") % 10 == 0).collect()))
    assert len(got) > 300 and got == _expected(rows, 10)


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    for size in (3, 16, 37):
        x, y = (np.floor(256 * rng.standard_normal((30, size))) for _ in range(2))
        one, two = (np.hstack([part for k in hard_negatives.SEGMENTS
                               for part in hard_negatives.summaries(v, k)]) for v in (x, y))
        for level in range(len(hard_negatives.SEGMENTS)):
            low, high = hard_negatives._bounds(one, two, level, size)
            assert (low <= x @ y.T).all() and (x @ y.T <= high).all()


def test_no_anchors_and_no_rows(spark):
    docs = spark.createDataFrame(_rows(5), SCHEMA)
    assert mine_negatives(docs, F.lit(False)).collect() == []
    assert mine_negatives(docs.limit(0), F.lit(True)).collect() == []
