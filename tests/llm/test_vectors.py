import numpy as np

from gridwind.llm.vectors import similar_vectors

from .test_near_copies import _groups


def test_links_and_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(30):
        center, label = rng.standard_normal(64), int(rng.integers(3))
        rows += [((center + rng.standard_normal(64) * s).tolist(), label)
                 for s in rng.uniform(0.05, 0.35, rng.integers(1, 25))]
    rows += [rows[0], rows[0], rows[5], (None, 1), ([0.0] * 64, 1), (rows[0][0], None),
             ([float("nan")] * 64, 1), ([float("inf"), *[1.0] * 63], 1), ([None, *[1.0] * 63], 1)]
    proper = len(rows) - 6
    x = np.array([v for v, _ in rows[:proper]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([k for _, k in rows[:proper]])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    want = _groups(len(rows), np.argwhere(near).tolist())
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(
        [(i, v, k) for i, (v, k) in enumerate(rows)],
        "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[i].n_links for i in range(len(rows))] == [*near.sum(axis=1), *[0] * 6]
    assert [got[i].component_id for i in range(len(rows))] == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_vectors(empty).collect() == []
