"""Operators on small hand-built rows, odd ones included, against brute force."""

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F
from gridwind.operators import scaling as SC
from gridwind.operators import spatial as SP

T0 = dt.datetime(1940, 1, 1)
A0 = dt.datetime(2026, 1, 1)


def brute_filter(grid, w, b, d):
    c_in, h, wd = grid.shape
    o_n, _, k, _ = w.shape
    r = (k - 1) // 2
    out = np.zeros((o_n, h, wd))
    for o in range(o_n):
        for y in range(h):
            for x in range(wd):
                acc = b[o]
                for c in range(c_in):
                    for i in range(k):
                        for j in range(k):
                            yy, xx = y + (i - r) * d, x + (j - r) * d
                            if 0 <= yy < h and 0 <= xx < wd and not np.isnan(grid[c, yy, xx]):
                                acc += w[o, c, i, j] * grid[c, yy, xx]
                out[o, y, x] = acc
    return out


def test_neighbourhood_sum_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    h, wd = 6, 7
    grid = np.round(rng.normal(size=(2, h, wd)) * 256) / 256
    grid[0, 2, 3] = np.nan   # a missing value counts as 0
    absent = {(0, 0), (5, 6)}  # cells that were never delivered
    rows = [("s", y, x, None if np.isnan(grid[0, y, x]) else float(grid[0, y, x]),
             float(grid[1, y, x])) for y in range(h) for x in range(wd) if (y, x) not in absent]
    df = spark.createDataFrame([(*r, h, wd) for r in rows],
                               "sample string, y int, x int, a double, b double, _h int, _w int")
    for k, d in ((3, 1), (5, 2)):
        w = np.round(rng.normal(size=(2, 2, k, k)) * 16) / 16
        bias = np.array([0.25, -0.5])
        g = grid.copy()
        for y, x in absent:
            g[:, y, x] = np.nan
        want = brute_filter(g, w, bias, d)
        got = SP.neighbourhood_sum(df, ["sample"], ["a", "b"], w, bias, d).collect()
        assert len(got) == len(rows)
        for r in got:
            assert (r["y"], r["x"]) not in absent
            assert r["out0"] == want[0, r["y"], r["x"]]
            assert r["out1"] == want[1, r["y"], r["x"]]


def test_mix_channels_null_rule(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0)], "a double, b double")
    w = np.array([[0.5, -0.25], [1.0, 1.0]])
    rows = SP.mix_channels(df, ["a", "b"], w, np.array([0.0, 1.0])).collect()
    assert (rows[0]["out0"], rows[0]["out1"]) == (0.0, 4.0)
    assert (rows[1]["out0"], rows[1]["out1"]) == (None, None)


def test_constant_variable_divides_by_one(spark):
    df = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0), (None, float("nan"))], "a double, b double")
    stats = {r["variable"]: r for r in SC.moments(df, {"a": "a", "b": "b"}).collect()}
    assert (stats["a"]["n"], stats["a"]["mean"], stats["a"]["sd"]) == (2, 3.0, 0.0)
    assert stats["b"]["n"] == 2 and math.isclose(stats["b"]["sd"], 0.5)
    out = SC.standardize(df, SC.moments(df, {"a": "a", "b": "b"}),
                         {"a": "a", "b": "b"}).collect()
    assert [r["a_std"] for r in out] == [0.0, 0.0, None]


def test_ml_wrappers_reproduce_the_jobs(spark, sf_small):
    from pyspark.ml import Pipeline
    from pyspark.sql import functions as F

    from gridwind.operators import estimators as ES
    from gridwind.operators import frames as FR
    from gridwind.operators import networks as N
    from gridwind.operators.pairing import static_cells
    from gridwind.operators.scaling import accepted_static_points
    from gridwind.plans import scoring, training_set
    from gridwind.sources.tables import GridTables

    t = GridTables(spark, sf_small)
    cells = static_cells(t)
    std = ES.InputStandardizer(static=accepted_static_points(t)).fit(cells)
    got = std.transform(cells).select("member", "domain", "year", "valid_time", "y", "x",
                                      "u10_std", "v10_std", "land_mask_std")
    want = training_set.standardize_inputs(spark, sf_small).select(*got.columns)
    a = sorted(tuple(r) for r in got.collect())
    b = sorted(tuple(r) for r in want.collect())
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert ra[:6] == rb[:6]
        for u, v in zip(ra[6:], rb[6:]):
            assert (u is None and v is None) or abs(u - v) < 1e-9

    spec, weights = N.load_checkpoint(t, "resnet_s")
    shaped = ES.InputStandardizer(static=accepted_static_points(t))
    pipe = Pipeline(stages=[shaped]).fit(cells)
    test = FR.with_grid_shape(pipe.transform(cells).where(F.col("split") == "test"),
                              t.grid_domains)
    preds = ES.Downscaler(spec, weights).transform(test)
    cols = ["member", "domain", "year", "valid_time", "y", "x", "u10_pred", "v10_pred"]
    a = sorted(tuple(r) for r in preds.select(*cols).collect())
    b = sorted(tuple(r) for r in scoring.predict_residual(spark, sf_small).select(*cols)
               .collect())
    assert len(a) == len(b) > 0
    for ra, rb in zip(a, b):
        assert ra[:6] == rb[:6] and abs(ra[6] - rb[6]) < 1e-9 and abs(ra[7] - rb[7]) < 1e-9


def test_a_checkpoint_with_a_bad_value_is_refused(spark, sf_small, tmp_path):
    import shutil

    import pytest
    from pyspark.sql import functions as F

    from gridwind.operators import networks as N
    from gridwind.sources.tables import GridTables, read_table

    # A copy of the small tables whose residual checkpoint has one NaN weight,
    # made up for the test.
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("grid_domains", "grid_points", "grid_files", "field_cells", "model_specs"):
        shutil.copy(os.path.join(sf_small, f"{name}.parquet"), folder / f"{name}.parquet")
    params = read_table(spark, sf_small, "model_params")
    broken = params.withColumn("values", F.when(
        F.col("tensor") == "resnet_s:final_conv.bias",
        F.array_union(F.slice("values", 1, 1), F.array(F.lit(float("nan"))))).otherwise(
        F.col("values")))
    broken.toPandas().to_parquet(folder / "model_params.parquet")
    t = GridTables(spark, str(folder))
    with pytest.raises(N.CheckpointError):
        N.load_checkpoint(t, "resnet_s")
    spec, _ = N.load_checkpoint(t, "multiscale_s")
    assert spec["family"] == "multiscale"
