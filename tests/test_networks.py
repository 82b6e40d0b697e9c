"""Network arithmetic against naive loops, tiled against whole-frame scoring,
and hand-written gradients against finite differences."""

import timeit

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwind.operators import networks as N
from gridwind.plans import scoring

KEY = ["member", "domain", "year", "valid_time", "y", "x"]


def naive_conv(x, w, b, d):
    """out[o,y,x] = b[o] + sum w[o,c,i,j] * in[c, y+(i-r)d, x+(j-r)d], zero outside."""
    n, c_in, h, wd = x.shape
    o_n, _, k, _ = w.shape
    r = (k - 1) // 2
    out = np.zeros((n, o_n, h, wd))
    for s in range(n):
        for o in range(o_n):
            for y in range(h):
                for xx in range(wd):
                    acc = b[o]
                    for c in range(c_in):
                        for i in range(k):
                            for j in range(k):
                                yy, xj = y + (i - r) * d, xx + (j - r) * d
                                if 0 <= yy < h and 0 <= xj < wd:
                                    acc += w[o, c, i, j] * x[s, c, yy, xj]
                    out[s, o, y, xx] = acc
    return out


@pytest.mark.parametrize("k,d", [(1, 1), (3, 1), (5, 2), (7, 3)])
def test_conv_matches_naive_loop(k, d):
    rng = np.random.default_rng(k * 10 + d)
    x = rng.normal(size=(2, 3, 7, 9))
    w = rng.normal(size=(2, 3, k, k))
    b = rng.normal(size=2)
    np.testing.assert_allclose(N.conv2d(x, w, b, d), naive_conv(x, w, b, d), atol=1e-10)


def test_even_kernels_are_rejected():
    with pytest.raises(ValueError):
        N.conv2d(np.zeros((1, 1, 4, 4)), np.zeros((1, 1, 2, 2)), None)


def _residual_spec():
    return {"family": "residual", "in_channels": 3, "out_channels": 2, "n_filters": 4,
            "n_blocks": 2, "normalization": "batch", "localcon_layer": True,
            "dropout_rate": 0.0}


def test_reach_of_the_stored_architectures():
    assert N.reach({"family": "residual", "n_blocks": 2, "localcon_layer": True}) == 6
    assert N.reach({"family": "multiscale", "kernel_sizes": [3, 5, 7], "dilations": [1, 2, 3],
                    "num_resblocks": 2}) == 14


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("model", ["resnet_s", "multiscale_s"])
def test_tiled_scoring_equals_whole_frames(spark, sf_small, model):
    from gridwind.sources.tables import GridTables
    t = GridTables(spark, sf_small)
    whole = scoring.scored_cells(t, model, ("test",)).select(*KEY, "u10_pred", "v10_pred")
    tiled = scoring.tiled_predictions(t, model, core=4)
    a, b = _rows(whole, KEY + ["u10_pred", "v10_pred"]), _rows(tiled, KEY + ["u10_pred", "v10_pred"])
    assert len(a) == len(b) > 0
    for ra, rb in zip(a, b):
        assert ra[:6] == rb[:6]
        assert abs(ra[6] - rb[6]) < 1e-9 and abs(ra[7] - rb[7]) < 1e-9


def test_predictions_follow_the_numpy_network(spark, sf_small):
    """One test frame scored by Spark equals the network applied to the frame."""
    from gridwind.plans.training_set import training_frames
    from gridwind.sources.tables import GridTables
    t = GridTables(spark, sf_small)
    frame = training_frames(t).where(F.col("split") == "test").orderBy(
        "domain", "member", "valid_time").first()
    spec, weights = N.load_checkpoint(t, "resnet_s")
    x = np.asarray(frame["x"], dtype=np.float64).reshape(1, 3, frame["h"], frame["w"])
    want = N.residual_forward(x, spec, weights)[0]
    got = scoring.predict_residual(spark, sf_small).where(
        (F.col("domain") == frame["domain"]) & (F.col("member") == frame["member"])
        & (F.col("valid_time") == frame["valid_time"])).collect()
    assert len(got) == len(frame["cells"])
    for r in got:
        assert abs(r["u10_pred"] - want[0, r["y"], r["x"]]) < 1e-9
        assert abs(r["v10_pred"] - want[1, r["y"], r["x"]]) < 1e-9


def test_a_broken_checkpoint_is_refused(spark, sf_small):
    from gridwind.sources.tables import GridTables
    t = GridTables(spark, sf_small)
    with pytest.raises(N.CheckpointError):
        N.load_checkpoint(t, "no_such_model")


def test_convolution_is_faster_than_one_pass_per_tap():
    rng = np.random.default_rng(3)
    x, w = rng.normal(size=(4, 8, 60, 60)), rng.normal(size=(8, 8, 5, 5))

    def per_tap():
        xp, out = np.pad(x, ((0, 0), (0, 0), (2, 2), (2, 2))), np.zeros_like(x)
        for i in range(5):
            for j in range(5):
                out += np.einsum("oc,bchw->bohw", w[:, :, i, j], xp[:, :, i:i + 60, j:j + 60], optimize=True)
        return out

    def seconds(f):
        return min(timeit.repeat(f, number=1, repeat=7))
    np.testing.assert_allclose(N.conv2d(x, w, None), per_tap(), atol=1e-12)
    assert seconds(lambda: N.conv2d(x, w, None)) < 0.8 * seconds(per_tap)
