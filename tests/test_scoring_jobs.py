"""Training set, error jobs, exports and the multi-scale front against
independent computations over already-checked building blocks."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridwind.operators import networks as N
from gridwind.plans import frames, scoring, training_set
from gridwind.plans.training_set import training_frames
from gridwind.sources.tables import GridTables

KEY = ["member", "domain", "year", "valid_time"]


@pytest.fixture(scope="module")
def cells(spark, sf_small):
    """Per cell: standardised inputs, raw inputs, targets and predictions."""
    t = GridTables(spark, sf_small)
    std = training_set.standardize_inputs(spark, sf_small).toPandas()
    raw = scoring.scored_cells(t, "resnet_s", with_raw=True).toPandas()
    both = std.merge(raw, on=KEY + ["split", "y", "x", "u10_target", "v10_target"])
    floats = [c for c in both.columns if both[c].dtype == np.float32]
    return both.astype({c: np.float64 for c in floats})


def _close(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_training_set_frames_hold_the_standardised_cells(spark, sf_small, cells):
    built = training_set.build_training_set(spark, sf_small).toPandas()
    again = training_set.build_training_set(spark, sf_small)
    assert again.count() == len(built)            # a rerun replaces, never doubles
    assert len(built) == len(cells.groupby(KEY))
    by_sample = {tuple(r[k] for k in KEY): r for _, r in built.iterrows()}
    for _, c in cells.sample(n=min(400, len(cells)), random_state=1).iterrows():
        f = by_sample[tuple(c[k] for k in KEY)]
        hw = f["h"] * f["w"]
        p = c["y"] * f["w"] + c["x"]
        for ch, name in enumerate(("u10_std", "v10_std", "land_mask_std")):
            want = 0.0 if pd.isna(c[name]) else c[name]
            assert abs(f["x"][ch * hw + p] - want) < 1e-5
        for ch, name in enumerate(("u10_target", "v10_target")):
            got = f["target"][ch * hw + p]
            assert (pd.isna(got) and pd.isna(c[name])) or got == c[name]


def test_error_jobs_match_pandas(spark, sf_small, cells):
    c = cells.copy()
    for v in ("u10", "v10"):
        ok = c[f"{v}_target"].notna()
        c[f"e_{v}"] = np.where(ok, (c[f"{v}_pred"] - c[f"{v}_target"]) ** 2, np.nan)
        c[f"a_{v}"] = np.where(ok, (c[f"{v}_pred"] - c[f"{v}_target"]).abs(), np.nan)
        both = ok & c[f"{v}_in"].notna()
        c[f"m_{v}"] = np.where(both, (c[f"{v}_pred"] - c[f"{v}_target"]) ** 2, np.nan)
        c[f"i_{v}"] = np.where(both, (c[f"{v}_in"] - c[f"{v}_target"]) ** 2, np.nan)

    def pooled(df, prefix):
        vals = pd.concat([df[f"{prefix}_u10"], df[f"{prefix}_v10"]]).dropna()
        return len(vals), vals.mean()

    got = {r["split"]: r for r in scoring.evaluate_mse(spark, sf_small).collect()}
    for split, g in c.groupby("split"):
        n, m = pooled(g, "e")
        assert got[split]["n_values"] == n and _close(got[split]["mse"], m)

    got = {r["split"]: r for r in scoring.evaluate_custom_loss(spark, sf_small).collect()}
    assert set(got) == {"val", "test"}
    for split in ("val", "test"):
        n, m = pooled(c[c.split == split], "a")
        assert got[split]["n_values"] == n and _close(got[split]["loss"], m)

    got = {(r["split"], r["variable"]): r for r in scoring.mse_per_channel(spark, sf_small)
           .collect()}
    for split, g in c.groupby("split"):
        for v in ("u10", "v10"):
            r = got[(split, v)]
            assert r["n_values"] == g[f"m_{v}"].notna().sum()
            assert _close(r["mse_model"], g[f"m_{v}"].mean())
            assert _close(r["mse_input"], g[f"i_{v}"].mean())

    got = {r["domain"]: r for r in scoring.model_skill_by_domain(spark, sf_small).collect()}
    for dom, g in c[c.split == "test"].groupby("domain"):
        n, mm = pooled(g, "m")
        _, mi = pooled(g, "i")
        assert got[dom]["n_values"] == n and _close(got[dom]["mse_model"], mm)
        assert _close(got[dom]["skill"], 1 - mm / mi)

    got = {(r["split"], r["month"]): r for r in scoring.seasonal_error(spark, sf_small).collect()}
    c["month"] = pd.to_datetime(c["valid_time"]).dt.month
    for (split, month), g in c.groupby(["split", "month"]):
        n, mi = pooled(g, "i")
        assert got[(split, month)]["n_values"] == n and _close(got[(split, month)]["mse_input"], mi)


def test_epoch_loss_weights_batches_by_size(spark, sf_small, cells):
    batches = training_set.ordered_batches(spark, sf_small).toPandas()
    c = cells.merge(batches, on=["split", "domain", "year", "member", "valid_time"])
    want = {}
    for split, g in c.groupby("split"):
        losses, sizes = [], []
        for _, b in g.groupby(["domain", "batch"]):
            vals = pd.concat([(b.u10_pred - b.u10_target) ** 2,
                              (b.v10_pred - b.v10_target) ** 2]).dropna()
            losses.append(vals.mean())
            sizes.append(b[KEY].drop_duplicates().shape[0])
        want[split] = (len(losses), sum(sizes), np.dot(losses, sizes) / sum(sizes))
    for r in scoring.epoch_loss(spark, sf_small).collect():
        n_b, n_s, loss = want[r["split"]]
        assert (r["n_batches"], r["n_samples"]) == (n_b, n_s) and _close(r["loss"], loss)


def test_exports_and_downscaling_write_each_cell_once(spark, sf_small, cells):
    test = cells[cells.split == "test"]
    first = scoring.export_grids(spark, sf_small).count()
    grids = scoring.export_grids(spark, sf_small)
    assert grids.count() == first == 3 * len(test)
    inp = grids.where(F.col("role") == "input").toPandas()
    assert inp[["u10", "v10", "land_mask"]].notna().all().all()
    assert grids.where((F.col("role") != "input") & F.col("land_mask").isNotNull()).count() == 0
    out = scoring.downscale_with_checkpoint(spark, sf_small)
    assert out.count() == len(cells)
    assert scoring.downscale_with_checkpoint(spark, sf_small).count() == len(cells)
    with pytest.raises(N.CheckpointError):
        scoring.downscale_with_checkpoint(spark, sf_small, model="missing_model")


def test_first_test_batch_keeps_its_own_times(spark, sf_small):
    rows = scoring.predict_first_test_batch(spark, sf_small)
    years = {r["valid_time"].year for r in rows.select("valid_time").distinct().collect()}
    assert years <= {1942, 1943}
    per_domain = rows.groupBy("domain").agg(
        F.count_distinct("member", "valid_time").alias("n")).collect()
    assert all(0 < r["n"] <= 16 for r in per_domain)


def test_multiscale_front_matches_numpy(spark, sf_small):
    t = GridTables(spark, sf_small)
    frame = training_frames(t).orderBy("domain", "member", "valid_time").first()
    spec, weights = N.load_checkpoint(t, "multiscale_s")
    x = np.asarray(frame["x"], dtype=np.float64).reshape(1, 3, frame["h"], frame["w"])
    want = N.multiscale_front(x, spec, weights)[0]
    got = frames.multiscale_features(spark, sf_small).where(
        (F.col("domain") == frame["domain"]) & (F.col("member") == frame["member"])
        & (F.col("valid_time") == frame["valid_time"])).collect()
    assert len(got) == len(frame["cells"])
    for r in got:
        np.testing.assert_allclose(r["f"], want[:, r["y"], r["x"]], atol=1e-9)


def test_user_model_runs_on_every_cell(spark, sf_small, cells):
    out = scoring.apply_model_job(spark, sf_small)
    assert out.count() == len(cells)
    assert out.where(F.col("u10_out").isNull()).count() == 0
    # Tiles with the model's declared reach give what whole frames give.
    t = GridTables(spark, sf_small)
    whole = scoring.apply_model(training_frames(t), scoring.smooth_winds,
                                ("u10_out", "v10_out"), keep=[*KEY, "split"])
    cols = [*KEY, "y", "x", "u10_out", "v10_out"]
    a = sorted(tuple(r) for r in out.select(*cols).collect())
    b = sorted(tuple(r) for r in whole.select(*cols).collect())
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert ra[:6] == rb[:6]
        assert abs(ra[6] - rb[6]) < 1e-9 and abs(ra[7] - rb[7]) < 1e-9
