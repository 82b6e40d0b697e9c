"""Laws of sample numbering, batches, frames and tiles."""

import math

import numpy as np
from pyspark.sql import functions as F

from gridwind.operators import frames as FR
from gridwind.plans import frames, scoring, training_set
from gridwind.sources.tables import GridTables

from .compare import duck


def test_shuffled_batches_laws(spark, sf_small):
    df = training_set.shuffled_batches(spark, sf_small)
    rows = df.collect()
    n_train = training_set.count_samples(spark, sf_small).where(
        F.col("split") == "train").first()["n_samples"]
    by_epoch = {}
    for r in rows:
        by_epoch.setdefault(r["epoch"], []).append(r)
    assert sorted(by_epoch) == [0, 1, 2, 3, 4]
    orders = []
    for e, rs in by_epoch.items():
        keys = [(r["member"], r["domain"], r["year"], r["valid_time"]) for r in rs]
        assert len(keys) == len(set(keys)) == n_train
        sizes = {}
        for r in rs:
            sizes.setdefault((r["domain"], r["batch"]), set()).add(r["position"])
        for (dom, b), pos in sizes.items():
            last = max(bb for (dd, bb) in sizes if dd == dom)
            assert pos == set(range(len(pos)))
            assert len(pos) == 16 or b == last
        orders.append(sorted(rs, key=lambda r: (r["domain"], r["batch"], r["position"])))
    first = [(r["member"], r["valid_time"]) for r in orders[0]]
    second = [(r["member"], r["valid_time"]) for r in orders[1]]
    assert first != second


def test_shuffled_batches_ignore_partitioning(spark, sf_small):
    cols = ["epoch", "domain", "year", "member", "valid_time", "batch", "position"]
    a = sorted(tuple(r) for r in training_set.shuffled_batches(spark, sf_small).select(*cols)
               .collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in training_set.shuffled_batches(spark, sf_small)
                   .select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def test_pack_then_unpack_restores_the_cells(spark, sf_small):
    t = GridTables(spark, sf_small)
    back = frames.unpack_frames(spark, sf_small)
    con = duck(sf_small)
    want = con.sql("""
      WITH f AS (SELECT f.file_id, d.* FROM grid_files f JOIN grid_domains d USING (domain)
                 WHERE f.role = 'target'),
      c AS (SELECT c.*, row_number() OVER (PARTITION BY c.file_id, c.valid_time, c.latitude,
                   c.longitude ORDER BY c.arrived_at DESC) AS rn
            FROM field_cells c JOIN f USING (file_id)
            WHERE round((f.lat_north - c.latitude) / f.step_deg) BETWEEN 0 AND f.n_lat - 1
              AND round((c.longitude - f.lon_west) / f.step_deg) BETWEEN 0 AND f.n_lon - 1
              AND f.lat_north - round((f.lat_north - c.latitude) / f.step_deg) * f.step_deg
                  = c.latitude
              AND f.lon_west + round((c.longitude - f.lon_west) / f.step_deg) * f.step_deg
                  = c.longitude)
      SELECT file_id, valid_time, latitude, longitude,
             CASE WHEN isnan(u10) THEN NULL ELSE u10 END, CASE WHEN isnan(v10) THEN NULL ELSE v10 END
      FROM c WHERE rn = 1""").fetchall()
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in back.collect()}
    for fid, vt, lat, lon, u, v in want:
        assert got[(fid, vt, lat, lon)] == (u, v)
    present = {(w[0], w[1], w[2], w[3]) for w in want}
    for k, vals in got.items():
        if k not in present:
            assert vals == (None, None)
    n_frames = t.grid_files.count()
    assert n_frames > 0


def test_tiles_partition_every_frame(spark, sf_small):
    t = GridTables(spark, sf_small)
    tiled = frames.tile_frames(spark, sf_small, core=4, halo=2).collect()
    per_frame = {}
    for r in tiled:
        key = (r["member"], r["domain"], r["year"], r["valid_time"])
        per_frame.setdefault(key, []).append(r)
        assert len(r["data"]) == 3 * r["wh"] * r["ww"]
        assert r["wy0"] == max(0, r["y0"] - 2) and r["wx0"] == max(0, r["x0"] - 2)
    shapes = {d["domain"]: (d["n_lat"], d["n_lon"]) for d in t.grid_domains.collect()}
    for key, rs in per_frame.items():
        h, w = shapes[key[1]]
        cover = np.zeros((h, w), dtype=int)
        for r in rs:
            cover[r["y0"]:r["y0"] + r["ch"], r["x0"]:r["x0"] + r["cw"]] += 1
        assert (cover == 1).all()
        assert len(rs) == math.ceil(h / 4) * math.ceil(w / 4)


def test_tile_windows_copy_the_frame(spark, sf_small):
    from gridwind.plans.training_set import training_frames
    t = GridTables(spark, sf_small)
    fr = training_frames(t).limit(2)
    for r in FR.tiles(fr, 3, 1, keep=["domain", "x"]).limit(20).collect():
        full = np.asarray(r["x"]).reshape(3, r["h"], r["w"])
        win = full[:, r["wy0"]:r["wy0"] + r["wh"], r["wx0"]:r["wx0"] + r["ww"]]
        np.testing.assert_array_equal(np.asarray(r["data"]).reshape(win.shape), win)


def test_normalized_batches_match_numpy_over_frames(spark, sf_small):
    from gridwind.plans.training_set import training_frames
    t = GridTables(spark, sf_small)
    got = {(r["domain"], r["member"], r["valid_time"], r["y"], r["x"]): r
           for r in frames.normalize_by_batch(spark, sf_small).collect()}
    batches = {(r["domain"], r["member"], r["valid_time"]): r["batch"]
               for r in training_set.ordered_batches(spark, sf_small)
               .where(F.col("split") == "test").collect()}
    groups = {}
    for f in training_frames(t).where(F.col("split") == "test").collect():
        groups.setdefault((f["domain"], batches[(f["domain"], f["member"], f["valid_time"])]),
                          []).append(f)
    n_checked = 0
    for (dom, b), fs in groups.items():
        h, w = fs[0]["h"], fs[0]["w"]
        x = np.stack([np.asarray(f["x"], dtype=np.float64).reshape(3, h, w) for f in fs])
        mu = x.mean(axis=(0, 2, 3))
        sd = np.sqrt(x.var(axis=(0, 2, 3)) + 1e-5)
        for f, xf in zip(fs, x):
            for p in f["cells"]:
                r = got[(dom, f["member"], f["valid_time"], p // w, p % w)]
                assert r["batch"] == b
                for c in range(3):
                    want = (xf[c, p // w, p % w] - mu[c]) / sd[c]
                    assert abs(r[f"c{c}"] - want) < 1e-6
                n_checked += 1
    assert n_checked == len(got)


def test_standardized_training_inputs_have_unit_spread(spark, sf_small):
    df = training_set.standardize_inputs(spark, sf_small).where(F.col("split") == "train")
    r = df.agg(F.avg("u10_std"), F.stddev_pop("u10_std"), F.avg("v10_std"),
               F.stddev_pop("v10_std")).first()
    assert abs(r[0]) < 1e-9 and abs(r[1] - 1) < 1e-9
    assert abs(r[2]) < 1e-9 and abs(r[3] - 1) < 1e-9


def test_compare_fields_keeps_roles_apart(spark, sf_small):
    rows = scoring.compare_fields(spark, sf_small).collect()
    assert rows
    for r in rows:
        for raw, scaled in (("input_v10", "input_scaled"), ("target_v10", "target_scaled"),
                            ("pred_v10", "pred_scaled")):
            if r[raw] is None:
                assert r[scaled] is None
            else:
                assert r[scaled] == min(1.0, max(0.0, (r[raw] + 10) / 20))


def test_tiles_from_cells_equal_tiles_cut_from_frames(spark, sf_small):
    from gridwind.operators.scaling import standardized_cells
    from gridwind.plans.training_set import training_frames
    t = GridTables(spark, sf_small)
    key = ["member", "domain", "year", "valid_time"]
    cols = key + ["y0", "x0", "ch", "cw", "wy0", "wx0", "wh", "ww", "data", "core_cells"]
    for core, halo in ((4, 2), (3, 5)):
        a = FR.tiles(training_frames(t), core, halo, keep=key).select(*cols)
        cells = FR.with_grid_shape(standardized_cells(t), t.grid_domains)
        b = FR.tiles_from_cells(
            cells, key, {"data": (list(FR.X_CHANNELS), F.lit(0.0).cast("float"))}, core,
            halo).select(*cols)
        ra = sorted((tuple(r[:8]), list(r["data"]), list(r["core_cells"])) for r in
                    a.collect())
        rb = sorted((tuple(r[:8]), list(r["data"]), list(r["core_cells"])) for r in
                    b.collect())
        assert len(ra) == len(rb) > 0
        assert ra == rb
