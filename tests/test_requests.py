"""Datasets by request, inputs without targets, and exported grids read back."""

import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridwind.functions.channels import WIND, Channels
from gridwind.operators import networks as N
from gridwind.operators import pairing as P
from gridwind.plans import requested, roundtrip, scoring, training_set, unpaired
from gridwind.session import job_dir
from gridwind.sources.sinks import read_latest
from gridwind.sources.tables import GridTables

YEARS = {"train": (datetime(1940, 1, 1), datetime(1941, 1, 1)), "val": (datetime(1941, 1, 1), datetime(1942, 1, 1)),
         "test": (datetime(1942, 1, 1), None)}
KEY = ["member", "domain", "year", "valid_time"]


def _frames(df):
    return {tuple(r[k] for k in KEY): r for r in df.collect()}


def test_unknown_and_repeated_variables_are_refused():
    with pytest.raises(ValueError, match="unknown inputs: q"):
        Channels(("u10", "q"))
    with pytest.raises(ValueError, match="twice"):
        Channels(targets=("u10", "u10"))
    with pytest.raises(ValueError, match="unknown static: t2m"):
        Channels(static=("t2m",))


def test_winds_by_year_are_the_usual_training_set(spark, sf_small, tmp_path):
    got = _frames(requested.build_dataset(GridTables(spark, sf_small), f"{tmp_path}/out", WIND, YEARS))
    want = _frames(training_set.build_training_set(spark, sf_small))
    # A file may run into the next year; its samples follow their own time here.
    want = {k: r for k, r in want.items() if k[3].year == k[2]}
    assert want and want.keys() <= got.keys()
    for k, r in want.items():
        assert (r.split, r.h, r.w, r.target) == (got[k].split, got[k].h, got[k].w, got[k].target)
        np.testing.assert_allclose(got[k].x, r.x, atol=0.02)


def test_reordering_variables_reorders_channels_only(spark, sf_small, tmp_path):
    t = GridTables(spark, sf_small)
    one = Channels(("t2m", "v10", "u10"), ("elevation_m", "land_mask"), ("v10", "u10"))
    two = Channels(("u10", "t2m", "v10"), ("land_mask", "elevation_m"), ("u10", "v10"))
    a, b = (_frames(requested.build_dataset(t, f"{tmp_path}/{i}", c, requested.HALF_YEARS))
            for i, c in enumerate((one, two)))
    assert a and a.keys() == b.keys()
    for k, r in a.items():
        x, y = (np.array(f.x).reshape(5, r.h, r.w) for f in (r, b[k]))
        np.testing.assert_allclose(x, y[[1, 2, 0, 4, 3]], atol=1e-5)
        n = r.h * r.w
        assert r.target == b[k].target[n:] + b[k].target[:n]
        assert r.split == ("train" if k[3] < datetime(1941, 7, 1) else "val" if k[3].year < 1942 else "test")


def test_other_files_do_not_count(spark, sf_small, tmp_path):
    t = GridTables(spark, sf_small)
    pair = P.usable_pairs(t).orderBy("domain", "member").first()
    got = requested.build_dataset(t, f"{tmp_path}/out", WIND, YEARS, F.col("domain") == pair.domain)
    assert {r.domain for r in got.select("domain").distinct().collect()} == {pair.domain}


def test_inputs_without_targets_are_corrected_once(spark, sf_small):
    got = unpaired.downscale_unpaired_inputs(spark, sf_small)
    t = GridTables(spark, sf_small)
    used = P.usable_pairs(t).select(F.col("input_file_id").alias("file_id"))
    files = {r.file_id for r in got.select("file_id").distinct().collect()}
    assert files and not files & {r.file_id for r in used.collect()}
    assert got.count() == got.select("file_id", "valid_time", "latitude", "longitude").distinct().count()
    out = job_dir(spark, "downscale_unpaired_inputs", sf_small)
    listed = read_latest(spark, f"{out}/files", unpaired.unpaired_inputs(t, WIND).schema).collect()
    assert files <= {r.file_id for r in listed if r.reason is None}
    assert all(r.reason for r in listed if r.file_id not in files)


def test_paired_inputs_score_alike_without_their_targets(spark, sf_small):
    """The path for unpaired files gives what pairs get, up to files' own coordinates."""
    t = GridTables(spark, sf_small)
    pair = P.usable_pairs(t).where("year = 1942").orderBy("member", "domain").first()
    alone = GridTables(spark, sf_small)
    alone.grid_files = t.grid_files.where(F.col("file_id") == pair.input_file_id)
    cells = unpaired.file_cells(t, alone.grid_files, WIND)
    pairs = P.static_cells(t).where((F.col("member") == pair.member) & (F.col("domain") == pair.domain)
                                    & (F.col("year") == pair.year))
    columns = ["valid_time", "y", "x", "u10_in", "v10_in", "land_mask"]
    assert sorted(map(str, cells.select(columns).collect())) == sorted(map(str, pairs.select(columns).collect()))


def test_a_checkpoint_with_other_channel_order_scores_alike(spark, sf_small):
    t = GridTables(spark, sf_small)
    spec, weights = N.load_checkpoint(t, scoring.RESIDUAL_MODEL)
    assert spec["variables"] == [["u10", "v10"], ["land_mask"], ["u10", "v10"]]
    other = json.loads(json.dumps(spec)) | {"variables": [["v10", "u10"], ["land_mask"], ["v10", "u10"]]}
    first = next(k for k in ("localcon_layer.weight", "initial_conv.weight") if k in weights)
    swapped = dict(weights)
    swapped[first] = weights[first][:, [1, 0, 2]]
    for part in ("weight", "bias"):
        swapped[f"final_conv.{part}"] = weights[f"final_conv.{part}"][[1, 0]]
    columns = [*KEY, "y", "x", "u10_pred", "v10_pred", "u10_target"]
    a, b = (sorted(tuple(r) for r in scoring.scored_cells(t, "", ("test",), spec=s, weights=w).select(
        columns).where("u10_target is not null").collect()) for s, w in ((spec, weights), (other, swapped)))
    assert a and [r[:6] for r in a] == [r[:6] for r in b]
    np.testing.assert_allclose([r[6:] for r in a], [r[6:] for r in b], atol=1e-6)


def test_exported_grids_come_back(spark, sf_small):
    report = roundtrip.export_grids_roundtrip(spark, sf_small)
    rows = report.collect()
    assert {r.role for r in rows} == {"input", "target"} and all(r.n_cells for r in rows)
    assert all(r.n_missing == 0 and r.n_changed == 0 for r in rows)


def test_a_changed_a_missing_and_an_extra_cell_are_reported(spark):
    columns = ("role string, member int, domain string, year int, valid_time timestamp_ntz, latitude double, "
               "longitude double, u10 double, v10 double, land_mask double")
    at = datetime(1942, 1, 1)
    cells = [(role, 1, "a", 1942, at, 50.0, float(x), float(x), None, 1.0) for role in ("input", "target")
             for x in range(4)]
    stats = spark.createDataFrame([("u10", 4, 1.5, 2.0), ("v10", 4, 3.0, 0.0), ("land_mask", 4, 1.0, 0.0)],
                                  "variable string, n long, mean double, sd double")
    grids = [(*r[:7], (r[7] - 1.5) / 2, 0.0, 0.0) if r[0] == "input" else r for r in cells]
    report = roundtrip.compare_grids(spark.createDataFrame(grids, columns), spark.createDataFrame(cells, columns), stats)
    assert [tuple(r)[4:] for r in report.collect()] == [(4, 0, 0, 0, True)] * 2
    roundtrip.require_roundtrip(report)
    grids[0] = (*grids[0][:7], 9.0, *grids[0][8:])
    grids[5] = (*grids[5][:8], 0.0, None)
    grids[6] = (*grids[6][:6], 77.0, *grids[6][7:])
    report = roundtrip.compare_grids(spark.createDataFrame(grids, columns), spark.createDataFrame(cells, columns), stats)
    assert {r.role: tuple(r)[4:] for r in report.collect()} == {"input": (4, 0, 0, 1, False),
                                                                "target": (4, 1, 1, 1, False)}
    with pytest.raises(ValueError, match="exported input of member 1, domain a, year 1942"):
        roundtrip.require_roundtrip(report)
