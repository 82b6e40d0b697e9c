"""Scoring jobs: checkpoint predictions, tiled scoring, errors and exports.

Every job scores the model-ready frames of the training-set job with a
stored checkpoint in evaluation mode. Frames carry their targets (and, where
a job compares against the raw input, the unstandardised inputs) through the
scoring task, so errors are computed per cell without joining predictions
back to the cell table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.channels import Channels
from ..functions.joins import bounded_broadcast
from ..operators import frames as FR
from ..operators import networks as N
from ..operators.pairing import SAMPLE_KEY
from ..operators.scaling import standardized_cells
from ..session import job_dir
from ..sources.sinks import write_run
from ..sources.tables import GridTables
from .training_set import first_batch_keys

RESIDUAL_MODEL = "resnet_s"
MULTISCALE_MODEL = "multiscale_s"
TILE_CORE = 16
# Core size of the tiles every scoring job uses: grids up to this many rows
# and columns are one tile (their whole frame); larger grids are cut.
SCORING_CORE = 64
# Range mapped onto [0, 1] when fields are compared side by side (m/s).
COMPARE_RANGE = (-10.0, 10.0)


def squared(output: np.ndarray, target: np.ndarray) -> np.ndarray:
    return (output - target) ** 2


def tiles_of(t: GridTables, channels: Channels, splits: tuple[str, ...] | None, with_raw: bool,
             samples: DataFrame | None, core: int, halo: int) -> DataFrame:
    """Tiles of the selected samples with ``data``, ``target`` and, if asked for, ``raw``."""
    cells = standardized_cells(t, keep=channels.raw if with_raw else [], channels=channels)
    if splits:
        cells = cells.where(F.col("split").isin(*splits))
    if samples is not None:
        cells = cells.join(samples, SAMPLE_KEY, "left_semi")
    outputs = {"data": (channels.x, F.lit(0.0).cast("float")), "target": (channels.y, None)}
    if with_raw:
        outputs["raw"] = (channels.raw, None)
    return FR.tiles_from_cells(FR.with_grid_shape(cells, t.grid_domains), [*SAMPLE_KEY, "split"], outputs,
                               core, halo)


def scored_cells(t: GridTables, model: str, splits: tuple[str, ...] | None = None,
                 with_raw: bool = False, samples: DataFrame | None = None,
                 with_inputs: bool = False, spec: dict | None = None,
                 weights: dict | None = None, core: int = SCORING_CORE,
                 forward=None, out_names: tuple[str, ...] | None = None,
                 halo: int | None = None) -> DataFrame:
    """Per cell of the selected samples: key, split, y, x, predictions and
    targets; with ``with_raw`` the raw inputs, with ``with_inputs`` the
    standardised inputs the network saw (nulls as 0).

    Samples are scored tile by tile: cores of ``core`` cells widened by the
    network's reach, packed straight from the cells. A grid no larger than
    one core is a single tile, identical to its whole frame; larger grids
    never become one row. ``samples`` (sample keys) narrows the samples; the
    stored checkpoint ``model`` is used unless ``spec`` and ``weights`` are
    given. ``forward``, ``out_names`` and ``halo`` replace the network, its
    outputs and its reach (to score part of a network). Channels are those that
    the checkpoint names, in its order.
    """
    if spec is None:
        spec, weights = N.load_checkpoint(t, model)
    halo = N.reach(spec) if halo is None else halo
    channels = N.channels_of(spec)
    out_names = out_names or tuple(channels.predicted)
    tiled = tiles_of(t, channels, splits, with_raw, samples, core, halo)
    carried = ["target", *(["raw"] if with_raw else []), *(["data"] if with_inputs else [])]
    keep = [*SAMPLE_KEY, "split", "wy0", "wx0", "wh", "ww", *carried]
    scored = N.score_arrays(tiled, spec, weights, keep=keep, data_col="data", h_col="wh",
                            w_col="ww", cells_col="core_cells", channels=len(channels.x),
                            out_names=out_names,
                            forward=forward)
    z = F.explode(F.arrays_zip("cells", *out_names)).alias("_z")
    rows = scored.select(*keep, z)
    p = F.col("_z.cells")
    n = F.col("wh") * F.col("ww")
    cols = [*SAMPLE_KEY, "split",
            (F.col("wy0") + (p / F.col("ww")).cast("int")).alias("y"),
            (F.col("wx0") + p % F.col("ww")).alias("x"),
            *[F.col(f"_z.{o}").alias(o) for o in out_names],
            *[FR.channel_at("target", c, p, n).alias(name) for c, name in enumerate(channels.y)]]
    if with_raw:
        cols += [FR.channel_at("raw", c, p, n).alias(name) for c, name in enumerate(channels.raw)]
    if with_inputs:
        cols += [FR.channel_at("data", c, p, n).cast("double").alias(name)
                 for c, name in enumerate(channels.x)]
    return rows.select(*cols)


def with_coordinates(cells: DataFrame, t: GridTables) -> DataFrame:
    """latitude = lat_north - y*step_deg, longitude = lon_west + x*step_deg
    (one row per domain, broadcast)."""
    axes = F.broadcast(t.grid_domains.select("domain", "lat_north", "lon_west", "step_deg"))
    return cells.join(axes, "domain").withColumns({
        "latitude": F.col("lat_north") - F.col("y") * F.col("step_deg"),
        "longitude": F.col("lon_west") + F.col("x") * F.col("step_deg"),
    }).drop("lat_north", "lon_west", "step_deg")


PRED_COLUMNS = ["member", "domain", "year", "valid_time", "y", "x", "u10_pred", "v10_pred"]


def predict_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual checkpoint predictions for every test cell, with its own time."""
    t = GridTables(spark, data_dir)
    cells = with_coordinates(scored_cells(t, RESIDUAL_MODEL, ("test",)), t)
    return cells.select("member", "domain", "year", "valid_time", "y", "x", "latitude",
                        "longitude", "u10_pred", "v10_pred")


def predict_multiscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-scale checkpoint predictions for every test cell."""
    t = GridTables(spark, data_dir)
    return scored_cells(t, MULTISCALE_MODEL, ("test",)).select(*PRED_COLUMNS)


def tiled_predictions(t: GridTables, model: str, splits=("test",),
                      core: int = TILE_CORE) -> DataFrame:
    """Predictions from tiles of ``core`` cells plus the model's reach as
    halo, each scored alone with zero padding at its own edges; only core
    cells are kept, so the result equals whole-frame scoring."""
    return scored_cells(t, model, splits, core=core).select(*PRED_COLUMNS)


def predict_residual_tiled(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiled_predictions(GridTables(spark, data_dir), RESIDUAL_MODEL)


def predict_multiscale_tiled(spark: SparkSession, data_dir: str) -> DataFrame:
    return tiled_predictions(GridTables(spark, data_dir), MULTISCALE_MODEL)


def scored_errors(t: GridTables, model: str, splits: tuple[str, ...] | None = None, with_raw: bool = False,
                  criterion: Callable[[np.ndarray, np.ndarray], np.ndarray] = squared) -> DataFrame:
    """Errors of a checkpoint, summed where they arise: one row per tile and target variable.

    SAMPLE_KEY, split, ``variable``, ``n`` (values with a target) and ``model``, the sum of
    ``criterion``. With ``with_raw``, only values with a raw input count, and ``input`` sums its error."""
    spec, weights = N.load_checkpoint(t, model)
    channels = N.channels_of(spec)
    tiles = tiles_of(t, channels, splits, with_raw, None, SCORING_CORE, N.reach(spec))

    def errors(outputs: np.ndarray, held: dict[str, np.ndarray]) -> Iterator[tuple]:
        cells = held["core_cells"].astype(np.int64)
        target = held["target"].reshape(len(outputs), -1)[:, cells].astype(np.float64)
        raw = held["raw"].reshape(len(channels.inputs), -1)[:, cells].astype(np.float64) if with_raw else None
        for o, name in enumerate(channels.targets):
            used, of_input = ~np.isnan(target[o]), 0.0
            if with_raw:
                given = raw[channels.inputs.index(name)] if name in channels.inputs else np.full(len(cells), np.nan)
                used &= ~np.isnan(given)
                of_input = float(criterion(given[used], target[o][used]).sum())
            output = outputs[o].reshape(-1)[cells][used]
            yield name, int(used.sum()), float(criterion(output, target[o][used]).sum()), of_input

    fields = [T.StructField("variable", T.StringType()), T.StructField("n", T.LongType()),
              T.StructField("model", T.DoubleType()), T.StructField("input", T.DoubleType())]
    return N.score_measured(tiles, spec, weights, [*SAMPLE_KEY, "split"], fields, errors,
                            ("core_cells", "target", *(["raw"] if with_raw else [])), len(channels.x))


PRED = ("u10_pred", "v10_pred")
TARGET = ("u10_target", "v10_target")


def _mean_errors(errors: DataFrame, by: list[str | Column], **sums: str) -> DataFrame:
    """n_values and, for each name, the mean of an error sum over them, per ``by``."""
    return errors.groupBy(*by).agg(F.sum("n").alias("n_values"), *[
        F.try_divide(F.sum(column), F.sum("n")).alias(name) for name, column in sums.items()])


def evaluate_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint MSE per split over non-null targets, both channels."""
    errors = scored_errors(GridTables(spark, data_dir), RESIDUAL_MODEL).where("split is not null")
    return _mean_errors(errors, ["split"], mse="model")


def evaluate_custom_loss(spark: SparkSession, data_dir: str, criterion: Callable[
        [np.ndarray, np.ndarray], np.ndarray] = lambda output, target: np.abs(output - target)) -> DataFrame:
    """Validation and test loss with a caller-chosen criterion, which takes arrays of outputs and
    targets and returns an error for each value (absolute error unless given)."""
    t = GridTables(spark, data_dir)
    return _mean_errors(scored_errors(t, RESIDUAL_MODEL, ("val", "test"), criterion=criterion), ["split"],
                        loss="model")


def mse_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and variable: checkpoint and raw-input MSE over the same cells."""
    errors = scored_errors(GridTables(spark, data_dir), RESIDUAL_MODEL, with_raw=True)
    return _mean_errors(errors.where("split is not null"), ["split", "variable"], mse_model="model",
                        mse_input="input")


def model_skill_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain: test MSE of the checkpoint and of the raw input, and the skill."""
    errors = scored_errors(GridTables(spark, data_dir), RESIDUAL_MODEL, ("test",), with_raw=True)
    return _mean_errors(errors, ["domain"], mse_model="model", mse_input="input").withColumn(
        "skill", F.when(F.col("mse_input") != 0, 1 - F.col("mse_model") / F.col("mse_input")))


def seasonal_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-input and checkpoint MSE per split and calendar month."""
    errors = scored_errors(GridTables(spark, data_dir), RESIDUAL_MODEL, with_raw=True)
    return _mean_errors(errors.where("split is not null"), ["split", F.month("valid_time").alias("month")],
                        mse_input="input", mse_model="model")


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test loss as the training loop logs it: batch means
    weighted by batch size."""
    from ..operators import samples as S
    t = GridTables(spark, data_dir)
    keys = S.sample_keys(t).where(F.col("split").isin("val", "test"))
    batches = S.ordered_batches_of(keys, t.n_files).select(*SAMPLE_KEY, "batch")
    per_sample = scored_errors(t, RESIDUAL_MODEL, ("val", "test")).groupBy(*SAMPLE_KEY, "split").agg(
        F.sum("n").alias("_n"), F.sum("model").alias("_s"))
    per_batch = (per_sample.join(batches, SAMPLE_KEY)
                 .groupBy("split", "domain", "batch").agg(
                     F.count(F.lit(1)).alias("size"),
                     F.try_divide(F.sum("_s"), F.sum("_n")).alias("loss")))
    return per_batch.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_batches"), F.sum("size").cast("long").alias("n_samples"),
        (F.sum(F.col("loss") * F.col("size")) / F.sum("size")).alias("loss"))


def _scaled(c: Column) -> Column:
    lo, hi = COMPARE_RANGE
    s = (c - F.lit(lo)) / F.lit(hi - lo)
    return F.when(s < 0, 0.0).when(s > 1, 1.0).otherwise(s)


def compare_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """v10 input, target and prediction of each domain's first test sample,
    in physical units and on a shared [0, 1] scale."""
    t = GridTables(spark, data_dir)
    first = first_batch_keys(t).where(F.col("position") == 0).select(*SAMPLE_KEY)
    cells = scored_cells(t, RESIDUAL_MODEL, ("test",), with_raw=True,
                         samples=bounded_broadcast(first, t.n_files))
    out = cells.select(
        "domain", "member", "valid_time", "y", "x",
        F.col("v10_in").cast("double").alias("input_v10"),
        F.col("v10_target").cast("double").alias("target_v10"),
        F.col("v10_pred").alias("pred_v10"))
    return out.withColumns({"input_scaled": _scaled(F.col("input_v10")),
                            "target_scaled": _scaled(F.col("target_v10")),
                            "pred_scaled": _scaled(F.col("pred_v10"))})


def _prediction_cells_with_inputs(t: GridTables, samples: DataFrame | None = None,
                                  splits: tuple[str, ...] | None = None,
                                  spec: dict | None = None,
                                  weights: dict | None = None) -> DataFrame:
    """Scored cells plus the standardised inputs (nulls as 0) the network saw,
    with the stored residual checkpoint unless ``spec`` and ``weights`` are given."""
    return scored_cells(t, RESIDUAL_MODEL, splits, samples=samples, with_inputs=True,
                        spec=spec, weights=weights)


def write_grids(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """One output folder per partition key, rows by time, latitude
    descending, then longitude; returns what this run wrote.

    Range partitioning on the folder key and time lets a large folder be
    written by several tasks as consecutive time ranges."""
    order = ["valid_time", F.col("latitude").desc(), "longitude"]
    ranged = df.repartitionByRange(*partition_by, "valid_time")
    return write_run(ranged.sortWithinPartitions(*partition_by, *order), path, partition_by)


def first_test_batch_outputs(t: GridTables, out: str, spec: dict | None = None,
                             weights: dict | None = None) -> DataFrame:
    """Score each domain's first test batch and write the standardised input,
    target and prediction grids under ``out``, one output per member, domain
    and year; every row keeps its own time and position."""
    pick = bounded_broadcast(first_batch_keys(t).select(*SAMPLE_KEY), 16 * t.n_files)
    cells = with_coordinates(
        _prediction_cells_with_inputs(t, samples=pick, spec=spec, weights=weights), t).select(
        "domain", "year", "member", "valid_time", "latitude", "longitude", "u10_std",
        "v10_std", "land_mask_std", "u10_target", "v10_target", "u10_pred",
        "v10_pred").checkpoint()
    key = ["domain", "year", "member", "valid_time", "latitude", "longitude"]
    for name, cols in (("input", ["u10_std", "v10_std", "land_mask_std"]),
                       ("target", ["u10_target", "v10_target"]),
                       ("prediction", ["u10_pred", "v10_pred"])):
        write_grids(cells.select(*key, *cols), f"{out}/{name}", ["member", "domain", "year"])
    return cells


def predict_first_test_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored residual checkpoint on each domain's first test batch,
    written as input, target and prediction grids (evaluation mode)."""
    t = GridTables(spark, data_dir)
    return first_test_batch_outputs(t, job_dir(spark, "predict_first_test_batch", data_dir))


def export_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write test inputs (standardised), targets and predictions as labelled
    grids, one output per role, member, domain and year, and read them back."""
    return exported_grids(GridTables(spark, data_dir))


def exported_grids(t: GridTables) -> DataFrame:
    cells = with_coordinates(_prediction_cells_with_inputs(t, splits=("test",)), t)
    key = ["member", "domain", "year", "valid_time", "latitude", "longitude"]
    none = F.lit(None)

    def values(role: str, u10: str, v10: str, land_mask: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), F.col(u10).cast("double").alias("u10"),
                        F.col(v10).cast("double").alias("v10"),
                        land_mask.cast("double").alias("land_mask"))

    # Three rows from each scored cell, so the network runs once.
    grids = cells.select(*key, F.inline(F.array(
        values("input", "u10_std", "v10_std", F.col("land_mask_std")),
        values("target", *TARGET, none), values("prediction", *PRED, none))))
    path = f"{job_dir(t.spark, 'export_grids', t.data_dir)}/grids"
    return write_grids(grids.select("role", *key, "u10", "v10", "land_mask"), path,
                        ["role", "member", "domain", "year"])


def downscale_with_checkpoint(spark: SparkSession, data_dir: str,
                              model: str = RESIDUAL_MODEL) -> DataFrame:
    """Correct every usable sample of every year with a stored checkpoint and
    write the corrected grids, one output per member, domain and year.

    A checkpoint failing its checks is refused before any work starts.
    Each run writes its grids anew, so a restart never doubles output and pairs
    that have failed since have none."""
    t = GridTables(spark, data_dir)
    cells = with_coordinates(scored_cells(t, model), t).select(
        "member", "domain", "year", "valid_time", "latitude", "longitude",
        F.col("u10_pred").alias("u10"), F.col("v10_pred").alias("v10"))
    path = f"{job_dir(spark, 'downscale_with_checkpoint', data_dir)}/corrected"
    return write_grids(cells, path, ["member", "domain", "year"])


def apply_model(frames: DataFrame, model: Callable[[np.ndarray], np.ndarray],
                out_names: tuple[str, ...], keep: list[str]) -> DataFrame:
    """Apply a user-supplied batch model ``[B, C, H, W] -> [B, O, H, W]`` to
    model-ready frames on the executors; one row per present cell."""
    def forward(x, spec, weights):
        return np.asarray(model(x), dtype=np.float64)
    scored = N.score_arrays(frames, {}, {}, keep=[*keep, "w"], out_names=out_names,
                            forward=forward)
    return N.explode_scores(scored, keep, out_names=out_names)


def smooth_winds(x: np.ndarray) -> np.ndarray:
    """A user model: 3x3 box mean of the two standardised wind channels."""
    k = np.full((2, 3, 3, 3), 0.0)
    for c in range(2):
        k[c, c] = 1.0 / 9.0
    return N.conv2d(x, k, None)


def apply_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model-ready sample scored by a user-supplied callable (here a
    3x3 box mean of the standardised winds). The callable declares its reach
    (1 cell), so samples are scored tile by tile like the built-in networks."""
    t = GridTables(spark, data_dir)

    def forward(x, spec, weights):
        return smooth_winds(x)

    cells = scored_cells(t, "user model", spec={}, weights={}, forward=forward,
                         out_names=("u10_out", "v10_out"), halo=1)
    return cells.select(*SAMPLE_KEY, "split", "y", "x", "u10_out", "v10_out")
