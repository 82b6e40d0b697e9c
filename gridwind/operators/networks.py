"""Convolutional downscaling networks: checkpoints and scoring on executors.

A checkpoint is a model spec (``model_specs``) and its tensors
(``model_params``). It is checked for completeness, then its tensors (a
bounded, model-sized table) are collected once and broadcast. Frames are
scored with ``mapInArrow``: every Arrow batch is split by grid shape and each
shape runs as one NumPy batch through the network, in evaluation mode.

Arithmetic (all convolutions zero-pad so the output grid equals the input):

- conv: ``out[o,y,x] = b[o] + sum w[o,c,i,j] * in[c, y+(i-r)d, x+(j-r)d]``,
  ``r = (k-1)/2``; off-grid values are 0 and longitude does not wrap.
- residual network: first conv, second conv (no activation), blocks
  ``v + U2(U1(v))`` with ``U = relu(norm(conv))`` and nothing after the sum,
  then a 1x1 conv.
- multi-scale network: rectified branches at every kernel size and
  dilation, concatenated and fused (1x1, rectified), blocks
  ``relu(v + C2(relu(C1(v))))``, then a 3x3 head.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.channels import WIND, Channels
from ..sources.tables import GridTables

BN_EPS = 1e-5


class CheckpointError(ValueError):
    """A checkpoint is missing, incomplete or inconsistent."""


def load_checkpoint(t: GridTables, model: str) -> tuple[dict, dict[str, np.ndarray]]:
    """Spec and tensors of ``model``, refusing one that fails the checks.

    Every scoring task holds the whole network, so a model that fits a task fits here.
    """
    from ..plans.files import model_param_report
    rep = model_param_report(t).where(F.col("model") == model).collect()
    if not rep or not rep[0]["ok"]:
        raise CheckpointError(f"checkpoint {model!r} is not usable: "
                              f"{rep[0].asDict() if rep else 'unknown model'}")
    spec_rows = t.model_specs.where(F.col("model") == model).collect()
    spec = json.loads(spec_rows[0]["spec_json"])
    spec["family"] = spec_rows[0]["family"]
    spec["variables"] = [list(spec_rows[0][c]) for c in ("input_vars", "static_vars", "target_vars")]
    params = t.model_params.where(F.col("model") == model).select(
        "layer", "param", "shape", "values").toArrow()
    weights = {f"{layer}.{param}": values.values.to_numpy().reshape(shape.as_py())
               for layer, param, shape, values in zip(*params.columns)}
    return spec, weights


def channels_of(spec: dict) -> Channels:
    """The channels that a checkpoint expects and returns, in its own order."""
    return Channels.of(*spec["variables"]) if "variables" in spec else WIND


def patches(xp: np.ndarray, k: int, dilation: int, h: int, wd: int) -> np.ndarray:
    """The k*k shifted views of one padded sample as the rows of a matrix."""
    cols = np.empty((xp.shape[0], k, k, h, wd))
    for i in range(k):
        for j in range(k):
            cols[:, i, j] = xp[:, i * dilation:i * dilation + h, j * dilation:j * dilation + wd]
    return cols.reshape(-1, h * wd)


def conv2d(x: np.ndarray, w: np.ndarray, b: np.ndarray | None, dilation: int = 1) -> np.ndarray:
    """Zero-padded 'same' convolution of a batch ``x[B,C,H,W]`` (no kernel flip).

    One matrix product per sample, so that memory is bounded by one sample's patches."""
    n, _, h, wd = x.shape
    o, _, k, k2 = w.shape
    if k % 2 == 0 or k != k2:
        raise ValueError("kernels must be square with an odd size")
    pad = (k - 1) // 2 * dilation
    xp = np.pad(x, ((0, 0), (0, 0), (pad, pad), (pad, pad))) if pad else x
    flat = w.reshape(o, -1)
    out = np.empty((n, o, h, wd), dtype=np.float64)
    for sample, result in zip(xp, out):
        np.matmul(flat, patches(sample, k, dilation, h, wd), out=result.reshape(o, -1))
    if b is not None:
        out += b[None, :, None, None]
    return out


def relu(v: np.ndarray) -> np.ndarray:
    return np.maximum(v, 0.0)


def batch_norm_eval(v: np.ndarray, w: dict[str, np.ndarray], name: str) -> np.ndarray:
    mean = w[f"{name}.running_mean"][None, :, None, None]
    var = w[f"{name}.running_var"][None, :, None, None]
    g = w[f"{name}.weight"][None, :, None, None]
    beta = w[f"{name}.bias"][None, :, None, None]
    return g * (v - mean) / np.sqrt(var + BN_EPS) + beta


def _conv(v, w, name, dilation=1):
    return conv2d(v, w[f"{name}.weight"], w.get(f"{name}.bias"), dilation)


def residual_forward(x: np.ndarray, spec: dict, w: dict[str, np.ndarray]) -> np.ndarray:
    """Residual network in evaluation mode (running batch-norm statistics,
    no dropout)."""
    act = spec.get("activation", "relu")
    if act != "relu":
        raise ValueError(f"unsupported activation {act!r}")
    norm = spec.get("normalization")
    if norm not in (None, "batch"):
        raise ValueError(f"unsupported normalization {norm!r}")
    v = x
    if spec.get("localcon_layer", True):
        v = _conv(v, w, "localcon_layer")
    v = _conv(v, w, "initial_conv")
    for b in range(int(spec.get("n_blocks", 0))):
        u = v
        for unit in ("conv1", "conv2"):
            u = _conv(u, w, f"blocks.{b}.{unit}.conv")
            if norm == "batch":
                u = batch_norm_eval(u, w, f"blocks.{b}.{unit}.norm")
            u = relu(u)
        v = v + u
    return _conv(v, w, "final_conv")


def multiscale_front(x: np.ndarray, spec: dict, w: dict[str, np.ndarray]) -> np.ndarray:
    """Rectified branches (kernel size outermost, then dilation), concatenated,
    fused by 1x1 and rectified."""
    branches = []
    n = 0
    for k in spec.get("kernel_sizes", [3, 5, 7]):
        for d in spec.get("dilations", [1, 2, 3]):
            wt = w[f"multiscale.branches.{n}.0.weight"]
            if wt.shape[2] != k:
                raise CheckpointError(f"branch {n} has kernel {wt.shape[2]}, expected {k}")
            branches.append(relu(conv2d(x, wt, w[f"multiscale.branches.{n}.0.bias"], d)))
            n += 1
    cat = np.concatenate(branches, axis=1)
    return relu(_conv(cat, w, "multiscale.fuse"))


def multiscale_forward(x: np.ndarray, spec: dict, w: dict[str, np.ndarray]) -> np.ndarray:
    if spec.get("use_batchnorm"):
        raise ValueError("batch normalisation in the multi-scale network is not supported")
    v = multiscale_front(x, spec, w)
    for r in range(int(spec.get("num_resblocks", 0))):
        u = relu(_conv(v, w, f"resblocks.{r}.conv.0"))
        u = _conv(u, w, f"resblocks.{r}.conv.2")
        v = relu(v + u)
    return _conv(v, w, "head")


def forward_for(spec: dict) -> Callable[[np.ndarray, dict, dict], np.ndarray]:
    family = spec.get("family")
    if family == "residual":
        return residual_forward
    if family == "multiscale":
        return multiscale_forward
    raise CheckpointError(f"unknown model family {family!r}")


def reach(spec: dict) -> int:
    """How far (in cells) an output depends on its input: the halo a tile needs."""
    if spec.get("family") == "residual":
        return 1 + 2 * int(spec.get("n_blocks", 0)) + (1 if spec.get("localcon_layer", True) else 0)
    widest = max((k - 1) // 2 * d for k in spec.get("kernel_sizes", [3, 5, 7])
                 for d in spec.get("dilations", [1, 2, 3]))
    return widest + 2 * int(spec.get("num_resblocks", 0)) + 1


# Grid positions that run through the network as one NumPy batch: frames of equal shape are taken
# together up to this many, as every layer holds all its channels for all of them.
POSITIONS = 1 << 14


def _outputs(rb: pa.RecordBatch, spec: dict, weights: dict[str, np.ndarray], forward: Callable,
             data_col: str, h_col: str, w_col: str, channels: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and outputs ``[O, H, W]`` of every frame in a batch."""
    values, at = _flat(rb.column(data_col))
    shapes = {}
    for i, shape in enumerate(zip(rb.column(h_col).to_pylist(), rb.column(w_col).to_pylist())):
        shapes.setdefault(shape, []).append(i)
    for (h, w), rows in shapes.items():
        step = max(1, POSITIONS // max(1, h * w))
        for start in range(0, len(rows), step):
            some = rows[start:start + step]
            x = np.stack([values[at[i]:at[i + 1]] for i in some]).astype(np.float64)
            yield from zip(some, forward(x.reshape(len(some), channels, h, w), spec, weights))


def _flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, nulls as NaN, and where each list starts (one more entry)."""
    at = column.offsets.to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), at - at[0]


def score_arrays(frames: DataFrame, spec: dict, weights: dict[str, np.ndarray],
                 keep: list[str], data_col: str = "x", h_col: str = "h", w_col: str = "w",
                 cells_col: str = "cells", channels: int = 3,
                 out_names: tuple[str, ...] = ("u10_pred", "v10_pred"),
                 forward: Callable | None = None) -> DataFrame:
    """Score every frame and return, per frame, ``keep`` columns, the
    positions ``cells`` and one array per output channel aligned with them.

    Only the positions listed in ``cells_col`` are returned.
    """
    bc = frames.sparkSession.sparkContext.broadcast((spec, weights))
    forward = forward or forward_for(spec)
    out_schema = T.StructType(
        list(frames.select(*keep).schema.fields)
        + [T.StructField("cells", T.ArrayType(T.IntegerType()))]
        + [T.StructField(n, T.ArrayType(T.DoubleType())) for n in out_names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            if rb.num_rows == 0:
                continue
            cells, at = _flat(rb.column(cells_col))
            out = np.empty((len(out_names), len(cells)))
            for i, y in _outputs(rb, *bc.value, forward, data_col, h_col, w_col, channels):
                here = slice(at[i], at[i + 1])
                out[:, here] = y.reshape(len(out), -1)[:, cells[here].astype(np.int64)]
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))
                     for values in (cells.astype(np.int32), *out)]
            yield pa.RecordBatch.from_arrays([*(rb.column(c) for c in keep), *lists],
                                             schema=_arrow_schema(out_schema))

    needed = list(dict.fromkeys([*keep, h_col, w_col, data_col, cells_col]))
    return frames.select(*needed).mapInArrow(run, out_schema)


Measure = Callable[[np.ndarray, dict[str, np.ndarray]], Iterator[tuple]]


def score_measured(frames: DataFrame, spec: dict, weights: dict[str, np.ndarray], keep: list[str],
                   fields: list[T.StructField], measure: Measure, carry: tuple[str, ...], channels: int,
                   data_col: str = "data", h_col: str = "wh", w_col: str = "ww") -> DataFrame:
    """Score every frame and return only what ``measure`` makes of it, so that no value leaves the task.

    ``measure`` takes a frame's outputs ``[O, H, W]`` and the arrays of its ``carry`` columns (nulls
    as NaN) and yields rows of ``fields``, which are returned next to the ``keep`` columns."""
    bc = frames.sparkSession.sparkContext.broadcast((spec, weights))
    forward = forward_for(spec)
    out_schema = T.StructType([*frames.select(*keep).schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow_schema(out_schema)
        for rb in batches:
            if rb.num_rows == 0:
                continue
            held = {c: _flat(rb.column(c)) for c in carry}
            found = [(i, *row) for i, y in _outputs(rb, *bc.value, forward, data_col, h_col, w_col, channels)
                     for row in measure(y, {c: v[at[i]:at[i + 1]] for c, (v, at) in held.items()})]
            if found:
                row, *columns = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*(rb.column(c).take(pa.array(row)) for c in keep),
                     *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[len(keep):]))], schema=schema)

    needed = dict.fromkeys([*keep, h_col, w_col, data_col, *carry])
    return frames.select(*needed).mapInArrow(run, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


def explode_scores(scored: DataFrame, keep: list[str], w_col: str = "w",
                   out_names: tuple[str, ...] = ("u10_pred", "v10_pred"),
                   y_offset: str | None = None, x_offset: str | None = None) -> DataFrame:
    """One row per scored position: ``y``, ``x`` and the output values.
    Offsets shift window positions back to frame positions (tiles)."""
    z = F.explode(F.arrays_zip("cells", *out_names)).alias("_z")
    rows = scored.select(*keep, w_col, *(c for c in (y_offset, x_offset) if c), z)
    y = (F.col("_z.cells") / F.col(w_col)).cast("int")
    x = (F.col("_z.cells") % F.col(w_col)).cast("int")
    if y_offset:
        y = y + F.col(y_offset)
    if x_offset:
        x = x + F.col(x_offset)
    return rows.select(*keep, y.alias("y"), x.alias("x"),
                       *[F.col(f"_z.{n}").alias(n) for n in out_names])
