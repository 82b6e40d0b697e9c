"""Spatial windows and channel transforms on the cell table.

``neighbourhood_sum`` is a k x k convolution. Cells are packed into tiles that also hold
the neighbours their kernel reaches, and each tile is summed as an array, so the
number of rows does not depend on the kernel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import tiles_from_cells
from .networks import conv2d, explode_scores, score_arrays

CORE = 64  # rows and columns of a tile without its neighbours


def _linear(weights: np.ndarray, values: list[Column]) -> Column:
    """sum_c weights[c] * values[c], skipping zero weights."""
    terms = [F.lit(float(w)) * v for w, v in zip(weights, values) if w != 0]
    if not terms:
        return F.lit(0.0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def neighbourhood_sum(cells: DataFrame, key: list[str], channels: list[str],
                      weights: np.ndarray, bias: np.ndarray, dilation: int = 1,
                      out_prefix: str = "out") -> DataFrame:
    """Zero-padded convolution over grid positions ``y``, ``x`` within each
    ``key`` (a sample). ``weights[o, c, i, j]``; i runs southward (y grows),
    j eastward; the kernel is not flipped. Null inputs count as 0. ``cells``
    also has its grid's rows and columns as ``_h`` and ``_w``; only positions that
    hold a cell are returned."""
    n_out, n_in, k, k2 = weights.shape
    if k % 2 == 0 or k != k2 or n_in != len(channels):
        raise ValueError("weights must be [out, len(channels), k, k] with odd k")
    tiles = tiles_from_cells(cells, key, {"data": (channels, F.lit(0.0).cast("float"))}, CORE,
                             (k - 1) // 2 * dilation)
    names = tuple(f"{out_prefix}{o}" for o in range(n_out))
    summed = score_arrays(tiles, {}, {}, keep=[*key, "wy0", "wx0", "ww"], data_col="data", h_col="wh",
                          w_col="ww", cells_col="core_cells", channels=n_in, out_names=names,
                          forward=lambda x, spec, w: conv2d(x, weights, bias, dilation))
    return explode_scores(summed, key, "ww", names, "wy0", "wx0")


def mix_channels(cells: DataFrame, channels: list[str], weights: np.ndarray,
                 bias: np.ndarray, out_prefix: str = "out") -> DataFrame:
    """Per-cell linear map (a 1x1 convolution); any null input gives null outputs."""
    vals = [F.col(c).cast("double") for c in channels]
    any_null = None
    for v in vals:
        any_null = v.isNull() if any_null is None else any_null | v.isNull()
    return cells.withColumns({
        f"{out_prefix}{o}": F.when(~any_null, _linear(weights[o], vals) + F.lit(float(bias[o])))
        for o in range(weights.shape[0])})
