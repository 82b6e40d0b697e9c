"""Dense channel-first frames of samples, their inverse, and tiles.

A frame is one sample's grid as a flat ``array<float>`` in (channel, y, x)
order, with ``h`` rows (y = 0 northernmost) and ``w`` columns (x = 0
westernmost). Cells are gathered by one aggregate on the sample key (the
cell rows are already partitioned by it) and merged with the positions that no
cell fills, so absent positions are explicit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.channels import WIND
from ..sources.tables import GridTables
from .pairing import SAMPLE_KEY
from .samples import sample_keys

X_CHANNELS = tuple(WIND.x)
TARGET_CHANNELS = tuple(WIND.y)


def with_grid_shape(cells: DataFrame, domains: DataFrame) -> DataFrame:
    """Attach the domain's rows and columns as ``_h`` and ``_w``. One row per
    domain, so the side is broadcast."""
    return cells.join(F.broadcast(domains.select("domain", F.col("n_lat").alias("_h"),
                                                 F.col("n_lon").alias("_w"))), "domain")


def _value(field: str, fill: Column | None):
    """Element function for ``transform``: ``field`` of a position (``fill``
    when the position has no cell or a null value)."""
    def of(entry: Column) -> Column:
        v = entry["v"][field].cast("float")
        return v if fill is None else F.coalesce(v, fill)
    return of


def _on_grid() -> Column:
    """Cells inside their grid; points off the grid are ignored."""
    return (F.col("y") >= 0) & (F.col("x") >= 0) & (F.col("y") < F.col("_h")) & (
        F.col("x") < F.col("_w"))


def inside_grid(cells: DataFrame, domains: DataFrame) -> DataFrame:
    """The cells without those off their domain's grid."""
    return with_grid_shape(cells, domains).where(_on_grid()).drop("_h", "_w")


def _dense(entries: str, size: Column) -> Column:
    """All positions below ``size`` in order, from entries (p, v) in any order;
    positions without an entry get a null ``v``. One sort, so a frame costs
    n log n in its cells."""
    held = F.col(entries)
    absent = F.array_except(F.sequence(F.lit(0), size - 1), F.transform(held, lambda e: e["p"]))
    nothing = F.when(F.lit(False), F.get(held, F.lit(0))["v"])
    return F.sort_array(F.concat(held, F.transform(
        absent, lambda p: F.struct(p.alias("p"), nothing.alias("v")))))


def gather_frames(cells: DataFrame, key: list[str],
                  outputs: dict[str, tuple[list[str], Column | None]],
                  carry: list[str] | None = None) -> DataFrame:
    """One row per ``key``: ``h``, ``w``, ``cells`` (sorted flat positions
    present) and one dense float array per entry of ``outputs``.

    ``outputs`` maps an array name to (cell columns stacked channel-major,
    fill for absent or null values, or None to leave them null). ``cells``
    needs ``y``, ``x``, ``_h`` and ``_w``; ``carry`` names columns constant
    per key that are passed through (grouping on the key alone keeps the
    partitioning the cells already have).
    """
    value_cols = sorted({c for cols, _ in outputs.values() for c in cols})
    packed = cells.where(_on_grid()).groupBy(*key).agg(
        *[F.first(c).alias(c) for c in (carry or [])],
        F.collect_list(F.struct(
            (F.col("y") * F.col("_w") + F.col("x")).cast("int").alias("p"),
            F.struct(*value_cols).alias("v"))).alias("_m"),
        F.first("_h").alias("h"), F.first("_w").alias("w"))
    packed = packed.withColumn("_d", _dense("_m", (F.col("h") * F.col("w")).cast("int")))
    cols = {"cells": F.sort_array(F.transform("_m", lambda e: e["p"]))}
    for name, (channels, fill) in outputs.items():
        arrays = []
        for c in channels:
            arrays.append(F.transform("_d", _value(c, fill)))
        cols[name] = F.concat(*arrays) if len(arrays) > 1 else arrays[0]
    return packed.withColumns(cols).drop("_m")


def training_frames(t: GridTables, std_cells: DataFrame, with_raw: bool = False) -> DataFrame:
    """Model-ready samples: standardised inputs ``x`` (absent or null as 0,
    the training mean) and raw targets ``target`` (absent or null as null
    elements), plus the positions present as ``cells``. ``with_raw`` adds
    ``raw``, the unstandardised u10 and v10 inputs with nulls kept."""
    outputs = {"x": (list(X_CHANNELS), F.lit(0.0).cast("float")),
               "target": (list(TARGET_CHANNELS), None)}
    if with_raw:
        outputs["raw"] = (["u10_in", "v10_in"], None)
    frames = gather_frames(with_grid_shape(std_cells, t.grid_domains), SAMPLE_KEY, outputs,
                           carry=["split"])
    steps = sample_keys(t).select(*SAMPLE_KEY, "step")
    return frames.join(steps, SAMPLE_KEY).select(
        "member", "domain", "year", "split", "valid_time", "step",
        F.col("h").cast("int").alias("h"), F.col("w").cast("int").alias("w"),
        "x", "target", *(["raw"] if with_raw else []), "cells")


def channel_at(array_col: str | Column, channel: int | Column, pos: Column,
               hw: Column) -> Column:
    """Element of ``channel`` at flat position ``pos`` of a channel-first array."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    ch = F.lit(channel) if isinstance(channel, int) else channel
    return F.element_at(arr, ch * hw + pos + 1)


def explode_cells(frames: DataFrame, keep: list[str],
                  values: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """One row per present cell of each frame with ``y``, ``x`` and, for each
    ``name: (array column, channel)`` of ``values``, that channel's value."""
    values = values or {}
    rows = frames.select(*keep, "h", "w", *{a for a, _ in values.values()},
                         F.explode("cells").alias("_p"))
    hw = F.col("h") * F.col("w")
    return rows.select(
        *keep,
        (F.col("_p") / F.col("w")).cast("int").alias("y"),
        (F.col("_p") % F.col("w")).cast("int").alias("x"),
        *[channel_at(a, ch, F.col("_p"), hw).alias(name) for name, (a, ch) in values.items()])


def tiles(frames: DataFrame, core: int, halo: int, keep: list[str],
          array_col: str = "x", channels: int = 3) -> DataFrame:
    """Cut frames into ``core``-sized cores that partition the grid, each with
    a window widened by ``halo`` and clipped at the grid edge.

    One row per (frame, core) with the core origin ``y0``, ``x0`` and size
    ``ch``, ``cw``, the window origin ``wy0``, ``wx0`` and size ``wh``,
    ``ww``, ``data`` (the window's values, channel-major) and
    ``core_cells`` (the frame's present positions inside the core, as flat
    window positions).
    """
    def origins(n: Column) -> Column:
        return F.sequence(F.lit(0), n - 1, F.lit(core))

    t = (frames
         .withColumn("y0", F.explode(origins(F.col("h"))))
         .withColumn("x0", F.explode(origins(F.col("w")))))
    t = t.withColumns({
        "ch": F.least(F.lit(core), F.col("h") - F.col("y0")),
        "cw": F.least(F.lit(core), F.col("w") - F.col("x0")),
        "wy0": F.greatest(F.lit(0), F.col("y0") - halo),
        "wx0": F.greatest(F.lit(0), F.col("x0") - halo),
    })
    t = t.withColumns({
        "wh": F.least(F.col("h"), F.col("y0") + F.col("ch") + halo) - F.col("wy0"),
        "ww": F.least(F.col("w"), F.col("x0") + F.col("cw") + halo) - F.col("wx0"),
    })
    n_win = F.col("wh") * F.col("ww")
    hw = F.col("h") * F.col("w")

    def window_value(k):
        c = (k / n_win).cast("int")
        r = k % n_win
        yy = F.col("wy0") + (r / F.col("ww")).cast("int")
        xx = F.col("wx0") + r % F.col("ww")
        return channel_at(array_col, c, yy * F.col("w") + xx, hw)

    data = F.transform(F.sequence(F.lit(0), F.lit(channels) * n_win - 1), window_value)
    in_core = F.filter("cells", lambda p: (
        ((p / F.col("w")).cast("int") >= F.col("y0"))
        & ((p / F.col("w")).cast("int") < F.col("y0") + F.col("ch"))
        & (p % F.col("w") >= F.col("x0")) & (p % F.col("w") < F.col("x0") + F.col("cw"))))
    to_window = F.transform(in_core, lambda p: (
        ((p / F.col("w")).cast("int") - F.col("wy0")) * F.col("ww")
        + (p % F.col("w") - F.col("wx0"))))
    return t.select(*keep, "h", "w", "y0", "x0", "ch", "cw", "wy0", "wx0", "wh", "ww",
                    data.alias("data"), to_window.alias("core_cells"))


def tiles_from_cells(cells: DataFrame, key: list[str],
                     outputs: dict[str, tuple[list[str], Column | None]],
                     core: int, halo: int, every_tile: bool = False) -> DataFrame:
    """Tiles built directly from cells, without whole-frame rows.

    Every cell is sent to each tile whose window (core widened by ``halo``,
    clipped at the grid edge) holds it, then one aggregate per (sample,
    tile) packs the window: one array per entry of ``outputs`` (cell columns
    stacked channel-major, and the fill for absent or null values, or None
    to keep them null), as ``gather_frames`` does for whole frames. The
    geometry columns are those of ``tiles``; ``core_cells`` lists the window
    positions of the cells inside the core. ``cells`` needs ``y``, ``x``,
    ``_h`` and ``_w``. Cells are partitioned by sample, so the aggregate
    needs no further shuffle, and no row ever holds more than one window.
    ``every_tile`` also returns the tiles of a sample whose windows hold no cell.
    """
    y, x, h, w = F.col("y"), F.col("x"), F.col("_h"), F.col("_w")

    def tile_range(v: Column, n: Column) -> Column:
        lo = F.greatest(F.lit(0), F.floor((v - halo) / core).cast("int"))
        hi = F.least(F.ceil(n / core).cast("int") - 1, F.floor((v + halo) / core).cast("int"))
        return F.sequence(lo, hi)

    cells = cells.where(_on_grid())
    sent = (cells.withColumn("_ty", F.explode(tile_range(y, h)))
            .withColumn("_tx", F.explode(tile_range(x, w))))
    if every_tile:
        def all_tiles(n: Column) -> Column:
            return F.explode(F.sequence(F.lit(0), F.ceil(n / core).cast("int") - 1))
        # A row without a position for each tile keeps the empty ones.
        sent = sent.unionByName(
            cells.select(*key, "_h", "_w").distinct().withColumn("_ty", all_tiles(h))
            .withColumn("_tx", all_tiles(w)), allowMissingColumns=True)
    y0, x0 = F.col("_ty") * core, F.col("_tx") * core
    ch, cw = F.least(F.lit(core), h - y0), F.least(F.lit(core), w - x0)
    wy0, wx0 = F.greatest(F.lit(0), y0 - halo), F.greatest(F.lit(0), x0 - halo)
    wh = F.least(h, y0 + ch + halo) - wy0
    ww = F.least(w, x0 + cw + halo) - wx0
    sent = sent.withColumns({"y0": y0, "x0": x0, "ch": ch, "cw": cw, "wy0": wy0, "wx0": wx0,
                             "wh": wh, "ww": ww})
    in_core = ((y >= F.col("y0")) & (y < F.col("y0") + F.col("ch"))
               & (x >= F.col("x0")) & (x < F.col("x0") + F.col("cw")))
    local = (y - F.col("wy0")) * F.col("ww") + (x - F.col("wx0"))
    value_cols = sorted({c for cols, _ in outputs.values() for c in cols})
    packed = sent.groupBy(*key, "y0", "x0").agg(
        F.collect_list(F.when(local.isNotNull(), F.struct(
            local.cast("int").alias("p"), F.struct(*value_cols).alias("v")))).alias("_m"),
        F.sort_array(F.collect_list(F.when(in_core, local))).alias("core_cells"),
        *[F.first(c).alias(c) for c in ("ch", "cw", "wy0", "wx0", "wh", "ww")],
        F.first("_h").alias("h"), F.first("_w").alias("w"))
    packed = packed.withColumn("_d", _dense("_m", (F.col("wh") * F.col("ww")).cast("int")))
    arrays = {}
    for name, (channels, fill) in outputs.items():
        parts = [F.transform("_d", _value(c, fill)) for c in channels]
        arrays[name] = F.concat(*parts) if len(parts) > 1 else parts[0]
    return packed.select(*key, "h", "w", "y0", "x0", "ch", "cw", "wy0", "wx0", "wh", "ww",
                         *[a.alias(n) for n, a in arrays.items()], "core_cells")
