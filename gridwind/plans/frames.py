"""Frame jobs (pack, unpack, tile) and the spatial feature jobs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import grid_col, grid_row, nan_to_null, on_grid
from ..functions.joins import bounded_broadcast
from ..operators import cells as C
from ..operators import frames as FR
from ..operators import networks as N
from ..operators import samples as S
from ..operators import spatial as SP
from ..operators.pairing import SAMPLE_KEY, static_cells
from ..sources.tables import GridTables
from .common_sql import USABLE_CELLS_CTES
from .scoring import MULTISCALE_MODEL

TILE_CORE = 16
TILE_HALO = 6
BN_EPS = 1e-5
CELL_KEY = ["member", "domain", "year", "valid_time"]


def _file_grid(t: GridTables) -> DataFrame:
    """Target files with their domain axes (bounded by the file headers)."""
    files = t.grid_files.where(F.col("role") == "target").select("file_id", "domain")
    axes = t.grid_domains.select("domain", "lat_north", "lon_west", "step_deg", "n_lat", "n_lon")
    return files.join(F.broadcast(axes), "domain")


def packed_target_frames(t: GridTables) -> DataFrame:
    """Per target file and time: u10 and v10 stacked into a NaN-filled grid."""
    fg = bounded_broadcast(_file_grid(t).withColumnRenamed("domain", "file_domain"), t.n_files)
    rows = t.field_cells.select(*C.CELL_KEY, "u10", "v10", "arrived_at").join(fg, "file_id")
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = rows.where(on_grid(lat, lon, F.col("lat_north"), F.col("lon_west"), F.col("step_deg"),
                              F.col("n_lat"), F.col("n_lon")))
    rows = rows.withColumns({
        "y": grid_row(lat, F.col("lat_north"), F.col("step_deg")),
        "x": grid_col(lon, F.col("lon_west"), F.col("step_deg")),
        "_h": F.col("n_lat"), "_w": F.col("n_lon")})
    cur = C.latest_versions(rows, carry=["y", "x", "_h", "_w"], variables=("u10", "v10"))
    nan = F.lit(float("nan")).cast("float")
    frames = FR.gather_frames(cur, ["file_id", "valid_time"], {"data": (["u10", "v10"], nan)})
    frames = frames.withColumn(
        "n_missing", F.size(F.filter("data", lambda v: F.isnan(v))).cast("int"))
    from .datasets import time_axis
    steps = time_axis(t.field_cells.join(fg.select("file_id"), "file_id", "left_semi"))
    return frames.join(steps.withColumnRenamed("position", "step"), ["file_id", "valid_time"])


def pack_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    t = GridTables(spark, data_dir)
    return packed_target_frames(t).select(
        "file_id", "valid_time", "step", F.col("h").cast("int").alias("h"),
        F.col("w").cast("int").alias("w"), "data", "n_missing")


def unpack(frames: DataFrame, file_axes: DataFrame) -> DataFrame:
    """One row per grid position of every frame, with coordinates and the
    named variables (NaN elements as null)."""
    j = frames.join(file_axes, "file_id")
    rows = j.select("file_id", "valid_time", "h", "w", "lat_north", "lon_west", "step_deg", "data",
                    F.explode(F.sequence(F.lit(0), F.col("h") * F.col("w") - 1)).alias("_p"))
    y = (F.col("_p") / F.col("w")).cast("int")
    x = F.col("_p") % F.col("w")
    hw = F.col("h") * F.col("w")
    return rows.select(
        "file_id", "valid_time",
        (F.col("lat_north") - y * F.col("step_deg")).alias("latitude"),
        (F.col("lon_west") + x * F.col("step_deg")).alias("longitude"),
        nan_to_null(FR.channel_at("data", 0, F.col("_p"), hw)).alias("u10"),
        nan_to_null(FR.channel_at("data", 1, F.col("_p"), hw)).alias("v10"))


def unpack_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed target frames turned back into named variables with coordinates."""
    t = GridTables(spark, data_dir)
    axes = bounded_broadcast(_file_grid(t).select("file_id", "lat_north", "lon_west", "step_deg"),
                             t.n_files)
    return unpack(packed_target_frames(t).drop("n_missing", "step"), axes)


def tile_frames(spark: SparkSession, data_dir: str, core: int = TILE_CORE,
                halo: int = TILE_HALO) -> DataFrame:
    """Model-ready input frames cut into cores with a halo, clipped at the edge."""
    from ..operators.scaling import standardized_cells
    t = GridTables(spark, data_dir)
    cells = FR.with_grid_shape(standardized_cells(t), t.grid_domains)
    tiled = FR.tiles_from_cells(
        cells, CELL_KEY, {"data": (list(FR.X_CHANNELS), F.lit(0.0).cast("float"))}, core, halo,
        every_tile=True)
    return tiled.select(*CELL_KEY, "y0", "x0", "ch", "cw", "wy0", "wx0", "wh", "ww", "data")


def normalize_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test inputs standardised per (domain, batch, channel) with the batch's
    own mean and population variance, as training-mode batch norm does.

    The moments are those of the model-ready frames: every grid position of
    every sample counts, a missing value as 0. They are built from per-sample
    sums of the cells (one small row per sample crosses the shuffle), so no
    frame is materialised, and only sample-sized tables are shuffled."""
    from ..operators.scaling import standardized_cells
    t = GridTables(spark, data_dir)
    keys = S.sample_keys(t).where(F.col("split") == "test")
    batches = S.ordered_batches_of(keys, t.n_files).select(*SAMPLE_KEY, "batch")
    test = standardized_cells(t).where(F.col("split") == "test")
    cells = FR.inside_grid(test, t.grid_domains).withColumns(
        {f"_v{c}": F.coalesce(F.col(name), F.lit(0.0)) for c, name in enumerate(FR.X_CHANNELS)})
    sums = cells.groupBy(*SAMPLE_KEY).agg(*[
        a for c in range(3) for a in (F.sum(f"_v{c}").alias(f"_s{c}"),
                                      F.sum(F.col(f"_v{c}") * F.col(f"_v{c}")).alias(f"_q{c}"))])
    sizes = F.broadcast(t.grid_domains.select(
        "domain", (F.col("n_lat").cast("long") * F.col("n_lon")).alias("_n")))
    per_batch = (sums.join(batches, SAMPLE_KEY).join(sizes, "domain")
                 .groupBy("domain", "year", "batch")
                 .agg(F.sum("_n").alias("_n"),
                      *[F.sum(f"_{k}{c}").alias(f"_{k}{c}") for c in range(3) for k in "sq"]))
    moments = per_batch.select("domain", "year", "batch", *[
        col for c in range(3) for col in (
            (F.col(f"_s{c}") / F.col("_n")).alias(f"mu{c}"),
            F.greatest(F.col(f"_q{c}") / F.col("_n")
                       - (F.col(f"_s{c}") / F.col("_n")) ** 2, F.lit(0.0)).alias(f"var{c}"))])
    # Moments go to their samples first (sample-sized tables only), then to
    # the cells, which are already partitioned by sample.
    per_sample = batches.join(moments, ["domain", "year", "batch"])
    j = cells.join(per_sample, SAMPLE_KEY)
    return j.select(
        "domain", "year", "batch", "member", "valid_time", "y", "x",
        *[((F.col(f"_v{c}") - F.col(f"mu{c}")) / F.sqrt(F.col(f"var{c}") + BN_EPS))
          .alias(f"c{c}") for c in range(3)])


def fixed_taps(layer: int, n_out: int, n_in: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Fixed test weights: w = ((7l + 5o + 2c + 3i + 5j + ij) mod 11 - 5) / 16 and
    b = ((l + o) mod 3 - 1) / 4; multiples of 1/16, so sums stay exact."""
    w = np.zeros((n_out, n_in, k, k))
    for o in range(n_out):
        for c in range(n_in):
            for i in range(k):
                for j in range(k):
                    w[o, c, i, j] = ((7 * layer + 5 * o + 2 * c + 3 * i + 5 * j + i * j) % 11
                                     - 5) / 16
    b = np.array([((layer + o) % 3 - 1) / 4 for o in range(n_out)])
    return w, b


def _filter(t: GridTables, layer: int, k: int, dilation: int) -> DataFrame:
    w, b = fixed_taps(layer, 2, 3, k)
    cells = FR.with_grid_shape(static_cells(t), t.grid_domains)
    return SP.neighbourhood_sum(cells, CELL_KEY, ["u10_in", "v10_in", "land_mask"], w, b,
                                dilation)


def spatial_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """3x3 weighted neighbourhood sum over the raw input channels."""
    return _filter(GridTables(spark, data_dir), layer=0, k=3, dilation=1)


def dilated_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """5x5 weighted neighbourhood sum at dilation 2."""
    return _filter(GridTables(spark, data_dir), layer=1, k=5, dilation=2)


def mix_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """1x1 linear map of the raw input channels to two outputs."""
    t = GridTables(spark, data_dir)
    w = np.array([[((5 * o + 2 * c) % 11 - 5) / 16 for c in range(3)] for o in range(2)])
    b = np.array([(o % 3 - 1) / 4 for o in range(2)])
    cells = SP.mix_channels(static_cells(t), ["u10_in", "v10_in", "land_mask"], w, b)
    return cells.select(*CELL_KEY, "y", "x", "out0", "out1")


def multiscale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The multi-scale checkpoint's front (rectified branches, fused and
    rectified) per sample cell, scored tile by tile with the front's reach
    (the widest branch) as halo."""
    from .scoring import scored_cells
    t = GridTables(spark, data_dir)
    spec, weights = N.load_checkpoint(t, MULTISCALE_MODEL)
    names = tuple(f"f{i}" for i in range(weights["multiscale.fuse.weight"].shape[0]))
    halo = max((k - 1) // 2 * d for k in spec["kernel_sizes"] for d in spec["dilations"])
    cells = scored_cells(t, MULTISCALE_MODEL, spec=spec, weights=weights,
                         forward=N.multiscale_front, out_names=names, halo=halo)
    return cells.select(*CELL_KEY, "y", "x", F.array(*names).alias("f"))


def neighbourhood_sum_sql(layer: int, k: int, dilation: int) -> str:
    """DuckDB statement of the fixed-weight filter: every cell joined to the
    cells its taps reach, absent neighbours and nulls as 0."""
    r = (k - 1) // 2
    def w(o, c):
        return f"(((7 * {layer} + 5 * {o} + 2 * {c} + 3 * t.i + 5 * t.j + t.i * t.j) % 11) - 5) / 16.0"
    def term(o):
        return " + ".join(f"{w(o, c)} * coalesce(CAST(n.{v} AS DOUBLE), 0)"
                          for c, v in enumerate(("u10_in", "v10_in", "land_mask")))
    return f"""
WITH {USABLE_CELLS_CTES},
taps AS (SELECT a.range AS i, b.range AS j FROM range({k}) a, range({k}) b)
SELECT c.member, c.domain, c.year, c.valid_time, c.y, c.x,
       ((({layer} + 0) % 3) - 1) / 4.0 + sum({term(0)}) AS out0,
       ((({layer} + 1) % 3) - 1) / 4.0 + sum({term(1)}) AS out1
FROM scells c CROSS JOIN taps t
LEFT JOIN scells n ON n.member = c.member AND n.domain = c.domain AND n.year = c.year
  AND n.valid_time = c.valid_time AND n.y = c.y + (t.i - {r}) * {dilation}
  AND n.x = c.x + (t.j - {r}) * {dilation}
GROUP BY c.member, c.domain, c.year, c.valid_time, c.y, c.x
"""


SPATIAL_FILTER_SQL = neighbourhood_sum_sql(0, 3, 1)
DILATED_FILTER_SQL = neighbourhood_sum_sql(1, 5, 2)

MIX_CHANNELS_SQL = f"""
WITH {USABLE_CELLS_CTES}
SELECT member, domain, year, valid_time, y, x,
       -0.25 + ((0 % 11) - 5) / 16.0 * u10_in + ((2 % 11) - 5) / 16.0 * v10_in
         + ((4 % 11) - 5) / 16.0 * land_mask AS out0,
       0.0 + ((5 % 11) - 5) / 16.0 * u10_in + ((7 % 11) - 5) / 16.0 * v10_in
         + ((9 % 11) - 5) / 16.0 * land_mask AS out1
FROM scells
"""
