"""Correcting input files that have no usable target, which is what a trained network is for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import grid_col, grid_row, on_grid
from ..functions.joins import bounded_broadcast
from ..functions.partitions import spread
from ..operators import cells as C
from ..operators import frames as FR
from ..operators import networks as N
from ..operators import pairing as P
from ..operators import scaling as SC
from ..session import job_dir
from ..sources.sinks import write_run
from ..sources.tables import GridTables
from .scoring import RESIDUAL_MODEL, SCORING_CORE, with_coordinates, write_grids

KEY = ["file_id", "member", "domain", "valid_time"]


def unpaired_inputs(t: GridTables, channels) -> DataFrame:
    """Input files that are in no usable pair, with the reason why one can't be corrected (or null)."""
    used = P.usable_pairs(t, channels=channels).select(F.col("input_file_id").alias("file_id"))
    left = t.grid_files.where("role = 'input'").join(bounded_broadcast(used, t.n_files), "file_id", "left_anti")
    axes = F.broadcast(P.static_axes_report(t).select("domain", "has_axes", "axes_ok"))
    missing = F.array_except(F.array(*map(F.lit, channels.inputs)), F.coalesce("variables", F.array()))
    reason = (F.when(F.size(missing) > 0, F.concat(F.lit("missing variables: "), F.array_join(missing, ", ")))
              .when(~F.coalesce("has_axes", F.lit(False)), "unknown domain")
              .when(~F.col("axes_ok"), "static points disagree with the axes"))
    return left.join(axes, "domain", "left").select("file_id", "path", "member", "domain", reason.alias("reason"))


def file_cells(t: GridTables, files: DataFrame, channels) -> DataFrame:
    """Current cells of ``files`` (file_id, member, domain) on their grids, with static fields."""
    axes = t.grid_domains.select("domain", "lat_north", "lon_west", "step_deg", "n_lat", "n_lon")
    files = files.select("file_id", "member", "domain").join(F.broadcast(axes), "domain")
    rows = bounded_broadcast(files, t.n_files).join(
        t.cells_to_shuffle.select(*C.CELL_KEY, *channels.inputs, "arrived_at"), "file_id")
    where = [F.col(c) for c in ("latitude", "longitude", "lat_north", "lon_west", "step_deg")]
    rows = rows.where(on_grid(*where, F.col("n_lat"), F.col("n_lon"))).withColumns({
        "y": grid_row(where[0], where[2], where[4]), "x": grid_col(where[1], where[3], where[4])})
    # Partitioned by time step, the cells need no other shuffle to become frames.
    current = C.latest_versions(spread(rows, t.n_cells, "file_id", "valid_time"), variables=channels.inputs,
                                carry=["member", "domain", "y", "x"])
    points = bounded_broadcast(P.static_points(t).select("domain", "latitude", "longitude", *channels.static),
                               t.n_grid_points)
    return current.join(points, ["domain", "latitude", "longitude"], "left").withColumnsRenamed(
        {v: f"{v}_in" for v in channels.inputs})


def downscale_unpaired_inputs(spark: SparkSession, data_dir: str, model: str = RESIDUAL_MODEL) -> DataFrame:
    """Correct every input file that is in no usable pair and write one grid per file.

    Inputs are standardised with the training statistics and bound to the network's channels by name.
    A checkpoint failing its checks is refused. Files that can't be corrected, as they
    lack a variable or a proper grid, are listed with the reason in ``skipped``."""
    t = GridTables(spark, data_dir)
    spec, weights = N.load_checkpoint(t, model)
    channels = N.channels_of(spec)
    out = job_dir(spark, "downscale_unpaired_inputs", data_dir)
    files = write_run(unpaired_inputs(t, channels), f"{out}/files")
    write_run(files.where("reason is not null"), f"{out}/skipped")
    cells = SC.standardize(file_cells(t, files.where("reason is null"), channels), SC.input_stats(t, channels),
                           SC.channel_sources(channels))
    tiles = FR.tiles_from_cells(FR.with_grid_shape(cells, t.grid_domains), KEY,
                                {"data": (channels.x, F.lit(0.0).cast("float"))}, SCORING_CORE, N.reach(spec))
    names = tuple(channels.predicted)
    scored = N.score_arrays(tiles, spec, weights, keep=[*KEY, "wy0", "wx0", "ww"], data_col="data", h_col="wh",
                            w_col="ww", cells_col="core_cells", channels=len(channels.x), out_names=names)
    corrected = N.explode_scores(scored, [*KEY], "ww", names, "wy0", "wx0")
    return write_grids(with_coordinates(corrected, t).select(
        *KEY, "latitude", "longitude", *[F.col(f"{v}_pred").alias(v) for v in channels.targets]),
        f"{out}/corrected", ["file_id"])
