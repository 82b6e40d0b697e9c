"""Whether exported grids can be read back into the cells they were made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..functions.joins import bounded_broadcast
from ..operators import cells as C
from ..operators import scaling as SC
from ..operators.pairing import static_points
from ..sources.tables import GridTables
from .scoring import exported_grids

GRID = ["role", "member", "domain", "year"]
CELL = [*GRID, "valid_time", "latitude", "longitude"]
VARIABLES = ("u10", "v10", "land_mask")
TOLERANCE = 0.001  # of inputs, which were standardised in single precision


def compare_grids(grids: DataFrame, cells: DataFrame, stats: DataFrame) -> DataFrame:
    """Differences between exported ``grids`` and the ``cells`` they stand for, per grid.

    Both have the columns of CELL and VARIABLES. Exported inputs return to physical units first, and a
    missing input is expected as the mean it was replaced by; targets must be equal, null as
    null. Only grids that were exported are compared. Returns n_cells (read back), n_missing,
    n_extra, n_changed (values) and ok."""
    row = SC.stats_row(stats, VARIABLES).first()
    is_input = F.col("role") == "input"
    there = cells.select(*CELL, *[nan_to_null(F.col(v).cast("double")).alias(f"_{v}") for v in VARIABLES],
                         F.lit(True).alias("_known"))
    both = grids.select(*CELL, *VARIABLES, F.lit(True).alias("_read")).join(there, CELL, "full")
    read, known = F.col("_read").isNotNull(), F.col("_known").isNotNull()
    changed = F.lit(0)
    for v in VARIABLES:
        mean, spread = F.lit(row[f"{v}_mean"]), F.lit(row[f"{v}_div"])
        back = F.col(v) * spread + mean
        near = F.coalesce(F.abs(back - F.coalesce(f"_{v}", mean)) <= TOLERANCE, F.lit(False))
        same = F.lit(True) if v == "land_mask" else F.col(v).eqNullSafe(F.col(f"_{v}"))
        changed = changed + F.when(F.when(is_input, near).otherwise(same), 0).otherwise(1)
    report = both.groupBy(*GRID).agg(
        F.count(F.when(read, 1)).alias("n_cells"), F.count(F.when(~read, 1)).alias("n_missing"),
        F.count(F.when(~known, 1)).alias("n_extra"),
        F.coalesce(F.sum(F.when(read & known, changed)), F.lit(0)).cast("long").alias("n_changed"))
    return report.where("n_cells > 0").withColumn(
        "ok", F.expr("n_missing = 0 and n_extra = 0 and n_changed = 0"))


def require_roundtrip(report: DataFrame) -> None:
    """Strict mode: fail naming the first grid that differs."""
    bad = report.where("not ok").orderBy(*GRID).first()
    if bad is not None:
        raise ValueError("exported {role} of member {member}, domain {domain}, year {year} differs: {n_missing} "
                         "cells missing, {n_extra} extra, {n_changed} values changed".format(**bad.asDict()))


def export_grids_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the test grids, read them back and compare inputs and targets with the ingested cells."""
    t = GridTables(spark, data_dir)
    grids = exported_grids(t).where(F.col("role").isin("input", "target"))
    points = bounded_broadcast(static_points(t).select("domain", "latitude", "longitude", "land_mask"),
                               t.n_grid_points)
    cells = C.clean_cells(t).where("year = 1942").join(points, ["domain", "latitude", "longitude"], "left")
    return compare_grids(grids, cells, SC.input_stats(t))
