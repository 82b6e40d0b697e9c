"""Re-interpolated input fields made from original ones: coarsened by two, then interpolated back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import grid_col, grid_row, nan_to_null, on_grid
from ..functions.joins import bounded_broadcast
from ..session import job_dir
from ..sources.tables import GridTables
from .scoring import write_grids

VARIABLES = ("u10", "v10", "t2m")
STEP = ["file_id", "valid_time"]


def _mixed(near: Column, far: Column) -> Column:
    """Three quarters of the near block and a quarter of the far one; null if either is."""
    return F.struct(*[(0.75 * near[v] + 0.25 * far[v]).alias(v) for v in VARIABLES])


def _block_rows(t: GridTables) -> DataFrame:
    """Rows of 2 by 2 block means of every target file's steps: STEP, ``block_y``, ``means`` by column.

    A block row takes its cells from two grid rows, which one task averages, so a
    single large step is spread over many tasks.
    """
    axes = t.grid_domains.select("domain", "lat_north", "lon_west", "step_deg", "n_lat", "n_lon")
    files = t.grid_files.where("role = 'target'").select("file_id", "domain").join(F.broadcast(axes), "domain")
    rows = t.field_cells.drop("domain").join(bounded_broadcast(files, t.n_files), "file_id")
    where = [F.col(c) for c in ("latitude", "longitude", "lat_north", "lon_west", "step_deg")]
    rows = rows.where(on_grid(*where, F.col("n_lat"), F.col("n_lon"))).select(
        *STEP, grid_row(where[0], where[2], where[4]).alias("y"), grid_col(where[1], where[3], where[4]).alias("x"),
        "n_lat", "n_lon", *VARIABLES, "arrived_at").withColumn("block_y", F.floor(F.col("y") / 2).cast("int"))
    rows = rows.repartition(*STEP, "block_y")
    grid = [F.first(c).alias(c) for c in ("n_lat", "n_lon")]
    current = rows.groupBy(*STEP, "block_y", "y", "x").agg(*grid, *[
        F.max_by(nan_to_null(v), "arrived_at").cast("double").alias(v) for v in VARIABLES])
    blocks = current.groupBy(*STEP, "block_y", F.floor(F.col("x") / 2).cast("int").alias("block_x")).agg(
        *grid, *[F.avg(v).alias(v) for v in VARIABLES])
    held = F.sort_array(F.collect_list(F.struct("block_x", F.struct(*VARIABLES).alias("mean"))))
    return blocks.groupBy(*STEP, "block_y").agg(*grid, held.alias("held"))


def reinterpolated(t: GridTables) -> DataFrame:
    """Every grid position of every step of the target files, with the re-interpolated variables.

    Blocks are means of their non-null cells. Positions lie between the centres of up to four
    blocks and take their bilinear mean, which is null if one of them is; beyond the outermost centres
    the nearest counts. A constant field comes back unchanged.
    """
    rows = _block_rows(t)
    width = F.ceil(F.col("n_lon") / 2).cast("int")
    nothing = F.struct(*[F.lit(None).cast("double").alias(v) for v in VARIABLES])
    # Blocks without any cell: sorted behind the others, then put in their places.
    absent = F.array_except(F.sequence(F.lit(0), width - 1), F.transform("held", lambda e: e["block_x"]))
    dense = F.transform(F.sort_array(F.concat("held", F.transform(
        absent, lambda x: F.struct(x.alias("block_x"), nothing.alias("mean"))))), lambda e: e["mean"])
    rows = rows.select(*STEP, "block_y", "n_lat", "n_lon", dense.alias("means"))
    # Block rows without any cell lie between those that are there, or beyond them.
    step = Window.partitionBy(*STEP).orderBy("block_y")
    last = F.ceil(F.col("n_lat") / 2).cast("int") - 1
    until = F.coalesce(F.lead("block_y").over(step) - 1, last)
    since = F.when(F.lag("block_y").over(step).isNull(), 0).otherwise(F.col("block_y"))
    none = F.array_repeat(nothing, width)
    rows = rows.withColumns({"_since": since, "_until": until}).withColumn(
        "_y", F.explode(F.sequence("_since", "_until"))).withColumn(
        "means", F.when(F.col("_y") == F.col("block_y"), F.col("means")).otherwise(none)).drop("block_y", "_since", "_until")
    step = Window.partitionBy(*STEP).orderBy("_y")
    above, below = (F.coalesce(side("means").over(step), F.col("means")) for side in (F.lag, F.lead))
    rows = rows.withColumns({"_above": above, "_below": below})
    halves = F.posexplode(F.array(*[F.zip_with("means", side, _mixed) for side in ("_above", "_below")]))
    rows = rows.select(*STEP, "_y", "n_lat", "n_lon", halves.alias("_half", "line")).withColumn(
        "y", 2 * F.col("_y") + F.col("_half")).where("y < n_lat")

    def across(x: Column) -> Column:
        at = F.floor(x / 2).cast("int")
        beside = F.when(x % 2 == 0, at - 1).otherwise(at + 1)
        beside = F.when((beside < 0) | (beside >= F.size("line")), at).otherwise(beside)
        return _mixed(F.get("line", at), F.get("line", beside))
    values = F.posexplode(F.transform(F.sequence(F.lit(0), F.col("n_lon") - 1), across))
    return rows.select(*STEP, "y", values.alias("x", "v")).select(*STEP, "y", "x", "v.*")


def make_reinterp_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input fields for the target files' own winds and temperatures, one written grid per file.

    This makes training pairs where only original fields were delivered."""
    t = GridTables(spark, data_dir)
    axes = t.grid_domains.select("domain", "lat_north", "lon_west", "step_deg")
    files = t.grid_files.select("file_id", "domain").join(F.broadcast(axes), "domain")
    cells = reinterpolated(t).join(bounded_broadcast(files, t.n_files), "file_id").select(
        *STEP, "y", "x", (F.col("lat_north") - F.col("y") * F.col("step_deg")).alias("latitude"),
        (F.col("lon_west") + F.col("x") * F.col("step_deg")).alias("longitude"), *VARIABLES)
    return write_grids(cells, f"{job_dir(spark, 'make_reinterp_inputs', data_dir)}/inputs", ["file_id"])


MAKE_REINTERP_INPUTS_SQL = """
WITH r AS (
  SELECT c.file_id, c.valid_time, c.u10, c.v10, c.t2m, c.arrived_at, d.domain,
         CAST(round((d.lat_north - c.latitude) / d.step_deg) AS INT) AS y,
         CAST(round((c.longitude - d.lon_west) / d.step_deg) AS INT) AS x, c.latitude, c.longitude
  FROM field_cells c JOIN grid_files f USING (file_id) JOIN grid_domains d ON d.domain = f.domain
  WHERE f.role = 'target'
), cur AS (
  SELECT r.*, row_number() OVER (PARTITION BY file_id, valid_time, y, x ORDER BY arrived_at DESC) AS rn
  FROM r JOIN grid_domains d USING (domain)
  WHERE y >= 0 AND y < n_lat AND x >= 0 AND x < n_lon AND lat_north - y * step_deg = latitude
    AND lon_west + x * step_deg = longitude
), b AS (
  SELECT file_id, valid_time, y // 2 AS by, x // 2 AS bx,
         avg(CASE WHEN NOT isnan(u10) THEN u10 END) AS u, avg(CASE WHEN NOT isnan(v10) THEN v10 END) AS v,
         avg(CASE WHEN NOT isnan(t2m) THEN t2m END) AS t
  FROM cur WHERE rn = 1 GROUP BY ALL
), p AS (
  SELECT s.file_id, s.valid_time, d.*, CAST(a.range AS INT) AS y, CAST(o.range AS INT) AS x
  FROM (SELECT DISTINCT file_id, valid_time, domain FROM cur) s JOIN grid_domains d USING (domain),
       range(10000) a, range(10000) o WHERE a.range < d.n_lat AND o.range < d.n_lon
), w AS (
  SELECT p.*, y // 2 + i * (CASE WHEN y % 2 = 0 THEN -1 ELSE 1 END) AS wy,
         x // 2 + j * (CASE WHEN x % 2 = 0 THEN -1 ELSE 1 END) AS wx,
         (CASE i WHEN 0 THEN 0.75 ELSE 0.25 END) * (CASE j WHEN 0 THEN 0.75 ELSE 0.25 END) AS weight
  FROM p, (VALUES (0), (1)) q(i), (VALUES (0), (1)) z(j)
), e AS (
  SELECT w.*, b.u, b.v, b.t FROM w LEFT JOIN b ON b.file_id = w.file_id AND b.valid_time = w.valid_time
    AND b.by = greatest(0, least(wy, (n_lat - 1) // 2)) AND b.bx = greatest(0, least(wx, (n_lon - 1) // 2))
)
SELECT file_id, valid_time, y, x, any_value(lat_north - y * step_deg) AS latitude,
       any_value(lon_west + x * step_deg) AS longitude,
       CASE WHEN count(u) = 4 THEN sum(weight * u) END AS u10,
       CASE WHEN count(v) = 4 THEN sum(weight * v) END AS v10,
       CASE WHEN count(t) = 4 THEN sum(weight * t) END AS t2m
FROM e GROUP BY file_id, valid_time, y, x
"""
