"""Frames assembled from a stream of cells, with a watermark for each file.

A file's watermark lies 30 days before the latest valid time among its earlier arrivals; rows
behind it come too late and are dropped. Micro-batches need not follow the order of arrival: a
delivery may hold rows that arrived before others seen already. So the state keeps, next to the
rows themselves, when each file had got how far. Further rows can only move a watermark forward,
so what is too late by that table is dropped for good, and the rest is looked at again when
frames are put together. State is only ever appended to, and repeated rows change
nothing: a micro-batch that runs again after a stop does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import grid_col, grid_row, nan_to_null, on_grid
from ..functions.joins import bounded_broadcast
from ..functions.partitions import spread
from ..operators.frames import gather_frames
from ..session import job_dir
from ..sources.sinks import write_run
from ..sources.tables import FIELD_CELLS, GridTables
from . import tables as TB

DELAY = "INTERVAL 30 DAYS"
FRAME = ["file_id", "domain", "valid_time"]


def progress(rows: DataFrame) -> DataFrame:
    """How far each file's valid times had got with each of its arrivals."""
    return rows.groupBy("file_id", "arrived_at").agg(F.max("valid_time").alias("newest"))


def in_time(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """The rows that aren't behind their file's watermark, given the stored ``progress`` of all rows."""
    earlier = Window.partitionBy("file_id").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = seen.groupBy("file_id", "arrived_at").agg(F.max("newest").alias("newest")).select(
        "file_id", "arrived_at", (F.max("newest").over(earlier) - F.expr(DELAY)).alias("_mark"))
    return rows.join(bounded_broadcast(marks, seen.count()), ["file_id", "arrived_at"]).where(
        "_mark is null or valid_time >= _mark").drop("_mark")


def packed(rows: DataFrame, domains: DataFrame, n_rows: int) -> DataFrame:
    """One frame per FRAME with a row on the domain's grid, from the latest version of each cell."""
    axes = F.broadcast(domains.select("domain", "lat_north", "lon_west", "step_deg", "n_lat", "n_lon"))
    where = [F.col(c) for c in ("latitude", "longitude", "lat_north", "lon_west", "step_deg")]
    placed = rows.join(axes, "domain").where(on_grid(*where, F.col("n_lat"), F.col("n_lon"))).select(
        *FRAME, grid_row(where[0], where[2], where[4]).alias("y"), grid_col(where[1], where[3], where[4]).alias("x"),
        F.col("n_lat").alias("_h"), F.col("n_lon").alias("_w"), "u10", "v10", "arrived_at")
    current = spread(placed, n_rows, *FRAME).groupBy(*FRAME, "y", "x").agg(
        F.first("_h").alias("_h"), F.first("_w").alias("_w"),
        *[F.max_by(nan_to_null(v), "arrived_at").alias(v) for v in ("u10", "v10")])
    nan = F.lit(float("nan")).cast("float")
    frames = gather_frames(current, FRAME, {"data": (["u10", "v10"], nan)})
    return frames.select(*FRAME, F.col("h").cast("int"), F.col("w").cast("int"), "data",
                         F.size(F.filter("data", F.isnan)).cast("int").alias("n_missing"))


def stream_frames_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the cells delivered since the last run and return every frame once, open ones included."""
    t = GridTables(spark, data_dir)
    out = job_dir(spark, "stream_frames_by_file", data_dir)
    seen_schema = progress(t.field_cells).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        progress(batch).write.mode("append").parquet(f"{out}/progress")
        seen = TB.read_table(spark, f"{out}/progress", seen_schema)
        in_time(batch, seen).select(*FIELD_CELLS.names).write.mode("append").parquet(f"{out}/rows")

    TB.run_available(TB.cell_stream(spark, data_dir), handle, f"{out}/checkpoint")
    rows = in_time(TB.read_table(spark, f"{out}/rows", FIELD_CELLS),
                   TB.read_table(spark, f"{out}/progress", seen_schema))
    return write_run(packed(rows, t.grid_domains, t.n_cells), f"{out}/frames")


FRAMES_WITH_WATERMARK_SQL = """
WITH seen AS (SELECT file_id, arrived_at, max(valid_time) AS newest FROM field_cells GROUP BY ALL),
marks AS (SELECT file_id, arrived_at, max(newest) OVER (PARTITION BY file_id ORDER BY arrived_at
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 DAY AS mark FROM seen),
r AS (
  SELECT c.*, n_lat, n_lon, CAST(round((lat_north - latitude) / step_deg) AS INT) AS y,
         CAST(round((longitude - lon_west) / step_deg) AS INT) AS x, lat_north, lon_west, step_deg
  FROM field_cells c JOIN marks USING (file_id, arrived_at) JOIN grid_domains USING (domain)
  WHERE mark IS NULL OR valid_time >= mark
), cur AS (
  SELECT *, row_number() OVER (PARTITION BY file_id, domain, valid_time, y, x ORDER BY arrived_at DESC) AS rn
  FROM r WHERE y >= 0 AND y < n_lat AND x >= 0 AND x < n_lon AND lat_north - y * step_deg = latitude
    AND lon_west + x * step_deg = longitude
), f AS (SELECT DISTINCT file_id, domain, valid_time, n_lat AS h, n_lon AS w FROM cur),
e AS (
  SELECT f.*, k.range AS k, CASE WHEN k.range < h * w THEN u10 ELSE v10 END AS value
  FROM f JOIN range(100000) k ON k.range < 2 * h * w
  LEFT JOIN cur ON rn = 1 AND cur.file_id = f.file_id AND cur.domain = f.domain
    AND cur.valid_time = f.valid_time AND cur.y * w + cur.x = k.range % (h * w)
)
SELECT file_id, domain, valid_time, h, w, list(coalesce(value, CAST('nan' AS FLOAT)) ORDER BY k) AS data,
       CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS INT) AS n_missing
FROM e GROUP BY file_id, domain, valid_time, h, w
"""
