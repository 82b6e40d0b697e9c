"""How far the re-interpolated input is from the original field.

The raw input is scored as if it were a prediction. Its error is the bar any
model has to clear, per split and surface type, per domain, and per point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.metrics import WIND_INPUT_PAIRS, error_terms, pooled
from ..operators.pairing import static_cells
from ..sources.tables import GridTables
from .common_sql import USABLE_CELLS_CTES
from .ingest import INGEST_FIELD_CELLS_SQL, ingest_field_cells


def _with_terms(df: DataFrame) -> DataFrame:
    n, s = error_terms(WIND_INPUT_PAIRS)
    return df.withColumns({"_n": n, "_s": s})


def baseline_mse_by_split_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-input MSE per split, over land (1) and over sea (0)."""
    t = GridTables(spark, data_dir)
    cells = _with_terms(static_cells(t).where(F.col("split").isNotNull()))
    return (cells.groupBy("split", F.col("land_mask").cast("int").alias("land"))
            .agg(*pooled()))


def baseline_mse_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-input MSE per domain and split, with the samples behind it."""
    return _mse_by_domain(GridTables(spark, data_dir))


def _mse_by_domain(t: GridTables) -> DataFrame:
    cells = _with_terms(static_cells(t).where(F.col("split").isNotNull()))
    per_sample = (cells.groupBy("domain", "split", "member", "year", "valid_time")
                  .agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s")))
    return (per_sample.groupBy("domain", "split")
            .agg(F.count(F.lit(1)).alias("n_samples"), *pooled()))


def landed_year_error(spark: SparkSession, data_dir: str, year: int = 1942) -> DataFrame:
    """Raw-input MSE per domain for one year, read from the landed cell table.

    Lands the deliveries first, so the result is never older than they are. With a table that
    is landed already, ``year_error`` gives the same without reading them.
    """
    return year_error(GridTables(spark, data_dir), ingest_field_cells(spark, data_dir), year)


def year_error(t: GridTables, cells: DataFrame, year: int) -> DataFrame:
    """Raw-input MSE per domain for one year of the clean cell table ``cells``.

    Only cells that the ingest accepted count, and pairs are checked by them: a time step
    beyond the file's year is in no error. A year without usable pairs, or outside all splits, has no rows.
    """
    return _mse_by_domain(t.landed_year(cells, year))


def baseline_error_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year raw-input MSE per grid point, all members pooled."""
    t = GridTables(spark, data_dir)
    cells = _with_terms(static_cells(t).where(F.col("year") == 1942))
    agg = (cells.groupBy("domain", "y", "x")
           .agg(F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"),
                F.first("land_mask").alias("land_mask"), *pooled()))
    return agg.where(F.col("n_values") > 0)


_ERR = """
  (CASE WHEN u10_in IS NOT NULL AND u10_target IS NOT NULL THEN 1 ELSE 0 END
   + CASE WHEN v10_in IS NOT NULL AND v10_target IS NOT NULL THEN 1 ELSE 0 END) AS n,
  (coalesce(power(CAST(u10_in AS DOUBLE) - u10_target, 2), 0)
   + coalesce(power(CAST(v10_in AS DOUBLE) - v10_target, 2), 0)) AS s
"""

BASELINE_MSE_BY_SPLIT_LAND_SQL = f"""
WITH {USABLE_CELLS_CTES},
e AS (SELECT split, CAST(land_mask AS INT) AS land, {_ERR} FROM scells WHERE split IS NOT NULL)
SELECT split, land, sum(n) AS n_values, sum(s) / nullif(sum(n), 0) AS mse
FROM e GROUP BY split, land
"""

BASELINE_MSE_BY_DOMAIN_SQL = f"""
WITH {USABLE_CELLS_CTES},
e AS (SELECT domain, split, member, year, valid_time, {_ERR} FROM scells
      WHERE split IS NOT NULL)
SELECT domain, split, count(DISTINCT (member, year, valid_time)) AS n_samples,
       sum(n) AS n_values, sum(s) / nullif(sum(n), 0) AS mse
FROM e GROUP BY domain, split
"""

LANDED_YEAR_ERROR_SQL = f"""
WITH landed AS ({INGEST_FIELD_CELLS_SQL}),
field_cells AS (SELECT file_id, domain, valid_time, latitude, longitude, u10, v10, t2m, arrived_at
                FROM landed WHERE year = 1942),
{USABLE_CELLS_CTES},
e AS (SELECT domain, split, member, valid_time, {_ERR} FROM scells WHERE year = 1942)
SELECT domain, split, count(DISTINCT (member, valid_time)) AS n_samples,
       sum(n) AS n_values, sum(s) / nullif(sum(n), 0) AS mse
FROM e GROUP BY domain, split
"""

BASELINE_ERROR_MAP_SQL = f"""
WITH {USABLE_CELLS_CTES},
e AS (SELECT domain, y, x, latitude, longitude, land_mask, {_ERR} FROM scells
      WHERE year = 1942)
SELECT domain, y, x, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       any_value(land_mask) AS land_mask, sum(n) AS n_values, sum(s) / sum(n) AS mse
FROM e GROUP BY domain, y, x HAVING sum(n) > 0
"""
