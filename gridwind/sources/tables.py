"""Declared schemas of the landed tables and a lazy reader for them.

Each table is read with its declared schema, so a file that drifts from it
fails at the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.partitions import reading_session

GRID_DOMAINS = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat_north", T.DoubleType()),
    T.StructField("lon_west", T.DoubleType()),
    T.StructField("step_deg", T.DoubleType()),
    T.StructField("n_lat", T.IntegerType()),
    T.StructField("n_lon", T.IntegerType()),
    T.StructField("notes", T.StringType()),
])

GRID_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("land_mask", T.FloatType()),
    T.StructField("elevation_m", T.FloatType()),
])

GRID_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("member", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("variables", T.ArrayType(T.StringType())),
    T.StructField("n_steps", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("history", T.StringType()),
])

FIELD_CELLS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("domain", T.StringType()),
    T.StructField("valid_time", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("u10", T.FloatType()),
    T.StructField("v10", T.FloatType()),
    T.StructField("t2m", T.FloatType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

MODEL_SPECS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("spec_json", T.StringType()),
    T.StructField("input_vars", T.ArrayType(T.StringType())),
    T.StructField("static_vars", T.ArrayType(T.StringType())),
    T.StructField("target_vars", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampNTZType()),
])

MODEL_PARAMS = T.StructType([
    T.StructField("tensor", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "grid_domains": GRID_DOMAINS,
    "grid_points": GRID_POINTS,
    "grid_files": GRID_FILES,
    "field_cells": FIELD_CELLS,
    "model_specs": MODEL_SPECS,
    "model_params": MODEL_PARAMS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class GridTables:
    """The landed tables of one data folder, read lazily and at most once each.

    Every job takes one of these, so a job's inputs are always the tables of
    the folder it was given.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        # Small tables that operators derived from all cells, so that the next one need not.
        self.derived: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def only(self, files: Column) -> GridTables:
        """The same tables with just the file headers for which ``files`` is true."""
        chosen = GridTables(self.spark, self.data_dir)
        chosen.grid_files = self.grid_files.where(files)
        return chosen

    def landed_year(self, cells: DataFrame, year: int) -> GridTables:
        """The same tables with the file headers of one year and their landed cells.

        ``cells`` is the clean cell table of the cell ingest. As it is partitioned by
        year, jobs over the returned tables read that year's files only, not
        all deliveries. Rows that the ingest rejected are missing.
        """
        chosen = self.only(self.grid_files["year"] == year)
        chosen.field_cells = cells.where(cells["year"] == year).select(*FIELD_CELLS.names)
        chosen.cells_to_shuffle = chosen.field_cells
        return chosen

    @cached_property
    def grid_domains(self) -> DataFrame:
        return self._read("grid_domains")

    @cached_property
    def grid_points(self) -> DataFrame:
        return self._read("grid_points")

    @cached_property
    def grid_files(self) -> DataFrame:
        return self._read("grid_files")

    @cached_property
    def field_cells(self) -> DataFrame:
        return self._read("field_cells")

    @cached_property
    def cells_to_shuffle(self) -> DataFrame:
        """``field_cells`` in splits of bounded rows, for jobs that shuffle them.

        They are read in a session of their own: join them as the right side, so that
        the result belongs to the session of the other tables."""
        return read_table(reading_session(self.spark, self.n_cells), self.data_dir, "field_cells")

    @cached_property
    def model_specs(self) -> DataFrame:
        return self._read("model_specs")

    @cached_property
    def model_params(self) -> DataFrame:
        return self._read("model_params")

    @cached_property
    def n_files(self) -> int:
        """Row count of the file headers: the size bound of every per-file
        or per-pair table derived from them."""
        return self.grid_files.count()

    @cached_property
    def n_cells(self) -> int:
        """Delivered cell rows, which Parquet files tell without being read."""
        return self.field_cells.count()

    @cached_property
    def n_grid_points(self) -> int:
        """Declared grid points over all domains: the size bound of static
        tables and of one copy of every domain's axes."""
        from pyspark.sql import functions as F
        row = self.grid_domains.agg(
            F.sum(F.col("n_lat").cast("long") * F.col("n_lon")).alias("n")).first()
        return int(row["n"] or 0)
