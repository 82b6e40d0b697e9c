"""Writing job outputs so that reruns replace, never append."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def run_folder(path: str, prefix: str = "") -> str:
    """A folder of its own for one run under ``path``, named by its time."""
    return f"{path}/{prefix}{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"


def write_run(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``path`` and read it back.

    Every run has a folder of its own, named by its time. Nothing that only an
    earlier run produced is in the result, and a run that stops half-way leaves
    the earlier one whole.
    """
    folder = run_folder(path)
    df.write.partitionBy(*partition_by).parquet(folder)
    return _read(df.sparkSession, folder, df.schema)


def read_latest(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What the latest finished run wrote under ``path``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, "*/_SUCCESS"))
    if not done:
        raise FileNotFoundError(f"no finished run under {path}")
    return _read(spark, max(f.getPath().getParent().toString() for f in done), schema)


def _read(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder).select(*schema.names)
