"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gridwind.session import work_dir


def landed(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Later steps read the files instead of computing the rows again, and lose
    nothing when an executor goes away.
    """
    path = f"{work_dir(df.sparkSession)}/gridwind/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark) -> None:
    """Bound the bytes, not only the rows, of the batches sent to Python tasks."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
