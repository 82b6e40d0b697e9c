"""Partitions whose size follows the number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

# Most rows that one task should aggregate; as hash tables they take a few hundred megabytes.
ROWS_PER_TASK = 200_000
# Most rows that one task should read from files and shuffle, as it keeps them in memory until they are sorted.
ROWS_PER_READ = 1_000_000
# Fewer rows are not worth a task of their own.
LEAST_ROWS = 100_000


def n_partitions(n_rows: int, usual: int) -> int:
    """As many partitions as usual, more for many rows and fewer for few."""
    return max(min(usual, -(-n_rows // LEAST_ROWS)), -(-n_rows // ROWS_PER_TASK), 1)


def spread(df: DataFrame, n_rows: int, *keys: str | Column) -> DataFrame:
    """Partition ``df``, of about ``n_rows`` rows, by ``keys``.

    The number of partitions is given, as adaptive execution would merge them by their
    compressed size: cells compress to a few bytes, but take hundreds in an aggregate.
    """
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions(n_rows, usual), *keys)


def reading_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """A session with the settings of ``spark`` whose reads of a table of ``n_rows`` rows have enough tasks.

    Spark cuts files by their size, and a hundred megabytes of cells hold many millions of rows.
    The number of splits is a setting of the session that reads, hence one of its own: a table read
    in it can be joined to tables of ``spark``, whose other reads stay as they are.
    """
    least = "spark.sql.files.minPartitionNum"
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    usual = int(spark.conf.get(least, None) or spark.sparkContext.defaultParallelism)
    session.conf.set(least, max(usual, -(-n_rows // ROWS_PER_READ)))
    return session
