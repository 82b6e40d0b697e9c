"""Exact quantiles of large groups by narrowing value ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4096  # of a value range that still holds the wanted rank


def ranked_values(rows: DataFrame, group: Sequence[str], value: str,
                  percents: Sequence[int]) -> DataFrame:
    """The values at rank ceil(percent * n / 100) of every group, ranks starting at 1.

    ``rows`` is a stored table, read once per pass. Each pass counts the rows in equal parts of
    the range that holds a wanted rank and goes on with the part where it falls, until that holds one
    value. No group is sorted or gathered, whatever its size, and ties need no special care.
    Returns the group, ``n`` (its non-null values) and ``p<percent>`` columns; groups
    without values have no row. NaN counts as null. The driver holds one row per group and percent.
    """
    spark = rows.sparkSession
    v = F.col(value).cast("double")
    rows = rows.where(v.isNotNull() & ~F.isnan(v)).select(*group, v.alias("_v"))
    first = rows.groupBy(*group).agg(F.count("*").alias("n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    wanted = F.explode(F.array(*[F.struct(F.lit(p).alias("_p"), F.floor(
        (p * F.col("n") + 99) / 100).cast("long").alias("_rank")) for p in percents])).alias("w")
    open_ = first.select(*group, "n", "_lo", "_hi", wanted).select(*group, "n", "_lo", "_hi", "w.*")
    schema = open_.schema
    found, ranges = [], open_.collect()
    while ranges:
        found += [r for r in ranges if r["_lo"] == r["_hi"]]
        ranges = [r for r in ranges if r["_lo"] != r["_hi"]]
        if not ranges:
            break
        asked = F.broadcast(spark.createDataFrame(ranges, schema))
        lo, hi = F.col("_lo"), F.col("_hi")
        # The ends are parts of their own, so every pass narrows the range.
        part = F.when(F.col("_v") == lo, -1).when(F.col("_v") == hi, PARTS).otherwise(
            F.floor((F.col("_v") - lo) / (hi - lo) * PARTS))
        counted = rows.join(asked, [*group]).where(F.col("_v").between(lo, hi)).groupBy(
            *group, "n", "_p", "_rank", part.alias("_part")).agg(
            F.count("*").alias("_size"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        upto = F.sum("_size").over(Window.partitionBy(*group, "_p").orderBy("_part"))
        ranges = counted.withColumn("_upto", upto).where(
            (F.col("_upto") >= F.col("_rank")) & (F.col("_upto") - F.col("_size") < F.col("_rank"))).withColumn(
            "_rank", F.col("_rank") - F.col("_upto") + F.col("_size")).select(*schema.names).collect()
    return spark.createDataFrame(found, schema).groupBy(*group, "n").agg(*[
        F.max(F.when(F.col("_p") == p, F.col("_lo"))).alias(f"p{p}") for p in percents])
