"""Tables of several part files, points off the grid, and large frames."""

import shutil
import time

from pyspark.sql import functions as F

from gridwind.operators.frames import gather_frames


def test_large_frame_without_a_few_cells_and_with_one_off_the_grid(spark):
    side = 512
    cells = spark.range(side * side).where("id % 1000 <> 7").select(
        F.lit(1).alias("k"), (F.col("id") / side).cast("int").alias("y"),
        (F.col("id") % side).cast("int").alias("x"), F.col("id").cast("float").alias("v")).unionByName(
        spark.range(1).select(F.lit(1).alias("k"), F.lit(0).alias("y"), F.lit(side).alias("x"),
                              F.lit(-1.0).cast("float").alias("v"))).withColumns(
        {"_h": F.lit(side), "_w": F.lit(side)})
    start = time.time()
    row = gather_frames(cells, ["k"], {"frame": (["v"], F.lit(0.0).cast("float"))}).first()
    assert time.time() - start < 60
    assert list(row.frame) == [0.0 if i % 1000 == 7 else float(i) for i in range(side * side)]
    assert list(row["cells"]) == [i for i in range(side * side) if i % 1000 != 7]
