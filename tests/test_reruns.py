"""Reruns return nothing that only an earlier run produced; state tables may start empty."""

import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridwind.operators.frames import tiles_from_cells


def _copy(tables, tmp_path):
    """A copy that can be changed, also where the tables themselves are read-only."""
    folder = tmp_path / "tables"
    shutil.copytree(tables, folder, copy_function=shutil.copyfile)
    for path in (folder, *folder.rglob("*")):
        path.chmod(0o755)
    return folder


def test_every_tile_of_a_nearly_empty_frame(spark):
    cells = spark.createDataFrame([(1, 3, 40, 2.0), (1, 64, 0, 9.0)], "k int, y int, x int, v float")
    cells = cells.withColumns({"_h": F.lit(64), "_w": F.lit(64)})  # the second is off the grid
    rows = tiles_from_cells(cells, ["k"], {"data": (["v"], F.lit(0.0).cast("float"))}, 16, 2,
                            every_tile=True).collect()
    assert {(r.y0, r.x0) for r in rows} == {(y, x) for y in range(0, 64, 16) for x in range(0, 64, 16)}
    for r in rows:
        assert len(r.data) == r.wh * r.ww
        assert sum(r.data) == (2.0 if (r.y0, r.x0) == (0, 32) else 0.0)
