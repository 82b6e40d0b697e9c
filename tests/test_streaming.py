"""Streaming jobs end where the batch jobs are, and restarts change nothing."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from gridwind.streaming import  watermarks

from .compare import assert_same


def test_frames_under_watermarks_and_restarts(spark, sf_small, tmp_path):
    """Any split into deliveries gives the frames of the whole table, each once."""
    for name in ("grid_domains", "grid_files"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    cells = spark.read.parquet(f"{sf_small}/field_cells.parquet")
    # Files whose steps arrive in a made-up order drop what is over 30 days older, corrections included.
    backwards = cells.where("file_id % 2 = 0").withColumn("arrived_at", F.expr(
        "arrived_at + make_dt_interval(cast(pmod(hash(valid_time), 40) as int))"))
    cells = cells.where("file_id % 2 = 1").unionByName(backwards).checkpoint()
    parts = cells.randomSplit([0.3, 0.3, 0.2, 0.2], seed=4)
    landing = tmp_path / "field_cells.parquet"
    parts[0].unionByName(parts[0].limit(50)).coalesce(1).write.parquet(str(landing))
    first = watermarks.stream_frames_with_watermark(spark, str(tmp_path))
    assert first.count() == first.select("file_id", "domain", "valid_time").distinct().count() > 0
    for part in parts[1:]:
        part.coalesce(1).write.mode("append").parquet(str(landing))
    last = watermarks.stream_frames_with_watermark(spark, str(tmp_path))
    whole = tmp_path / "whole"
    whole.mkdir()
    pq.write_table(cells.toArrow(), whole / "field_cells.parquet")
    for name in ("grid_domains", "grid_files", "grid_points", "model_specs", "model_params"):
        shutil.copyfile(f"{sf_small}/{name}.parquet", whole / f"{name}.parquet")
    assert_same(last, watermarks.FRAMES_WITH_WATERMARK_SQL, str(whole))
    assert last.agg(F.sum("n_missing")).first()[0] > cells.where("u10 is null").count()
    assert_same(watermarks.stream_frames_with_watermark(spark, str(tmp_path)),
                watermarks.FRAMES_WITH_WATERMARK_SQL, str(whole))


def test_frames_under_watermarks_of_the_tables(spark, sf_small, odd_dir):
    for tables in (sf_small, odd_dir):
        assert_same(watermarks.stream_frames_with_watermark(spark, tables),
                    watermarks.FRAMES_WITH_WATERMARK_SQL, tables)
