"""Model-ready samples for a caller's own files, periods, variables and static fields."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.channels import Channels
from ..operators import frames as FR
from ..operators import pairing as P
from ..operators import scaling as SC
from ..session import job_dir
from ..sources.sinks import write_run
from ..sources.tables import GridTables

Periods = Mapping[str, tuple[datetime | None, datetime | None]]

# The request of the ready-made job: temperature joins the winds, and training goes on into 1941.
TEMPERATURE_AND_WIND = Channels(("t2m", "v10", "u10"), ("elevation_m", "land_mask"), ("v10", "u10"))
HALF_YEARS: Periods = {"train": (None, datetime(1941, 7, 1)),
                       "val": (datetime(1941, 7, 1), datetime(1942, 1, 1)),
                       "test": (datetime(1942, 1, 1), None)}


def split_of_time(time: Column, periods: Periods) -> Column:
    """The first split whose period holds the time; a period has its start but not its end."""
    split = F.lit(None).cast("string")
    for name, (start, end) in reversed(list(periods.items())):
        inside = F.lit(True)
        if start is not None:
            inside = inside & (time >= F.lit(start).cast("timestamp_ntz"))
        if end is not None:
            inside = inside & (time < F.lit(end).cast("timestamp_ntz"))
        split = F.when(inside, name).otherwise(split)
    return split


def build_dataset(t: GridTables, out: str, channels: Channels, periods: Periods,
                  files: Column | None = None) -> DataFrame:
    """Samples of the usable pairs among ``files`` (all unless given), split by their own time.

    ``x`` stacks the inputs and static fields, standardised with the statistics of the ``train``
    samples, and ``target`` the raw targets, in the order of ``channels``; missing inputs are 0.
    Under ``out`` lie the samples, the statistics with their channel numbers, and the files that are in no
    usable pair, with the reason."""
    t = t if files is None else t.only(files)
    wrong = P.manifest(t, channels=channels).where("status <> 'ok'").select(
        *P.PAIR_KEY, F.col("status").alias("reason"))
    write_run(t.grid_files.join(wrong, P.PAIR_KEY).select("file_id", "path", "role", *P.PAIR_KEY, "reason"),
              f"{out}/unused_files")

    def split(cells: DataFrame) -> DataFrame:
        return cells.withColumn("split", split_of_time(F.col("valid_time"), periods)).where("split is not null")
    sources = SC.channel_sources(channels)
    order = F.array_position(F.array(*map(F.lit, sources)), F.col("variable")).cast("int") - 1
    stats = SC.moments(split(P.paired_cells(t, channels)).where("split = 'train'"),
                       {v: f"{v}_in" for v in channels.inputs}).unionByName(
        SC.static_stats_of(t).where(F.col("variable").isin(*channels.static)))
    stats = write_run(stats.withColumn("channel", order), f"{out}/stats")
    cells = SC.standardize(split(P.static_cells(t, channels=channels)), stats, sources)
    frames = FR.gather_frames(FR.with_grid_shape(cells, t.grid_domains), P.SAMPLE_KEY, {
        "x": (channels.x, F.lit(0.0).cast("float")), "target": (channels.y, None)}, carry=["split"])
    return write_run(frames.select(
        *P.PAIR_KEY, "split", "valid_time", F.col("h").cast("int"), F.col("w").cast("int"), "x", "target"),
        f"{out}/samples", ["split"])


def build_requested_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature and wind over both static fields, with one and a half years of training."""
    return build_dataset(GridTables(spark, data_dir), job_dir(spark, "build_requested_dataset", data_dir),
                         TEMPERATURE_AND_WIND, HALF_YEARS)
