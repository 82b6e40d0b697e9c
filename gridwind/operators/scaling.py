"""Training statistics and standardisation of the input channels.

Statistics come from the training year only and are applied unchanged to
every split. Moments are computed in double with ``stddev_pop`` (the
population spread), skipping nulls; a spread of 0 divides by 1. The
statistics table is tiny (one row per variable); it is computed once and
applied as constants in a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.channels import WIND, Channels
from ..functions.columns import nan_to_null, safe_sd
from ..session import job_dir
from ..sources.sinks import write_run
from ..sources.tables import GridTables
from .pairing import paired_cells, static_axes_report, static_cells

STATS_SCHEMA = T.StructType([
    T.StructField("variable", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
])

# Input channels in model order: dynamic variables, then the static one.
INPUT_CHANNELS = ("u10", "v10", "land_mask")


def moments(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per variable: non-null count, mean and population sd.

    ``columns`` maps the variable name to the column holding its values.
    A single aggregate computes all variables, then the row is unpivoted.
    """
    aggs = []
    for name, c in columns.items():
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{name}__n"), F.avg(v).alias(f"{name}__mean"),
                 F.stddev_pop(v).alias(f"{name}__sd")]
    return df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("variable"), F.col(f"{name}__n").alias("n"),
                 F.col(f"{name}__mean").alias("mean"), F.col(f"{name}__sd").alias("sd"))
        for name in columns])))


def training_input_stats(t: GridTables, channels: Channels = WIND) -> DataFrame:
    """The input variables over the input side of usable training pairs (1940)."""
    cells = paired_cells(t, channels).where(F.col("split") == "train")
    return moments(cells, {v: f"{v}_in" for v in channels.inputs})


def accepted_static_points(t: GridTables) -> DataFrame:
    """grid_points of domains whose every point agrees with the domain's axes."""
    ok = static_axes_report(t).where(F.col("axes_ok")).select("domain")
    return t.grid_points.join(F.broadcast(ok), "domain")


def static_stats_of(t: GridTables) -> DataFrame:
    """land_mask and elevation_m over accepted points, each point once."""
    return moments(accepted_static_points(t),
                   {"land_mask": "land_mask", "elevation_m": "elevation_m"})


def input_stats(t: GridTables, channels: Channels = WIND) -> DataFrame:
    """The statistics of all input channels, static ones included, taken once for all uses of ``t``."""
    name = f"input_stats {channels}"
    if name not in t.derived:
        stats = training_input_stats(t, channels).unionByName(
            static_stats_of(t).where(F.col("variable").isin(*channels.static)))
        t.derived[name] = write_run(stats.coalesce(1), job_dir(t.spark, "input_stats", t.data_dir))
    return t.derived[name]


def save_stats(stats: DataFrame, path: str) -> DataFrame:
    """Write the statistics table, replacing an earlier one, and read it back."""
    stats.coalesce(1).write.mode("overwrite").parquet(path)
    spark = stats.sparkSession
    return spark.read.schema(STATS_SCHEMA).parquet(path)


def stats_row(stats: DataFrame, channels=INPUT_CHANNELS) -> DataFrame:
    """Pivot the statistics to one row of ``<channel>_mean`` / ``<channel>_div``
    columns (the divisor is 1 where the spread is 0 or unknown)."""
    return stats.agg(*[
        c for ch in channels for c in (
            F.max(F.when(F.col("variable") == ch, F.col("mean"))).alias(f"{ch}_mean"),
            safe_sd(F.max(F.when(F.col("variable") == ch, F.col("sd")))).alias(f"{ch}_div"),
        )
    ])


def standardize(cells: DataFrame, stats: DataFrame,
                sources: dict[str, str] | None = None) -> DataFrame:
    """Add ``<channel>_std`` = (value - mean) / sd for every input channel.

    ``sources`` maps channel to the column holding its raw value. The
    statistics (one mean and divisor per channel) are computed first and
    enter the plan as constants, so standardising is a projection with no
    join; nulls stay null.
    """
    sources = sources or {"u10": "u10_in", "v10": "v10_in", "land_mask": "land_mask"}
    row = stats_row(stats, tuple(sources)).first()
    return cells.withColumns({
        f"{ch}_std": (F.col(src).cast("double") - _const(row[f"{ch}_mean"]))
        / _const(row[f"{ch}_div"])
        for ch, src in sources.items()
    })


def _const(v) -> F.Column:
    return F.lit(v).cast("double")


def channel_sources(channels: Channels) -> dict[str, str]:
    """The column with the raw values of each input channel."""
    return {v: f"{v}_in" for v in channels.inputs} | {v: v for v in channels.static}


CELL_COLUMNS = ["member", "domain", "year", "split", "valid_time", "y", "x"]
STD_COLUMNS = [*CELL_COLUMNS, *WIND.x, *WIND.y]


def standardized_cells(t: GridTables, stats: DataFrame | None = None,
                       keep: list[str] | None = None, channels: Channels = WIND) -> DataFrame:
    """Cells of usable pairs with grid position, standardised inputs and raw
    targets, all splits, using the training statistics."""
    stats = input_stats(t, channels) if stats is None else stats
    cells = static_cells(t, channels=channels)
    out = standardize(cells, stats, channel_sources(channels))
    return out.select(*CELL_COLUMNS, *channels.x, *channels.y, *(keep or []))
