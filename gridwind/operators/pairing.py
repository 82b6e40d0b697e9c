"""Pair input files with target files and align their cells.

A *pair* is the input file and the target file of one (member, domain, year).
The coordinates of the two files are compared once, in a pass that shuffles no
values. Then the rows of usable pairs are keyed by their pair and coordinate, so
a single shuffle serves de-duplication (the latest delivery of a cell wins) and
the cell alignment. Everything per file or per pair is bounded by the number of
file headers and is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.channels import WIND, Channels
from ..functions.columns import axes_agree, nan_to_null, split_of_year
from ..functions.joins import bounded_broadcast
from ..functions.partitions import spread
from ..session import job_dir
from ..sources.sinks import write_run
from ..sources.tables import GridTables

PAIR_KEY = ["member", "domain", "year"]
SAMPLE_KEY = PAIR_KEY + ["valid_time"]
COORD = ["valid_time", "latitude", "longitude"]

# Pair statuses, in the order they are tested; the first that applies wins.
STATUSES = ("duplicate_file", "missing_input", "missing_target", "missing_variable",
            "coordinate_mismatch", "bad_static", "ok")


def file_meta(t: GridTables) -> DataFrame:
    """Header attributes of every file."""
    return t.grid_files.select("file_id", "role", "member", "domain", "year", "variables")


def domain_axes(t: GridTables) -> DataFrame:
    return t.grid_domains.select("domain", "lat_north", "lon_west", "step_deg", "n_lat", "n_lon")


def static_axes_report(t: GridTables) -> DataFrame:
    """Per domain of grid_points or grid_domains: point counts and axis checks.

    ``axes_ok``: every point's latitude and longitude equal the domain's axes
    at its (y, x). ``accepted``: additionally every y, x is in range and each
    of the n_lat*n_lon positions occurs exactly once.
    """
    axes = domain_axes(t)
    pts = t.grid_points.join(F.broadcast(axes), "domain", "left")
    in_range = ((F.col("y") >= 0) & (F.col("y") < F.col("n_lat"))
                & (F.col("x") >= 0) & (F.col("x") < F.col("n_lon")))
    agree = axes_agree(F.col("y"), F.col("x"), F.col("latitude"), F.col("longitude"),
                       F.col("lat_north"), F.col("lon_west"), F.col("step_deg"))
    per_domain = (
        pts.groupBy("domain").agg(
            F.count(F.lit(1)).alias("n_points"),
            F.sum(F.when(agree, 0).otherwise(1)).alias("n_disagree"),
            F.sum(F.when(in_range & agree, 0).otherwise(1)).alias("n_bad"),
            F.count_distinct("y", "x").alias("n_positions"),
        )
    )
    rep = per_domain.join(F.broadcast(axes), "domain", "full")
    expected = F.col("n_lat").cast("long") * F.col("n_lon")
    return rep.select(
        "domain",
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad"),
        F.coalesce("n_disagree", F.lit(0)).cast("long").alias("n_disagree"),
        F.coalesce("n_positions", F.lit(0)).cast("long").alias("n_positions"),
        F.col("n_lat").isNotNull().alias("has_axes"),
        (F.col("n_lat").isNotNull() & (F.coalesce("n_disagree", F.lit(0)) == 0)).alias("axes_ok"),
        (F.col("n_lat").isNotNull() & (F.coalesce("n_bad", F.lit(0)) == 0)
         & (F.coalesce("n_positions", F.lit(0)) == expected)
         & (F.coalesce("n_points", F.lit(0)) == expected)).alias("accepted"),
    )


def file_pairs(t: GridTables, channels: Channels = WIND) -> DataFrame:
    """Per (member, domain, year) with a file: how many files of each role,
    the single file of each role, and whether both list their variables."""
    f = file_meta(t)

    def lists(names: tuple[str, ...]) -> Column:
        return F.forall(F.array(*map(F.lit, names)), lambda v: F.array_contains(F.col("variables"), v))
    is_in = F.col("role") == "input"
    is_tg = F.col("role") == "target"
    complete = F.when(is_in, lists(channels.inputs)).otherwise(lists(channels.targets))
    g = f.groupBy(*PAIR_KEY).agg(
        F.count(F.when(is_in, 1)).alias("n_input"),
        F.count(F.when(is_tg, 1)).alias("n_target"),
        F.max(F.when(is_in, F.col("file_id"))).alias("any_input"),
        F.max(F.when(is_tg, F.col("file_id"))).alias("any_target"),
        F.min(F.when(is_in | is_tg, F.coalesce(complete, F.lit(False)))).alias("has_variables"),
    )
    return g.select(
        *PAIR_KEY, "n_input", "n_target",
        F.when(F.col("n_input") == 1, F.col("any_input")).alias("input_file_id"),
        F.when(F.col("n_target") == 1, F.col("any_target")).alias("target_file_id"),
        F.coalesce("has_variables", F.lit(False)).alias("has_variables"),
    )


def keyed_cell_rows(t: GridTables, columns: Sequence[str] = (), files: DataFrame | None = None) -> DataFrame:
    """Cell rows of known files (of ``files``, by default all headers) with ``columns``, tagged with
    their file's role and pair key and partitioned by sample, so that cell and frame aggregates
    downstream need no further shuffle of cell data."""
    files = t.grid_files.select("file_id", "role", *PAIR_KEY) if files is None else files
    rows = t.cells_to_shuffle.select("file_id", *COORD, *columns)
    return spread(bounded_broadcast(files, t.n_files).join(rows, "file_id"), t.n_cells, *SAMPLE_KEY)


def _sides() -> tuple[Column, Column]:
    """Whether a row comes from an input file, and from a target file."""
    return F.col("role") == "input", F.col("role") == "target"


def sample_coordinates(t: GridTables) -> DataFrame:
    """One row per pair and time that any of its files has: whether the input has it (``t_in``),
    and how many coordinates only the input or only the target has.

    All operators over ``t`` share one pass over the coordinates, whose result is written, as it
    decides which pairs are usable and which samples there are."""
    if "sample_coordinates" not in t.derived:
        is_in, is_tg = _sides()
        cells = keyed_cell_rows(t).groupBy(*PAIR_KEY, *COORD).agg(
            F.max(is_in).alias("has_in"), F.max(is_tg).alias("has_tg"))
        steps = cells.groupBy(*SAMPLE_KEY).agg(
            F.max("has_in").alias("t_in"),
            F.count(F.when(F.col("has_in") & ~F.col("has_tg"), 1)).alias("input_only"),
            F.count(F.when(F.col("has_tg") & ~F.col("has_in"), 1)).alias("target_only"))
        t.derived["sample_coordinates"] = write_run(
            steps.hint("rebalance"), job_dir(t.spark, "sample_coordinates", t.data_dir))
    return t.derived["sample_coordinates"]


def pair_coordinates(t: GridTables) -> DataFrame:
    """Per pair: coordinates on one side only and the input's distinct times."""
    return sample_coordinates(t).groupBy(*PAIR_KEY).agg(
        F.sum("input_only").alias("input_only"),
        F.sum("target_only").alias("target_only"),
        F.count(F.when(F.col("t_in"), 1)).cast("int").alias("n_in_steps"))


def manifest(t: GridTables, channels: Channels = WIND) -> DataFrame:
    """One row per (member, domain, year) that has a file, with its status.

    Unequal input and target lists are not truncated: a pair missing either
    side gets its own status and is never used.
    """
    pairs = file_pairs(t, channels)
    coords = bounded_broadcast(pair_coordinates(t), t.n_files)
    static = F.broadcast(static_axes_report(t).select("domain", "axes_ok"))
    m = (pairs.join(coords, PAIR_KEY, "left")
         .join(static, "domain", "left"))
    single = (F.col("n_input") == 1) & (F.col("n_target") == 1)
    status = (
        F.when((F.col("n_input") > 1) | (F.col("n_target") > 1), "duplicate_file")
        .when(F.col("n_input") == 0, "missing_input")
        .when(F.col("n_target") == 0, "missing_target")
        .when(~F.col("has_variables"), "missing_variable")
        .when((F.coalesce("input_only", F.lit(0)) > 0)
              | (F.coalesce("target_only", F.lit(0)) > 0), "coordinate_mismatch")
        .when(~F.coalesce("axes_ok", F.lit(False)), "bad_static")
        .otherwise("ok")
    )
    dup = (F.col("n_input") > 1) | (F.col("n_target") > 1)
    return m.select(
        "member", "domain", "year",
        split_of_year("year").alias("split"),
        F.when(~dup, F.col("input_file_id")).alias("input_file_id"),
        F.when(~dup, F.col("target_file_id")).alias("target_file_id"),
        status.alias("status"),
        F.when(F.col("n_input") == 1, F.coalesce("n_in_steps", F.lit(0))).cast("int")
        .alias("n_steps"),
        single.alias("single_files"),
        F.coalesce("input_only", F.lit(0)).alias("input_only"),
        F.coalesce("target_only", F.lit(0)).alias("target_only"),
    )


def usable_pairs(t: GridTables, channels: Channels = WIND) -> DataFrame:
    m = manifest(t, channels)
    return m.where(F.col("status") == "ok").select(
        *PAIR_KEY, "split", "input_file_id", "target_file_id")


def paired_cells(t: GridTables, channels: Channels = WIND) -> DataFrame:
    """Cells of usable pairs, input and target side by side (pair_grids): each side's latest
    delivery, NaN read as null. Only rows of usable pairs are shuffled."""
    ok = bounded_broadcast(usable_pairs(t, channels).select(*PAIR_KEY, "split"), t.n_files)
    files = t.grid_files.select("file_id", "role", *PAIR_KEY).join(ok, PAIR_KEY)
    is_in, is_tg = _sides()

    def latest(var: str, side: Column) -> Column:
        return F.max_by(F.when(side, nan_to_null(var)), F.when(side, F.col("arrived_at")))

    # The split is the same for all cells of a pair; as a key it lets filters reach the rows.
    return keyed_cell_rows(t, (*channels.delivered, "arrived_at"), files).groupBy(
        *PAIR_KEY, "split", *COORD).agg(
        *[latest(v, is_in).alias(f"{v}_in") for v in channels.inputs],
        *[latest(v, is_tg).alias(f"{v}_target") for v in channels.targets])


def static_points(t: GridTables) -> DataFrame:
    """grid_points by domain and coordinates, for matching cells.

    Should a coordinate occur twice in a domain, the point with the smallest
    point_id is used, so a repeated static row never repeats cells.
    """
    vals = F.struct("y", "x", "land_mask", "elevation_m")
    return (t.grid_points.groupBy("domain", "latitude", "longitude")
            .agg(F.min_by(vals, F.col("point_id")).alias("p"))
            .select("domain", "latitude", "longitude", "p.*"))


def static_cells(t: GridTables, keep_unmatched: bool = False,
                 channels: Channels = WIND) -> DataFrame:
    """Paired cells with grid position and land mask (attach_static).

    The static side is broadcast (its size is bounded by the declared grid
    points of all domains), so the sample partitioning of the cells is kept
    for the frame aggregates that follow. ``keep_unmatched`` keeps cells that
    have no static point, with null position, for error reports.
    """
    pts = bounded_broadcast(
        static_points(t).select("domain", "latitude", "longitude", "y", "x", *channels.static),
        t.n_grid_points)
    cells = paired_cells(t, channels)
    joined = cells.join(pts, ["domain", "latitude", "longitude"],
                        "left" if keep_unmatched else "inner")
    return joined.select(
        *PAIR_KEY, "split", "valid_time", "y", "x", "latitude", "longitude",
        *channels.raw, *channels.static, *channels.y)


def unmatched_static_cells(t: GridTables) -> DataFrame:
    """Paired cells without a static point of their domain at their
    coordinates: the errors attach_static reports instead of returning."""
    pts = bounded_broadcast(
        static_points(t).select("domain", "latitude", "longitude"), t.n_grid_points)
    return paired_cells(t).join(pts, ["domain", "latitude", "longitude"], "left_anti")
