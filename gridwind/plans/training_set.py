"""Training statistics, standardised samples, sample numbering and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from ..operators import frames as FR
from ..operators import pairing as P
from ..operators import samples as S
from ..operators import scaling as SC
from ..session import job_dir
from ..sources import sinks
from ..sources.tables import GridTables
from .common_sql import USABLE_CELLS_CTES

EPOCHS = 5


def variable_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-year moments of u10 and v10; the table is saved for later runs."""
    t = GridTables(spark, data_dir)
    out = job_dir(spark, "variable_stats", data_dir)
    return SC.save_stats(SC.training_input_stats(t), f"{out}/stats")


def static_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of land_mask and elevation_m over accepted points, each once."""
    return SC.static_stats_of(GridTables(spark, data_dir))


def standardize_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split's input channels standardised with training statistics."""
    return SC.standardized_cells(GridTables(spark, data_dir))


def apply_saved_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test cells standardised with a saved statistics table.

    The table is written first and read back, so nothing from the
    validation or test years can enter it."""
    t = GridTables(spark, data_dir)
    out = job_dir(spark, "apply_saved_stats", data_dir)
    saved = SC.save_stats(SC.input_stats(t), f"{out}/stats")
    cells = SC.standardized_cells(t, saved)
    return cells.where(F.col("split").isin("val", "test"))


def training_frames(t: GridTables, stats: DataFrame | None = None,
                    with_raw: bool = False) -> DataFrame:
    """Model-ready frames of every usable sample (with ``cells``)."""
    keep = ["u10_in", "v10_in"] if with_raw else []
    return FR.training_frames(t, SC.standardized_cells(t, stats, keep=keep), with_raw)


def build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair and check files, fit training statistics and write model-ready
    samples partitioned by split.

    Outputs in the job folder: ``manifest`` (every pair with its status),
    ``quarantine`` (failed pairs and rejected domains with the reason),
    ``stats`` and ``samples``. Each run writes its tables anew, so a rerun never
    doubles samples or keeps those of pairs that have failed since.
    """
    return written_training_set(GridTables(spark, data_dir))


def written_training_set(t: GridTables) -> DataFrame:
    out = job_dir(t.spark, "build_training_set", t.data_dir)
    manifest = sinks.write_run(P.manifest(t), f"{out}/manifest")
    axes = P.static_axes_report(t)
    failed_pairs = manifest.where(F.col("status") != "ok").select(
        F.lit("pair").alias("kind"), "domain", "member", "year",
        F.col("status").alias("reason"))
    failed_domains = axes.where(~F.col("axes_ok")).select(
        F.lit("domain").alias("kind"), "domain", F.lit(None).cast("int").alias("member"),
        F.lit(None).cast("int").alias("year"),
        F.when(~F.col("has_axes"), "unknown_domain").otherwise("axes_mismatch").alias("reason"))
    sinks.write_run(failed_pairs.unionByName(failed_domains), f"{out}/quarantine")
    stats = SC.save_stats(SC.input_stats(t), f"{out}/stats")
    frames = training_frames(t, stats).drop("cells").hint("rebalance", "split")
    return sinks.write_run(frames.sortWithinPartitions("split", "domain", "member", "valid_time"),
                           f"{out}/samples", ["split"])


def count_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.count_samples_of(S.sample_keys(GridTables(spark, data_dir)))


def index_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    t = GridTables(spark, data_dir)
    return S.index_samples_of(S.sample_keys(t), t.n_files).select(
        "split", "sample_index", "member", "domain", "valid_time", "step")


def lookup_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of test sample number floor(n / 2)."""
    t = GridTables(spark, data_dir)
    idx = S.index_samples_of(S.sample_keys(t).where(F.col("split") == "test"), t.n_files)
    n = idx.count()
    pick = idx.where(F.col("sample_index") == n // 2).select(*P.SAMPLE_KEY)
    cells = SC.standardized_cells(t).join(F.broadcast(pick), P.SAMPLE_KEY, "left_semi")
    return cells.select("member", "domain", "valid_time", "y", "x", "u10_std", "v10_std",
                        "land_mask_std", "u10_target", "v10_target")


def ordered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = GridTables(spark, data_dir)
    keys = S.sample_keys(t).where(F.col("split").isin("val", "test"))
    return S.ordered_batches_of(keys, t.n_files).select(
        "split", "domain", "year", "member", "valid_time", "batch", "position")


def shuffled_batches(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    t = GridTables(spark, data_dir)
    keys = S.sample_keys(t).where(F.col("split") == "train")
    return S.shuffled_batches_of(keys, epochs, t.n_files).select(
        "epoch", "domain", "year", "member", "valid_time", "batch", "position")


def shuffled_batches_equivalence(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Training batches shuffled by a fixed rule, to compare the batches of different engines."""
    t = GridTables(spark, data_dir)
    keys = S.sample_keys(t).where(F.col("split") == "train")
    return S.fixed_order_batches_of(keys, epochs, t.n_files).select(
        "epoch", "domain", "year", "member", "valid_time", "batch", "position")


def first_batch_keys(t: GridTables) -> DataFrame:
    """Batch 0 of every domain's test samples, with positions."""
    keys = S.sample_keys(t).where(F.col("split") == "test")
    return (S.ordered_batches_of(keys, t.n_files).where(F.col("batch") == 0)
            .select(*P.SAMPLE_KEY, "position"))


def first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the first 16 test samples of each domain."""
    t = GridTables(spark, data_dir)
    pick = bounded_broadcast(first_batch_keys(t), 16 * t.n_files)
    cells = SC.standardized_cells(t).join(pick, P.SAMPLE_KEY)
    return cells.select("domain", "year", "position", "member", "valid_time", "y", "x",
                        "u10_std", "v10_std", "land_mask_std", "u10_target", "v10_target")


# Statistics stated in SQL: training input moments and accepted static points.
STATS_CTES = USABLE_CELLS_CTES + """,
vstats AS (
  SELECT 'u10' AS variable, count(u10_in) AS n, avg(u10_in) AS mean, stddev_pop(u10_in) AS sd
  FROM pcells WHERE split = 'train'
  UNION ALL
  SELECT 'v10', count(v10_in), avg(v10_in), stddev_pop(v10_in) FROM pcells WHERE split = 'train'
),
apoints AS (SELECT * FROM grid_points WHERE domain IN (SELECT domain FROM grid_domains)
            AND domain NOT IN (SELECT domain FROM bad_domain)),
sstats AS (
  SELECT 'land_mask' AS variable,
         count(CASE WHEN NOT isnan(land_mask) THEN land_mask END) AS n,
         avg(CASE WHEN NOT isnan(land_mask) THEN land_mask END) AS mean,
         stddev_pop(CASE WHEN NOT isnan(land_mask) THEN land_mask END) AS sd FROM apoints
  UNION ALL
  SELECT 'elevation_m', count(CASE WHEN NOT isnan(elevation_m) THEN elevation_m END),
         avg(CASE WHEN NOT isnan(elevation_m) THEN elevation_m END),
         stddev_pop(CASE WHEN NOT isnan(elevation_m) THEN elevation_m END) FROM apoints
),
st AS (
  SELECT max(mean) FILTER (WHERE variable = 'u10') AS mu, max(mean) FILTER (WHERE variable = 'v10') AS mv,
         max(mean) FILTER (WHERE variable = 'land_mask') AS ml,
         coalesce(nullif(max(sd) FILTER (WHERE variable = 'u10'), 0), 1) AS su,
         coalesce(nullif(max(sd) FILTER (WHERE variable = 'v10'), 0), 1) AS sv,
         coalesce(nullif(max(sd) FILTER (WHERE variable = 'land_mask'), 0), 1) AS sl
  FROM (SELECT * FROM vstats UNION ALL SELECT * FROM sstats)
),
stdcells AS (
  SELECT c.member, c.domain, c.year, c.split, c.valid_time, c.y, c.x,
         (c.u10_in - st.mu) / st.su AS u10_std, (c.v10_in - st.mv) / st.sv AS v10_std,
         (c.land_mask - st.ml) / st.sl AS land_mask_std, c.u10_target, c.v10_target
  FROM scells c, st
),
skeys AS (SELECT DISTINCT member, domain, year, split, valid_time FROM pcells),
obatch AS (
  SELECT *, row_number() OVER (PARTITION BY split, domain ORDER BY member, year, valid_time) - 1
         AS rk FROM skeys WHERE split IN ('val', 'test')
)"""

VARIABLE_STATS_SQL = f"WITH {STATS_CTES} SELECT * FROM vstats"

STATIC_STATS_SQL = f"WITH {STATS_CTES} SELECT * FROM sstats"

STANDARDIZE_INPUTS_SQL = f"WITH {STATS_CTES} SELECT * FROM stdcells"

APPLY_SAVED_STATS_SQL = f"WITH {STATS_CTES} SELECT * FROM stdcells WHERE split IN ('val', 'test')"

COUNT_SAMPLES_SQL = f"""
WITH {STATS_CTES}
SELECT split, count(DISTINCT (member, domain, year)) AS n_pairs, count(*) AS n_samples
FROM skeys GROUP BY split
"""

INDEX_SAMPLES_SQL = f"""
WITH {STATS_CTES}
SELECT split,
       row_number() OVER (PARTITION BY split ORDER BY member, domain, valid_time) - 1
         AS sample_index,
       member, domain, valid_time,
       CAST(row_number() OVER (PARTITION BY member, domain, year ORDER BY valid_time) - 1 AS INT)
         AS step
FROM skeys
"""

LOOKUP_SAMPLE_SQL = f"""
WITH {STATS_CTES},
ix AS (SELECT *, row_number() OVER (ORDER BY member, domain, valid_time) - 1 AS k,
              count(*) OVER () AS n FROM skeys WHERE split = 'test'),
pick AS (SELECT * FROM ix WHERE k = n // 2)
SELECT s.member, s.domain, s.valid_time, s.y, s.x, s.u10_std, s.v10_std, s.land_mask_std,
       s.u10_target, s.v10_target
FROM stdcells s JOIN pick p USING (member, domain, year, valid_time)
"""

ORDERED_BATCHES_SQL = f"""
WITH {STATS_CTES}
SELECT split, domain, year, member, valid_time, CAST(rk // 16 AS INT) AS batch,
       CAST(rk % 16 AS INT) AS position
FROM obatch
"""

SHUFFLED_BATCHES_EQUIVALENCE_SQL = f"""
WITH {STATS_CTES},
d AS (SELECT e.range AS epoch, k.*, md5('17|' || e.range || '|' || member || '|' || domain || '|' || year || '|'
                                        || strftime(valid_time, '%Y-%m-%d %H:%M:%S.%f')) AS digest
      FROM skeys k, range(5) e WHERE split = 'train'),
r AS (SELECT *, row_number() OVER (PARTITION BY epoch, domain ORDER BY digest, member, valid_time) - 1 AS rk
      FROM d)
SELECT CAST(epoch AS INT) AS epoch, domain, year, member, valid_time, CAST(rk // 16 AS INT) AS batch,
       CAST(rk % 16 AS INT) AS position
FROM r
"""

FIRST_BATCH_SQL = f"""
WITH {STATS_CTES}
SELECT s.domain, s.year, CAST(o.rk AS INT) AS position, s.member, s.valid_time, s.y, s.x,
       s.u10_std, s.v10_std, s.land_mask_std, s.u10_target, s.v10_target
FROM stdcells s JOIN obatch o USING (member, domain, year, valid_time)
WHERE o.split = 'test' AND o.rk < 16
"""
