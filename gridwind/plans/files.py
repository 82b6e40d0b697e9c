"""Per-file reports: splits, requested variables, delivery quality, completeness,
and per-checkpoint consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_missing, on_grid, split_of_year
from ..functions.joins import bounded_broadcast
from ..functions.partitions import spread
from ..operators.cells import CELL_KEY, VALUE_VARS
from ..sources.tables import GridTables

# Variables requested of each side of a pair when checking files.
INPUT_VARIABLES = ("u10", "v10", "t2m")
TARGET_VARIABLES = ("u10", "v10")


def split_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole years to splits: 1940 train, 1941 validation, 1942 test."""
    f = GridTables(spark, data_dir).grid_files
    return f.select("file_id", "year", split_of_year("year").alias("split"))


def missing_variables(files: DataFrame, input_vars=INPUT_VARIABLES,
                      target_vars=TARGET_VARIABLES) -> DataFrame:
    """One row per (file, requested variable it does not list)."""
    wanted = (F.when(F.col("role") == "input", F.array(*[F.lit(v) for v in input_vars]))
              .when(F.col("role") == "target", F.array(*[F.lit(v) for v in target_vars])))
    lacking = F.filter(wanted, lambda v: ~F.coalesce(F.array_contains("variables", v),
                                                     F.lit(False)))
    return (files.select("*", F.explode(lacking).alias("variable"))
            .select("file_id", "variable", "path", "role", "domain", "member", "year"))


def require_variables(report: DataFrame) -> None:
    """Strict mode: fail naming every missing (file, variable)."""
    rows = report.select("path", "variable").orderBy("path", "variable").collect()
    if rows:
        listing = ", ".join(f"{r['path']}: {r['variable']}" for r in rows)
        raise ValueError(f"requested variables missing from files: {listing}")


def check_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested variables each input or target file lacks."""
    return missing_variables(GridTables(spark, data_dir).grid_files)


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows, exact repeats, corrected cells and missing current values.

    Rows are shuffled once by cell key; exact repeats, versions and the
    current values are all resolved inside those partitions.
    """
    t = GridTables(spark, data_dir)
    rows = t.field_cells.repartition(*CELL_KEY)
    all_cols = [f.name for f in t.field_cells.schema.fields]
    distinct_rows = rows.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy(*CELL_KEY).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("arrived_at").alias("n_arrivals"),
        *[F.max_by(is_missing(v), F.col("arrived_at")).alias(f"miss_{v}") for v in VALUE_VARS],
    )
    per_file = per_key.groupBy("file_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count(F.when(F.col("n_arrivals") > 1, 1)).alias("n_corrected"),
        *[F.count(F.when(F.col(f"miss_{v}"), 1)).alias(f"n_null_{v}") for v in VALUE_VARS],
    )
    files = t.grid_files.select("file_id", "path", "role")
    j = files.join(per_file, "file_id", "left")
    z = F.lit(0).cast("long")
    return j.select(
        "file_id", "path", "role",
        F.coalesce("n_rows", z).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_rows") - F.col("n_distinct"), z).cast("long").alias("n_repeats"),
        F.coalesce("n_keys", z).alias("n_keys"),
        F.coalesce("n_corrected", z).alias("n_corrected"),
        *[F.coalesce(f"n_null_{v}", z).alias(f"n_null_{v}") for v in VALUE_VARS],
    )


def file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: delivered on-grid cells against header steps times grid points."""
    t = GridTables(spark, data_dir)
    files = t.grid_files.select("file_id", "domain", "n_steps")
    axes = t.grid_domains.select("domain", "lat_north", "lon_west", "step_deg", "n_lat", "n_lon")
    fa = files.join(F.broadcast(axes), "domain")
    rows = t.field_cells.select("file_id", "valid_time", "latitude", "longitude").join(
        bounded_broadcast(fa, t.n_files), "file_id")
    rows = spread(rows, t.n_cells, "file_id", "valid_time")
    grid_ok = on_grid(F.col("latitude"), F.col("longitude"), F.col("lat_north"),
                      F.col("lon_west"), F.col("step_deg"), F.col("n_lat"), F.col("n_lon"))
    coords = rows.groupBy("file_id", "valid_time", "latitude", "longitude").agg(
        F.max(grid_ok).alias("on_grid"), F.first("n_lat").alias("n_lat"),
        F.first("n_lon").alias("n_lon"))
    steps = coords.groupBy("file_id", "valid_time").agg(
        F.count(F.when(F.col("on_grid"), 1)).alias("present"),
        (F.first("n_lat").cast("long") * F.first("n_lon")).alias("n_points"))
    per_file = steps.groupBy("file_id").agg(
        F.sum("present").alias("present"),
        F.count(F.lit(1)).cast("int").alias("n_times"),
        F.count(F.when(F.col("present") == F.col("n_points"), 1)).cast("int")
        .alias("complete_steps"))
    j = fa.join(per_file, "file_id", "left")
    expected = (F.col("n_steps").cast("long") * F.col("n_lat") * F.col("n_lon"))
    present = F.coalesce("present", F.lit(0)).cast("long")
    n_times = F.coalesce("n_times", F.lit(0))
    return j.select(
        "file_id", expected.alias("expected"), present.alias("present"),
        n_times.alias("n_times"),
        F.coalesce("complete_steps", F.lit(0)).alias("complete_steps"),
        ((present == expected) & (n_times == F.col("n_steps"))).alias("complete"))


def model_param_report(t: GridTables) -> DataFrame:
    """Per model named in specs or params: tensor counts and bad tensors."""
    prod = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, v: acc * v)
    bad_value = F.exists("values", lambda v: v.isNull() | F.isnan(v)
                         | (F.abs(v) == F.lit(float("inf"))))
    bad = (F.size("values") != prod) | bad_value
    params = t.model_params.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_tensors"),
        F.sum(F.size("values")).alias("n_values"),
        F.count(F.when(bad, 1)).alias("n_bad"))
    specs = t.model_specs.select("model").distinct().withColumn("in_specs", F.lit(True))
    j = specs.join(params, "model", "full")
    in_specs = F.coalesce("in_specs", F.lit(False))
    n_tensors = F.coalesce("n_tensors", F.lit(0)).cast("long")
    n_bad = F.coalesce("n_bad", F.lit(0)).cast("long")
    return j.select(
        "model", in_specs.alias("in_specs"), n_tensors.alias("n_tensors"),
        F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        n_bad.alias("n_bad"),
        (in_specs & (n_tensors > 0) & (n_bad == 0)).alias("ok"))


def check_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every stored checkpoint is complete and consistent."""
    return model_param_report(GridTables(spark, data_dir))


SPLIT_BY_PERIOD_SQL = """
SELECT file_id, year,
       CASE year WHEN 1940 THEN 'train' WHEN 1941 THEN 'val' WHEN 1942 THEN 'test' END AS split
FROM grid_files
"""

CHECK_VARIABLES_SQL = """
WITH req AS (
  SELECT 'input' AS role, unnest(['u10', 'v10', 't2m']) AS variable
  UNION ALL SELECT 'target', unnest(['u10', 'v10'])
)
SELECT f.file_id, r.variable, f.path, f.role, f.domain, f.member, f.year
FROM grid_files f JOIN req r ON r.role = f.role
WHERE NOT coalesce(list_contains(f.variables, r.variable), false)
"""

FILE_QUALITY_REPORT_SQL = """
WITH d AS (SELECT file_id, count(*) AS n FROM (SELECT DISTINCT * FROM field_cells) GROUP BY 1),
k AS (
  SELECT file_id, valid_time, latitude, longitude, count(DISTINCT arrived_at) AS na,
         count(*) AS nr
  FROM field_cells GROUP BY ALL
),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id, valid_time, latitude,
                 longitude ORDER BY arrived_at DESC) AS rn FROM field_cells) WHERE rn = 1
),
pf AS (
  SELECT k.file_id, sum(k.nr) AS n_rows, count(*) AS n_keys,
         count(*) FILTER (WHERE k.na > 1) AS n_corrected
  FROM k GROUP BY 1
),
nf AS (
  SELECT file_id,
         count(*) FILTER (WHERE u10 IS NULL OR isnan(u10)) AS n_null_u10,
         count(*) FILTER (WHERE v10 IS NULL OR isnan(v10)) AS n_null_v10,
         count(*) FILTER (WHERE t2m IS NULL OR isnan(t2m)) AS n_null_t2m
  FROM cur GROUP BY 1
)
SELECT f.file_id, f.path, f.role, coalesce(pf.n_rows, 0) AS n_rows,
       coalesce(pf.n_rows - d.n, 0) AS n_repeats, coalesce(pf.n_keys, 0) AS n_keys,
       coalesce(pf.n_corrected, 0) AS n_corrected, coalesce(nf.n_null_u10, 0) AS n_null_u10,
       coalesce(nf.n_null_v10, 0) AS n_null_v10, coalesce(nf.n_null_t2m, 0) AS n_null_t2m
FROM grid_files f LEFT JOIN pf USING (file_id) LEFT JOIN d USING (file_id)
LEFT JOIN nf USING (file_id)
"""

FILE_COMPLETENESS_SQL = """
WITH fa AS (SELECT f.file_id, f.n_steps, d.* FROM grid_files f JOIN grid_domains d USING (domain)),
c AS (
  SELECT DISTINCT c.file_id, c.valid_time, c.latitude, c.longitude,
         coalesce(round((fa.lat_north - c.latitude) / fa.step_deg) BETWEEN 0 AND fa.n_lat - 1
           AND round((c.longitude - fa.lon_west) / fa.step_deg) BETWEEN 0 AND fa.n_lon - 1
           AND fa.lat_north - round((fa.lat_north - c.latitude) / fa.step_deg) * fa.step_deg
               = c.latitude
           AND fa.lon_west + round((c.longitude - fa.lon_west) / fa.step_deg) * fa.step_deg
               = c.longitude, false) AS ok,
         fa.n_lat * fa.n_lon AS np
  FROM field_cells c JOIN fa USING (file_id)
),
s AS (SELECT file_id, valid_time, count(*) FILTER (WHERE ok) AS present, any_value(np) AS np
      FROM c GROUP BY 1, 2),
p AS (SELECT file_id, sum(present) AS present, count(*) AS n_times,
             count(*) FILTER (WHERE present = np) AS complete_steps FROM s GROUP BY 1)
SELECT fa.file_id, fa.n_steps * fa.n_lat * fa.n_lon AS expected,
       coalesce(p.present, 0) AS present, coalesce(p.n_times, 0) AS n_times,
       coalesce(p.complete_steps, 0) AS complete_steps,
       coalesce(p.present, 0) = fa.n_steps * fa.n_lat * fa.n_lon
         AND coalesce(p.n_times, 0) = fa.n_steps AS complete
FROM fa LEFT JOIN p USING (file_id)
"""

CHECK_MODEL_PARAMS_SQL = """
WITH p AS (
  SELECT model, count(*) AS n_tensors, sum(len(values)) AS n_values,
         count(*) FILTER (WHERE len(values) <> list_product(shape)
           OR len(list_filter(values, lambda v: v IS NULL OR isnan(v) OR isinf(v))) > 0) AS n_bad
  FROM model_params GROUP BY model
), s AS (SELECT DISTINCT model FROM model_specs)
SELECT coalesce(s.model, p.model) AS model, s.model IS NOT NULL AS in_specs,
       coalesce(p.n_tensors, 0) AS n_tensors, coalesce(p.n_values, 0) AS n_values,
       coalesce(p.n_bad, 0) AS n_bad,
       s.model IS NOT NULL AND coalesce(p.n_tensors, 0) > 0 AND coalesce(p.n_bad, 0) = 0 AS ok
FROM s FULL JOIN p ON s.model = p.model
"""
