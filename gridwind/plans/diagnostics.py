"""How well the correction does its job: restored strong winds, and a linear yardstick."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import bounded_broadcast
from ..operators import networks as N
from ..operators.pairing import static_cells
from ..operators.quantiles import ranked_values
from ..session import job_dir
from ..sources.sinks import write_run
from ..sources.tables import GridTables
from .scoring import RESIDUAL_MODEL, scored_cells, tiles_of
from .training_set import STATS_CTES

ROLES = {"input": "in", "target": "target", "prediction": "pred"}
WIND = ("u10", "v10")


def wind_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, median, 90th and 99th percentile of the wind speed of raw input, target and
    prediction over the same test cells. Re-interpolation smooths strong winds away; a good correction
    brings the upper percentiles back to the target's."""
    t = GridTables(spark, data_dir)
    cells = scored_cells(t, RESIDUAL_MODEL, ("test",), with_raw=True)
    known = [F.col(f"{v}_{side}").isNotNull() for v in WIND for side in ("in", "target")]

    def speed(side: str) -> Column:
        u, v = (F.col(f"{name}_{side}").cast("double") for name in WIND)
        return F.sqrt(u * u + v * v)
    speeds = cells.where(known[0] & known[1] & known[2] & known[3]).select("domain", F.inline(F.array(*[
        F.struct(F.lit(role).alias("role"), speed(side).alias("speed")) for role, side in ROLES.items()])))
    stored = write_run(speeds, f"{job_dir(spark, 'wind_speed_quantiles', data_dir)}/speeds")
    return ranked_values(stored, ["domain", "role"], "speed", (50, 90, 99)).withColumnRenamed("n", "n_cells")


def fitted_lines(cells: DataFrame) -> DataFrame:
    """Least-squares lines target = a + b * input per domain, y, x and wind component.

    Columns a_u10, b_u10, a_v10 and b_v10; both are null without a cell that has input and
    target. Where all inputs are equal, b is 0 and a the mean target."""
    sums = []
    for v in WIND:
        x, y = F.col(f"{v}_in").cast("double"), F.col(f"{v}_target").cast("double")
        x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
        slope = F.when(F.min(x) == F.max(x), 0.0).otherwise(F.covar_pop(x, y) / F.var_pop(x))
        sums += [slope.alias(f"b_{v}"), (F.avg(y) - slope * F.avg(x)).alias(f"a_{v}")]
    return cells.groupBy("domain", "y", "x").agg(*sums)


def fit_linear_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, test error of the raw input, of a line fitted to each grid point's training
    year and of the stored network, over the same values: a network has to beat the lines.
    The lines are written to the job folder."""
    t = GridTables(spark, data_dir)
    lines = write_run(fitted_lines(static_cells(t).where("year = 1940")),
                      f"{job_dir(spark, 'fit_linear_correction', data_dir)}/lines")
    cells = scored_cells(t, RESIDUAL_MODEL, ("test",), with_raw=True).join(
        bounded_broadcast(lines, t.n_grid_points), ["domain", "y", "x"])
    errors = []
    for v in WIND:
        x, y, p = (F.col(f"{v}_{side}").cast("double") for side in ("in", "target", "pred"))
        line = F.col(f"a_{v}") + F.col(f"b_{v}") * x
        errors.append(F.struct((x.isNotNull() & y.isNotNull() & line.isNotNull()).alias("ok"), *[
            F.pow(guess - y, F.lit(2.0)).alias(f"mse_{name}")
            for name, guess in (("input", x), ("linear", line), ("model", p))]))
    return cells.select("domain", F.inline(F.array(*errors))).where("ok").groupBy("domain").agg(
        F.count("*").alias("n_values"), *[F.avg(c).alias(c) for c in ("mse_input", "mse_linear", "mse_model")])


def energy_by_wavelength(field: np.ndarray) -> dict[int, float]:
    """Energy of a field's cosine waves, summed by the largest power of two not above the wavelength.

    Wavelengths count in grid steps. The energies sum to half the field's variance."""
    h, w = field.shape

    def waves(size: int) -> np.ndarray:
        return np.cos(np.pi * np.outer(np.arange(size), np.arange(size) + 0.5) / size)
    energy = (waves(h) @ field @ waves(w).T / (h * w)) ** 2
    energy[1:, 1:] *= 2
    m, n = np.arange(h, dtype=np.int64)[:, None], np.arange(w, dtype=np.int64)
    inverse = (m * w) ** 2 + (n * h) ** 2
    inverse[0, 0] = 4 * (h * w) ** 2  # the mean is no wave
    # Whole numbers decide, so a wavelength of exactly a power of two falls on the right side.
    power = (np.frexp((4 * (h * w) ** 2 // inverse).astype(np.float64))[1] - 1) // 2
    energy[0, 0] = 0
    waves_there = np.ones((h, w), bool)
    waves_there[0, 0] = False
    return {1 << int(k): float(energy[power == k].sum()) for k in np.unique(power[waves_there])}


def wind_energy_by_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, role and band of wavelengths, the mean energy of the test samples' winds. What
    re-interpolation takes away are short waves; this shows how much of them the correction brings back.

    Positions without input or target count as the mean of the others in every role; samples
    with a component that has neither anywhere are left out. A sample is transformed as a whole."""
    t = GridTables(spark, data_dir)
    spec, weights = N.load_checkpoint(t, RESIDUAL_MODEL)
    channels = N.channels_of(spec)
    widest = t.grid_domains.agg(F.max(F.greatest("n_lat", "n_lon"))).first()[0] or 1
    frames = tiles_of(t, channels, ("test",), True, None, widest, 0)

    def energies(outputs: np.ndarray, held: dict[str, np.ndarray]) -> Iterator[tuple]:
        target, raw = (held[c].astype(np.float64).reshape(-1, *outputs.shape[1:]) for c in ("target", "raw"))
        sums = {}
        for v in WIND:
            o, i = channels.targets.index(v), channels.inputs.index(v)
            known = ~np.isnan(target[o]) & ~np.isnan(raw[i])
            if not known.any():
                return
            for role, field in (("input", raw[i]), ("target", target[o]), ("prediction", outputs[o])):
                for band, energy in energy_by_wavelength(np.where(known, field, field[known].mean())).items():
                    sums[role, band] = sums.get((role, band), 0.0) + energy
        yield from ((*key, energy) for key, energy in sums.items())

    fields = [T.StructField("role", T.StringType()), T.StructField("wavelength_from", T.IntegerType()),
              T.StructField("energy", T.DoubleType())]
    found = N.score_measured(frames, spec, weights, ["domain"], fields, energies, ("target", "raw"), len(channels.x))
    return found.groupBy("domain", "role", "wavelength_from").agg(
        F.count("*").alias("n_samples"), F.avg("energy").alias("energy"))


# The same errors without the network, which SQL cannot score.
LINEAR_CORRECTION_SQL = f"""
WITH {STATS_CTES},
v AS (SELECT domain, y, x, year, 'u10' AS variable, CAST(u10_in AS DOUBLE) AS i,
             CAST(u10_target AS DOUBLE) AS g FROM scells
      UNION ALL SELECT domain, y, x, year, 'v10', v10_in, v10_target FROM scells),
ok AS (SELECT * FROM v WHERE i IS NOT NULL AND g IS NOT NULL),
lines AS (SELECT domain, y, x, variable,
                 CASE WHEN min(i) = max(i) THEN 0 ELSE regr_slope(g, i) END AS b,
                 CASE WHEN min(i) = max(i) THEN avg(g) ELSE regr_intercept(g, i) END AS a
          FROM ok WHERE year = 1940 GROUP BY ALL)
SELECT domain, count(*) AS n_values, avg((i - g) ** 2) AS mse_input,
       avg((a + b * i - g) ** 2) AS mse_linear
FROM ok JOIN lines USING (domain, y, x, variable) WHERE year = 1942 GROUP BY domain
"""
