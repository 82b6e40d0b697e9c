"""Exact quantiles, the linear yardstick and re-interpolated inputs against plain statements."""

import math
import random

import numpy as np

from gridwind.operators.quantiles import ranked_values
from gridwind.plans import diagnostics, reinterpolation

from .compare import assert_same


def test_quantiles_equal_plain_sorting(spark):
    rnd = random.Random(2)
    groups = {"few": [3.0], "ties": [1.5] * 900 + [2.5] * 100, "wide": [rnd.expovariate(1e-3) ** 3 for _ in range(1500)],
              "tight": [1e6 + i * 1e-9 for i in range(700)], "ends": [-math.inf, 0.0, 5.0, math.inf]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("few", math.nan)]
    got = {r.g: r for r in ranked_values(spark.createDataFrame(rows, "g string, v double").repartition(7),
                                         ["g"], "v", (0, 1, 50, 90, 99, 100)).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert got[g].n == len(values)
        for p in (1, 50, 90, 99, 100):
            assert got[g][f"p{p}"] == sorted(values)[-(-p * len(values) // 100) - 1]


def test_wind_speeds_of_all_roles_come_from_the_same_cells(spark, sf_small):
    rows = diagnostics.wind_speed_quantiles(spark, sf_small).collect()
    domains = {r.domain for r in rows}
    assert domains and len(rows) == 3 * len(domains)
    for domain in domains:
        assert len({r.n_cells for r in rows if r.domain == domain}) == 1
    assert all(r.p50 <= r.p90 <= r.p99 for r in rows)


def test_linear_correction_matches_sql(spark, sf_small, odd_dir):
    for tables in (sf_small, odd_dir):
        assert_same(diagnostics.fit_linear_correction(spark, tables), diagnostics.LINEAR_CORRECTION_SQL, tables,
                    columns=["domain", "n_values", "mse_input", "mse_linear"])


def test_wave_energies_equal_a_plain_loop():
    rng = np.random.default_rng(3)
    for h, w in ((5, 8), (1, 4), (7, 1), (1, 1)):
        f = rng.standard_normal((h, w))
        want = {}
        for m in range(h):
            for n in range(w):
                if m or n:
                    total = sum(f[y, x] * math.cos(math.pi * m * (y + 0.5) / h) * math.cos(
                        math.pi * n * (x + 0.5) / w) for y in range(h) for x in range(w))
                    band = 1
                    while 4 * h * h * w * w >= 4 * band * band * (m * m * w * w + n * n * h * h):
                        band *= 2
                    want[band] = want.get(band, 0) + (2 if m and n else 1) * total ** 2 / (h * w) ** 2
        got = diagnostics.energy_by_wavelength(f)
        assert got.keys() == want.keys()
        for band, energy in want.items():
            assert math.isclose(got[band], energy, rel_tol=1e-9, abs_tol=1e-15)
        assert math.isclose(sum(got.values()), f.var() / 2, abs_tol=1e-12)


def test_wind_energy_of_all_roles(spark, sf_small):
    rows = diagnostics.wind_energy_by_scale(spark, sf_small).collect()
    assert {r.role for r in rows} == {"input", "target", "prediction"}
    short = {(r.domain, r.role): r.energy for r in rows if r.wavelength_from == 2}
    assert all(r.energy >= 0 and r.n_samples > 0 for r in rows)
    # Re-interpolation takes short waves away.
    assert all(short[d, "input"] < short[d, "target"] for d, _ in short)


def test_reinterpolated_inputs_match_sql(spark, sf_small, odd_dir):
    for tables in (sf_small, odd_dir):
        assert_same(reinterpolation.make_reinterp_inputs(spark, tables),
                    reinterpolation.MAKE_REINTERP_INPUTS_SQL, tables)
