"""Spark ML wrappers for the two fitted things: statistics and network weights.

``InputStandardizer`` fits training-year moments of the input channels and
returns a model that standardises any split with them, so statistics are
fitted once and reused (they can be saved as a table and reloaded).
``Downscaler`` wraps a network (a stored checkpoint or trained weights) as a
``Transformer`` over the cell table, scoring every sample tile by tile.
Both compose in a ``pyspark.ml.Pipeline``.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import frames as FR
from . import networks as N
from .pairing import SAMPLE_KEY
from .scaling import STATS_SCHEMA, moments, standardize

DEFAULT_SOURCES = {"u10": "u10_in", "v10": "v10_in", "land_mask": "land_mask"}


class InputStandardizerModel(Model):
    """Standardises the input channels with fixed statistics."""

    def __init__(self, stats: DataFrame, sources: dict[str, str] | None = None):
        super().__init__()
        self.stats = stats
        self.sources = dict(sources or DEFAULT_SOURCES)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return standardize(dataset, self.stats, self.sources)

    def save_stats(self, path: str) -> None:
        self.stats.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load_stats(cls, spark, path: str, sources: dict[str, str] | None = None):
        return cls(spark.read.schema(STATS_SCHEMA).parquet(path), sources)


class InputStandardizer(Estimator):
    """Fits mean and population spread of each input channel on the rows of
    the training split only (``split == fit_split``)."""

    def __init__(self, sources: dict[str, str] | None = None, fit_split: str = "train",
                 static: DataFrame | None = None):
        super().__init__()
        self.sources = dict(sources or DEFAULT_SOURCES)
        self.fit_split = fit_split
        self.static = static

    def _fit(self, dataset: DataFrame) -> InputStandardizerModel:
        train = dataset.where(F.col("split") == self.fit_split)
        dynamic = {k: v for k, v in self.sources.items() if k != "land_mask"}
        stats = moments(train, dynamic)
        if "land_mask" in self.sources:
            # Static channels count each grid point once, not once per time step.
            points = self.static if self.static is not None else train.select(
                "domain", "y", "x", self.sources["land_mask"]).dropDuplicates(
                ["domain", "y", "x"])
            stats = stats.unionByName(moments(points, {"land_mask": self.sources["land_mask"]}))
        return InputStandardizerModel(stats, self.sources)


class Downscaler(Transformer):
    """Scores standardised cells (``u10_std``, ``v10_std``, ``land_mask_std``
    with ``y``, ``x``, ``_h``, ``_w`` grid shape columns) with a network and
    returns one row per cell with ``u10_pred`` and ``v10_pred``."""

    def __init__(self, spec: dict, weights: dict, core: int = 64):
        super().__init__()
        self.spec, self.weights, self.core = spec, weights, core

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tiled = FR.tiles_from_cells(dataset, SAMPLE_KEY,
                                    {"data": (list(FR.X_CHANNELS), F.lit(0.0).cast("float"))},
                                    self.core, N.reach(self.spec))
        scored = N.score_arrays(tiled, self.spec, self.weights,
                                keep=[*SAMPLE_KEY, "wy0", "wx0", "ww"], data_col="data",
                                h_col="wh", w_col="ww", cells_col="core_cells")
        return N.explode_scores(scored, SAMPLE_KEY, w_col="ww", y_offset="wy0",
                                x_offset="wx0")
