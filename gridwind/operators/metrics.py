"""Error aggregates: squared and absolute error over (cell, channel) values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# (prediction, target) column names per channel, weighted equally.
WIND_INPUT_PAIRS = (("u10_in", "u10_target"), ("v10_in", "v10_target"))


def squared(pred: Column, target: Column) -> Column:
    d = pred.cast("double") - target.cast("double")
    return d * d


def absolute(pred: Column, target: Column) -> Column:
    return F.abs(pred.cast("double") - target.cast("double"))


def error_terms(pairs: Sequence[tuple[str, str]],
                criterion: Callable[[Column, Column], Column] = squared,
                need_pred: bool = True) -> tuple[Column, Column]:
    """Per row: (number of usable values, sum of per-value errors).

    A value is usable when its target is non-null and, with ``need_pred``,
    its prediction too. Sum both over rows and divide for a pooled mean.
    """
    n = None
    s = None
    for pred, target in pairs:
        ok = F.col(target).isNotNull()
        if need_pred:
            ok = ok & F.col(pred).isNotNull()
        n_i = F.when(ok, 1).otherwise(0)
        s_i = F.when(ok, criterion(F.col(pred), F.col(target))).otherwise(0.0)
        n = n_i if n is None else n + n_i
        s = s_i if s is None else s + s_i
    return n, s


def pooled(n_col: str = "_n", s_col: str = "_s",
           n_name: str = "n_values", mean_name: str = "mse") -> list[Column]:
    """Aggregates turning per-row terms into a count and a pooled mean."""
    n = F.sum(n_col)
    return [n.cast("long").alias(n_name),
            F.when(n > 0, F.sum(s_col) / n).alias(mean_name)]
