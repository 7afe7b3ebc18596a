"""Normalisation and risk-score expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodscope.schema import DEGENERATE_RANGE


def clip01(c: Column) -> Column:
    """Clamp to [0, 1], keeping NULL (``greatest``/``least`` would not)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c < 0, 0.0).when(c > 1, 1.0).otherwise(c)


def scaled(x: Column, lo: Column, hi: Column, empty_is_zero: bool) -> Column:
    """(x - lo) / (hi - lo), or 0.0 on every row when the range is degenerate.

    ``empty_is_zero`` decides what a column with no value at all gives: 0.0
    (event scores) or NULL (province scores).
    """
    degenerate = (hi - lo) < DEGENERATE_RANGE
    if empty_is_zero:
        degenerate = hi.isNull() | degenerate
    return F.when(degenerate, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def minmax_columns(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    empty_is_zero: bool = False,
    suffix: str = "_n",
) -> DataFrame:
    """Add ``<col><suffix>``: each column min-max scaled over the rows that
    share ``keys`` (or over the whole frame when there are none).

    Keyed bounds use a window partitioned by the keys.  Global bounds are
    scalar subqueries, which Catalyst merges into one aggregate, computes
    once and inlines as constants: no join and no single-partition window.
    """
    if keys:
        w = Window.partitionBy(*keys)
        bounds = {c: (F.min(c).over(w), F.max(c).over(w)) for c in cols}
    else:
        bounds = {
            c: (df.select(F.min(c)).scalar(), df.select(F.max(c)).scalar()) for c in cols
        }
    return df.withColumns(
        {f"{c}{suffix}": scaled(F.col(c), lo, hi, empty_is_zero) for c, (lo, hi) in bounds.items()}
    )


def weighted_sum(weights: Mapping[str, float], names: Mapping[str, str] | None = None) -> Column:
    """Sum of weight * column; NULL as soon as one term is NULL."""
    names = names or {}
    total = None
    for c, w in weights.items():
        term = F.lit(w) * F.col(names.get(c, c))
        total = term if total is None else total + term
    return total
