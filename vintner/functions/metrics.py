"""Regression error metrics as aggregate expressions.

Each metric is a plain Spark aggregate, so it computes as a partial
aggregate on every partition and a tiny final merge: computing MSE, MAE
and R2 over any number of rows costs one scan and no shuffle of rows
(or one shuffle of partial sums when grouped, e.g. by trial or side).

With a ``weight``, a row stands for that many equal (label, prediction)
pairs, so errors can be taken over counted values instead of single rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mean(value: str | Column, weight: str | Column | None = None) -> Column:
    """The mean over all pairs; null over no rows."""
    if weight is None:
        return F.avg(_col(value))
    return F.sum(_col(value) * _col(weight)) / F.sum(_col(weight))


def mse(label: str | Column, prediction: str | Column, weight: str | Column | None = None) -> Column:
    """Mean squared error; null over no rows."""
    return mean(F.pow(_col(label) - _col(prediction), 2), weight)


def mae(label: str | Column, prediction: str | Column, weight: str | Column | None = None) -> Column:
    """Mean absolute error; null over no rows."""
    return mean(F.abs(_col(label) - _col(prediction)), weight)


def n_pairs(label: str | Column, weight: str | Column | None = None) -> Column:
    """How many pairs have a label."""
    if weight is None:
        return F.count(_col(label))
    return F.coalesce(F.sum(F.when(_col(label).isNotNull(), _col(weight))), F.lit(0))


def r2(label: str | Column, prediction: str | Column, weight: str | Column | None = None) -> Column:
    """Coefficient of determination, 1 - SSres / SStot.

    It is not the squared correlation and may be negative.  When every
    label is equal (SStot is 0) it is 1.0 for a perfect fit and 0.0
    otherwise; it is null for fewer than two pairs.
    """
    y, p = _col(label), _col(prediction)
    n = n_pairs(y, weight)
    mean_res = mse(y, p, weight)
    mean_tot = F.var_pop(y) if weight is None else mean(y * y, weight) - F.pow(mean(y, weight), 2)
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(F.min(y) == F.max(y), F.when(mean_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - mean_res / mean_tot)
    )


def regression_aggs(label: str | Column, prediction: str | Column, weight: str | Column | None = None) -> list[Column]:
    """n, mse, mae and r2 in one aggregation."""
    return [
        n_pairs(F.lit(1), weight).alias("n"),
        mse(label, prediction, weight).alias("mse"),
        mae(label, prediction, weight).alias("mae"),
        r2(label, prediction, weight).alias("r2"),
    ]
