"""Upper tail of the chi-square distribution, for p-values of test statistics.

For k degrees of freedom P(X > x) is Q(k/2, x/2), and raising a by one adds
one term to Q:

    Q(a + 1, y) = Q(a, y) + y^a e^-y / gamma(a + 1)

with Q(1, y) = e^-y and Q(1/2, y) = erfc(sqrt y).  Above the mean the terms
below a are added up, otherwise those from a on, which make up the lower tail.
Either way they shrink from the first one, so the sum ends when a term no
longer changes it: after some multiple of sqrt(k) terms, whatever k is.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _term(a: float, y: float) -> float:
    """y^a e^-y / gamma(a + 1); Stirling's formula keeps the digits that large logarithms would cancel."""
    if a < 1000:
        return math.exp(a * math.log(y) - y - math.lgamma(a + 1))
    off = (y - a) / a
    return math.exp(a * (math.log1p(off) - off) - 1 / (12 * a)) / math.sqrt(2 * math.pi * a)


def chi2_sf(statistic: float, dof: float) -> float:
    """P(X > statistic) for a chi-square variable with a whole number ``dof`` of degrees of freedom."""
    if statistic is None or dof is None or math.isnan(statistic) or dof <= 0:
        return float("nan")
    if statistic <= 0:
        return 1.0
    if math.isinf(statistic):
        return 0.0
    a, y = dof / 2, statistic / 2
    total = 0.0
    if y < a:
        term = _term(a, y)
        while total + term != total:
            total += term
            a += 1
            term *= y / a
        return max(0.0, 1.0 - total)
    lowest = 1.0 if dof % 2 == 0 else 0.5
    at = a - 1
    term = _term(at, y) if at >= lowest else 0.0
    while at >= lowest and total + term != total:
        total += term
        term *= at / y
        at -= 1
    return total + (math.exp(-y) if lowest == 1.0 else math.erfc(math.sqrt(y)))


@F.pandas_udf(DoubleType())
def _chi2_sf_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(s, d) if pd.notna(s) and pd.notna(d) else None
                      for s, d in zip(statistic, dof)], dtype="float64")


def chi2_p_value(statistic: Column, dof: Column) -> Column:
    """Column of upper-tail chi-square probabilities."""
    return _chi2_sf_udf(statistic.cast("double"), dof.cast("double"))
