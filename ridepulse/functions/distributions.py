"""Probability distributions used by the inference operators.

The normal CDF and quantile run as Arrow-batched pandas UDFs (vectorised over
a batch); the Student t tail is evaluated on the driver for a handful of
model terms. Spark has no built-in erf or inverse normal.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_erfc = np.vectorize(math.erfc, otypes=[float])


def _norm_cdf_np(z: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-z / math.sqrt(2.0))


@pandas_udf(DoubleType())
def _norm_cdf_udf(z: pd.Series) -> pd.Series:
    vals = z.to_numpy(dtype=float, na_value=np.nan)
    out = np.full(vals.shape, np.nan)
    ok = ~np.isnan(vals)
    out[ok] = _norm_cdf_np(vals[ok])
    return pd.Series(out)


def norm_cdf(z: Column) -> Column:
    """Standard normal CDF, accurate to double precision in both tails."""
    return _norm_cdf_udf(z.cast("double"))


def norm_ppf_np(p: np.ndarray) -> np.ndarray:
    """Standard normal quantile; NaN outside [0, 1]."""
    p = np.asarray(p, dtype=float)
    out = np.select([p == 0, p == 1], [-np.inf, np.inf], np.nan)
    inside = (p > 0) & (p < 1)
    out[inside] = list(map(NormalDist().inv_cdf, p[inside]))
    return out


@pandas_udf(DoubleType())
def _norm_ppf_udf(p: pd.Series) -> pd.Series:
    return pd.Series(norm_ppf_np(p.to_numpy(dtype=float, na_value=np.nan)))


def norm_ppf(p: Column) -> Column:
    return _norm_ppf_udf(p.cast("double"))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbt = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
           + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(lbt) * _betacf(a, b, x) / a
    return 1.0 - math.exp(lbt) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or math.isnan(t) or df <= 0:
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))
