"""Two-sample Kolmogorov-Smirnov p-values.

The statistic is carried as the integer h = max |i*m - j*n| over the two empirical
step functions (i, j cumulative counts, n, m sample sizes), so D = h / (n*m) is exact.

* Exact: the probability that a uniformly random lattice path from (0, 0) to (n, m)
  touches |i*m - j*n| >= h (Hodges, 1958). Computed by dynamic programming over
  anti-diagonals, carrying probabilities rather than path counts, and summing the
  first-exit mass so small p-values keep their precision. O(n*m) time, O(n+m)
  memory; it runs in a Pandas UDF over one row per test.
* Asymptotic: 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 z^2), z = D sqrt(nm/(n+m)),
  clamped to [0, 1], as a native Spark expression.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.executor import ship_by_value

ship_by_value(sys.modules[__name__])

# Samples up to this size on both sides get the exact p-value.
EXACT_LIMIT = 10_000
# Terms of the asymptotic series; below ASYMP_MIN_Z the series is taken as 1.
ASYMP_TERMS = 200
ASYMP_MIN_Z = 0.1


def exact_p_value(n: int, m: int, h: int) -> float:
    """P(max |i*m - j*n| >= h) over random lattice paths to (n, m)."""
    n, m, h = int(n), int(m), int(h)
    if n <= 0 or m <= 0:
        return float("nan")
    if h <= 0:
        return 1.0
    prev_lo, prev = 0, np.array([1.0])
    p_out = 0.0
    for k in range(1, n + m + 1):
        lo, hi = max(0, k - m), min(n, k)
        i = np.arange(lo, hi + 1)
        j = k - i
        mass = np.zeros(len(i))
        # Step in the first sample: from (i-1, j).
        src = i - 1 - prev_lo
        ok = (src >= 0) & (src < len(prev))
        rem_a = (n - (i - 1)).astype(float)
        rem_b = (m - j).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            pa = np.where(ok, rem_a / (rem_a + rem_b), 0.0)
        mass[ok] += prev[src[ok]] * pa[ok]
        # Step in the second sample: from (i, j-1).
        src = i - prev_lo
        ok = (src >= 0) & (src < len(prev)) & (j >= 1)
        rem_a = (n - i).astype(float)
        rem_b = (m - (j - 1)).astype(float)
        with np.errstate(divide="ignore", invalid="ignore"):
            pb = np.where(ok, rem_b / (rem_a + rem_b), 0.0)
        mass[ok] += prev[src[ok]] * pb[ok]
        outside = np.abs(i * m - j * n) >= h
        p_out += float(mass[outside].sum())
        mass[outside] = 0.0
        prev_lo, prev = lo, mass
    return min(1.0, max(0.0, p_out))


@F.pandas_udf(T.DoubleType())
def exact_p_value_udf(n: pd.Series, m: pd.Series, h: pd.Series) -> pd.Series:
    return pd.Series([exact_p_value(a, b, c) for a, b, c in zip(n, m, h)], dtype="float64")


def asymptotic_p_value(d: Column, n: Column, m: Column) -> Column:
    nd, md = n.cast("double"), m.cast("double")
    z = d * F.sqrt(nd * md / (nd + md))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(ASYMP_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * z * z),
    )
    p = F.lit(2.0) * series
    return F.when(z < F.lit(ASYMP_MIN_Z), F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)))


def p_value(h: Column, n: Column, m: Column, exact_limit: int = EXACT_LIMIT) -> Column:
    """Exact for both sizes <= exact_limit, asymptotic otherwise."""
    d = h.cast("double") / (n.cast("double") * m.cast("double"))
    small = (n <= exact_limit) & (m <= exact_limit)
    # Python UDFs run for every row regardless of the branch taken, so large tests
    # get zero sizes (an immediate return) instead of an O(n*m) computation.
    zero = F.lit(0).cast("bigint")
    exact = exact_p_value_udf(*(F.when(small, x.cast("bigint")).otherwise(zero) for x in (n, m, h)))
    return F.when(small, exact).otherwise(asymptotic_p_value(d, n, m))
