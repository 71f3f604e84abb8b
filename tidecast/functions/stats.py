"""Tail probabilities used by the drift tests, as Spark column expressions
and vectorised pandas helpers (for the few aggregated rows that need them)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def kolmogorov_pvalue(lam: Column, terms: int = 100) -> Column:
    """P(K > λ) for the Kolmogorov distribution, clipped to [0, 1], 1 at λ = 0.

    For λ ≥ 1 the alternating series 2·Σ (−1)^(k−1)·exp(−2k²λ²) converges
    fast; below 1 the equivalent theta-function form
    1 − √(2π)/λ · Σ exp(−(2k−1)²π²/(8λ²)) does.  Both are the same function.
    """
    ks = F.sequence(F.lit(1), F.lit(terms))
    alternating = F.lit(2.0) * F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    theta = F.lit(1.0) - F.lit(math.sqrt(2.0 * math.pi)) / lam * F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.exp(-F.pow(F.lit(2.0) * k - 1, 2) * F.lit(math.pi ** 2) / (F.lit(8.0) * lam * lam)),
    )
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1, theta).otherwise(alternating)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def chi2_sf_scalar(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with integer df ≥ 1."""
    if x is None or df is None or np.isnan(x) or df < 1:
        return float("nan")
    if x <= 0:
        return 1.0
    h = x / 2.0
    if df % 2 == 0:
        # Q(n, h) = e^{-h} Σ_{i<n} h^i / i!
        term, total = 1.0, 1.0
        for i in range(1, df // 2):
            term *= h / i
            total += term
        return min(1.0, math.exp(-h) * total)
    # Q(n + 1/2, h) = erfc(√h) + e^{-h} Σ_{i=1..n} h^{i−1/2} / Γ(i + 1/2)
    total = math.erfc(math.sqrt(h))
    term = math.exp(-h) * math.sqrt(h) / math.gamma(1.5)
    for i in range(1, (df - 1) // 2 + 1):
        if i > 1:
            term *= h / (i - 0.5)
        total += term
    return min(1.0, total)


@pandas_udf(DoubleType())
def chi2_sf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf_scalar(a, int(b)) if pd.notna(a) and pd.notna(b) else float("nan")
                      for a, b in zip(x, df)])


@pandas_udf(DoubleType())
def normal_two_sided(z: pd.Series) -> pd.Series:
    """2·(1 − Φ(|z|)) = erfc(|z| / √2)."""
    return pd.Series([math.erfc(abs(v) / math.sqrt(2.0)) if pd.notna(v) else float("nan") for v in z])
