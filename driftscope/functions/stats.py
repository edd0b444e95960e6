"""Test statistics helpers: p-values, severities and moment corrections.

Statistics run as column expressions inside the JVM.  The chi-square tail
needs the regularised incomplete gamma function, which Spark lacks; it is
evaluated with NumPy in a vectorised UDF over the small per-test result
table, never over data rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def ks_p_value(statistic: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sided KS p-value.

    Q(L) = 2 sum_{k=1..terms} (-1)^(k-1) exp(-2 k^2 L^2), L = D sqrt(nm/(n+m));
    1 when L < 0.2.  Clamped to [0, 1].
    """
    lam = statistic * F.sqrt(n.cast("double") * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * lam * lam))
    q = F.least(F.greatest(2.0 * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(q)


def ks_one_sided_p_value(statistic: Column, n: Column, m: Column) -> Column:
    lam = statistic * F.sqrt(n.cast("double") * m / (n + m))
    return F.least(F.exp(-2.0 * lam * lam), F.lit(1.0))


def severity_from_p_and_stat(p: Column, stat: Column, threshold: float) -> Column:
    """high: p < .001 or stat > .7; medium: p < .01 or stat > .3;
    low: p < threshold or stat > .1; else none."""
    return (F.when((p < 0.001) | (stat > 0.7), "high")
            .when((p < 0.01) | (stat > 0.3), "medium")
            .when((p < threshold) | (stat > 0.1), "low")
            .otherwise("none"))


def severity_from_p(p: Column, threshold: float = 0.05) -> Column:
    return (F.when(p < 0.001, "high").when(p < 0.01, "medium")
            .when(p < threshold, "low").otherwise("none"))


def severity_steps(stat: Column, low: float, medium: float, high: float) -> Column:
    """none below ``low``, low below ``medium``, medium below ``high``, else high."""
    return (F.when(stat < low, "none").when(stat < medium, "low")
            .when(stat < high, "medium").otherwise("high"))


SEVERITY_RANK = {"none": 0, "low": 1, "medium": 2, "high": 3}


def severity_rank(sev: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, rank in SEVERITY_RANK.items():
        expr = F.when(sev == name, F.lit(rank)).otherwise(expr)
    return expr


def _gammq(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x < 0 or a <= 0:
        return float("nan")
    if x == 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, total, delta = a, 1.0 / a, 1.0 / a
        for _ in range(10000):
            ap += 1.0
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_sf_values(stat: np.ndarray, dof: np.ndarray) -> np.ndarray:
    out = np.empty(len(stat), dtype=float)
    for i, (s, k) in enumerate(zip(stat, dof)):
        if s is None or k is None or np.isnan(s) or np.isnan(k) or k <= 0:
            out[i] = np.nan
        else:
            out[i] = _gammq(k / 2.0, s / 2.0)
    return out


@pandas_udf(T.DoubleType())
def chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Chi-square upper tail evaluated with NumPy (reference implementation)."""
    return pd.Series(chi2_sf_values(stat.to_numpy(dtype=float), dof.to_numpy(dtype=float)))


# Lanczos approximation of log-gamma, g = 7, nine coefficients.
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = (0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
                        -176.61502916214059, 12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6,
                        1.5056327351493116e-7)


def log_gamma(z: Column) -> Column:
    """ln Gamma(z) for z >= 0.5 as a column expression (Lanczos)."""
    zm = z - 1.0
    x = F.lit(LANCZOS_COEFFICIENTS[0])
    for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        x = x + c / (zm + i)
    t = zm + LANCZOS_G + 0.5
    return 0.5 * math.log(2 * math.pi) + (zm + 0.5) * F.log(t) - t + F.log(x)


def upper_regularized_gamma(a: Column, x: Column, iterations: int = 400) -> Column:
    """Q(a, x) = Gamma(a, x) / Gamma(a): series for x < a + 1, else Lentz's
    continued fraction; fixed-length loops in the JVM."""
    prefix = F.exp(-x + a * F.log(x) - log_gamma(a))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(iterations)),
        F.struct((1.0 / a).alias("d"), (1.0 / a).alias("s")),
        lambda acc, n: F.struct((acc["d"] * x / (a + n)).alias("d"), (acc["s"] + acc["d"] * x / (a + n)).alias("s")))
    p_lower = series["s"] * prefix
    tiny = 1e-300
    b0 = x + 1.0 - a

    def lentz(acc, i):
        an = -i * (i - a)
        b = b0 + 2.0 * i
        d = an * acc["d"] + b
        d = F.when(F.abs(d) < tiny, F.lit(tiny)).otherwise(d)
        c = b + an / acc["c"]
        c = F.when(F.abs(c) < tiny, F.lit(tiny)).otherwise(c)
        d = 1.0 / d
        return F.struct(d.alias("d"), c.alias("c"), (acc["h"] * d * c).alias("h"))

    cf = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)),
                     F.struct((1.0 / b0).alias("d"), F.lit(1.0 / tiny).alias("c"), (1.0 / b0).alias("h")), lentz)
    q = F.when(x <= 0, F.lit(1.0)).when(x < a + 1.0, 1.0 - p_lower).otherwise(prefix * cf["h"])
    return F.least(F.greatest(q, F.lit(0.0)), F.lit(1.0))


def normal_sf(z: Column) -> Column:
    """Upper tail of the standard normal distribution."""
    half = upper_regularized_gamma(F.lit(0.5), z * z / 2.0) / 2.0
    return F.when(z >= 0, half).otherwise(1.0 - half)


def chi2_sf(stat: Column, dof: Column) -> Column:
    """Chi-square upper tail P(X > stat) with ``dof`` degrees of freedom.

    The expansions of the gamma function need more steps the larger ``dof``
    is; beyond 2,000 the cube root of X / dof is normal to six digits
    (Wilson-Hilferty).
    """
    spread = 2.0 / (9.0 * dof)
    near_normal = normal_sf((F.pow(F.greatest(stat, F.lit(0.0)) / dof, F.lit(1 / 3)) - (1.0 - spread)) / F.sqrt(spread))
    return F.when(dof > 2000, near_normal).when(dof > 0, upper_regularized_gamma(dof / 2.0, stat / 2.0))


def skewness_g1_to_G1(g1: Column, n: Column) -> Column:
    """Spark's population skewness g1 -> bias-corrected G1 (pandas)."""
    n = n.cast("double")
    return g1 * F.sqrt(n * (n - 1)) / (n - 2)


def kurtosis_g2_to_G2(g2: Column, n: Column) -> Column:
    """Spark's population excess kurtosis g2 -> bias-corrected G2 (pandas)."""
    n = n.cast("double")
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
