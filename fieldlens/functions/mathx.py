"""Numeric column expressions missing from Spark: sigmoid, softplus,
log-gamma, the normal quantile and type-7 quantiles of sorted arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NEG_INF = float("-inf")
POS_INF = float("inf")


def sigmoid(x: Column) -> Column:
    """1 / (1 + exp(-x)), written so that neither branch overflows."""
    return F.when(x >= 0, 1.0 / (1.0 + F.exp(-x))).otherwise(F.exp(x) / (1.0 + F.exp(x)))


def softplus(x: Column) -> Column:
    """ln(1 + exp(x)) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def log_sigmoid(x: Column) -> Column:
    """ln(sigmoid(x)) = -softplus(-x)."""
    return -softplus(-x)


# Lanczos approximation of the gamma function, g = 7 with nine coefficients
# (the widely published set; relative error below 1e-13 for x >= 0.5).
_LANCZOS_G = 7.0
_LANCZOS = [
    0.99999999999980993,
    676.5203681218851,
    -1259.1392167224028,
    771.32342877765313,
    -176.61502916214059,
    12.507343278686905,
    -0.13857109526572012,
    9.9843695780195716e-6,
    1.5056327351493116e-7,
]
_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def _lgamma_ge_half(x: Column) -> Column:
    z = x - 1.0
    a = F.lit(_LANCZOS[0])
    for i, coef in enumerate(_LANCZOS[1:], start=1):
        a = a + F.lit(coef) / (z + float(i))
    t = z + (_LANCZOS_G + 0.5)
    return F.lit(_HALF_LOG_2PI) + (z + 0.5) * F.log(t) - t + F.log(a)


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x > 0, using Gamma(x) = Gamma(x + 1) / x below one half."""
    return F.when(x >= 0.5, _lgamma_ge_half(x)).otherwise(_lgamma_ge_half(x + 1.0) - F.log(x))


# Rational approximation of the standard normal quantile (P. J. Acklam),
# relative error below 1.2e-9 on (0, 1).
_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
      1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
      6.680131188771972e+01, -1.328068155288572e+01]
_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
      -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
      3.754408661907416e+00]
_P_LOW = 0.02425


def _poly(coefs: list[float], x: Column) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * x + c
    return acc


def probit(p: Column) -> Column:
    """Standard normal quantile; null outside (0, 1)."""
    q_low = F.sqrt(-2.0 * F.log(p))
    low = _poly(_C, q_low) / (_poly(_D, q_low) * q_low + 1.0)
    q_high = F.sqrt(-2.0 * F.log1p(-p))
    high = -_poly(_C, q_high) / (_poly(_D, q_high) * q_high + 1.0)
    q = p - 0.5
    r = q * q
    central = _poly(_A, r) * q / (_poly(_B, r) * r + 1.0)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(p < _P_LOW, low)
            .when(p > 1 - _P_LOW, high)
            .otherwise(central))


def type7_quantile(sorted_values: Column, prob: float | Column) -> Column:
    """Quantile of an ascending array, linear between order statistics (type 7)."""
    n = F.size(sorted_values)
    prob_c = prob if isinstance(prob, Column) else F.lit(float(prob))
    h = (n - 1) * prob_c
    lo = F.floor(h).cast("int")
    hi = F.least(lo + 1, n - 1)
    x_lo = F.element_at(sorted_values, lo + 1)
    x_hi = F.element_at(sorted_values, hi + 1)
    return F.when(n == 0, F.lit(None).cast("double")).otherwise(x_lo + (h - lo) * (x_hi - x_lo))


def quantile_grid(steps: int) -> list[float]:
    """The levels 0, 1 / steps, ..., 1."""
    return [i / steps for i in range(steps + 1)]


def grid_quantile(grid: Column, n: Column, prob: float | Column) -> Column:
    """Type-7 quantile of ``n`` values from their (approximate) quantiles at even levels.

    The k-th of n values is the quantile at level (k - 1/2) / n.  So the result is exact
    while there are fewer than half as many values as levels, and within half a step of
    the asked level beyond.
    """
    steps = F.size(grid) - 1
    h = (n - 1) * (prob if isinstance(prob, Column) else F.lit(float(prob)))
    lo = F.floor(h)

    def value(place: Column) -> Column:
        return F.element_at(grid, (F.round((place + 0.5) / n * steps) + 1).cast("int"))

    low = value(lo)
    return F.when(n > 0, low + (h - lo) * (value(F.least(lo + 1, n - 1)) - low))


def iso_dow(d: Column) -> Column:
    """Day of week, 1 Monday to 7 Sunday."""
    return F.weekday(d) + 1


def half_up_percent(x: Column) -> Column:
    """Whole percent rounded half up, as a browser's Math.round does."""
    return F.floor(x * 100.0 + 0.5).cast("int")
