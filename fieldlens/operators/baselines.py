"""Expected daily counts from a penalised Poisson regression, fitted per series.

Each series gets a log-linear model with

* an intercept,
* six sum-to-zero weekday effects,
* ``harmonics`` yearly Fourier pairs on the calendar day,
* ridge-shrunken ramps: logistic steps every ``ramp_spacing`` days, so the
  level can move where the data demand it and stays flat elsewhere,
* ridge-shrunken shocks: one free effect for each of the last ``shock_days``
  days, the recent departures a surveillance signal looks for.

The fit is penalised iteratively reweighted least squares (IRLS) with step
halving; bands come from the normal approximation of the penalised fit with a
Pearson dispersion, so overdispersed counts widen them.

Spark does the heavy lifting: the counts are pre-aggregated to one row per
series and day before they are shuffled, so a series holding a third of all
events still hands its fit a group no longer than the day span.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions import iso_dow

YEAR_DAYS = 365.25
Z90 = 1.6448536269514722  # standard normal 95th percentile: the 90% band

FIT_COLUMNS = ("date date, t int, y long, expected double, baseline double, lo double, "
               "hi double, count_lo double, count_hi double, shock double, pr_shock_gt0 double, dispersion double, "
               "converged boolean")


def _design(day_number: np.ndarray, dow: np.ndarray, harmonics: int, ramp_spacing: int,
            ramp_scale: float, shock_days: int) -> tuple[np.ndarray, np.ndarray]:
    """(design matrix, term kind of each column)."""
    n = day_number.size
    cols, kind = [np.ones(n)], ["level"]
    for d in range(1, 7):
        cols.append((dow == d).astype(float) - (dow == 7).astype(float))
        kind.append("dow")
    for k in range(1, harmonics + 1):
        angle = 2.0 * math.pi * k * day_number / YEAR_DAYS
        cols += [np.cos(angle), np.sin(angle)]
        kind += ["season", "season"]
    local = np.arange(1, n + 1, dtype=float)
    for knot in np.arange(ramp_spacing, n - shock_days, ramp_spacing, dtype=float):
        cols.append(1.0 / (1.0 + np.exp(-(local - knot) / ramp_scale)))
        kind.append("ramp")
    for back in range(min(shock_days, n - 1), 0, -1):
        cols.append((local == n - back + 1).astype(float))
        kind.append("shock")
    return np.column_stack(cols), np.array(kind)


def _irls(x: np.ndarray, y: np.ndarray, penalty: np.ndarray, max_iter: int = 60,
          tol: float = 1e-8) -> tuple[np.ndarray, np.ndarray, bool]:
    """Penalised Poisson IRLS: (coefficients, inverse penalised information, converged)."""
    p = np.diag(penalty)
    beta = np.zeros(x.shape[1])
    beta[0] = math.log(y.mean() + 0.5)

    def objective(b):
        eta = np.clip(x @ b, -30.0, 30.0)
        return float(np.sum(np.exp(eta) - y * eta) + 0.5 * b @ p @ b)

    current = objective(beta)
    converged = False
    info = None
    for _ in range(max_iter):
        eta = np.clip(x @ beta, -30.0, 30.0)
        mu = np.exp(eta)
        info = x.T @ (x * mu[:, None]) + p
        grad = x.T @ (y - mu) - p @ beta
        step = np.linalg.solve(info, grad)
        scale = 1.0
        while scale > 1e-6:
            trial = beta + scale * step
            value = objective(trial)
            if value <= current + 1e-12:
                break
            scale *= 0.5
        beta, current = trial, value
        if np.max(np.abs(scale * step)) < tol:
            converged = True
            break
    eta = np.clip(x @ beta, -30.0, 30.0)
    info = x.T @ (x * np.exp(eta)[:, None]) + p
    return beta, np.linalg.inv(info), converged


def fit_one(days: pd.DataFrame, harmonics: int = 2, ramp_spacing: int = 28,
            ramp_scale: float = 7.0, ramp_ridge: float = 2.0, shock_days: int = 7,
            shock_ridge: float = 4.0, effect_ridge: float = 1.0) -> pd.DataFrame:
    """Fit one series given as (date, y) rows; one output row per day.

    ``lo`` and ``hi`` bound the expected count, ``count_lo`` and ``count_hi`` the count
    itself: nine in ten ordinary days lie between them.

    Ridges are prior precisions on the log scale: ``effect_ridge`` for the
    weekday and yearly terms (a sparse series must not send a weekday with
    no events to minus infinity), ``ramp_ridge`` per ramp and
    ``shock_ridge`` per recent-day shock.
    """
    raw_dates = days["date"].to_numpy()
    order = np.argsort(raw_dates.astype("datetime64[D]"), kind="stable")
    raw_dates = raw_dates[order]
    epoch_days = raw_dates.astype("datetime64[D]").astype(np.int64)
    day_number = epoch_days.astype(float)
    dow = (epoch_days + 3) % 7 + 1  # 1970-01-01 was a Thursday; 1 is Monday
    y = np.nan_to_num(days["y"].to_numpy(dtype=float)[order])
    n = y.size
    x, kind = _design(day_number, dow, harmonics, ramp_spacing, ramp_scale, shock_days)
    ridge = {"level": 1e-8, "dow": effect_ridge, "season": effect_ridge, "ramp": ramp_ridge,
             "shock": shock_ridge}
    penalty = np.array([ridge[k] for k in kind])
    shock = kind == "shock"
    out = {"date": raw_dates, "t": np.arange(1, n + 1, dtype=np.int32),
           "y": y.astype(np.int64)}
    nothing = np.full(n, np.nan)
    if y.sum() == 0:
        zeros = np.zeros(n)
        out.update(expected=zeros, baseline=zeros, lo=zeros, hi=zeros,
                   count_lo=zeros, count_hi=zeros, shock=nothing,
                   pr_shock_gt0=nothing, dispersion=nothing, converged=np.ones(n, dtype=bool))
        return pd.DataFrame(out)
    beta, cov, converged = _irls(x, y, penalty)
    eta = np.clip(x @ beta, -30.0, 30.0)
    mu = np.exp(eta)
    hat_trace = float(np.sum((x * mu[:, None]) * (x @ cov)))
    resid_df = max(n - hat_trace, 1.0)
    dispersion = max(float(np.sum((y - mu) ** 2 / np.maximum(mu, 1e-12)) / resid_df), 1.0)
    base_x = x[:, ~shock]
    base_cov = cov[np.ix_(~shock, ~shock)]
    base_eta = np.clip(base_x @ beta[~shock], -30.0, 30.0)
    se = np.sqrt(np.maximum(np.sum((base_x @ base_cov) * base_x, axis=1), 0.0) * dispersion)
    # The square root of a count has nearly constant variance, also for small counts.
    base = np.exp(base_eta)
    root, spread = np.sqrt(base), Z90 / 2 * np.sqrt(dispersion + base * se ** 2)
    effect, prob = nothing.copy(), nothing.copy()
    idx = np.flatnonzero(shock)
    if idx.size:
        rows = np.argmax(x[:, idx], axis=0)
        coef = beta[idx]
        sd = np.sqrt(np.maximum(np.diag(cov)[idx], 1e-300) * dispersion)
        effect[rows] = np.exp(coef)
        prob[rows] = [0.5 * math.erfc(-c / (s * math.sqrt(2.0))) for c, s in zip(coef, sd)]
    out.update(expected=mu, baseline=np.exp(base_eta), lo=np.exp(base_eta - Z90 * se),
               hi=np.exp(base_eta + Z90 * se), count_lo=np.maximum(root - spread, 0) ** 2,
               count_hi=(root + spread) ** 2, shock=effect, pr_shock_gt0=prob,
               dispersion=np.full(n, dispersion), converged=np.full(n, converged))
    return pd.DataFrame(out)


def _schema(keys: Sequence[str], key_types: dict[str, str]) -> str:
    return ", ".join(f"{k} {key_types[k]}" for k in keys) + ", " + FIT_COLUMNS


def fit_partitions(spark) -> int:
    """Partitions for a fitting stage: at least two per core.

    The fits are compute-bound while their input is small, so a byte-based
    partition size (what adaptive execution coalesces to) would leave most
    cores idle.  An explicit count keeps the stage spread; grouping by the
    same keys then reuses this partitioning without another shuffle.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, 2 * spark.sparkContext.defaultParallelism)


def fit_series(counts: DataFrame, keys: Sequence[str], key_types: dict[str, str],
               **params) -> DataFrame:
    """Fit every series of ``counts`` (keys, date, y) in parallel, one group per series."""
    keys = list(keys)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        fitted = fit_one(pdf[["date", "y"]], **params)
        head = {k: np.repeat(np.array([pdf[k].iloc[0]], dtype=object), len(fitted)) for k in keys}
        return pd.DataFrame({**head, **{c: fitted[c].to_numpy() for c in fitted.columns}})

    return (counts.select(*keys, "date", "y")
            .repartition(fit_partitions(counts.sparkSession), *keys)
            .groupBy(*keys).applyInPandas(run, _schema(keys, key_types))
            .withColumn("dow", iso_dow(F.col("date")).cast("int")))


def fit_baselines(zip_counts: DataFrame, **params) -> DataFrame:
    """Expected daily counts for every zip over its whole dense series."""
    return fit_series(zip_counts, ["zip"], {"zip": "string"}, **params)


# Cut-off on the largest shock probability of a run's reported days, the
# same cut-off the signal panel uses for 'Any excess'.
ALERT_PROBABILITY = 0.90


def cut_for_days(days: int, cut: float = ALERT_PROBABILITY) -> float:
    """The cut-off for each of ``days`` days, so that all together exceed it as rarely as one."""
    return 1 - (1 - cut) / days


def run_alerts(runs: DataFrame, cut: float = ALERT_PROBABILITY) -> DataFrame:
    """The surveillance signal of every prospective run, one row per (zip, as_of).

    Over a run's reported days: ``max_pr_shock_gt0`` is the largest
    probability that the day's shock is positive, ``peak_date`` the day
    holding it (the later day on a tie) and ``peak_shock`` its multiplier;
    ``observed`` and ``baseline`` sum the counts and the shock-free
    expectations; ``days_above_band`` counts days above the upper band for
    ordinary counts.  ``alert_class``: 'High excess' when the probability reaches
    ``cut`` and some day is above the band, 'Any excess' when only the
    probability reaches it, else 'Watch' (a run with no shock estimate, such
    as an all-zero window, is 'Watch').  One grouped aggregate with map-side
    partial aggregation: a run has at most its reported days.
    """
    peak = F.max_by(F.struct("date", "shock"),
                    F.struct(F.coalesce(F.col("pr_shock_gt0"), F.lit(-1.0)), F.col("date")))
    per = runs.groupBy("zip", "as_of").agg(
        F.max("pr_shock_gt0").alias("max_pr_shock_gt0"), peak.alias("_peak"),
        F.sum("y").cast("long").alias("observed"), F.sum("baseline").alias("baseline"),
        F.count_if(F.col("y") > F.col("count_hi")).cast("long").alias("days_above_band"))
    reached = F.coalesce(F.col("max_pr_shock_gt0") >= cut, F.lit(False))
    klass = (F.when(reached & (F.col("days_above_band") > 0), "High excess")
             .when(reached, "Any excess").otherwise("Watch"))
    return per.select(
        "zip", "as_of", "max_pr_shock_gt0",
        F.when(F.col("max_pr_shock_gt0").isNotNull(), F.col("_peak.date")).alias("peak_date"),
        F.when(F.col("max_pr_shock_gt0").isNotNull(), F.col("_peak.shock")).alias("peak_shock"),
        "observed", "baseline", "days_above_band", klass.alias("alert_class"))
