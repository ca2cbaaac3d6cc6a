"""Prospective runs: what a monitor would have known about every zip on every day.

A state-space filter carries each zip's baseline from day to day: a level that may drift,
six weekday effects and yearly waves.  One day's count changes the state by one small update,
so a run for every date costs as much as one pass over the days, and no date can see later
counts.  Zips are independent, so Spark spreads them over tasks; within a task numpy updates
many zips at once.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions import iso_dow
from fieldlens.operators.baselines import fit_partitions

RUN_COLUMNS = ("zip string, as_of date, date date, y long, expected double, baseline double, lo double, "
               "hi double, count_lo double, count_hi double, shock double, pr_shock_gt0 double, dispersion double")

YEAR_DAYS = 365.25
Z90 = 1.6448536269514722  # standard normal 95th percentile: the 90% band
#: Zips that are updated together.
BLOCK = 32


@dataclass(frozen=True)
class Settings:
    """Prior spreads on the log scale, and what one day may change."""

    harmonics: int = 2
    level_drift: float = 0.02
    level_spread: float = 1.0
    effect_spread: float = 0.5
    shock_spread: float = 0.5
    #: Days further than this from their forecast, in standard deviations, count less.
    outlier: float = 2.0
    #: Days over which the dispersion is averaged.
    memory: int = 120


def design(days: np.ndarray, harmonics: int) -> np.ndarray:
    """Level, sum-to-zero weekdays and yearly waves of days since 1970-01-01."""
    weekday = (days + 3) % 7  # 1970-01-01 was a Thursday; 0 is Monday
    columns = [np.ones(len(days))]
    columns += [(weekday == d).astype(float) - (weekday == 6) for d in range(6)]
    for k in range(1, harmonics + 1):
        angle = 2.0 * math.pi * k * days / YEAR_DAYS
        columns += [np.cos(angle), np.sin(angle)]
    return np.column_stack(columns)


def posterior_mode(y: np.ndarray, mean: np.ndarray, variance: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The likeliest log rate given count ``y`` and a normal forecast of the log rate.

    Newton steps from the right of the root of a convex function, so they never overshoot.
    """
    gain = variance * weight
    eta = np.maximum(mean, np.log(np.maximum(y, 1e-9)))
    for _ in range(12):
        rate = np.exp(np.minimum(eta, 50.0))
        eta = eta - (eta - mean - gain * (y - rate)) / (1.0 + gain * rate)
    return eta


class DailyFilter:
    """The baselines of many zips, one row each, after the counts seen so far."""

    def __init__(self, first: np.ndarray, settings: Settings):
        n, size = len(first), 7 + 2 * settings.harmonics
        self.settings = settings
        self.mean = np.zeros((n, size))
        self.mean[:, 0] = np.log(first + 0.1)
        self.cov = np.zeros((n, size, size))
        self.cov[:] = np.diag([settings.level_spread ** 2] + [settings.effect_spread ** 2] * (size - 1))
        self.dispersion = np.ones(n)
        self._weight = np.zeros(n)

    def forecast(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-rate means and variances of the next ``len(x)`` days, one column each."""
        ahead = np.arange(1, len(x) + 1) * self.settings.level_drift ** 2
        return self.mean @ x.T, np.einsum("kp,npq,kq->nk", x, self.cov, x) + ahead

    def update(self, x: np.ndarray, y: np.ndarray) -> None:
        """Takes in one day's counts; NaN is a day without a report."""
        self.cov[:, 0, 0] += self.settings.level_drift ** 2
        seen = ~np.isnan(y)
        y = np.where(seen, y, 0.0)
        spread = self.cov @ x
        mean, variance = self.mean @ x, np.maximum(spread @ x, 1e-12)
        rate = np.exp(np.minimum(mean, 50.0))
        away = np.abs(np.sqrt(y + 0.375) - np.sqrt(rate + 0.375)) / np.sqrt(
            self.dispersion / 4 + rate * variance / 4)
        trust = np.minimum(1.0, self.settings.outlier / np.maximum(away, 1e-9)) ** 2
        weight = np.where(seen, trust / self.dispersion, 0.0)
        eta = posterior_mode(y, mean, variance, weight)
        left = 1.0 / (1.0 / variance + weight * np.exp(np.minimum(eta, 50.0)))
        self.mean += spread * ((eta - mean) / variance)[:, None]
        self.cov -= np.einsum("np,nq->npq", spread, spread) * ((1 - left / variance) / variance)[:, None, None]
        # Far outliers say little about ordinary days, so their share is limited.
        square = np.minimum((y - rate) ** 2 / np.maximum(rate * (1 + rate * variance), 0.1), 9.0)
        self._weight = np.where(seen, np.minimum(self._weight + 1, self.settings.memory), self._weight)
        step = np.where(seen, 1.0 / (self._weight + 10), 0.0)
        self._raw = getattr(self, "_raw", np.ones(len(y))) * (1 - step) + square * step
        self.dispersion = np.maximum(self._raw, 1.0)


def run_days(counts: np.ndarray, days: np.ndarray, min_history: int, report_days: int, step_days: int,
             settings: Settings) -> dict[str, np.ndarray]:
    """All runs of a block of zips: arrays by (run, zip, reported day), and each run's last day.

    The baseline of a run comes from the days before those it reports, so an outbreak does
    not raise the baseline it is compared with.
    """
    x = design(days, settings.harmonics)
    with np.errstate(invalid="ignore"):
        head = counts[:, :28]
        first = np.nansum(head, 1) / np.maximum((~np.isnan(head)).sum(1), 1)
    state, last = DailyFilter(first, settings), len(days) - 1
    parts = {name: [] for name in ("at", "eta", "variance", "dispersion")}
    for t in range(len(days) - report_days):
        state.update(x[t], counts[:, t])
        as_of = t + report_days
        if as_of + 1 >= min_history and (last - as_of) % step_days == 0:
            eta, variance = state.forecast(x[t + 1:as_of + 1])
            for name, value in (("at", as_of), ("eta", eta), ("variance", variance),
                                ("dispersion", state.dispersion.copy())):
                parts[name].append(value)
    return {name: np.array(value) for name, value in parts.items()}


def shocks(y: np.ndarray, eta: np.ndarray, variance: np.ndarray, dispersion: np.ndarray,
           spread: float) -> tuple[np.ndarray, np.ndarray]:
    """Each day's likeliest multiplier of its baseline, and the probability that it is above 1."""
    # How uncertain the baseline is counts against the shock.
    certain = 1.0 / (dispersion * (1.0 + np.exp(np.minimum(eta, 50.0)) * variance / dispersion))
    prior = np.full(y.shape, spread ** 2)
    total = posterior_mode(np.nan_to_num(y), eta, prior, certain)
    effect = total - eta
    deviation = 1.0 / np.sqrt(1.0 / prior + certain * np.exp(np.minimum(total, 50.0)))
    chance = 0.5 * np.vectorize(math.erfc, otypes=[float])(-effect / deviation / math.sqrt(2.0))
    return np.where(np.isnan(y), np.nan, np.exp(effect)), np.where(np.isnan(y), np.nan, chance)


def prospective_runs(zip_counts: DataFrame, start: dt.date, end: dt.date, step_days: int = 1,
                     min_history: int = 90, report_days: int = 7, **settings) -> DataFrame:
    """One run per zip and as-of date, each from the counts up to that date.

    ``start`` is the first day with counts.  As-of dates run back from ``end`` every
    ``step_days`` while at least ``min_history`` days precede them.  Each run reports its last ``report_days`` days: ``baseline``
    is forecast from the days before them, with the band ``lo`` to ``hi``; nine in ten
    ordinary counts lie between ``count_lo`` and ``count_hi``.  ``shock`` multiplies the
    baseline on that day alone.  ``settings`` are those of ``Settings``.

    Repeated rows of a day add up, days outside the span are left out, and a day without a
    row changes nothing and has null ``y``, ``shock`` and ``pr_shock_gt0``.
    """
    chosen, span = Settings(**settings), (end - start).days + 1
    days = np.arange(span) + (start - dt.date(1970, 1, 1)).days
    dates = days.astype("datetime64[D]")

    def report(zips: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        runs = run_days(counts, days, min_history, report_days, step_days, chosen)
        if not len(runs["at"]):
            return pd.DataFrame({c.split()[0]: [] for c in RUN_COLUMNS.split(", ")})
        reported = runs["at"][:, None] - np.arange(report_days)[::-1]
        y = counts.T[reported].transpose(0, 2, 1)
        eta, variance = np.minimum(runs["eta"], 50.0), runs["variance"]
        dispersion = np.repeat(runs["dispersion"][:, :, None], report_days, 2)
        shock, chance = shocks(y, eta, variance, dispersion, chosen.shock_spread)
        base, error = np.exp(eta), Z90 * np.sqrt(variance)
        # The square root of a count has nearly constant variance, also for small counts.
        root, width = np.sqrt(base), Z90 / 2 * np.sqrt(dispersion + base * variance)
        shape = y.shape
        columns = {
            "zip": np.broadcast_to(zips[None, :, None], shape),
            "as_of": np.broadcast_to(dates[runs["at"]][:, None, None], shape),
            "date": np.broadcast_to(dates[reported][:, None, :], shape),
            "y": y, "expected": np.where(np.isnan(shock), base, base * shock), "baseline": base,
            "lo": np.exp(eta - error), "hi": np.exp(eta + error),
            "count_lo": np.maximum(root - width, 0) ** 2, "count_hi": (root + width) ** 2,
            "shock": shock, "pr_shock_gt0": chance, "dispersion": dispersion}
        return pd.DataFrame({name: values.ravel() for name, values in columns.items()}).astype({"y": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), BLOCK):
                part = batch.iloc[a:a + BLOCK]
                counts = np.full((len(part), span), np.nan)
                for i, (at, y) in enumerate(zip(part["at"], part["y"], strict=True)):
                    counts[i, at] = y
                yield report(part["zip"].to_numpy(), counts)

    kept = zip_counts.where(F.col("y").isNotNull() & F.col("date").between(start, end))
    # The work is in the updates, not in the bytes, so the zips are dealt out to all cores.
    daily = kept.repartition(fit_partitions(kept.sparkSession), "zip").groupBy(
        "zip", F.datediff("date", F.lit(start)).alias("at")).agg(F.sum("y").cast("double").alias("y"))
    # One row per zip, one number a day.
    series = daily.groupBy("zip").agg(F.collect_list(F.struct("at", "y")).alias("s")).select(
        "zip", F.col("s.at").alias("at"), F.col("s.y").alias("y"))
    return series.mapInPandas(run, RUN_COLUMNS).withColumn("dow", iso_dow(F.col("date")).cast("int"))
