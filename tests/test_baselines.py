import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldlens.operators import baselines as bl
from fieldlens.operators import prospective as pr
from fieldlens.sources import read_table

START, END = dt.date(2022, 1, 1), dt.date(2023, 12, 31)
WEEKDAY = np.array([1.0, 1.1, 1.2, 1.1, 1.0, 0.6, 0.5])  # planted multipliers, Monday first


def _planted(seed: int = 7, shock: float = 3.0) -> pd.DataFrame:
    """A made-up two-year series: weekday cycle, a doubling of the level
    mid-way and a tripled count on the last day."""
    rng = np.random.default_rng(seed)
    dates = pd.date_range(START, END)
    n = len(dates)
    level = 20.0 * np.where(np.arange(n) >= n // 2, 2.0, 1.0)
    mu = level * WEEKDAY[dates.dayofweek.to_numpy()]
    mu[-1] *= shock
    return pd.DataFrame({"zip": "00001", "date": dates.date, "y": rng.poisson(mu)})


def _frame(spark, pdf):
    return spark.createDataFrame(pdf, "zip string, date date, y long")


def test_planted_effects_recovered(spark):
    pdf = _planted()
    got = bl.fit_baselines(_frame(spark, pdf)).toPandas().sort_values("date")
    assert len(got) == len(pdf) and got.converged.all()
    mid = len(got) // 2
    # weekday ratios of the baseline within the first, flat half
    first = got.iloc[60:mid - 60]
    by_dow = first.groupby("dow").baseline.mean().to_numpy()
    np.testing.assert_allclose(by_dow / by_dow[0], WEEKDAY / WEEKDAY[0], rtol=0.12)
    # the level doubles
    ratio = got.iloc[mid + 60:-30].baseline.mean() / got.iloc[60:mid - 60].baseline.mean()
    assert 1.8 < ratio < 2.2
    # the planted last-day shock is found, earlier recent days are not shocks
    last = got.iloc[-1]
    assert last.shock > 1.6 and last.pr_shock_gt0 > 0.95
    assert last.expected > last.hi
    assert got.shock.notna().sum() == 7
    # bands hold the baseline
    assert (got.lo <= got.baseline).all() and (got.baseline <= got.hi).all()


def test_sparse_and_empty_series(spark):
    dates = pd.date_range(START, END).date
    sparse = pd.DataFrame({"zip": "00002", "date": dates, "y": 0})
    sparse.loc[[100, 400, 401, 650], "y"] = 1
    empty = pd.DataFrame({"zip": "00003", "date": dates, "y": 0})
    got = bl.fit_baselines(_frame(spark, pd.concat([sparse, empty]))).toPandas()
    s = got[got.zip == "00002"]
    assert np.isfinite(s[["expected", "baseline", "lo", "hi"]].to_numpy()).all()
    assert s.hi.max() < 5 and abs(s.expected.sum() - 4) < 1.5
    e = got[got.zip == "00003"]
    assert (e.expected == 0).all() and len(e) == len(dates)


def test_prospective_runs_use_no_later_counts(spark):
    pdf = _planted()
    changed = pdf.copy()
    cut = dt.date(2023, 6, 30)
    changed.loc[changed.date > cut, "y"] *= 5
    kw = dict(start=START, end=END, step_days=31, min_history=60)
    a = pr.prospective_runs(_frame(spark, pdf), **kw).filter(F.col("as_of") <= cut).toPandas()
    b = pr.prospective_runs(_frame(spark, changed), **kw).filter(F.col("as_of") <= cut).toPandas()
    a, b = (x.sort_values(["as_of", "date"]).reset_index(drop=True) for x in (a, b))
    assert len(a) > 0 and (a.groupby("as_of").size() == 7).all()
    assert (a.date <= a.as_of).all()
    pd.testing.assert_frame_equal(a, b)
    later = pr.prospective_runs(_frame(spark, changed), **kw).filter(F.col("as_of") > cut)
    assert later.agg(F.max("expected")).first()[0] > a.expected.max() * 2


def test_last_run_equals_one_made_on_that_day(spark):
    pdf = _planted()[["zip", "date", "y"]]
    cut = dt.date(2023, 5, 4)
    then = pr.prospective_runs(_frame(spark, pdf[pdf.date <= cut]), START, cut).where(F.col("as_of") == cut)
    now = pr.prospective_runs(_frame(spark, pdf), START, END).where(F.col("as_of") == cut)
    then, now = (x.toPandas().sort_values("date").reset_index(drop=True) for x in (then, now))
    assert len(now) == 7
    pd.testing.assert_frame_equal(then, now)


def test_posterior_mode_is_the_highest_point():
    grid = np.linspace(-12, 12, 240_001)
    for y, mean, variance, weight in ((0, 2, 1, 1), (40, 0, 0.1, 1), (1, -3, 4, 0.5), (9, 2.2, 1e-9, 1), (5, 1, 2, 0)):
        height = weight * (y * grid - np.exp(grid)) - (grid - mean) ** 2 / (2 * variance)
        got = pr.posterior_mode(*[np.array([float(v)]) for v in (y, mean, variance, weight)])[0]
        assert got == pytest.approx(grid[height.argmax()], abs=2e-3)


def test_runs_learn_weekdays_levels_and_bands():
    rng = np.random.default_rng(8)
    days = np.arange(1000) + 19_000
    mean = 30 * WEEKDAY[(days + 3) % 7] * np.where(np.arange(1000) > 500, 0.5, 1)
    runs = pr.run_days(rng.poisson(mean, (40, 1000)).astype(float), days, 90, 7, 1, pr.Settings())
    known = runs["at"] > 700
    reported = runs["at"][known][:, None] - np.arange(7)[::-1]
    ratio = np.exp(runs["eta"][known]).mean(1) / mean[reported]
    assert abs(ratio.mean() - 1) < 0.03 and ratio.std() < 0.1
    assert runs["dispersion"][known].mean() < 1.2


def test_planted_outbreaks_are_on_alert_and_others_are_not(spark, sf001):
    counts = read_table(spark, sf001, "sentinel_counts").withColumnRenamed("cases", "y")
    runs = pr.prospective_runs(counts, dt.date(2022, 1, 1), dt.date(2024, 12, 31))
    last = bl.run_alerts(runs.where("as_of = '2024-12-31'"), bl.cut_for_days(7)).collect()
    recent = counts.toPandas().sort_values("date").groupby("zip").y.apply(
        lambda y: y.iloc[-1] / y.iloc[-60:-7].median())
    assert {r.zip for r in last if r.alert_class == "High excess"} == set(recent[recent > 2.5].index)
    assert 0 < (recent > 2.5).sum() < len(last)


def test_days_without_reports_change_nothing(spark):
    pdf = _planted()[["zip", "date", "y"]]
    gap = pdf[(pdf.date < dt.date(2023, 12, 20)) | (pdf.date > dt.date(2023, 12, 22))]
    got = pr.prospective_runs(_frame(spark, gap), START, END, step_days=10).toPandas()
    last = got[got.as_of == END - dt.timedelta(days=10)].sort_values("date")
    assert last.y.isna().tolist() == [False] * 5 + [True] * 2 and last.shock.isna().tolist() == last.y.isna().tolist()
    assert last.baseline.notna().all()
    assert pr.prospective_runs(_frame(spark, pdf).limit(0), START, END).count() == 0


def test_prospective_runs_use_old_counts(spark):
    pdf = _planted()[["zip", "date", "y"]]
    changed = pdf.copy()
    changed.loc[changed.date < END - dt.timedelta(days=366), "y"] *= 4
    last = [pr.prospective_runs(_frame(spark, x), START, END, step_days=5000).toPandas()
            for x in (pdf, changed)]
    assert len(last[0]) == len(last[1]) > 0
    assert not np.allclose(last[0].sort_values(["zip", "date"]).expected,
                           last[1].sort_values(["zip", "date"]).expected, rtol=1e-4)


def test_counts_band_holds_ordinary_days():
    rng = np.random.default_rng(3)
    days = pd.date_range(START, periods=900).date
    for mean in (0.5, 3, 40):
        y = rng.negative_binomial(5, 5 / (5 + mean), len(days))
        y[-3] += 8 * (mean + 2)  # a made-up outbreak
        fit = bl.fit_one(pd.DataFrame({"date": days, "y": y}))
        above = (fit.y > fit.count_hi).iloc[:-7]
        assert 0.01 < above.mean() < 0.09
        assert fit.y.iloc[-3] > fit.count_hi.iloc[-3]


def _alerts_brute_force(pdf, cut=0.9):
    out = {}
    for (z, a), g in pdf.groupby(["zip", "as_of"]):
        probs = g.pr_shock_gt0.dropna()
        top = probs.max() if len(probs) else None
        peak = g[g.pr_shock_gt0 == top].sort_values("date").iloc[-1] if top is not None else None
        above = int((g.y > g.count_hi).sum())
        reached = top is not None and top >= cut
        klass = "High excess" if reached and above else ("Any excess" if reached else "Watch")
        out[(z, a)] = (top, None if peak is None else peak.date, None if peak is None else peak.shock,
                       int(g.y.sum()), g.baseline.sum(), above, klass)
    return out


def test_run_alerts_match_brute_force(spark):
    # Made-up run rows: a tie on the top probability, a run without shock
    # estimates, one above the band without a high probability.
    d = [dt.date(2024, 3, i) for i in range(1, 4)]
    a1, a2 = dt.date(2024, 3, 3), dt.date(2024, 3, 10)
    rows = [
        ("00001", a1, d[0], 3, 2.0, 4.0, 1.1, 0.95),
        ("00001", a1, d[1], 9, 2.0, 4.0, 1.9, 0.95),
        ("00001", a1, d[2], 1, 2.0, 4.0, 0.8, 0.20),
        ("00002", a1, d[0], 0, 0.0, 0.0, None, None),
        ("00002", a1, d[1], 0, 0.0, 0.0, None, None),
        ("00003", a2, d[0], 7, 1.0, 3.0, 1.3, 0.50),
        ("00003", a2, d[1], 2, 1.0, 3.0, 1.0, 0.91),
        ("00004", a2, d[2], 2, 1.5, 3.0, 1.2, 0.97),
    ]
    schema = ("zip string, as_of date, date date, y long, baseline double, count_hi double, "
              "shock double, pr_shock_gt0 double")
    df = spark.createDataFrame(rows, schema)
    got = {(r.zip, r.as_of): (r.max_pr_shock_gt0, r.peak_date, r.peak_shock, r.observed,
                              r.baseline, r.days_above_band, r.alert_class)
           for r in bl.run_alerts(df).collect()}
    want = _alerts_brute_force(pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]))
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        assert g[0] == (None if w[0] is None or pd.isna(w[0]) else pytest.approx(w[0]))
        assert g[1:3] == w[1:3] and g[3] == w[3] and g[5:] == w[5:]
        assert g[4] == pytest.approx(w[4])
    assert got[("00001", a1)][6] == "High excess" and got[("00002", a1)][6] == "Watch"
    assert got[("00003", a2)][6] == "High excess" and got[("00004", a2)][6] == "Any excess"
