import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldlens.operators import posterior as post
from fieldlens.plans import draws as plans
from fieldlens.plans.series import COUNTS_CTE
from tests.oracle import assert_same, duck


def _sig(x):
    return 1.0 / (1.0 + math.exp(-x))


def _plain_model(row, counts):
    """Plain-Python model of one draw: per-day log rate, shock, pi, and the log-likelihood."""
    T = (row["as_of"] - row["start_date"]).days + 1
    d = [a * b * row["hs_tau"] for a, b in zip(row["d_raw"], row["lambda"])]
    s = [math.exp(v) for v in row["log_s"]]
    tau = [1 + (T - 1) * u for u in sorted(_sig(v) for v in row["tau_unconstrained"])]
    gamma = list(row["gamma_raw"]) + [-sum(row["gamma_raw"])]
    eta = list(row["eta_raw"]) + [-sum(row["eta_raw"])]
    rho, sz = row["rho"], row["sigma_z"]
    z = []
    for i, e in enumerate(row["eps_z"]):
        z.append(e * sz / math.sqrt(1 - rho * rho) if i == 0 else rho * z[-1] + sz * e)
    phi = 1.0 / row["inv_phi"]
    out, ll = [], 0.0
    for t in range(1, T + 1):
        date = row["start_date"] + dt.timedelta(days=t - 1)
        dow = date.isoweekday()
        ramp = row["m0"] + sum(dj * _sig((t - tj) / sj) for dj, tj, sj in zip(d, tau, s))
        shock = row["sigma_kappa"] * row["kappa_raw"][t - 1]
        season = sum(a * math.cos(2 * math.pi * k * t / 365) + b * math.sin(2 * math.pi * k * t / 365)
                     for k, (a, b) in enumerate(zip(row["a_cos"], row["b_sin"]), start=1))
        lr = ramp + gamma[dow - 1] + z[t - 1] + shock + season
        pi = _sig(row["h0"] + eta[dow - 1])
        mu = math.exp(lr)
        y = counts.get((row["series"], date), 0)
        log_p0 = phi * (math.log(phi) - math.log(phi + mu))
        if y == 0:
            ll += math.log(pi + (1 - pi) * math.exp(log_p0))
        else:
            ll += (math.log(1 - pi) + math.lgamma(y + phi) - math.lgamma(phi) - math.lgamma(y + 1)
                   + log_p0 + y * (lr - math.log(phi + mu)))
        out.append((t, date, lr, shock, pi))
    return out, ll, z


@pytest.fixture(scope="module")
def plain(sf001):
    draws = duck(sf001, "SELECT DISTINCT ON (fit_id, draw) * FROM posterior_draws "
                        "ORDER BY fit_id, draw").to_dict("records")
    for r in draws:
        for k, v in r.items():
            if hasattr(v, "tolist"):
                r[k] = v.tolist()
            if isinstance(v, pd.Timestamp):
                r[k] = v.date()
    c = duck(sf001, "WITH " + COUNTS_CTE + " SELECT zip, date, sum(y) AS y FROM counts "
                    "GROUP BY zip, date")
    counts = {(z, d.date() if hasattr(d, "date") else d): int(y)
              for z, d, y in c.itertuples(index=False)}
    return {(r["fit_id"], r["draw"]): (r, *_plain_model(r, counts)) for r in draws}


def test_ar1_example(spark):
    df = spark.createDataFrame([(1, 1, 0.6, 0.8, [1.0, 0.0, -1.0])],
                               "fit_id long, draw int, rho double, sigma_z double, eps_z array<double>")
    got = [r.z for r in post.ar1_states(df).orderBy("t").collect()]
    assert got == pytest.approx([1.0, 0.6, -0.44])


def test_zinb_example(spark):
    df = spark.createDataFrame([(0.0,), (3.0,)], "y double")
    got = df.select(post.zinb_log_pmf(F.col("y"), F.lit(math.log(2.0)), F.lit(2.0),
                                      F.lit(0.25)).alias("ll")).collect()
    assert [r.ll for r in got] == pytest.approx([-0.826679, -2.367124], abs=1e-6)


def test_log_rate_and_loglik_match_plain_model(spark, sf001, plain):
    rates = {(r.fit_id, r.draw, r.t): r.log_rate
             for r in plans.log_rate_by_draw(spark, sf001).collect()}
    lls = {(r.fit_id, r.draw): r.loglik for r in plans.zinb_loglik(spark, sf001).collect()}
    ar = {(r.fit_id, r.draw, r.t): r.z for r in plans.ar1_state(spark, sf001).collect()}
    assert len(lls) == len(plain)
    for key, (_, days, ll, z) in plain.items():
        for t, _, lr, _, _ in days:
            assert rates[key + (t,)] == pytest.approx(lr, rel=1e-9, abs=1e-9)
        for t, zt in enumerate(z, start=1):
            assert ar[key + (t,)] == pytest.approx(zt, rel=1e-9, abs=1e-12)
        assert lls[key] == pytest.approx(ll, rel=1e-8)


def test_exceedance_matches_plain_model(spark, sf001, plain):
    got = {(r.fit_id, r.date): r for r in plans.exceedance_signals(spark, sf001).collect()}
    per_day = {}
    for (fit, _), (row, days, _, _) in plain.items():
        for t, date, lr, shock, pi in days:
            excess = (1 - pi) * (math.exp(lr) - math.exp(lr - shock))
            per_day.setdefault((fit, date), []).append(excess)
    for key, xs in per_day.items():
        assert got[key].pr_gt0 == pytest.approx(np.mean([x > 0 for x in xs]))
        assert got[key].pr_gt2 == pytest.approx(np.mean([x > 2 for x in xs]))


def test_log_posterior_is_likelihood_plus_prior(spark, sf001, plain):
    rows = plans.log_posterior(spark, sf001).collect()
    for r in rows:
        row = plain[(r.fit_id, r.draw)][0]
        sg, se, ss = row["sigma_gamma"], row["sigma_eta"], row["sigma_season"]
        lp = -0.5 * row["m0"] ** 2
        for name in ("d_raw", "tau_unconstrained", "kappa_raw", "eps_z"):
            lp += sum(-0.5 * x * x for x in row[name])
        lp += sum(-math.log1p(x * x) for x in row["lambda"])
        for name in ("hs_tau", "inv_phi", "sigma_gamma", "sigma_eta", "sigma_z", "sigma_season"):
            lp += -0.5 * (row[name] / 0.3) ** 2
        lp += -0.5 * (row["sigma_kappa"] / 0.2) ** 2 - 0.5 * (row["rho"] / 0.5) ** 2
        lp += sum(-0.5 * ((x - 0.5) / 0.5) ** 2 for x in row["log_s"])
        lp += -0.5 * ((row["h0"] + 1) / 1.5) ** 2
        lp += sum(-0.5 * (x / sg) ** 2 - math.log(sg) for x in row["gamma_raw"])
        lp += sum(-0.5 * (x / se) ** 2 - math.log(se) for x in row["eta_raw"])
        for k, (a, b) in enumerate(zip(row["a_cos"], row["b_sin"]), start=1):
            sd = ss / k
            lp += -0.5 * (a / sd) ** 2 - 0.5 * (b / sd) ** 2 - 2 * math.log(sd)
        assert r.log_prior == pytest.approx(lp, rel=1e-9)
        assert r.log_post == pytest.approx(r.loglik + r.log_prior, rel=1e-12)


def test_approx_summaries_within_bounds(spark, sf001):
    exact = {(r.fit_id, r.variable): r for r in plans.summarize_draws(spark, sf001).collect()}
    long = post.long_draws(post.distinct_draws(
        spark.read.parquet(f"{sf001}/posterior_draws.parquet"))).toPandas()
    groups = {k: np.sort(g.value.values) for k, g in long.groupby(["fit_id", "variable"])}
    for r in plans.summarize_draws_approx(spark, sf001).collect():
        v = groups[(r.fit_id, r.variable)]
        assert r.mean == pytest.approx(exact[(r.fit_id, r.variable)].mean, rel=1e-9, abs=1e-12)
        assert np.quantile(v, 0.04) - 1e-12 <= r.q5 <= np.quantile(v, 0.06) + 1e-12
        assert np.quantile(v, 0.94) - 1e-12 <= r.q95 <= np.quantile(v, 0.96) + 1e-12


def test_approx_summaries_many_draws(spark, sf001):
    # Made-up draws: one stored draw repeated 3000 times with m0 replaced by noise.
    one = spark.read.parquet(f"{sf001}/posterior_draws.parquet").limit(1).drop("draw", "m0")
    many = (one.crossJoin(spark.range(3000).select(F.col("id").cast("int").alias("draw")))
            .withColumn("m0", F.randn(7) * F.lit(2.0)))
    approx = {r.variable: r for r in post.summarize(many, exact=False).collect()}
    vals = np.sort([r.m0 for r in many.select("m0").collect()])
    r = approx["m0"]
    assert np.quantile(vals, 0.04) <= r.q5 <= np.quantile(vals, 0.06)
    assert np.quantile(vals, 0.94) <= r.q95 <= np.quantile(vals, 0.96)
    assert r.mean == pytest.approx(vals.mean(), rel=1e-9)


@pytest.mark.parametrize("name", ["total_change", "summarize_draws", "log_rate_by_draw",
                                  "ar1_state", "zinb_loglik", "log_posterior",
                                  "exceedance_signals", "surveillance_feed", "fit_waic"])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_against_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    query = getattr(plans, name)
    assert assert_same(query(spark, data), data, getattr(plans, name.upper() + "_SQL")) > 0


def test_empty_ramps_and_seasons(spark, odd_dir):
    tc = plans.total_change(spark, odd_dir)
    assert tc.filter(F.col("total_change").isNull()).count() == 0
    lr = plans.log_rate_by_draw(spark, odd_dir)
    assert lr.filter(F.col("log_rate").isNull()).count() == 0


def test_grid_quantiles_of_any_number_of_values(spark):
    from fieldlens.functions import grid_quantile, quantile_grid

    for n in (1, 2, 6, 40, 99, 1000):
        values = [float(i * i % 101 + i) for i in range(n)]
        df = spark.createDataFrame([(v,) for v in values], "v double")
        table = df.agg(F.percentile_approx("v", quantile_grid(200), 10_000).alias("q"), F.count("*").alias("n"))
        for p in (0.05, 0.5, 0.95):
            got = table.select(grid_quantile(F.col("q"), F.col("n"), p)).first()[0]
            if n < 100:
                assert got == pytest.approx(np.quantile(values, p))
            assert np.quantile(values, max(p - 0.01, 0)) - 1e-9 <= got <= np.quantile(values, p + 0.01) + 1e-9


def test_waic(spark):
    # Two days and draws; one day; likelihoods too small for a double.
    rows = ([(1, 1, 1, -1.0), (1, 2, 1, -1.0), (1, 1, 2, -2.0), (1, 2, 2, -3.0)]
            + [(2, 1, 1, -4.0)] + [(3, d, t, -2000.0 * t) for d in (1, 2) for t in (1, 2)])
    got = {r.fit_id: r for r in post.waic(spark.createDataFrame(
        rows, "fit_id long, draw int, t int, ll double")).collect()}
    assert (got[1].lppd, got[1].p_waic, got[1].waic) == pytest.approx((-3.379885, 0.5, 7.759770))
    assert (got[2].days, got[2].p_waic, got[2].se) == (1, 0.0, None)
    assert (got[3].lppd, got[3].p_waic) == (-6000.0, 0.0)
