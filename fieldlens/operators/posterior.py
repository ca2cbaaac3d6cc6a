"""Scoring posterior draws of the daily count model.

The model for a fit covering days t = 1..T (start_date to as_of) is

    log_rate_t = ramp_t + weekday_t + ar_t + shock_t + season_t
    ramp_t     = m0 + sum_j d_j sigmoid((t - tau_j) / s_j)
    y_t        ~ zero-inflated negative binomial(mu_t = exp(log_rate_t), phi, pi_t)

with every array of a draw stored in its row.  Per-draw arrays (ramps,
weekday effects, the AR(1) state) are built with higher-order functions on
the row; the per-day terms come from exploding the day index, so the work
for a fit spreads over its draws and days.  The AR(1) state is folded in
order, because its closed form overflows for small rho.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions import grid_quantile, iso_dow, log_gamma, quantile_grid, sigmoid
from fieldlens.sources.schemas import DRAW_ARRAYS, DRAW_SCALARS

SEASON_PERIOD = 365.0


def distinct_draws(draws: DataFrame) -> DataFrame:
    """One row per (fit_id, draw); copies are identical, any one is kept."""
    return draws.dropDuplicates(["fit_id", "draw"])


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + x)


def _closed_sum_to_zero(arr: Column) -> Column:
    """The array followed by minus its sum (a sum-to-zero effect)."""
    return F.concat(arr, F.array(-_sum(arr)))


def ar1_path(eps: Column, rho: Column, sigma: Column) -> Column:
    """z_1 = eps_1 sigma / sqrt(1 - rho^2); z_t = rho z_(t-1) + sigma eps_t."""
    start = F.struct(F.lit(None).cast("double").alias("prev"),
                     F.array().cast("array<double>").alias("zs"))

    def step(acc, e):
        z = F.when(acc["prev"].isNull(), e * sigma / F.sqrt(1.0 - rho * rho)).otherwise(
            rho * acc["prev"] + sigma * e)
        return F.struct(z.alias("prev"), F.concat(acc["zs"], F.array(z)).alias("zs"))

    return F.aggregate(eps, start, step, lambda acc: acc["zs"])


def draw_arrays(draws: DataFrame) -> DataFrame:
    """Per draw: T, ramp sizes d, widths s, sorted locations tau, weekday and
    zero-inflation effects (seven each) and the AR(1) path z."""
    T = (F.datediff("as_of", "start_date") + 1).cast("int")
    d = F.zip_with("d_raw", "lambda", lambda a, b: a * b * F.col("hs_tau"))
    s = F.transform("log_s", lambda x: F.exp(x))
    tau = F.transform(F.array_sort(F.transform("tau_unconstrained", lambda x: sigmoid(x))),
                      lambda u: 1.0 + (F.col("T") - 1) * u)
    return (draws.withColumn("T", T)
            .withColumns({"d": d, "s": s, "tau": tau,
                          "gamma": _closed_sum_to_zero(F.col("gamma_raw")),
                          "eta": _closed_sum_to_zero(F.col("eta_raw")),
                          "z": ar1_path(F.col("eps_z"), F.col("rho"), F.col("sigma_z"))}))


def ar1_states(draws: DataFrame) -> DataFrame:
    """(fit_id, draw, t, z) for t over the innovations of each draw."""
    z = ar1_path(F.col("eps_z"), F.col("rho"), F.col("sigma_z"))
    return (draws.select("fit_id", "draw", F.posexplode(z).alias("i", "z"))
            .select("fit_id", "draw", (F.col("i") + 1).cast("int").alias("t"), "z"))


def _ramp(t: Column) -> Column:
    parts = F.arrays_zip(F.col("d").alias("d"), F.col("tau").alias("tau"), F.col("s").alias("s"))
    return F.col("m0") + F.aggregate(
        parts, F.lit(0.0), lambda a, r: a + r["d"] * sigmoid((t - r["tau"]) / r["s"]))


def _season(t: Column, period: float) -> Column:
    k_max = F.size("a_cos")
    ks = F.sequence(F.lit(1), F.greatest(k_max, F.lit(1)))
    w = 2.0 * math.pi / period

    def term(a, k):
        ang = w * k * t
        return a + F.element_at("a_cos", k) * F.cos(ang) + F.element_at("b_sin", k) * F.sin(ang)

    return F.when(k_max == 0, F.lit(0.0)).otherwise(F.aggregate(ks, F.lit(0.0), term))


def daily_terms(draws: DataFrame, period: float = SEASON_PERIOD,
                last: int | None = None) -> DataFrame:
    """(fit_id, series, draw, t, date, dow, log_rate, shock, pi) for every day of each draw,
    or for its ``last`` days only.

    The day index is zipped with the per-day arrays (shocks and AR(1) state)
    before the explode, so a day row carries only its own values and the
    short per-draw arrays, never the whole series.
    """
    arr = draw_arrays(draws)
    small = ["fit_id", "series", "draw", "start_date", "m0", "sigma_kappa", "h0", "inv_phi",
             "d", "tau", "s", "gamma", "eta", "a_cos", "b_sin"]
    zipped = F.arrays_zip(F.sequence(F.lit(1), F.col("T")).alias("t"),
                          F.col("kappa_raw").alias("kappa"), F.col("z").alias("z"))
    if last:
        zipped = F.slice(zipped, F.greatest(F.lit(1), F.col("T") - (last - 1)), F.lit(last))
    days = (arr.select(*small, F.explode(zipped).alias("e"))
            .select(*small, "e.t", "e.kappa", "e.z").filter(F.col("t").isNotNull()))
    t = F.col("t").cast("double")
    days = (days.withColumn("date", F.date_add("start_date", F.col("t") - 1))
            .withColumn("dow", iso_dow(F.col("date")).cast("int")))
    shock = F.col("sigma_kappa") * F.col("kappa")
    log_rate = (_ramp(t) + F.element_at("gamma", F.col("dow")) + F.col("z") + shock
                + _season(t, period))
    pi = sigmoid(F.col("h0") + F.element_at("eta", F.col("dow")))
    return days.select("fit_id", "series", "draw", F.col("t").cast("int").alias("t"), "date", "dow",
                       log_rate.alias("log_rate"), shock.alias("shock"), pi.alias("pi"),
                       "inv_phi")


def total_change(draws: DataFrame) -> DataFrame:
    """exp(m0 + sum d) - exp(m0) per draw; 0 with no ramps."""
    arr = draw_arrays(draws)
    return arr.select("fit_id", "draw",
                      F.when(F.size("d") == 0, F.lit(0.0))
                      .otherwise(F.exp(F.col("m0") + _sum(F.col("d"))) - F.exp("m0"))
                      .alias("total_change"))


def zinb_log_pmf(y: Column, log_mu: Column, phi: Column, pi: Column) -> Column:
    """ln of the zero-inflated negative binomial probability of count y."""
    log_p0 = phi * (F.log(phi) - F.log(phi + F.exp(log_mu)))
    log_nb = (log_gamma(y + phi) - log_gamma(phi) - log_gamma(y + 1.0)
              + log_p0 + y * (log_mu - F.log(phi + F.exp(log_mu))))
    return F.when(y == 0, F.log(pi + (1.0 - pi) * F.exp(log_p0))).otherwise(
        F.log(1.0 - pi) + log_nb)


def observed_counts(terms: DataFrame, zip_counts: DataFrame, draws: DataFrame) -> DataFrame:
    """Terms with y, the zip's count on the day (0 if none).  Only the zips
    of the fits are kept from the count table before the join."""
    wanted = draws.select(F.col("series").alias("zip")).distinct()
    counts = zip_counts.join(wanted, "zip", "left_semi")
    obs = counts.select(F.col("zip").alias("series"), "date", F.col("y").alias("_y"))
    return (terms.join(obs, ["series", "date"], "left")
            .withColumn("y", F.coalesce(F.col("_y"), F.lit(0)).cast("double")).drop("_y"))


def pointwise_loglik(draws: DataFrame, zip_counts: DataFrame) -> DataFrame:
    """(fit_id, draw, t, ll): ZINB log-likelihood of every day under every draw."""
    terms = observed_counts(daily_terms(draws), zip_counts, draws)
    ll = zinb_log_pmf(F.col("y"), F.col("log_rate"), 1.0 / F.col("inv_phi"), F.col("pi"))
    return terms.select("fit_id", "draw", "t", ll.alias("ll"))


def zinb_loglik(draws: DataFrame, zip_counts: DataFrame) -> DataFrame:
    """Sum over days of the ZINB log-likelihood of each draw against observed counts."""
    return pointwise_loglik(draws, zip_counts).groupBy("fit_id", "draw").agg(
        F.sum("ll").alias("loglik"))


def waic(pointwise: DataFrame) -> DataFrame:
    """Widely applicable information criterion of every fit, with its standard error.

    ``pointwise`` has one row ``(fit_id, draw, t, ll)`` per day and draw.  Likelihoods are
    averaged relative to the day's best draw, so none of them underflows to zero for all.
    """
    best = F.max("ll").over(Window.partitionBy("fit_id", "t"))
    days = pointwise.withColumn("best", best).groupBy("fit_id", "t").agg(
        (F.max("best") + F.log(F.avg(F.exp(F.col("ll") - F.col("best"))))).alias("lpd"),
        F.coalesce(F.var_samp("ll"), F.lit(0.0)).alias("p"))
    fits = days.groupBy("fit_id").agg(
        F.count("*").cast("int").alias("days"), F.sum("lpd").alias("lppd"),
        F.sum("p").alias("p_waic"), F.var_samp(F.col("lpd") - F.col("p")).alias("v"))
    return fits.select("fit_id", "days", "lppd", "p_waic",
                       (-2.0 * (F.col("lppd") - F.col("p_waic"))).alias("waic"),
                       (2.0 * F.sqrt(F.col("days") * F.col("v"))).alias("se"))


def _normal(x: Column, mean: float | Column = 0.0, sd: float | Column = 1.0) -> Column:
    """Normal log density up to constants; a parameter sd keeps its -ln(sd)."""
    zz = (x - mean) / sd
    out = -0.5 * zz * zz
    return out - F.log(sd) if isinstance(sd, Column) else out


def _normal_all(arr: str, sd: float | Column = 1.0) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda a, x: a + _normal(x, 0.0, sd))


def log_prior(draws: DataFrame, season_decay: float = 1.0) -> Column:
    """Sum of the model's prior log densities for one draw, dropping constants."""
    c = F.col
    total = (_normal(c("m0")) + _normal_all("d_raw") + _normal_all("tau_unconstrained")
             + _normal_all("kappa_raw") + _normal_all("eps_z")
             + F.aggregate("lambda", F.lit(0.0), lambda a, x: a - F.log1p(x * x)))
    for name in ("hs_tau", "inv_phi", "sigma_gamma", "sigma_eta", "sigma_z", "sigma_season"):
        total = total + _normal(c(name), 0.0, 0.3)
    total = (total + _normal(c("sigma_kappa"), 0.0, 0.2) + _normal(c("rho"), 0.0, 0.5)
             + F.aggregate("log_s", F.lit(0.0), lambda a, x: a + _normal(x, 0.5, 0.5))
             + _normal(c("h0"), -1.0, 1.5)
             + _normal_all("gamma_raw", c("sigma_gamma")) + _normal_all("eta_raw", c("sigma_eta")))
    ks = F.sequence(F.lit(1), F.greatest(F.size("a_cos"), F.lit(1)))

    def season(a, k):
        sd = c("sigma_season") / F.pow(k.cast("double"), F.lit(season_decay))
        return a + _normal(F.element_at("a_cos", k), 0.0, sd) + _normal(
            F.element_at("b_sin", k), 0.0, sd)

    seasonal = F.when(F.size("a_cos") == 0, F.lit(0.0)).otherwise(
        F.aggregate(ks, F.lit(0.0), season))
    return total + seasonal


def log_posterior(draws: DataFrame, zip_counts: DataFrame, season_decay: float = 1.0) -> DataFrame:
    prior = draws.select("fit_id", "draw", log_prior(draws, season_decay).alias("log_prior"))
    ll = zinb_loglik(draws, zip_counts)
    return (ll.join(prior, ["fit_id", "draw"])
            .select("fit_id", "draw", "loglik", "log_prior",
                    (F.col("loglik") + F.col("log_prior")).alias("log_post")))


def long_draws(draws: DataFrame) -> DataFrame:
    """(fit_id, draw, variable, value) for every scalar and array element."""
    def elements(name: str) -> Column:
        def named(x, i):
            label = F.concat(F.lit(f"{name}["), (i + 1).cast("string"), F.lit("]"))
            return F.struct(label.alias("variable"), x.alias("value"))
        return F.transform(name, named)

    parts = [F.array(F.struct(F.lit(n).alias("variable"), F.col(n).alias("value")))
             for n in DRAW_SCALARS]
    parts += [elements(n) for n in DRAW_ARRAYS]
    return (draws.select("fit_id", "draw", F.explode(F.concat(*parts)).alias("e"))
            .select("fit_id", "draw", "e.variable", "e.value"))


def summarize(draws: DataFrame, exact: bool = True, accuracy: int = 10_000,
              grid: int = 200) -> DataFrame:
    """Mean and 5% / 95% quantiles of every parameter element per fit.

    ``exact`` uses Spark's exact percentile (linear between order statistics).
    Otherwise quantiles are read from ``grid + 1`` approximate ones, whose memory per
    group is bounded however many draws there are.
    """
    groups = long_draws(draws).groupBy("fit_id", "variable")
    if exact:
        out = groups.agg(F.avg("value").alias("mean"),
                         F.percentile("value", F.array(F.lit(0.05), F.lit(0.95))).alias("_q"))
        low, high = F.col("_q")[0], F.col("_q")[1]
    else:
        out = groups.agg(F.avg("value").alias("mean"), F.count("value").alias("_n"),
                         F.percentile_approx("value", quantile_grid(grid), accuracy).alias("_q"))
        low, high = (grid_quantile(F.col("_q"), F.col("_n"), p) for p in (0.05, 0.95))
    return out.select("fit_id", "variable", "mean", low.alias("q5"), high.alias("q95"))


def excess_shares(terms: DataFrame) -> DataFrame:
    """Share of draws with excess expected cases above 0, 1 and 2, per fit and day."""
    expected = (1.0 - F.col("pi")) * F.exp("log_rate")
    base = (1.0 - F.col("pi")) * F.exp(F.col("log_rate") - F.col("shock"))
    return terms.withColumn("_x", expected - base).groupBy("fit_id", "t", "date").agg(
        *[F.avg((F.col("_x") > v).cast("double")).alias(f"pr_gt{v}") for v in (0, 1, 2)])


def fit_signals(draws: DataFrame, window_days: int = 7) -> DataFrame:
    """One signal row per fit: excess probabilities of its last days, first days above the
    alert cut-offs, ramp probabilities and the dates of a supported ramp.

    A ramp is dated if at least 90% of draws have one that multiplies the rate by more than
    1.10.  Each of them gives the location of its first such ramp; the mean is the date of
    the ramp's half height, and ``ln(9)`` widths earlier it stood at a tenth.
    """
    c = F.col
    recent = excess_shares(daily_terms(draws, last=window_days)).groupBy("fit_id").agg(
        *[F.max_by(f"pr_gt{v}", "t").alias(f"latest_pr_excess_gt{v}") for v in (0, 1, 2)],
        *[F.max(f"pr_gt{v}").alias(f"max_pr_excess_gt{v}_last7") for v in (0, 1, 2)],
        F.min(F.when(c("pr_gt0") >= 0.9, c("date"))).alias("first_excess_gt0_90_date_last7"),
        F.min(F.when(c("pr_gt2") >= 0.8, c("date"))).alias("first_excess_gt2_80_date_last7"))

    ramps = F.arrays_zip(c("d").alias("d"), c("tau").alias("tau"), c("s").alias("s"))
    # Locations are in ascending order, so the first ramp left is the earliest.
    first = F.get(F.filter(ramps, lambda r: F.exp(r["d"]) > 1.10), F.lit(0))

    def dated(day: Column) -> Column:
        found = F.date_add("start_date", (F.bround(day) - 1).cast("int"))
        return F.when(c("max_pr_rate_mult_gt_1_10") >= 0.9, found)

    ramped = draw_arrays(draws).withColumn("ramp", first).groupBy("fit_id").agg(
        F.min("series").alias("zip"), F.min("start_date").alias("start_date"),
        F.min("as_of").alias("end_date"),
        F.avg(c("ramp").isNotNull().cast("double")).alias("max_pr_rate_mult_gt_1_10"),
        F.avg(F.exists("d", lambda x: F.exp(x) > 1.25).cast("double")).alias(
            "max_pr_rate_mult_gt_1_25"),
        F.avg("ramp.tau").alias("half"),
        F.avg(c("ramp.tau") - c("ramp.s") * math.log(9)).alias("tenth"))
    return ramped.join(recent, "fit_id").withColumns({
        "earliest_supported_ramp_10_date": dated(c("tenth")),
        "earliest_supported_ramp_50_date": dated(c("half"))}).drop("start_date", "half", "tenth")


def exceedance(draws: DataFrame, window_days: int = 7, cuts=(1.10, 1.25)) -> DataFrame:
    """Share of draws with excess expected cases above 0, 1 and 2 per fit and day,
    seven-day maxima, and the share of draws with a ramp multiplier above each cut."""
    per_day = excess_shares(daily_terms(draws))
    w = Window.partitionBy("fit_id").orderBy("t").rowsBetween(-(window_days - 1), 0)
    per_day = (per_day.withColumn("max_gt0_last7", F.max("pr_gt0").over(w))
               .withColumn("max_gt2_last7", F.max("pr_gt2").over(w)))
    d = F.zip_with("d_raw", "lambda", lambda a, b: a * b * F.col("hs_tau"))
    names = [f"pr_mult_gt_{c:.2f}".replace(".", "_") for c in cuts]

    def share_above(cut: float) -> Column:
        return F.avg(F.exists("_d", lambda x: F.exp(x) > cut).cast("double"))

    ramps = draws.withColumn("_d", d).groupBy("fit_id").agg(
        *[share_above(c).alias(n) for c, n in zip(cuts, names)])
    return (per_day.join(ramps, "fit_id")
            .select("fit_id", "date", "pr_gt0", "pr_gt1", "pr_gt2", "max_gt0_last7",
                    "max_gt2_last7", *names))
