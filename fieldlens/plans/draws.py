"""Jobs scoring posterior draws of the daily count model against the case counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.operators import counts as cnt
from fieldlens.operators import posterior as post
from fieldlens.operators import surveillance as sv
from fieldlens.plans.series import COUNTS_CTE
from fieldlens.sources import read_table


def _draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return post.distinct_draws(read_table(spark, data_dir, "posterior_draws"))


def _zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = cnt.resolved_events(read_table(spark, data_dir, "case_events"),
                                 cnt.COUNT_COLUMNS)["events"]
    return cnt.counted_days(events)


def log_rate_by_draw(spark: SparkSession, data_dir: str, period: float = 365.0) -> DataFrame:
    """Daily log rate of every fit, draw and day."""
    return post.daily_terms(_draws(spark, data_dir), period).select(
        "fit_id", "draw", "t", "date", "log_rate")


def ar1_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latent AR(1) state of every fit, draw and day."""
    return post.ar1_states(_draws(spark, data_dir))


def total_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total level change of all ramps per fit and draw."""
    return post.total_change(_draws(spark, data_dir))


def zinb_loglik(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZINB log-likelihood of each draw against the observed daily counts."""
    return post.zinb_loglik(_draws(spark, data_dir), _zip_counts(spark, data_dir))


def log_posterior(spark: SparkSession, data_dir: str, season_decay: float = 1.0) -> DataFrame:
    """Log-likelihood, log prior and log posterior of each draw."""
    return post.log_posterior(_draws(spark, data_dir), _zip_counts(spark, data_dir), season_decay)


def summarize_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact posterior mean and 90% interval of every parameter element."""
    return post.summarize(_draws(spark, data_dir), exact=True)


def summarize_draws_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summaries with bounded-memory approximate quantiles."""
    return post.summarize(_draws(spark, data_dir), exact=False)


def exceedance_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exceedance probabilities per fit and day with seven-day maxima and ramp shares."""
    return post.exceedance(_draws(spark, data_dir))


def fit_waic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected predictive accuracy of every fit, for comparing fits."""
    return post.waic(post.pointwise_loglik(_draws(spark, data_dir), _zip_counts(spark, data_dir)))


def surveillance_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The signal row a surveillance panel shows for every fit, with the zip's first detection."""
    signals = sv.score_panel(post.fit_signals(_draws(spark, data_dir)))
    so_far = Window.partitionBy("zip").orderBy("end_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    detected = F.when(F.col("alert_class") != sv.ALERT_DEFAULT, F.col("end_date"))
    return signals.withColumn("first_detection_date", F.min(detected).over(so_far)).select(
        "fit_id", "zip", "end_date", *sv.PROBABILITY_COLUMNS, "first_excess_gt0_90_date_last7",
        "first_excess_gt2_80_date_last7", "earliest_supported_ramp_10_date",
        "earliest_supported_ramp_50_date", "score", "alert_class", "first_detection_date")


# ---------------------------------------------------------------- DuckDB oracles

_D = "(SELECT DISTINCT ON (fit_id, draw) * FROM posterior_draws ORDER BY fit_id, draw)"

TOTAL_CHANGE_SQL = f"""
SELECT fit_id, draw,
       CASE WHEN len(d_raw) = 0 THEN 0.0
            ELSE exp(m0 + list_sum(list_transform(list_zip(d_raw, "lambda"),
                                                  lambda p: p[1] * p[2] * hs_tau))) - exp(m0)
       END AS total_change
FROM {_D} d"""

_SCALARS = ["m0", "hs_tau", "inv_phi", "sigma_gamma", "sigma_eta", "sigma_kappa", "rho",
            "sigma_z", "sigma_season", "h0"]
_ARRAYS = ["d_raw", "lambda", "tau_unconstrained", "log_s", "gamma_raw", "eta_raw",
           "kappa_raw", "eps_z", "a_cos", "b_sin"]

_LONG = " UNION ALL ".join(
    [f"SELECT fit_id, '{c}' AS variable, \"{c}\" AS value FROM {_D} d" for c in _SCALARS]
    + [f"""SELECT fit_id, '{c}[' || CAST(i AS VARCHAR) || ']' AS variable, a[i] AS value
           FROM (SELECT fit_id, "{c}" AS a, unnest(range(1, len("{c}") + 1)) AS i FROM {_D} d)"""
       for c in _ARRAYS])

SUMMARIZE_DRAWS_SQL = f"""
SELECT fit_id, variable, avg(value) AS mean, quantile_cont(value, 0.05) AS q5,
       quantile_cont(value, 0.95) AS q95
FROM ({_LONG}) GROUP BY fit_id, variable"""

# Every draw with its day span n_days, sorted ramp locations and both sum-to-zero
# effect vectors; one row per fit, draw and day t = 1..n_days with the day's terms.
_DAY_TERMS = f"""
d AS (SELECT *, CAST(as_of - start_date + 1 AS INTEGER) AS n_days,
             list_sort(list_transform(tau_unconstrained, lambda x: 1.0 / (1.0 + exp(-x)))) AS su,
             list_append(gamma_raw, -coalesce(list_sum(gamma_raw), 0.0)) AS gam,
             list_append(eta_raw, -coalesce(list_sum(eta_raw), 0.0)) AS eta
      FROM {_D} x),
z(fit_id, draw, t, z) AS (
  SELECT fit_id, draw, 1, eps_z[1] * sigma_z / sqrt(1 - rho * rho) FROM d WHERE len(eps_z) > 0
  UNION ALL
  SELECT z.fit_id, z.draw, z.t + 1, d.rho * z.z + d.sigma_z * d.eps_z[z.t + 1]
  FROM z JOIN d ON z.fit_id = d.fit_id AND z.draw = d.draw WHERE z.t < len(d.eps_z)),
dd AS (SELECT d.*, unnest(range(1, n_days + 1)) AS t FROM d),
terms AS (
  SELECT dd.fit_id, dd.draw, dd.series, CAST(dd.t AS INTEGER) AS t,
         CAST(dd.start_date + CAST(dd.t - 1 AS INTEGER) AS DATE) AS date,
         m0 + coalesce(list_sum(list_transform(range(1, len(d_raw) + 1), lambda j:
              d_raw[j] * "lambda"[j] * hs_tau
              / (1.0 + exp(-((dd.t - (1 + (n_days - 1) * su[j])) / exp(log_s[j])))))), 0.0) AS ramp,
         gam[isodow(CAST(dd.start_date + CAST(dd.t - 1 AS INTEGER) AS DATE))] AS weekday,
         z.z AS ar,
         sigma_kappa * kappa_raw[dd.t] AS shock,
         coalesce(list_sum(list_transform(range(1, len(a_cos) + 1), lambda k:
              a_cos[k] * cos(2 * pi() * k * dd.t / 365) + b_sin[k] * sin(2 * pi() * k * dd.t / 365))),
              0.0) AS season,
         1.0 / (1.0 + exp(-(h0 + eta[isodow(CAST(dd.start_date + CAST(dd.t - 1 AS INTEGER) AS DATE))])))
           AS pi,
         1.0 / inv_phi AS phi
  FROM dd JOIN z ON z.fit_id = dd.fit_id AND z.draw = dd.draw AND z.t = dd.t),
rates AS (SELECT *, ramp + weekday + ar + shock + season AS log_rate FROM terms)
"""

LOG_RATE_BY_DRAW_SQL = "WITH RECURSIVE " + _DAY_TERMS + """
SELECT fit_id, draw, t, date, log_rate FROM rates"""

AR1_STATE_SQL = "WITH RECURSIVE " + _DAY_TERMS + """
SELECT fit_id, draw, CAST(t AS INTEGER) AS t, z FROM z"""

_LOGLIK = _DAY_TERMS + ", " + COUNTS_CTE + """,
obs AS (SELECT zip AS series, date, sum(y) AS y FROM counts GROUP BY zip, date),
pt AS (
  SELECT r.fit_id, r.draw, r.t, r.pi, r.phi, r.log_rate, coalesce(obs.y, 0) AS y,
         r.phi * (ln(r.phi) - ln(r.phi + exp(r.log_rate))) AS log_p0
  FROM rates r LEFT JOIN obs USING (series, date)),
pw AS (
  SELECT fit_id, draw, t, CASE WHEN y = 0 THEN ln(pi + (1 - pi) * exp(log_p0))
                               ELSE ln(1 - pi) + lgamma(y + phi) - lgamma(phi) - lgamma(y + 1)
                                    + log_p0 + y * (log_rate - ln(phi + exp(log_rate))) END AS ll
  FROM pt),
ll AS (SELECT fit_id, draw, sum(ll) AS loglik FROM pw GROUP BY fit_id, draw)
"""

ZINB_LOGLIK_SQL = "WITH RECURSIVE " + _LOGLIK + "SELECT fit_id, draw, loglik FROM ll"


def _sq_sum(col: str, center: float = 0.0, sd: float = 1.0) -> str:
    return (f"coalesce(list_sum(list_transform({col}, lambda x: -0.5 * ((x - {center}) / {sd}) "
            f"* ((x - {center}) / {sd}))), 0.0)")


_LOG_PRIOR = " + ".join(
    ["-0.5 * m0 * m0"]
    + [_sq_sum(c) for c in ("d_raw", "tau_unconstrained", "kappa_raw", "eps_z")]
    + ["coalesce(list_sum(list_transform(\"lambda\", lambda x: -ln(1 + x * x))), 0.0)"]
    + [f"-0.5 * ({c} / 0.3) * ({c} / 0.3)" for c in ("hs_tau", "inv_phi", "sigma_gamma",
                                                      "sigma_eta", "sigma_z", "sigma_season")]
    + ["-0.5 * (sigma_kappa / 0.2) * (sigma_kappa / 0.2)", "-0.5 * (rho / 0.5) * (rho / 0.5)",
       _sq_sum("log_s", 0.5, 0.5), "-0.5 * ((h0 + 1) / 1.5) * ((h0 + 1) / 1.5)",
       _sq_sum("gamma_raw", 0.0, "sigma_gamma") + " - len(gamma_raw) * ln(sigma_gamma)",
       _sq_sum("eta_raw", 0.0, "sigma_eta") + " - len(eta_raw) * ln(sigma_eta)",
       """coalesce(list_sum(list_transform(range(1, len(a_cos) + 1), lambda k:
            -0.5 * (a_cos[k] * k / sigma_season) * (a_cos[k] * k / sigma_season)
            - 0.5 * (b_sin[k] * k / sigma_season) * (b_sin[k] * k / sigma_season)
            - 2 * ln(sigma_season / k))), 0.0)"""])

LOG_POSTERIOR_SQL = "WITH RECURSIVE " + _LOGLIK + f""",
lp AS (SELECT fit_id, draw, {_LOG_PRIOR} AS log_prior FROM d)
SELECT fit_id, draw, loglik, log_prior, loglik + log_prior AS log_post
FROM ll JOIN lp USING (fit_id, draw)"""

EXCEEDANCE_SIGNALS_SQL = "WITH RECURSIVE " + _DAY_TERMS + """,
ex AS (SELECT fit_id, draw, date,
              (1 - pi) * exp(log_rate) - (1 - pi) * exp(log_rate - shock) AS excess FROM rates),
day AS (SELECT fit_id, date, avg(CAST(excess > 0 AS DOUBLE)) AS pr_gt0,
               avg(CAST(excess > 1 AS DOUBLE)) AS pr_gt1, avg(CAST(excess > 2 AS DOUBLE)) AS pr_gt2
        FROM ex GROUP BY fit_id, date),
ramps AS (SELECT fit_id,
                 avg(CAST(coalesce(list_bool_or(list_transform(range(1, len(d_raw) + 1), lambda j:
                     exp(d_raw[j] * "lambda"[j] * hs_tau) > 1.10)), false) AS DOUBLE)) AS m10,
                 avg(CAST(coalesce(list_bool_or(list_transform(range(1, len(d_raw) + 1), lambda j:
                     exp(d_raw[j] * "lambda"[j] * hs_tau) > 1.25)), false) AS DOUBLE)) AS m25
          FROM d GROUP BY fit_id)
SELECT day.fit_id, day.date, pr_gt0, pr_gt1, pr_gt2,
       max(pr_gt0) OVER w AS max_gt0_last7, max(pr_gt2) OVER w AS max_gt2_last7,
       ramps.m10 AS pr_mult_gt_1_10, ramps.m25 AS pr_mult_gt_1_25
FROM day JOIN ramps USING (fit_id)
WINDOW w AS (PARTITION BY day.fit_id ORDER BY day.date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

FIT_WAIC_SQL = "WITH RECURSIVE " + _LOGLIK + """,
per_day AS (SELECT fit_id, t, max(ll) + ln(avg(exp(ll - top))) AS lpd, coalesce(var_samp(ll), 0) AS p
         FROM (SELECT *, max(ll) OVER (PARTITION BY fit_id, t) AS top FROM pw) GROUP BY fit_id, t)
SELECT fit_id, CAST(count(*) AS INTEGER) AS days, sum(lpd) AS lppd, sum(p) AS p_waic,
       -2 * (sum(lpd) - sum(p)) AS waic, 2 * sqrt(count(*) * var_samp(lpd - p)) AS se
FROM per_day GROUP BY fit_id"""

SURVEILLANCE_FEED_SQL = "WITH RECURSIVE " + _DAY_TERMS + """,
ex AS (SELECT r.fit_id, r.draw, r.date,
              (1 - pi) * exp(log_rate) - (1 - pi) * exp(log_rate - shock) AS excess
       FROM rates r JOIN (SELECT DISTINCT fit_id, as_of FROM d) USING (fit_id) WHERE r.date > as_of - 7),
day AS (SELECT fit_id, date, avg(CAST(excess > 0 AS DOUBLE)) AS p0, avg(CAST(excess > 1 AS DOUBLE)) AS p1,
               avg(CAST(excess > 2 AS DOUBLE)) AS p2 FROM ex GROUP BY fit_id, date),
recent AS (SELECT fit_id, arg_max(p0, date) AS l0, arg_max(p1, date) AS l1, arg_max(p2, date) AS l2,
                  max(p0) AS m0, max(p1) AS m1, max(p2) AS m2, min(date) FILTER (p0 >= 0.9) AS f0,
                  min(date) FILTER (p2 >= 0.8) AS f2 FROM day GROUP BY fit_id),
j AS (SELECT fit_id, draw, n_days, su, log_s, d_raw, "lambda", hs_tau,
             unnest(range(1, len(d_raw) + 1)) AS j FROM d),
jumps AS (SELECT fit_id, draw, 1 + (n_days - 1) * su[j] AS tau, exp(log_s[j]) AS s,
                 exp(d_raw[j] * "lambda"[j] * hs_tau) AS mult FROM j),
firsts AS (SELECT fit_id, draw, min(tau) AS half, arg_min(tau - s * ln(9), tau) AS tenth
           FROM jumps WHERE mult > 1.10 GROUP BY fit_id, draw),
high AS (SELECT DISTINCT fit_id, draw, true AS high FROM jumps WHERE mult > 1.25),
ramps AS (SELECT fit_id, series AS zip, min(start_date) AS start_date, as_of AS end_date,
                 count(half) / count(*) AS r10, count(high) / count(*) AS r25,
                 round_even(avg(half), 0) AS half, round_even(avg(tenth), 0) AS tenth
          FROM d LEFT JOIN firsts USING (fit_id, draw) LEFT JOIN high USING (fit_id, draw)
          GROUP BY fit_id, series, as_of),
feed AS (SELECT *, greatest(m2, r10, l2) AS score,
                CASE WHEN m2 >= 0.8 THEN 'High excess' WHEN r10 >= 0.9 THEN 'Supported ramp'
                     WHEN m0 >= 0.9 THEN 'Any excess' ELSE 'Watch' END AS alert_class
         FROM ramps JOIN recent USING (fit_id))
SELECT fit_id, zip, end_date, l0 AS latest_pr_excess_gt0, l1 AS latest_pr_excess_gt1,
       l2 AS latest_pr_excess_gt2, m0 AS max_pr_excess_gt0_last7, m1 AS max_pr_excess_gt1_last7,
       m2 AS max_pr_excess_gt2_last7, r10 AS max_pr_rate_mult_gt_1_10, r25 AS max_pr_rate_mult_gt_1_25,
       f0 AS first_excess_gt0_90_date_last7, f2 AS first_excess_gt2_80_date_last7,
       CASE WHEN r10 >= 0.9 THEN start_date + CAST(tenth - 1 AS INTEGER) END AS earliest_supported_ramp_10_date,
       CASE WHEN r10 >= 0.9 THEN start_date + CAST(half - 1 AS INTEGER) END AS earliest_supported_ramp_50_date,
       score, alert_class, (SELECT min(end_date) FROM feed g WHERE g.zip = feed.zip
         AND g.end_date <= feed.end_date AND g.alert_class <> 'Watch') AS first_detection_date
FROM feed"""
