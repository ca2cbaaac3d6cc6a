"""Fairness audit and score distribution jobs over the classifier scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators import distributions as dist
from fieldlens.operators import fairness as fair
from fieldlens.sources import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored")


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parity, TPR, PPV and balance per model and group."""
    return fair.group_rates(_scored(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical ROC per model, overall and per group."""
    return fair.roc_curve(_scored(spark, data_dir))


def smooth_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binormal smoothing line of each ROC curve."""
    return fair.smooth_roc(fair.roc_curve(_scored(spark, data_dir)))


def operating_points(spark: SparkSession, data_dir: str,
                     cutoffs: Mapping[str, float] | None = None,
                     default: float = 0.5) -> DataFrame:
    """Confusion counts at each group's cut-off."""
    return fair.operating_points(_scored(spark, data_dir), cutoffs, default)


def equalize_thresholds(spark: SparkSession, data_dir: str, anchor: str = "male",
                        cut: float = 0.5) -> DataFrame:
    """Per group, the threshold matching the anchor group's true positive rate."""
    return fair.equalize_thresholds(_scored(spark, data_dir), anchor, cut)


def threshold_outcome(spark: SparkSession, data_dir: str, anchor: str = "male",
                      cut: float = 0.5) -> DataFrame:
    """Rates and accuracy before and after giving every group its own threshold."""
    return fair.threshold_outcome(_scored(spark, data_dir), anchor, cut)


def feature_repair_sweep(spark: SparkSession, data_dir: str,
                         lams: Sequence[float] = fair.REPAIR_LEVELS) -> DataFrame:
    """Exact disparate-impact repair of the first feature at four levels."""
    return fair.feature_repair(_scored(spark, data_dir), lams)


def feature_repair_approx(spark: SparkSession, data_dir: str,
                          lams: Sequence[float] = fair.REPAIR_LEVELS) -> DataFrame:
    """The repair from approximate quantile grids."""
    return fair.feature_repair_approx(_scored(spark, data_dir), lams)


def logistic_loss(spark: SparkSession, data_dir: str,
                  beta: Sequence[float] = fair.DEFAULT_BETA) -> DataFrame:
    """Logistic negative log-likelihood of ``beta`` per model."""
    return fair.logistic_loss(_scored(spark, data_dir), beta)


def fair_penalized_loss(spark: SparkSession, data_dir: str,
                        beta: Sequence[float] = fair.DEFAULT_BETA, lam: float = 1.0) -> DataFrame:
    """Logistic loss plus lam ln|gap| between female and male positives."""
    return fair.fair_penalized_loss(_scored(spark, data_dir), beta, lam)


def fit_fair_logistic(spark: SparkSession, data_dir: str, lam: float = 1.0) -> DataFrame:
    """Fitted fair logistic coefficients and their objective per model."""
    return fair.fit_fair_logistic(_scored(spark, data_dir), lam)


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of scores per model and group."""
    return dist.kernel_density(_scored(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin density histogram per model and group."""
    return dist.density_histogram(_scored(spark, data_dir))


def cumulative_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of each model's first k rows, k = 100, 200, ... and n."""
    return dist.cumulative_histogram(_scored(spark, data_dir))


# ---------------------------------------------------------------- DuckDB oracles

FAIRNESS_REPORT_SQL = """
WITH s AS (SELECT * FROM scored WHERE "group" IS NOT NULL AND label IS NOT NULL
           AND score IS NOT NULL)
SELECT model_id, "group", avg(predicted) AS parity,
       avg(CASE WHEN label = 1 THEN predicted END) AS tpr,
       avg(CASE WHEN predicted = 1 THEN label END) AS ppv,
       avg(CASE WHEN label = 1 THEN score END) AS balance
FROM s GROUP BY model_id, "group\""""

ROC_CTE = """
s AS (SELECT model_id, "group", score, label FROM scored
      WHERE label IS NOT NULL AND score IS NOT NULL),
c AS (SELECT model_id, "group", score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg
      FROM s WHERE "group" IS NOT NULL GROUP BY model_id, "group", score
      UNION ALL
      SELECT model_id, 'all', score, count(*) FILTER (WHERE label = 1),
             count(*) FILTER (WHERE label <> 1) FROM s GROUP BY model_id, score),
t AS (SELECT model_id, "group", sum(pos) AS P, sum(neg) AS N FROM c GROUP BY model_id, "group"
      HAVING sum(pos) > 0 AND sum(neg) > 0),
w AS (SELECT c.*, P, N, sum(pos) OVER o AS cp, sum(neg) OVER o AS cn, lead(score) OVER o AS nxt
      FROM c JOIN t USING (model_id, "group")
      WINDOW o AS (PARTITION BY model_id, "group" ORDER BY score
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
roc AS (SELECT model_id, "group",
               CASE WHEN nxt IS NULL THEN CAST('inf' AS DOUBLE) ELSE (score + nxt) / 2 END
                 AS threshold,
               (P - cp) / P AS sensitivity, cn / N AS specificity FROM w
        UNION ALL
        SELECT model_id, "group", CAST('-inf' AS DOUBLE), 1.0, 0.0 FROM t)
"""

ROC_CURVE_SQL = "WITH " + ROC_CTE + "SELECT * FROM roc"

_OP_CTE = """
op AS (SELECT model_id, "group", 0.5 AS cutoff,
              count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
              count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
              count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn,
              count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn
       FROM scored WHERE "group" IS NOT NULL AND label IS NOT NULL AND score IS NOT NULL
       GROUP BY model_id, "group")
"""

OPERATING_POINTS_SQL = "WITH " + _OP_CTE + """
SELECT model_id, "group", cutoff, tp, fp, tn, fn,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity FROM op"""

EQUALIZE_THRESHOLDS_SQL = "WITH " + ROC_CTE + "," + _OP_CTE + """,
target AS (SELECT model_id, tp / (tp + fn) AS target_tpr FROM op
           WHERE "group" = 'male' AND tp + fn > 0
             AND model_id IN (SELECT model_id FROM roc WHERE "group" = 'male')),
cand AS (SELECT roc.*, target_tpr FROM roc JOIN target USING (model_id)
         WHERE "group" <> 'all' AND isfinite(threshold)),
best AS (SELECT model_id, "group", target_tpr,
                arg_min((threshold, sensitivity, specificity),
                        (abs(sensitivity - target_tpr), -threshold)) AS b
         FROM cand GROUP BY model_id, "group", target_tpr)
SELECT model_id, "group", target_tpr, b[1] AS threshold, b[2] AS tpr, b[3] AS specificity
FROM best"""

FEATURE_REPAIR_SWEEP_SQL = """
WITH r AS (SELECT row_id, model_id, "group", features[1] AS x FROM scored
           WHERE features[1] IS NOT NULL AND "group" IS NOT NULL),
rk AS (SELECT *, count(*) OVER (PARTITION BY model_id, "group") AS n,
              rank() OVER (PARTITION BY model_id, "group" ORDER BY x) AS rmin,
              count(*) OVER (PARTITION BY model_id, "group", x) AS ties FROM r),
u AS (SELECT *, CASE WHEN n = 1 THEN 0.5 ELSE (rmin + (ties - 1) / 2.0 - 1) / (n - 1) END AS u
      FROM rk),
lists AS (SELECT model_id, "group" AS g, list(x ORDER BY x) AS l, count(*) AS ng
          FROM r GROUP BY model_id, "group"),
q AS (SELECT u.row_id, u.model_id, u."group", u.x, (ng - 1) * u.u AS h,
             CAST(floor((ng - 1) * u.u) AS BIGINT) AS lo, l, ng
      FROM u JOIN lists USING (model_id)),
qq AS (SELECT row_id, "group", x,
              l[lo + 1] + (h - lo) * (l[least(lo + 2, ng)] - l[lo + 1]) AS q FROM q),
m AS (SELECT row_id, "group", x, median(q) AS m FROM qq GROUP BY row_id, "group", x)
SELECT row_id, lam, "group", x, CASE WHEN lam = 0 THEN x ELSE (1 - lam) * x + lam * m END
       AS repaired
FROM m, (VALUES (0.0), (0.5), (0.8), (1.0)) v(lam)"""


def _z_sql(beta: Sequence[float]) -> str:
    terms = [f"{float(beta[0])}"] + [f"{float(b)} * features[{i + 1}]"
                                     for i, b in enumerate(beta[1:])]
    return " + ".join(terms)


def _softplus_sql(z: str) -> str:
    return f"(greatest({z}, 0) + ln(1 + exp(-abs({z}))))"


_DESIGN = """scored WHERE label IS NOT NULL AND features IS NOT NULL AND len(features) >= 4
  AND len(list_filter(features[1:4], lambda v: v IS NULL)) = 0"""

LOGISTIC_LOSS_SQL = f"""
WITH d AS (SELECT model_id, label, {_z_sql(fair.DEFAULT_BETA)} AS z FROM {_DESIGN})
SELECT model_id, count(*) AS n,
       sum(label * {_softplus_sql('-z')} + (1 - label) * {_softplus_sql('z')}) AS nll
FROM d GROUP BY model_id"""

FAIR_PENALIZED_LOSS_SQL = f"""
WITH d AS (SELECT model_id, "group", label, {_z_sql(fair.DEFAULT_BETA)} AS z FROM {_DESIGN}
           AND "group" IS NOT NULL),
a AS (SELECT model_id,
             sum(label * {_softplus_sql('-z')} + (1 - label) * {_softplus_sql('z')}) AS nll,
             avg(CASE WHEN "group" = 'female' AND label = 1 THEN 1 / (1 + exp(-z)) END)
             - avg(CASE WHEN "group" = 'male' AND label = 1 THEN 1 / (1 + exp(-z)) END) AS gap
      FROM d GROUP BY model_id)
SELECT model_id, nll, gap,
       CASE WHEN gap IS NULL THEN NULL WHEN gap = 0 THEN CAST('-inf' AS DOUBLE)
            ELSE nll + ln(abs(gap)) END AS loss
FROM a"""

SCORE_DENSITY_SQL = """
WITH s AS (SELECT * FROM scored WHERE score IS NOT NULL AND "group" IS NOT NULL),
st AS (SELECT model_id, "group", count(*) AS n, stddev_samp(score) AS sd,
              (quantile_cont(score, 0.75) - quantile_cont(score, 0.25)) / 1.34 AS iqr,
              arg_min(score, row_id) AS first FROM s GROUP BY model_id, "group"
       HAVING count(*) >= 2),
b AS (SELECT model_id, "group", n,
             0.9 * CASE WHEN least(sd, iqr) > 0 THEN least(sd, iqr) WHEN sd > 0 THEN sd
                        WHEN abs(first) > 0 THEN abs(first) ELSE 1.0 END * pow(n, -0.2) AS bw
      FROM st),
g AS (SELECT i / 100.0 AS g FROM range(0, 101) r(i))
SELECT s.model_id, s."group", g.g, b.bw,
       sum(exp(-0.5 * ((g.g - s.score) / b.bw) * ((g.g - s.score) / b.bw)))
         / (b.n * b.bw * sqrt(2 * pi())) AS density
FROM s JOIN b USING (model_id, "group") CROSS JOIN g
GROUP BY s.model_id, s."group", g.g, b.bw, b.n"""

SCORE_HISTOGRAM_SQL = """
WITH s AS (SELECT * FROM scored WHERE score IS NOT NULL AND "group" IS NOT NULL),
r AS (SELECT model_id, min(score) AS mn,
             CASE WHEN max(score) > min(score) THEN (max(score) - min(score)) / 30 ELSE 1.0 END
               AS w FROM s GROUP BY model_id),
b AS (SELECT s.model_id, s."group", mn, w,
             CAST(least(30, floor((score - mn) / w) + 1) AS INTEGER) AS bin
      FROM s JOIN r USING (model_id)),
c AS (SELECT model_id, "group", bin, mn, w, count(*) AS count FROM b
      GROUP BY model_id, "group", bin, mn, w)
SELECT model_id, "group", bin, mn + (bin - 1) * w AS lo, mn + bin * w AS hi, count,
       count / (sum(count) OVER (PARTITION BY model_id, "group") * w) AS density
FROM c"""

CUMULATIVE_HISTOGRAM_SQL = """
WITH r AS (SELECT model_id, score,
                  row_number() OVER (PARTITION BY model_id ORDER BY row_id) AS pos,
                  count(*) OVER (PARTITION BY model_id) AS n
           FROM scored WHERE score IS NOT NULL),
b AS (SELECT model_id, n, CAST(ceil(pos / 100) AS BIGINT) AS blk,
             CAST(least(30, floor(score * 30) + 1) AS INTEGER) AS bin FROM r),
ks AS (SELECT DISTINCT model_id, n, unnest(range(1, CAST(ceil(n / 100) AS BIGINT) + 1)) AS blk
       FROM r)
SELECT ks.model_id, least(ks.blk * 100, ks.n) AS k, b.bin, count(*) AS count,
       count(*) / (least(ks.blk * 100, ks.n) / 30.0) AS density
FROM ks JOIN b ON b.model_id = ks.model_id AND b.blk <= ks.blk
GROUP BY ks.model_id, ks.blk, ks.n, b.bin"""

THRESHOLD_OUTCOME_SQL = f"""
WITH own AS ({EQUALIZE_THRESHOLDS_SQL}),
called AS (SELECT s.model_id, stage, s."group", label,
                  CAST(score >= CASE stage WHEN 'before' THEN 0.5 ELSE threshold END AS INTEGER) AS call
           FROM scored s JOIN own ON own.model_id = s.model_id AND own."group" = s."group",
                (VALUES ('before'), ('after')) t(stage)
           WHERE label IS NOT NULL AND score IS NOT NULL),
rates AS (SELECT model_id, stage, coalesce("group", 'all') AS g, count(*) AS rows, avg(call) AS selected,
                 avg(call) FILTER (label = 1) AS tpr, avg(call) FILTER (label = 0) AS fpr,
                 avg(label) FILTER (call = 1) AS ppv, avg(CAST(call = label AS INTEGER)) AS accuracy
          FROM called GROUP BY GROUPING SETS ((model_id, stage, "group"), (model_id, stage)))
SELECT model_id, stage, g AS "group", rows, selected, tpr, fpr, ppv, accuracy,
       CASE WHEN g <> 'all' THEN tpr - max(CASE WHEN g = 'male' THEN tpr END)
            OVER (PARTITION BY model_id, stage) END AS tpr_gap
FROM rates"""
