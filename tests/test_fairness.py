import math
import random
import re
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldlens.operators import distributions as dist
from fieldlens.operators import fairness as fair
from fieldlens.operators.ranking import prefix_sums
from fieldlens.plans import fairness as plans
from fieldlens.sources.schemas import SCORED
from tests.oracle import assert_same


def _scored(spark, rows):
    """Made-up scored rows: (row_id, model, group, label, score, predicted, features)."""
    import datetime as dt
    return spark.createDataFrame(
        [(r, m, dt.date(2024, 1, 1), g, y, s, p, f) for r, m, g, y, s, p, f in rows], SCORED)


def _random_rows(n, seed=7, models=("a", "b"), groups=("female", "male", "x")):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(groups)
        f = [rng.gauss(0, 1) for _ in range(4)]
        z = 0.3 + f[0] - 0.5 * f[1] + (0.4 if g == "female" else 0.0)
        y = 1 if rng.random() < 1 / (1 + math.exp(-z)) else 0
        s = round(1 / (1 + math.exp(-z)), 3)
        rows.append((i, rng.choice(models), g, y, s, int(s >= 0.5), f))
    return rows


def test_rates_example(spark):
    df = _scored(spark, [(1, "m", "g", 1, 0.9, 1, None), (2, "m", "g", 1, 0.4, 0, None),
                         (3, "m", "g", 0, 0.6, 1, None), (4, "m", "g", 0, 0.7, 1, None)])
    r = fair.group_rates(df).first()
    assert (r.parity, r.tpr, round(r.ppv, 6), r.balance) == (0.75, 0.5, 0.333333, 0.65)


def test_prefix_sums_match_plain_window(spark):
    rng = random.Random(3)
    rows = [(rng.choice("pq"), rng.randint(0, 50), rng.randint(1, 5)) for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, v int, w int")
    got = prefix_sums(df, ["k"], "v", ["w"], partitions=4, with_next=False)
    want = df.withColumn("cum_w", F.sum("w").over(Window.partitionBy("k").orderBy("v")))
    assert sorted(got.select("k", "v", "w", "cum_w").collect()) == sorted(want.collect())
    distinct = df.select("k", "v").distinct().withColumn("w", F.lit(1))
    nxt = prefix_sums(distinct, ["k"], "v", ["w"], partitions=4, with_next=True)
    want_next = distinct.withColumn("n", F.lead("v").over(Window.partitionBy("k").orderBy("v")))
    assert (sorted((r.k, r.v, r.next_v) for r in nxt.collect())
            == sorted((r.k, r.v, r.n) for r in want_next.collect()))
    total = prefix_sums(df, ["k"], "v", ["w"], partitions=4, with_total=True).select("k", "total_w").distinct()
    assert sorted(total.collect()) == sorted(df.groupBy("k").agg(F.sum("w")).collect())


def test_roc_laws(spark, sf001):
    roc = plans.roc_curve(spark, sf001)
    w = Window.partitionBy("model_id", "group").orderBy("threshold")
    bad = (roc.withColumn("ps", F.lag("sensitivity").over(w))
           .withColumn("pp", F.lag("specificity").over(w))
           .filter((F.col("sensitivity") > F.col("ps")) | (F.col("specificity") < F.col("pp"))))
    assert bad.count() == 0


def test_smooth_roc_matches_numpy(spark):
    df = _scored(spark, _random_rows(800))
    roc = fair.roc_curve(df).toPandas()
    sm = {(r.model_id, r.group): r for r in fair.smooth_roc(fair.roc_curve(df)).collect()}
    nd = NormalDist()
    for key, g in roc.groupby(["model_id", "group"]):
        q = g[(g.sensitivity > 0) & (g.sensitivity < 1) & (g.specificity > 0)
              & (g.specificity < 1)]
        x = [nd.inv_cdf(v) for v in q.sensitivity]
        y = [nd.inv_cdf(v) for v in q.specificity]
        slope, intercept = np.polyfit(x, y, 1)
        assert sm[key].n == len(q)
        assert sm[key].slope == pytest.approx(slope, abs=1e-6)
        assert sm[key].intercept == pytest.approx(intercept, abs=1e-6)


def _q7(a, v):
    h = (len(a) - 1) * v
    lo = int(math.floor(h))
    hi = min(lo + 1, len(a) - 1)
    return a[lo] + (h - lo) * (a[hi] - a[lo])


def test_repair_exact_and_approx(spark):
    rows = _random_rows(900, seed=11)
    df = _scored(spark, rows)
    exact = {(r.row_id, r.lam): r for r in fair.feature_repair(df).collect()}
    approx = {(r.row_id, r.lam): r for r in
              fair.feature_repair_approx(df).collect()}
    vals = {}
    for rid, m, g, _, _, _, f in rows:
        vals.setdefault((m, g), []).append(f[0])
    vals = {k: np.sort(v) for k, v in vals.items()}
    for rid, m, g, _, _, _, f in rows:
        a = vals[(m, g)]
        below, upto = (a < f[0]).sum(), (a <= f[0]).sum()
        u = ((below + upto) / 2 - 0.5) / (len(a) - 1)
        groups = [v for (mm, _), v in vals.items() if mm == m]
        med = float(np.median([_q7(v, u) for v in groups]))
        assert exact[(rid, 1.0)].repaired == pytest.approx(med, abs=1e-9)
        assert exact[(rid, 0.0)].repaired == f[0]
        assert approx[(rid, 0.0)].repaired == f[0]
        lo = np.median([_q7(v, max(0.0, u - 0.01)) for v in groups])
        hi = np.median([_q7(v, min(1.0, u + 0.01)) for v in groups])
        assert lo - 1e-9 <= approx[(rid, 1.0)].repaired <= hi + 1e-9


def test_repair_of_ties_and_small_groups(spark):
    values = {("m", "f"): [1.0, 1.0, 1.0, 4.0, 9.0, 9.0], ("m", "g"): [5.0], ("m", "h"): [-2.0, 0.0, 0.0, 7.0],
              ("m", "i"): [3.0, 8.0], ("alone", "f"): [2.0, 2.0, 6.0]}
    placed = [(model, group, x) for (model, group), xs in values.items() for x in xs]
    unused = [("m", None, 1.0), ("m", "f", None)]
    df = _scored(spark, [(i, m, g, 1, 0.5, 1, [x]) for i, (m, g, x) in enumerate(placed + unused)])
    got = {r.row_id: r.repaired for r in fair.feature_repair(df, [1.0]).collect()}
    assert got.keys() == set(range(len(placed)))
    for i, (model, group, x) in enumerate(placed):
        own = values[model, group]
        rank = sum(v < x for v in own) + (own.count(x) - 1) / 2
        u = rank / (len(own) - 1) if len(own) > 1 else 0.5
        want = np.median([np.quantile(xs, u) for (m, _), xs in values.items() if m == model])
        assert got[i] == pytest.approx(want, abs=1e-12)


def test_repair_looks_each_level_up_once(spark):
    df = fair.feature_repair(_scored(spark, _random_rows(20)))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    grouped_by = re.findall(r"Aggregate \[(.*?)\]", plan)
    assert grouped_by and not any("_frac" in columns for columns in grouped_by)


def test_repair_approx_with_whole_summaries_is_exact(spark):
    df = _scored(spark, _random_rows(600, seed=5))
    exact = {(r.row_id, r.lam): r.repaired for r in fair.feature_repair(df).collect()}
    whole = {(r.row_id, r.lam): r.repaired
             for r in fair.feature_repair_approx(df, grid=2000).collect()}
    assert set(whole) == set(exact)
    for key, v in exact.items():
        assert whole[key] == pytest.approx(v, abs=1e-9)


def _numpy_objective(beta, X, y, grp, lam):
    z = X @ beta
    nll = np.sum(y * np.logaddexp(0, -z) + (1 - y) * np.logaddexp(0, z))
    p = 1 / (1 + np.exp(-z))
    fa, ma = (grp == "female") & (y == 1), (grp == "male") & (y == 1)
    gap = p[fa].mean() - p[ma].mean()
    return nll + lam * len(y) * gap * gap


def test_fit_fair_logistic_reaches_minimum(spark):
    rows = _random_rows(1500, seed=5, models=("a",))
    fit = fair.fit_fair_logistic(_scored(spark, rows), lam=1.0).first()
    X = np.array([[1.0] + r[6] for r in rows])
    y = np.array([r[3] for r in rows], dtype=float)
    grp = np.array([r[2] for r in rows])
    assert fit.objective == pytest.approx(_numpy_objective(np.array(fit.coef), X, y, grp, 1.0),
                                          rel=1e-6)
    # A long plain gradient descent from several starts, as an independent optimiser.
    best = math.inf
    for start in (np.zeros(5), np.array([0.2, 1.0, -0.6, 0.4, 0.5])):
        b = start.copy()
        for _ in range(4000):
            eps = 1e-6
            g = np.array([(_numpy_objective(b + eps * e, X, y, grp, 1.0)
                           - _numpy_objective(b - eps * e, X, y, grp, 1.0)) / (2 * eps)
                          for e in np.eye(5)])
            b = b - 0.0005 * g
        best = min(best, _numpy_objective(b, X, y, grp, 1.0))
    assert fit.objective <= best * 1.005


def test_losses_and_zero_gap(spark):
    rows = [(1, "m", "female", 1, 0.5, 1, [0.0, 0.0, 0.0, 0.0]),
            (2, "m", "male", 1, 0.5, 1, [0.0, 0.0, 0.0, 0.0]),
            (3, "m", "male", 0, 0.5, 0, [1.0, None, 0.0, 0.0])]
    df = _scored(spark, rows)
    r = fair.fair_penalized_loss(df, beta=(0.0, 1.0, 1.0, 1.0, 1.0)).first()
    assert r.gap == 0.0 and r.loss == float("-inf")
    assert r.nll == pytest.approx(2 * math.log(2))
    ll = fair.logistic_loss(df, beta=(0.0, 1.0, 1.0, 1.0, 1.0)).first()
    assert ll.n == 2


def test_density_integrates_near_one(spark):
    df = _scored(spark, _random_rows(500))
    d = dist.kernel_density(df).groupBy("model_id", "group").agg(
        (F.sum("density") * 0.01).alias("mass")).collect()
    assert all(0.8 < r.mass < 1.1 for r in d)


@pytest.mark.parametrize("name", ["fairness_report", "roc_curve", "operating_points",
                                  "equalize_thresholds", "threshold_outcome", "feature_repair_sweep", "logistic_loss",
                                  "fair_penalized_loss", "score_density", "score_histogram",
                                  "cumulative_histogram"])
def test_against_sql(spark, sf001, name):
    query = getattr(plans, name)
    assert assert_same(query(spark, sf001), sf001, getattr(plans, name.upper() + "_SQL")) > 0


def test_odd_rows(spark, odd_dir):
    assert plans.fairness_report(spark, odd_dir).filter(F.col("group").isNull()).count() == 0
    roc = plans.roc_curve(spark, odd_dir)
    assert roc.filter(F.col("sensitivity").isNull() | F.col("specificity").isNull()).count() == 0
    hist = plans.cumulative_histogram(spark, odd_dir)
    assert hist.filter(F.col("count") <= 0).count() == 0


def test_perfectly_separated_curve_keeps_its_row(spark):
    rows = [(i, "m", "a", i % 2, float(i % 2)) for i in range(6)]
    df = spark.createDataFrame(rows, "row_id long, model_id string, group string, label int, score double")
    got = [tuple(r) for r in fair.smooth_roc(fair.roc_curve(df)).collect()]
    assert sorted(got) == [("m", "_all", 0, None, None), ("m", "a", 0, None, None)] or (
        len(got) == 2 and all(r[2:] == (0, None, None) for r in got))


def test_equal_distance_takes_the_higher_threshold(spark):
    # The anchor's rate is 1/2; the group's rates are 3/10 and 7/10 around it.
    rows = [("male", 1, 0.6), ("male", 1, 0.1), ("male", 0, 0.2), ("female", 0, 0.05)]
    rows += [("female", 1, 0.9)] * 3 + [("female", 1, 0.4)] * 4 + [("female", 1, 0.2)] * 3
    df = spark.createDataFrame([(i, "m", *r) for i, r in enumerate(rows)],
                               "row_id long, model_id string, group string, label int, score double")
    got = {r.group: r for r in fair.equalize_thresholds(df).collect()}
    roc = {r.threshold: r.sensitivity for r in fair.roc_curve(df).collect() if r.group == "female"}
    near = [t for t, s in roc.items() if abs(abs(s - 0.5) - 0.2) < 1e-9]
    assert len(near) == 2 and got["female"].threshold == max(near)


def test_threshold_outcome_before_and_after(spark):
    # The anchor finds all its positives from 0.5 on; the other group does so from 0.45 on.
    rows = [("male", 1, 0.9), ("male", 0, 0.2), ("female", 1, 0.45), ("female", 0, 0.4), (None, 1, 0.7)]
    df = spark.createDataFrame([(i, "m", *r) for i, r in enumerate(rows)],
                               "row_id long, model_id string, group string, label int, score double")
    got = {(r.stage, r.group): (r.rows, r.selected, r.tpr, r.fpr, r.ppv, r.accuracy, r.tpr_gap)
           for r in fair.threshold_outcome(df).collect()}
    assert got == {("before", "male"): (2, 0.5, 1, 0, 1, 1, 0), ("after", "male"): (2, 0.5, 1, 0, 1, 1, 0),
                   ("before", "female"): (2, 0, 0, 0, None, 0.5, -1), ("after", "female"): (2, 0.5, 1, 0, 1, 1, 0),
                   ("before", "all"): (4, 0.25, 0.5, 0, 1, 0.75, None), ("after", "all"): (4, 0.5, 1, 0, 1, 1, None)}
