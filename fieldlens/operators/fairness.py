"""Classifier fairness audit: group rates side by side, empirical and smoothed
ROC curves, operating points, threshold equalization, disparate-impact
feature repair, and the logistic losses (plain, log-gap penalized) with a
fitted fair logistic model.

Rates are one grouped aggregate.  ROC curves first reduce rows to counts
per distinct score (map-side partial aggregation), then take running sums
with ``ranking.prefix_sums``, so no curve is swept by a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions import probit, softplus, grid_quantile, quantile_grid
from fieldlens.operators.ranking import prefix_sums
from fieldlens.session import cut_lineage

ALL_GROUP = "all"
POS_INF, NEG_INF = float("inf"), float("-inf")
DEFAULT_BETA = (0.2, 1.0, -0.6, 0.4, 0.5)
REPAIR_LEVELS = (0.0, 0.5, 0.8, 1.0)


def _complete(scored: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return scored.filter(cond)


# ---------------------------------------------------------------- group rates

def group_rates(scored: DataFrame) -> DataFrame:
    """Parity, TPR, PPV and positive-class balance per model and group in one pass."""
    rows = _complete(scored, "group", "label", "score")
    pred = F.col("predicted").cast("double")
    return rows.groupBy("model_id", "group").agg(
        F.avg(pred).alias("parity"),
        F.avg(F.when(F.col("label") == 1, pred)).alias("tpr"),
        F.avg(F.when(F.col("predicted") == 1, F.col("label").cast("double"))).alias("ppv"),
        F.avg(F.when(F.col("label") == 1, F.col("score"))).alias("balance"))


# ---------------------------------------------------------------- ROC

def score_counts(scored: DataFrame) -> DataFrame:
    """(model_id, group, score, pos, neg) per curve, with the 'all' curve added."""
    rows = _complete(scored, "label", "score")
    per = rows.groupBy("model_id", "group", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") != 1).alias("neg"))
    overall = (per.groupBy("model_id", "score")
               .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
               .withColumn("group", F.lit(ALL_GROUP)))
    return per.filter(F.col("group").isNotNull()).unionByName(overall)


def roc_curve(scored: DataFrame) -> DataFrame:
    """Sensitivity and specificity per curve at -inf, every midpoint between
    adjacent distinct scores, and +inf.  Curves lacking either class are left out."""
    keys = ["model_id", "group"]
    counts = score_counts(scored)
    totals = (counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
              .filter((F.col("P") > 0) & (F.col("N") > 0)))
    kept = counts.join(totals, keys)
    cum = prefix_sums(kept, keys, "score", ["pos", "neg"], with_next=True)
    threshold = F.when(F.col("next_score").isNull(), F.lit(POS_INF)).otherwise(
        (F.col("score") + F.col("next_score")) / 2.0)
    points = cum.select(*keys, threshold.alias("threshold"),
                        ((F.col("P") - F.col("cum_pos")) / F.col("P")).alias("sensitivity"),
                        (F.col("cum_neg") / F.col("N")).alias("specificity"))
    lowest = totals.select(*keys, F.lit(NEG_INF).alias("threshold"),
                           F.lit(1.0).alias("sensitivity"), F.lit(0.0).alias("specificity"))
    return points.unionByName(lowest)


def smooth_roc(roc: DataFrame) -> DataFrame:
    """Binormal line per curve: OLS of probit(specificity) on probit(sensitivity)
    over interior points; null coefficients with fewer than two distinct x."""
    inner = ((F.col("sensitivity") > 0) & (F.col("sensitivity") < 1)
             & (F.col("specificity") > 0) & (F.col("specificity") < 1))
    # A curve without such points keeps its row, with n = 0.
    xy = roc.select("model_id", "group", F.when(inner, probit(F.col("sensitivity"))).alias("x"),
                    F.when(inner, probit(F.col("specificity"))).alias("y"))
    fit = xy.groupBy("model_id", "group").agg(
        F.count("x").alias("n"), F.covar_pop("x", "y").alias("_c"), F.var_pop("x").alias("_v"),
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"), F.min("x").alias("_lo"),
        F.max("x").alias("_hi"))
    slope = F.when(F.col("_hi") > F.col("_lo"), F.col("_c") / F.col("_v"))
    return (fit.withColumn("slope", slope)
            .withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
            .select("model_id", "group", "n", "intercept", "slope"))


def _cutoff(cutoffs: Mapping[str, float] | None, default: float) -> Column:
    expr = F.lit(float(default))
    for group, cut in (cutoffs or {}).items():
        expr = F.when(F.col("group") == group, F.lit(float(cut))).otherwise(expr)
    return expr


def operating_points(scored: DataFrame, cutoffs: Mapping[str, float] | None = None,
                     default: float = 0.5) -> DataFrame:
    """Confusion counts, sensitivity and specificity at each group's cut-off."""
    rows = _complete(scored, "group", "label", "score").withColumn("cutoff", _cutoff(cutoffs, default))
    call = F.col("score") >= F.col("cutoff")
    pos = F.col("label") == 1
    agg = rows.groupBy("model_id", "group", "cutoff").agg(
        F.count_if(call & pos).alias("tp"), F.count_if(call & ~pos).alias("fp"),
        F.count_if(~call & ~pos).alias("tn"), F.count_if(~call & pos).alias("fn"))
    return agg.select(
        "model_id", "group", "cutoff", "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("sensitivity"),
        F.try_divide(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"))


def equalize_thresholds(scored: DataFrame, anchor: str = "male", cut: float = 0.5) -> DataFrame:
    """Per group, the finite ROC threshold whose sensitivity is nearest the anchor's
    sensitivity at ``cut``; a tie takes the higher threshold."""
    roc = roc_curve(scored)
    anchor_curves = roc.filter(F.col("group") == anchor).select("model_id").distinct()
    points = operating_points(scored, default=cut)
    target = (points.filter(F.col("group") == anchor)
              .select("model_id", F.col("sensitivity").alias("target_tpr"), F.col("tp").alias("_tp"),
                      (F.col("tp") + F.col("fn")).alias("_p"))
              .join(anchor_curves, "model_id", "left_semi"))
    positives = points.select("model_id", "group", (F.col("tp") + F.col("fn")).alias("_own"))
    finite = roc.filter((F.col("group") != ALL_GROUP) & (F.abs(F.col("threshold")) != POS_INF))
    cand = finite.join(positives, ["model_id", "group"]).join(target, "model_id")
    # Rates are compared as fractions of counts: rounding must not decide a tie.
    hits = F.round(F.col("sensitivity") * F.col("_own")).cast("decimal(19,0)")
    gap = F.abs(hits * F.col("_p") - F.col("_tp").cast("decimal(19,0)") * F.col("_own"))
    rank = F.struct(gap, -F.col("threshold"))
    best = cand.groupBy("model_id", "group", "target_tpr").agg(
        F.min_by(F.struct("threshold", "sensitivity", "specificity"), rank).alias("b"))
    return best.select("model_id", "group", "target_tpr", F.col("b.threshold").alias("threshold"),
                       F.col("b.sensitivity").alias("tpr"),
                       F.col("b.specificity").alias("specificity"))


def threshold_outcome(scored: DataFrame, anchor: str = "male", cut: float = 0.5) -> DataFrame:
    """Rates of each model, per group and over all groups, before and after equalising.

    Stage 'before' calls rows positive from ``cut`` on, stage 'after' from their group's own
    threshold; groups without one are left out of both.  ``tpr_gap`` compares a group with the
    anchor at the same stage.
    """
    counts = _complete(scored, "group", "label", "score").groupBy("model_id", "group", "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    own = equalize_thresholds(scored, anchor, cut).select("model_id", "group", "threshold")
    stages = F.array(F.struct(F.lit("before").alias("stage"), F.lit(cut).alias("from")),
                     F.struct(F.lit("after").alias("stage"), F.col("threshold").alias("from")))
    called = F.col("score") >= F.col("s.from")
    per = (counts.join(own, ["model_id", "group"]).withColumn("s", F.explode(stages))
           .groupBy("model_id", "s.stage", "group").agg(
               F.sum("pos").alias("pos"), F.sum("neg").alias("neg"),
               F.sum(F.when(called, F.col("pos")).otherwise(0)).alias("tp"),
               F.sum(F.when(called, F.col("neg")).otherwise(0)).alias("fp")))
    overall = per.groupBy("model_id", "stage", F.lit(ALL_GROUP).alias("group")).agg(
        *[F.sum(c).alias(c) for c in ("pos", "neg", "tp", "fp")])
    rows = F.col("pos") + F.col("neg")
    rates = per.withColumn("single", F.lit(True)).union(overall.withColumn("single", F.lit(False))).select(
        "model_id", "stage", "group", "single", rows.alias("rows"), ((F.col("tp") + F.col("fp")) / rows).alias("selected"),
        F.try_divide("tp", "pos").alias("tpr"), F.try_divide("fp", "neg").alias("fpr"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("ppv"),
        ((F.col("tp") + F.col("neg") - F.col("fp")) / rows).alias("accuracy"))
    reference = F.max(F.when(F.col("single") & (F.col("group") == anchor), F.col("tpr"))).over(
        Window.partitionBy("model_id", "stage"))
    return rates.withColumn("tpr_gap", F.when(F.col("single"), F.col("tpr") - reference)).drop("single")


# ---------------------------------------------------------------- feature repair

def _first_feature(scored: DataFrame) -> DataFrame:
    return (scored.select("row_id", "model_id", "group",
                          F.try_element_at("features", F.lit(1)).alias("x"))
            .filter(F.col("x").isNotNull() & F.col("group").isNotNull()))


def _median(values: Column) -> Column:
    """Median of a numeric array (mean of the middle two for an even count)."""
    s = F.array_sort(values)
    n = F.size(s)
    mid_hi = F.element_at(s, (n / 2).cast("int") + 1)
    mid_lo = F.element_at(s, ((n + 1) / 2).cast("int"))
    return F.when(n == 0, F.lit(None).cast("double")).otherwise((mid_lo + mid_hi) / 2.0)


def _repair_levels(rows: DataFrame, lams: Sequence[float]) -> DataFrame:
    lam = F.explode(F.array(*[F.lit(float(v)) for v in lams])).alias("lam")
    out = rows.select("row_id", "group", "x", "m", lam)
    repaired = F.when(F.col("lam") == 0.0, F.col("x")).otherwise(
        (1.0 - F.col("lam")) * F.col("x") + F.col("lam") * F.col("m"))
    return out.select("row_id", "lam", "group", "x", repaired.alias("repaired"))


def _rank_levels(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct value's level u = (mean rank - 1) / (n - 1) within its group.

    Rows are reduced to counts per distinct (model, group, x) and ranked with
    distributed running sums, so a large group is ranked by many tasks.  Returns
    (levels with model_id, group, x, next_x, c, cum_c, _before, n, u; sizes with n).
    """
    keys = ["model_id", "group"]
    values = rows.groupBy(*keys, "x").agg(F.count("*").alias("c"))
    ranked = (prefix_sums(values, keys, "x", ["c"], with_next=True, with_total=True)
              .withColumnRenamed("total_c", "n")
              .withColumn("_before", F.col("cum_c") - F.col("c")))
    sizes = ranked.select(*keys, "n").distinct()
    mean_rank = F.col("_before") + (F.col("c") + 1) / 2.0
    levels = ranked.withColumn("u", F.when(F.col("n") == 1, F.lit(0.5)).otherwise(
        (mean_rank - 1.0) / (F.col("n") - 1)))
    return levels, sizes


def feature_repair(scored: DataFrame, lams: Sequence[float] = REPAIR_LEVELS) -> DataFrame:
    """Repair of the first feature toward the cross-group median quantile function.

    Exact: ranks come from running counts over each group's distinct values;
    each group's quantile at another group's levels is read from its order
    statistics by an equi-join on position, so no group is ever gathered
    into one array or one task.
    """
    rows = _first_feature(scored)
    levels, sizes = _rank_levels(rows)
    # Order statistics: position i of group g holds its i-th smallest value, and beside it
    # the one at i + 1 (the largest value has itself), so one lookup is enough to interpolate.
    above = F.when(F.col("pos") < F.col("cum_c"), F.col("v")).otherwise(F.coalesce("next_x", "v"))
    order_stats = levels.select(
        "model_id", F.col("group").alias("g"), F.col("x").alias("v"), "next_x", "cum_c",
        F.explode(F.sequence(F.col("_before") + 1, F.col("cum_c"))).alias("pos")).select(
        "model_id", "g", "pos", "v", above.alias("above"))
    others = sizes.select("model_id", F.col("group").alias("g"), F.col("n").alias("n_g"))
    h = (F.col("n_g") - 1) * F.col("u")
    asks = levels.select("model_id", "group", "x", "u").join(others, "model_id").select(
        "model_id", "group", "x", "g", (F.floor(h) + 1).alias("pos"), (h - F.floor(h)).alias("_frac"))
    q = F.col("v") + F.col("_frac") * (F.col("above") - F.col("v"))
    med = (asks.join(order_stats, ["model_id", "g", "pos"])
           .groupBy("model_id", "group", "x").agg(_median(F.collect_list(q)).alias("m")))
    return _repair_levels(rows.join(med, ["model_id", "group", "x"]), lams)


def feature_repair_approx(scored: DataFrame, lams: Sequence[float] = REPAIR_LEVELS,
                          grid: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """The same repair with each group's quantile function from a bounded summary.

    Levels u are exact mean ranks from distributed running sums over distinct values (no
    group is gathered).  Each group's quantile function is read from ``grid + 1``
    approximate quantiles, whatever the group's size.  The median over groups is taken
    once per distinct value and joined back to the rows.
    """
    rows = _first_feature(scored)
    keys = ["model_id", "group"]
    levels, sizes = _rank_levels(rows)
    curves = rows.groupBy(*keys).agg(
        F.percentile_approx("x", quantile_grid(grid), accuracy).alias("qs"), F.count("*").alias("n"))
    per_model = curves.groupBy("model_id").agg(F.collect_list(F.struct("qs", "n")).alias("all_qs"))
    m = _median(F.transform("all_qs", lambda g: grid_quantile(g["qs"], g["n"], F.col("u"))))
    medians = levels.select(*keys, "x", "u").join(per_model, "model_id").select(
        *keys, "x", m.alias("m"))
    return _repair_levels(rows.join(medians, keys + ["x"]), lams)


# ---------------------------------------------------------------- losses

def _design(scored: DataFrame, n_features: int) -> DataFrame:
    """Rows with a label and every feature present, features as f1..fk."""
    feats = [F.try_element_at("features", F.lit(i + 1)).alias(f"f{i + 1}")
             for i in range(n_features)]
    out = scored.select("model_id", "group", F.col("label").cast("double").alias("y"), *feats)
    cond = F.col("y").isNotNull()
    for i in range(n_features):
        cond = cond & F.col(f"f{i + 1}").isNotNull()
    return out.filter(cond)


def _linear(beta: Sequence[float] | Column, n_features: int) -> Column:
    if isinstance(beta, Column):
        z = beta.getItem(0)
        for i in range(n_features):
            z = z + beta.getItem(i + 1) * F.col(f"f{i + 1}")
        return z
    z = F.lit(float(beta[0]))
    for i in range(n_features):
        z = z + float(beta[i + 1]) * F.col(f"f{i + 1}")
    return z


def _row_nll(z: Column) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)) with p = sigmoid(z), without overflow."""
    return F.col("y") * softplus(-z) + (1.0 - F.col("y")) * softplus(z)


def logistic_loss(scored: DataFrame, beta: Sequence[float] = DEFAULT_BETA) -> DataFrame:
    k = len(beta) - 1
    d = _design(scored, k)
    return d.groupBy("model_id").agg(F.count("*").alias("n"),
                                     F.sum(_row_nll(_linear(beta, k))).alias("nll"))


def _gap_parts(z: Column, groups: tuple[str, str]) -> list[Column]:
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    out = []
    for g in groups:
        sel = (F.col("group") == g) & (F.col("y") == 1.0)
        out += [F.sum(F.when(sel, p)).alias(f"_sp_{g}"), F.count_if(sel).alias(f"_np_{g}")]
    return out


def _gap(groups: tuple[str, str]) -> Column:
    a, b = groups
    ma = F.try_divide(F.col(f"_sp_{a}"), F.col(f"_np_{a}"))
    mb = F.try_divide(F.col(f"_sp_{b}"), F.col(f"_np_{b}"))
    return ma - mb


def fair_penalized_loss(scored: DataFrame, beta: Sequence[float] = DEFAULT_BETA, lam: float = 1.0,
                        groups: tuple[str, str] = ("female", "male")) -> DataFrame:
    """nll + lam ln|gap|; a zero gap gives -inf, a missing one a null loss."""
    k = len(beta) - 1
    d = _design(scored, k).filter(F.col("group").isNotNull())
    z = _linear(beta, k)
    agg = d.groupBy("model_id").agg(F.sum(_row_nll(z)).alias("nll"), *_gap_parts(z, groups))
    gap = _gap(groups)
    loss = (F.when(gap.isNull(), F.lit(None).cast("double"))
            .when(gap == 0, F.lit(NEG_INF))
            .otherwise(F.col("nll") + lam * F.log(F.abs(gap))))
    return agg.select("model_id", "nll", gap.alias("gap"), loss.alias("loss"))


def fair_objective(design: DataFrame, coefs: DataFrame, lam: float,
                   groups: tuple[str, str], k: int) -> DataFrame:
    """J = nll + lam n gap^2 per model at the coefficients in ``coefs`` (model_id, coef)."""
    z = _linear(F.col("coef"), k)
    agg = (design.join(F.broadcast(coefs), "model_id").groupBy("model_id")
           .agg(F.count("*").alias("n"), F.sum(_row_nll(z)).alias("nll"), *_gap_parts(z, groups)))
    gap = F.coalesce(_gap(groups), F.lit(0.0))
    return agg.select("model_id", (F.col("nll") + lam * F.col("n") * gap * gap).alias("objective"))


def _derivatives(design: DataFrame, coefs: DataFrame, groups: tuple[str, str],
                 k: int) -> dict[str, dict]:
    """Per model: n, gradient and Hessian of the nll, and the gap's parts."""
    xs = [F.lit(1.0)] + [F.col(f"f{i + 1}") for i in range(k)]
    z = _linear(F.col("coef"), k)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    w = p * (1.0 - p)
    aggs = [F.count("*").alias("n"), F.sum(_row_nll(z)).alias("nll")]
    aggs += [F.sum((p - F.col("y")) * xs[i]).alias(f"g{i}") for i in range(k + 1)]
    aggs += [F.sum(w * xs[i] * xs[j]).alias(f"h{i}_{j}")
             for i in range(k + 1) for j in range(i, k + 1)]
    for g in groups:
        sel = (F.col("group") == g) & (F.col("y") == 1.0)
        aggs += [F.count_if(sel).alias(f"c_{g}"), F.sum(F.when(sel, p)).alias(f"s_{g}")]
        aggs += [F.sum(F.when(sel, w * xs[i])).alias(f"d_{g}_{i}") for i in range(k + 1)]
    rows = design.join(F.broadcast(coefs), "model_id").groupBy("model_id").agg(*aggs).collect()
    return {r["model_id"]: r.asDict() for r in rows}


def fit_fair_logistic(scored: DataFrame, lam: float = 1.0,
                      groups: tuple[str, str] = ("female", "male"), n_features: int = 4,
                      max_iter: int = 50, tol: float = 1e-10, ridge: float = 1e-9) -> DataFrame:
    """Per model, coefficients minimising nll + lam n gap^2, by damped Gauss-Newton.

    Each iteration is one distributed aggregate of the gradient and Hessian
    per model and one that evaluates the objective at several step lengths;
    only the coefficients (k + 1 numbers per model) come back to the driver.
    The design table is checkpointed once so that the iterations re-read it.
    """
    spark = scored.sparkSession
    k = n_features
    design = _design(scored, k).filter(F.col("group").isNotNull()).select(
        "model_id", "group", "y", *[f"f{i + 1}" for i in range(k)])
    design = cut_lineage(design)
    models = [r[0] for r in design.select("model_id").distinct().collect()]
    beta = {m: np.zeros(k + 1) for m in models}
    steps = [1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.0]
    a, b = groups

    def coef_frame(cands):
        rows = [(m, j, [float(v) for v in c]) for m, lst in cands.items() for j, c in enumerate(lst)]
        return spark.createDataFrame(rows, "model_id string, cand int, coef array<double>")

    active = set(models)
    for _ in range(max_iter):
        if not active:
            break
        stats = _derivatives(design, coef_frame({m: [beta[m]] for m in active})
                             .drop("cand"), groups, k)
        cands = {}
        for m in list(active):
            s = stats[m]
            n = s["n"]
            grad = np.array([s[f"g{i}"] for i in range(k + 1)])
            hess = np.zeros((k + 1, k + 1))
            for i in range(k + 1):
                for j in range(i, k + 1):
                    hess[i, j] = hess[j, i] = s[f"h{i}_{j}"]
            if s[f"c_{a}"] and s[f"c_{b}"]:
                gap = s[f"s_{a}"] / s[f"c_{a}"] - s[f"s_{b}"] / s[f"c_{b}"]
                dgap = np.array([(s[f"d_{a}_{i}"] or 0.0) / s[f"c_{a}"]
                                 - (s[f"d_{b}_{i}"] or 0.0) / s[f"c_{b}"] for i in range(k + 1)])
                grad = grad + 2.0 * lam * n * gap * dgap
                hess = hess + 2.0 * lam * n * np.outer(dgap, dgap)
            hess = hess + ridge * np.eye(k + 1)
            direction = -np.linalg.solve(hess, grad)
            cands[m] = [beta[m] + t * direction for t in steps]
        frame = coef_frame(cands)
        objs = _objectives_by_candidate(design, frame, lam, groups, k)
        for m in list(active):
            vals = objs[m]
            best = min(range(len(steps)), key=lambda j: (vals[j], j))
            old = vals[len(steps) - 1]
            beta[m] = cands[m][best]
            if old - vals[best] <= tol * max(1.0, abs(old)):
                active.discard(m)
    final = coef_frame({m: [beta[m]] for m in models}).drop("cand")
    return (final.join(fair_objective(design, final, lam, groups, k), "model_id")
            .select("model_id", "coef", "objective"))


def _objectives_by_candidate(design: DataFrame, frame: DataFrame, lam: float,
                             groups: tuple[str, str], k: int) -> dict[str, list[float]]:
    """Objective of every candidate coefficient vector, in one pass over the design."""
    z = _linear(F.col("coef"), k)
    agg = (design.join(F.broadcast(frame), "model_id").groupBy("model_id", "cand")
           .agg(F.count("*").alias("n"), F.sum(_row_nll(z)).alias("nll"), *_gap_parts(z, groups)))
    gap = F.coalesce(_gap(groups), F.lit(0.0))
    rows = agg.select("model_id", "cand",
                      (F.col("nll") + lam * F.col("n") * gap * gap).alias("j")).collect()
    out: dict[str, list[float]] = {}
    for r in sorted(rows, key=lambda r: (r["model_id"], r["cand"])):
        out.setdefault(r["model_id"], []).append(r["j"])
    return out
