"""Model monitoring: rolling KPIs over a model's daily rows, a composite risk
score and level, subgroup false-positive-rate gaps, an alert feed and the
dashboard's per-series report.

Every window is partitioned by series (or by series and day), so the work
spreads over as many tasks as there are deployed models and each window
holds one series' days.  Frames count rows, not days, and start after any
date filter, as a dashboard slicing its row array would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions import finite_or_null, half_up_percent

MEASURES = ["observed", "latent", "low", "high", "anomaly_prob", "drift", "gap"]

# Risk profiles: (watch, warning, action) cut-offs and the subgroup gap limit.
PROFILES = {
    "conservative": ((0.72, 0.83, 0.92), 0.085),
    "balanced": ((0.62, 0.75, 0.88), 0.072),
    "sensitive": ((0.56, 0.68, 0.80), 0.06),
}
DEFAULT_PROFILE = "balanced"
# Whose false-positive-rate gap a review looks at.
FOCUSES = ("all", "female", "male", "age_lt_65", "age_65_plus")

# Review horizon by level.
REVIEW = {"Normal": "72h", "Watch": "48h", "Warning": "24h", "Action": "now"}
# Means over the frame above these limits are flagged; the gap's limit comes with the profile.
ANOMALY_LIMIT, DRIFT_LIMIT = 0.8, 0.6
# Alert reasons: the subgroup gap is over its limit, or it is not.
GAP_REASON = "error rates differ between subgroups"
PLAIN_REASON = "unusual counts or drifting inputs"


def profile(name: str = DEFAULT_PROFILE) -> tuple[tuple[float, float, float], float]:
    cuts, limit = PROFILES[name]
    return cuts, (limit if limit else 0.001)


def clean_daily(daily: DataFrame) -> DataFrame:
    """One row per (series, date), NaN measures as null.

    Copies of a day resolve to a fixed one: the copy with the largest hash of
    its values, so the choice does not depend on the partitioning.
    """
    measures = {c: finite_or_null(F.col(c)) for c in MEASURES}
    typed = daily.withColumns(measures)
    pick = F.xxhash64(*[F.col(c) for c in MEASURES], F.to_json(F.col("subgroup")))
    return (typed.groupBy("series", "date")
            .agg(F.max_by(F.struct(*MEASURES, "subgroup"), pick).alias("r"))
            .select("series", "date", "r.*"))


def composite_risk(anomaly: Column, drift: Column, gap: Column, limit: float) -> Column:
    """.5 anomaly + .35 drift + .15 min(1, gap / limit); null if any input is null."""
    raw = 0.5 * anomaly + 0.35 * drift + 0.15 * F.least(F.lit(1.0), gap / F.lit(limit))
    return F.when(anomaly.isNull() | drift.isNull() | gap.isNull(),
                  F.lit(None).cast("double")).otherwise(raw)


def risk_level(score: Column, cuts: tuple[float, float, float]) -> Column:
    watch, warning, action = cuts
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= action, "Action").when(score >= warning, "Warning")
            .when(score >= watch, "Watch").otherwise("Normal"))


def rolling_kpis(daily: DataFrame, profile_name: str = DEFAULT_PROFILE, frame: int = 7,
                 history: int = 21) -> DataFrame:
    """Seven-row means, composite risk and level, trend shift and dispersion."""
    cuts, limit = profile(profile_name)
    order = Window.partitionBy("series").orderBy("date")
    w = order.rowsBetween(-(frame - 1), 0)
    before = order.rowsBetween(-(frame + history - 1), -frame)
    m21 = F.coalesce(F.avg("observed").over(before), F.lit(0.0))
    kpis = daily.select(
        "series", "date",
        F.avg("anomaly_prob").over(w).alias("anomaly7"),
        F.avg("drift").over(w).alias("drift7"),
        F.avg("gap").over(w).alias("gap7"),
        (100.0 * (F.avg("observed").over(w) / F.greatest(F.lit(1.0), m21) - 1.0))
        .alias("trend_shift"),
        F.avg(F.abs(F.col("observed") - F.col("latent"))).over(w).alias("dispersion"))
    comp = composite_risk(F.col("anomaly7"), F.col("drift7"), F.col("gap7"), limit)
    return (kpis.withColumn("composite", comp)
            .withColumn("level", risk_level(F.col("composite"), cuts))
            .select("series", "date", "anomaly7", "drift7", "gap7", "composite", "level",
                    "trend_shift", "dispersion"))


def subgroup_gaps(daily: DataFrame) -> DataFrame:
    """One row per subgroup present in the day's map, with its FPR gap from the
    unweighted mean over that day's subgroups."""
    long = daily.select("series", "date", F.explode("subgroup").alias("subgroup", "m"))
    long = long.select("series", "date", "subgroup",
                       finite_or_null(F.col("m.fpr")).alias("fpr"),
                       finite_or_null(F.col("m.tpr")).alias("tpr"),
                       finite_or_null(F.col("m.cal")).alias("cal"))
    mean = F.avg("fpr").over(Window.partitionBy("series", "date"))
    return (long.withColumn("mean_fpr", mean)
            .withColumn("gap", F.abs(F.col("fpr") - F.col("mean_fpr"))))


def subgroup_status(gaps: DataFrame, limit: float = 0.072) -> DataFrame:
    """The subgroup rows of each series' latest day with a map, flagged against ``limit``."""
    latest = F.max("date").over(Window.partitionBy("series"))
    return (gaps.withColumn("_latest", latest).filter(F.col("date") == F.col("_latest"))
            .select("series", "date", "subgroup", "cal", "fpr", "tpr", "gap",
                    F.when(F.col("gap") > limit, "Breach").otherwise("OK").alias("status")))


def alert_feed(daily: DataFrame, profile_name: str = DEFAULT_PROFILE, window_rows: int = 28,
               k: int = 8) -> DataFrame:
    """The ``k`` newest non-normal days among each series' last ``window_rows`` rows."""
    cuts, limit = profile(profile_name)
    newest = Window.partitionBy("series").orderBy(F.desc("date"))
    recent = daily.withColumn("_age", F.row_number().over(newest)).filter(
        F.col("_age") <= window_rows)
    score = composite_risk(F.col("anomaly_prob"), F.col("drift"), F.col("gap"), limit)
    scored = (recent.withColumn("score", score)
              .withColumn("level", risk_level(F.col("score"), cuts))
              .filter(F.col("level").isNotNull() & (F.col("level") != "Normal")))
    gap_reason = F.col("gap") > limit
    return (scored.withColumn("rank", F.row_number().over(newest)).filter(F.col("rank") <= k)
            .select("series", "rank", "date", "score", "level",
                    half_up_percent(F.col("score")).alias("percent"),
                    gap_reason.alias("gap_reason"),
                    F.when(gap_reason, GAP_REASON).otherwise(PLAIN_REASON).alias("reason")))


def calendar_months(day: Column) -> Column:
    """The month of ``day`` as an array of one date range."""
    return F.array(F.struct(F.trunc(day, "month").alias("start"), F.last_day(day).alias("end")))


def given_ranges(day: Column, ranges: Sequence[tuple[dt.date, dt.date]]) -> Column:
    """Those of ``ranges``, first and last day included, that hold ``day``."""
    pairs = F.array(*[F.struct(F.lit(a).alias("start"), F.lit(b).alias("end")) for a, b in ranges])
    return F.filter(pairs, lambda r: (day >= r["start"]) & (day <= r["end"]))


def focus_gap(focus: str) -> Column:
    """The day's gap for a focus: the overall gap, or one subgroup's distance from the
    mean false positive rate of the day's subgroups (null if it is absent)."""
    if focus == "all":
        return F.col("gap")
    rates = F.filter(F.transform(F.map_values("subgroup"), lambda m: finite_or_null(m["fpr"])),
                     lambda x: x.isNotNull())
    mean = F.try_divide(F.aggregate(rates, F.lit(0.0), lambda a, x: a + x), F.size(rates))
    return F.abs(finite_or_null(F.try_element_at("subgroup", F.lit(focus))["fpr"]) - mean)


def review(daily: DataFrame, ranges: Column, frame: int = 7, history: int = 21) -> DataFrame:
    """Latest KPIs and alert count of every series and date range, for each risk profile
    and subgroup focus.

    ``ranges`` gives each row's date ranges as an array of ``start`` and ``end``.  Rows
    outside a range count for none of its figures.  Rows are aggregated once; profiles and
    focuses only multiply the result.
    """
    newest = Window.partitionBy("series", "start_date", "end_date").orderBy(F.desc("date"))
    rows = (daily.withColumn("_r", F.explode(ranges))
            .withColumns({"start_date": F.col("_r.start"), "end_date": F.col("_r.end")})
            .withColumns({f"_gap_{f}": focus_gap(f) for f in FOCUSES})
            .withColumn("_age", F.row_number().over(newest))
            .where(F.col("_age") <= frame + history))

    def latest(column: str) -> Column:
        return F.avg(F.when(F.col("_age") <= frame, F.col(column)))

    def alerts(name: str, focus: str) -> Column:
        cuts, limit = profile(name)
        own = composite_risk(F.col("anomaly_prob"), F.col("drift"), F.col(f"_gap_{focus}"), limit)
        return F.count_if(own >= cuts[0])

    pairs = [(name, focus) for name in PROFILES for focus in FOCUSES]
    before = F.coalesce(F.avg(F.when(F.col("_age") > frame, F.col("observed"))), F.lit(0.0))
    kpis = rows.groupBy("series", "start_date", "end_date").agg(
        latest("anomaly_prob").alias("anomaly7"), latest("drift").alias("drift7"),
        (100.0 * (latest("observed") / F.greatest(F.lit(1.0), before) - 1.0)).alias("trend_shift"),
        *[latest(f"_gap_{f}").alias(f"_gap7_{f}") for f in FOCUSES],
        *[alerts(*p).alias("_alerts_" + "_".join(p)) for p in pairs])

    def view(name: str, focus: str) -> Column:
        cuts, limit = profile(name)
        gap7 = F.col(f"_gap7_{focus}")
        risk = composite_risk(F.col("anomaly7"), F.col("drift7"), gap7, limit)
        return F.struct(F.lit(name).alias("profile"), F.lit(focus).alias("focus"), gap7.alias("gap7"),
                        risk.alias("composite"), risk_level(risk, cuts).alias("level"),
                        F.col(f"_alerts_{name}_{focus}").alias("alerts"))

    return kpis.withColumn("v", F.explode(F.array(*[view(*p) for p in pairs]))).select(
        "series", "start_date", "end_date", "v.profile", "v.focus", "anomaly7", "drift7", "v.gap7",
        "v.composite", "v.level", "trend_shift", "v.alerts")


def _excess(name: str, value: Column, limit: float) -> Column:
    """How far ``value`` is above its limit, as text; null if it is not."""
    percent = F.floor(100.0 * (value / limit - 1.0) + 0.5).cast("string")
    return F.when(value > limit, F.concat(F.lit(f"{name} "), percent, F.lit("% over its limit")))


def monitor_report(kpis: DataFrame, profile_name: str = DEFAULT_PROFILE) -> DataFrame:
    """Each series' KPI row on its latest date, with flags, confidence and text.

    ``action`` says when to look again, ``runbook`` which measures are over their limits
    and by how much.  Both start with the level.
    """
    _, limit = profile(profile_name)
    latest = Window.partitionBy("series").orderBy(F.desc("date"))
    last = kpis.withColumn("_r", F.row_number().over(latest)).filter(F.col("_r") == 1)
    conf = (F.when(F.col("composite") > 0.86, "High").when(F.col("composite") > 0.7, "Moderate")
            .otherwise("Low"))
    review = F.create_map(*[F.lit(x) for pair in REVIEW.items() for x in pair])[F.col("level")]
    measures = [("anomaly", F.col("anomaly7"), ANOMALY_LIMIT), ("drift", F.col("drift7"), DRIFT_LIMIT),
                ("subgroup gap", F.col("gap7"), limit)]
    over = F.concat_ws(", ", *[_excess(*m) for m in measures])
    return last.select(
        "series", "date", "composite", "level", review.alias("review"),
        *[(value > cut).alias(f"{name.split()[-1]}_flag") for name, value, cut in
          (measures[1], measures[2], measures[0])],
        conf.alias("confidence"), "trend_shift", "dispersion",
        F.concat("level", F.lit(": next review "), review).alias("action"),
        F.concat("level", F.lit(": "), F.when(over == "", "no measure over its limit").otherwise(over))
        .alias("runbook"))


def classifier_daily_metrics(scored: DataFrame) -> DataFrame:
    """Per model, score date and group: rows, FPR, TPR and the least-squares slope
    of label on score (null with fewer than two distinct scores)."""
    kept = scored.filter(F.col("group").isNotNull() & F.col("label").isNotNull()
                         & F.col("score").isNotNull())
    label = F.col("label").cast("double")
    pred = F.col("predicted").cast("double")
    agg = kept.groupBy("model_id", "score_date", "group").agg(
        F.count("*").alias("n"),
        F.avg(F.when(F.col("label") == 0, pred)).alias("fpr"),
        F.avg(F.when(F.col("label") == 1, pred)).alias("tpr"),
        F.covar_pop(label, F.col("score")).alias("_cov"),
        F.var_pop("score").alias("_var"),
        F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    slope = F.when(F.col("_hi") > F.col("_lo"), F.col("_cov") / F.col("_var"))
    return agg.select("model_id", "score_date", "group", "n", "fpr", "tpr",
                      slope.alias("cal_slope"))
