"""Model monitoring jobs over the daily model table and the classifier scores."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import monitoring as mon
from fieldlens.sources import read_table
from fieldlens.sources.writers import write_json


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.clean_daily(read_table(spark, data_dir, "monitor_daily"))


def monitor_kpis(spark: SparkSession, data_dir: str, profile: str = mon.DEFAULT_PROFILE) -> DataFrame:
    """Rolling seven-row KPIs and risk level per series and day."""
    return mon.rolling_kpis(_daily(spark, data_dir), profile)


def subgroup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subgroup's FPR gap from the day's subgroup mean."""
    return mon.subgroup_gaps(_daily(spark, data_dir)).select(
        "series", "date", "subgroup", "fpr", "tpr", "cal", "mean_fpr", "gap")


def subgroup_status(spark: SparkSession, data_dir: str, limit: float = 0.072) -> DataFrame:
    """Subgroup table of each series' latest day, with breaches flagged."""
    return mon.subgroup_status(mon.subgroup_gaps(_daily(spark, data_dir)), limit)


def alert_feed(spark: SparkSession, data_dir: str, profile: str = mon.DEFAULT_PROFILE) -> DataFrame:
    """Newest non-normal days among each series' last 28 rows."""
    return mon.alert_feed(_daily(spark, data_dir), profile)


def monitor_report(spark: SparkSession, data_dir: str,
                   profile: str = mon.DEFAULT_PROFILE) -> DataFrame:
    """Per series on its latest day: KPIs, flags, confidence and text."""
    return mon.monitor_report(mon.rolling_kpis(_daily(spark, data_dir), profile), profile)


def monitor_review(spark: SparkSession, data_dir: str,
                   ranges: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Review of every series for date ranges (default: calendar months), by risk profile and
    subgroup focus."""
    day = F.col("date")
    chosen = mon.given_ranges(day, ranges) if ranges else mon.calendar_months(day)
    return mon.review(_daily(spark, data_dir), chosen)


def write_monitoring(spark: SparkSession, data_dir: str, out_dir: str,
                     profile: str = mon.DEFAULT_PROFILE) -> None:
    """Write the report, the alert feed and the subgroup table."""
    daily = _daily(spark, data_dir).persist()
    write_json(mon.monitor_report(mon.rolling_kpis(daily, profile), profile), f"{out_dir}/report")
    write_json(mon.alert_feed(daily, profile), f"{out_dir}/alerts")
    _, limit = mon.profile(profile)
    write_json(mon.subgroup_status(mon.subgroup_gaps(daily), limit), f"{out_dir}/subgroups")
    daily.unpersist()


def subgroup_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPR, TPR and calibration slope per model, score date and group."""
    return mon.classifier_daily_metrics(read_table(spark, data_dir, "scored"))


# ---------------------------------------------------------------- DuckDB oracles

def _fin(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"


DAILY_CTE = f"""
d AS (SELECT DISTINCT ON (series, date) series, date,
        {_fin('observed')} AS observed, {_fin('latent')} AS latent,
        {_fin('anomaly_prob')} AS anomaly_prob, {_fin('drift')} AS drift, {_fin('gap')} AS gap,
        subgroup
      FROM monitor_daily ORDER BY series, date)
"""

_LEVEL = """CASE WHEN {s} IS NULL THEN NULL WHEN {s} >= 0.88 THEN 'Action'
     WHEN {s} >= 0.75 THEN 'Warning' WHEN {s} >= 0.62 THEN 'Watch' ELSE 'Normal' END"""
_COMP = ("CASE WHEN {a} IS NULL OR {d} IS NULL OR {g} IS NULL THEN NULL "
         "ELSE 0.5 * {a} + 0.35 * {d} + 0.15 * least(1.0, {g} / 0.072) END")

KPI_CTE = DAILY_CTE + f""",
k AS (SELECT series, date,
        avg(anomaly_prob) OVER w AS anomaly7, avg(drift) OVER w AS drift7, avg(gap) OVER w AS gap7,
        100 * (avg(observed) OVER w / greatest(1.0, coalesce(avg(observed) OVER b, 0)) - 1)
          AS trend_shift,
        avg(abs(observed - latent)) OVER w AS dispersion
      FROM d
      WINDOW w AS (PARTITION BY series ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
             b AS (PARTITION BY series ORDER BY date ROWS BETWEEN 27 PRECEDING AND 7 PRECEDING)),
kc AS (SELECT *, {_COMP.format(a='anomaly7', d='drift7', g='gap7')} AS composite FROM k),
kpis AS (SELECT series, date, anomaly7, drift7, gap7, composite,
                {_LEVEL.format(s='composite')} AS level, trend_shift, dispersion FROM kc)
"""

MONITOR_KPIS_SQL = "WITH " + KPI_CTE + "SELECT * FROM kpis"

GAPS_CTE = DAILY_CTE + f""",
long AS (SELECT series, date, e.key AS subgroup, {_fin('e.value.fpr')} AS fpr,
                {_fin('e.value.tpr')} AS tpr, {_fin('e.value.cal')} AS cal
         FROM (SELECT series, date, unnest(map_entries(subgroup)) AS e FROM d)),
gaps AS (SELECT *, avg(fpr) OVER (PARTITION BY series, date) AS mean_fpr FROM long)
"""

SUBGROUP_GAPS_SQL = "WITH " + GAPS_CTE + """
SELECT series, date, subgroup, fpr, tpr, cal, mean_fpr, abs(fpr - mean_fpr) AS gap FROM gaps"""

SUBGROUP_STATUS_SQL = "WITH " + GAPS_CTE + """
SELECT series, date, subgroup, cal, fpr, tpr, abs(fpr - mean_fpr) AS gap,
       CASE WHEN abs(fpr - mean_fpr) > 0.072 THEN 'Breach' ELSE 'OK' END AS status
FROM gaps QUALIFY date = max(date) OVER (PARTITION BY series)"""

ALERT_FEED_SQL = "WITH " + DAILY_CTE + f""",
recent AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY series ORDER BY date DESC) <= 28),
s AS (SELECT *, {_COMP.format(a='anomaly_prob', d='drift', g='gap')} AS score FROM recent),
l AS (SELECT *, {_LEVEL.format(s='score')} AS level FROM s),
a AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY date DESC) AS rank
      FROM l WHERE level IS NOT NULL AND level <> 'Normal')
SELECT series, CAST(rank AS INTEGER) AS rank, date, score, level,
       CAST(floor(100 * score + 0.5) AS INTEGER) AS percent, gap > 0.072 AS gap_reason,
       CASE WHEN gap > 0.072 THEN '{mon.GAP_REASON}' ELSE '{mon.PLAIN_REASON}' END AS reason
FROM a WHERE rank <= 8"""


_REVIEW = "CASE level " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mon.REVIEW.items()) + " END"
_OVER = "concat_ws(', ', " + ", ".join(
    f"CASE WHEN {c} > {cut} THEN '{name} ' || CAST(floor(100.0 * ({c} / {cut} - 1.0) + 0.5) AS BIGINT) "
    "|| '% over its limit' END" for name, c, cut in (
        ("anomaly", "anomaly7", 0.8), ("drift", "drift7", 0.6), ("subgroup gap", "gap7", 0.072))) + ")"

MONITOR_REPORT_SQL = "WITH " + KPI_CTE + f"""
SELECT series, date, composite, level, {_REVIEW} AS review,
       drift7 > 0.6 AS drift_flag, gap7 > 0.072 AS gap_flag, anomaly7 > 0.8 AS anomaly_flag,
       CASE WHEN composite > 0.86 THEN 'High' WHEN composite > 0.7 THEN 'Moderate' ELSE 'Low' END
         AS confidence,
       trend_shift, dispersion, level || ': next review ' || {_REVIEW} AS action,
       level || ': ' || coalesce(nullif({_OVER}, ''), 'no measure over its limit') AS runbook
FROM kpis QUALIFY row_number() OVER (PARTITION BY series ORDER BY date DESC) = 1"""

_PROFILE_ROWS = ", ".join(f"('{name}', {', '.join(map(str, cuts))}, {limit})"
                          for name, (cuts, limit) in mon.PROFILES.items())

# Calendar months, every risk profile and every subgroup focus.
MONITOR_REVIEW_SQL = "WITH " + GAPS_CTE + f""",
p(profile, watch, warning, action, lim) AS (VALUES {_PROFILE_ROWS}),
f(focus) AS (VALUES {", ".join(f"('{x}')" for x in mon.FOCUSES)}),
r AS (SELECT d.*, CAST(date_trunc('month', date) AS DATE) AS start_date, last_day(date) AS end_date,
             row_number() OVER (PARTITION BY series, date_trunc('month', date) ORDER BY date DESC) AS age
      FROM d),
x AS (SELECT r.*, focus, CASE WHEN focus = 'all' THEN r.gap ELSE abs(g.fpr - g.mean_fpr) END AS fgap
      FROM r CROSS JOIN f LEFT JOIN gaps g
      ON g.series = r.series AND g.date = r.date AND g.subgroup = focus),
a AS (SELECT series, start_date, end_date, profile, focus, watch, warning, action, lim,
             avg(anomaly_prob) FILTER (age <= 7) AS anomaly7, avg(drift) FILTER (age <= 7) AS drift7,
             avg(fgap) FILTER (age <= 7) AS gap7,
             100 * (avg(observed) FILTER (age <= 7) / greatest(1.0, coalesce(
                 avg(observed) FILTER (age BETWEEN 8 AND 28), 0)) - 1) AS trend_shift,
             count(*) FILTER (age <= 28 AND fgap IS NOT NULL AND
                 0.5 * anomaly_prob + 0.35 * drift + 0.15 * least(1.0, fgap / lim) >= watch) AS alerts
      FROM x CROSS JOIN p GROUP BY ALL),
c AS (SELECT *, CASE WHEN gap7 IS NOT NULL THEN
             0.5 * anomaly7 + 0.35 * drift7 + 0.15 * least(1.0, gap7 / lim) END AS composite FROM a)
SELECT series, start_date, end_date, profile, focus, anomaly7, drift7, gap7, composite,
       CASE WHEN composite IS NULL THEN NULL WHEN composite >= action THEN 'Action'
            WHEN composite >= warning THEN 'Warning' WHEN composite >= watch THEN 'Watch'
            ELSE 'Normal' END AS level, trend_shift, alerts
FROM c"""

SUBGROUP_DAILY_METRICS_SQL = """
WITH s AS (SELECT * FROM scored WHERE "group" IS NOT NULL AND label IS NOT NULL
           AND score IS NOT NULL)
SELECT model_id, score_date, "group", count(*) AS n,
       avg(CASE WHEN label = 0 THEN predicted END) AS fpr,
       avg(CASE WHEN label = 1 THEN predicted END) AS tpr,
       CASE WHEN max(score) > min(score) THEN covar_pop(label, score) / var_pop(score) END
         AS cal_slope
FROM s GROUP BY model_id, score_date, "group\""""
