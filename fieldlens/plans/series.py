"""Count-series jobs: daily case counts, saved posterior summaries of fits,
fitted days beside observed counts, and the weekly district panel."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators import baselines as bl
from fieldlens.operators import counts as cnt
from fieldlens.operators import prospective as pr
from fieldlens.operators import summaries as sm
from fieldlens.operators import surveillance as sv
from fieldlens.sources import read_table
from fieldlens.sources.writers import with_prefix_partition, write_json, write_parquet


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.distinct_summary(read_table(spark, data_dir, "posterior_summary"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "case_events")
    return cnt.daily_counts(cnt.resolved_events(events, cnt.COUNT_COLUMNS)["events"])


def daily_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense zero-filled daily counts per zip and syndrome."""
    return _counts(spark, data_dir)


def counts_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases of every zip as known on each day, beside the final totals."""
    return cnt.counts_as_reported(read_table(spark, data_dir, "case_events"))


def fit_baselines(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Expected daily counts, bands and recent shocks for every zip (all syndromes)."""
    return bl.fit_baselines(cnt.zip_daily(_counts(spark, data_dir)), **params)


def prospective_runs(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """What was known about every zip on every day: one run per zip and as-of date."""
    return pr.prospective_runs(cnt.zip_daily(_counts(spark, data_dir)), cnt.SPAN_START, cnt.SPAN_END,
                               **params)


def baseline_alerts(spark: SparkSession, data_dir: str, report_days: int = 7, **params) -> DataFrame:
    """The signal of every prospective run per zip and as-of date, with city and county.

    Turns the runs into the alert view a surveillance panel shows: the largest recent shock
    probability, its day and multiplier, observed against baseline counts and an alert class.
    A run looks at several days, so each day's cut-off is raised: an ordinary run is on alert
    no more often than one ordinary day would be.
    """
    runs = prospective_runs(spark, data_dir, report_days=report_days, **params)
    dim = sv.zip_dimension(read_table(spark, data_dir, "regions"))
    return sv.enrich_regions(bl.run_alerts(runs, bl.cut_for_days(report_days)), dim).select(
        "zip", "as_of", "max_pr_shock_gt0", "peak_date", "peak_shock", "observed", "baseline",
        "days_above_band", "alert_class", "major_city", "county")


def write_daily_counts(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the counts partitioned by zip prefix, and the quarantined versions."""
    resolved = cnt.resolved_events(read_table(spark, data_dir, "case_events"))
    counts = with_prefix_partition(cnt.daily_counts(resolved["events"]), "zip")
    write_parquet(counts, f"{out_dir}/daily_counts", partition_by=["zip_prefix"])
    write_parquet(resolved["quarantine"], f"{out_dir}/quarantine")


def fitted_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted means and bands beside the observed daily count."""
    return cnt.fitted_vs_observed(read_table(spark, data_dir, "fitted_days"),
                                  cnt.zip_daily(_counts(spark, data_dir)))


def decode_shocks(spark: SparkSession, data_dir: str, origin: _dt.date = sm.DEFAULT_ORIGIN,
                  since: _dt.date = sm.DEFAULT_ORIGIN) -> DataFrame:
    """Daily shock multipliers of every saved fit."""
    return sm.decode_shocks(_summary(spark, data_dir), origin, since)


def flag_shocks(spark: SparkSession, data_dir: str, band: float = 0.1) -> DataFrame:
    """Decoded shocks flagged outside the band around one."""
    return sm.flag_shocks(sm.decode_shocks(_summary(spark, data_dir)), band)


def decode_changepoints(spark: SparkSession, data_dir: str,
                        origin: _dt.date = sm.DEFAULT_ORIGIN) -> DataFrame:
    """Change-point dates and bounds of every saved fit."""
    return sm.decode_changepoints(_summary(spark, data_dir), origin)


def select_changepoint(spark: SparkSession, data_dir: str,
                       origin: _dt.date = sm.DEFAULT_ORIGIN) -> DataFrame:
    """The current change-point of each fit."""
    return sm.select_changepoint(_summary(spark, data_dir), origin)


def index_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-point indexes mapped through each fit's calendar."""
    return sm.calendar_lookup(_summary(spark, data_dir), read_table(spark, data_dir, "fitted_days"))


def assign_as_of(spark: SparkSession, data_dir: str,
                 first_date: _dt.date = _dt.date(2024, 1, 1)) -> DataFrame:
    """Consecutive as-of dates for the successive fits of each series."""
    return sm.assign_as_of(_summary(spark, data_dir), first_date)


def latest_per_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fitted date of each fit with its label."""
    return sm.latest_per_fit(read_table(spark, data_dir, "fitted_days"))


def changepoint_strength(spark: SparkSession, data_dir: str, companion: str = "d") -> DataFrame:
    """Strength of each change-point relative to the fit's largest companion."""
    return sm.changepoint_strength(_summary(spark, data_dir), companion)


def changepoint_certainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certainty of each fit's last change-point."""
    return sm.changepoint_certainty(_summary(spark, data_dir))


def pack_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shock series of each fit as parallel arrays."""
    return sm.pack_series(sm.decode_shocks(_summary(spark, data_dir)))


def track_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of date, packed shocks and current change-point of each fit."""
    return sm.track_changes(_summary(spark, data_dir))


def write_track_changes(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """One JSON payload per fit, nulls kept."""
    write_json(track_changes(spark, data_dir), out_dir)


def district_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long weekly district counts with each district's first reported week."""
    return cnt.district_long(read_table(spark, data_dir, "district_weekly"))


def adjust_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated true infections from reported cases and detection draws."""
    return cnt.adjust_detection(cnt.district_long(read_table(spark, data_dir, "district_weekly")))


# ---------------------------------------------------------------- DuckDB oracles

COUNTS_CTE = """
v AS (SELECT event_id,
             CASE WHEN length(trim(zip)) < 5 THEN lpad(trim(zip), 5, '0') ELSE trim(zip) END AS zip,
             lower(trim(syndrome)) AS syndrome, reported_ts,
             CAST(timezone('UTC', event_ts) AS DATE) AS day
      FROM case_events WHERE zip IS NOT NULL AND syndrome IS NOT NULL),
latest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY event_id
                                                      ORDER BY reported_ts DESC) = 1),
keys AS (SELECT DISTINCT zip, syndrome FROM latest),
days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2022-01-01',
                                                             DATE '2024-12-31', INTERVAL 1 DAY) g(d)),
per AS (SELECT zip, syndrome, day AS date, count(DISTINCT event_id) AS y FROM latest
        GROUP BY zip, syndrome, day),
counts AS (SELECT k.zip, k.syndrome, d.date, CAST(d.date - DATE '2022-01-01' + 1 AS INTEGER) AS t,
                  CAST(isodow(d.date) AS INTEGER) AS dow, coalesce(per.y, 0) AS y
           FROM keys k CROSS JOIN days d LEFT JOIN per USING (zip, syndrome, date))
"""

DAILY_CASE_COUNTS_SQL = "WITH " + COUNTS_CTE + "SELECT * FROM counts"

COUNTS_AS_REPORTED_SQL = "WITH " + COUNTS_CTE + """,
held AS (SELECT *, CAST(timezone('UTC', reported_ts) AS DATE) AS told,
                CAST(timezone('UTC', lead(reported_ts) OVER (PARTITION BY event_id ORDER BY reported_ts)) AS DATE) AS next
         FROM (SELECT DISTINCT event_id, zip, reported_ts, day FROM v)),
week AS (SELECT CAST(range AS INTEGER) AS i FROM range(7)),
known AS (SELECT zip, day + i AS as_of, count(*) AS known FROM held, week
          WHERE day + i >= told AND (next IS NULL OR day + i < next) GROUP BY ALL),
final AS (SELECT zip, day + i AS as_of, count(*) AS final FROM latest, week GROUP BY ALL)
SELECT zip, date AS as_of, coalesce(known, 0) AS known, coalesce(final, 0) AS final,
       coalesce(known, 0) / final AS completeness
FROM (SELECT DISTINCT zip FROM keys) CROSS JOIN (SELECT date AS as_of, date FROM days WHERE date >= DATE '2022-01-07')
LEFT JOIN known USING (zip, as_of) LEFT JOIN final USING (zip, as_of)"""

FITTED_VS_OBSERVED_SQL = "WITH " + COUNTS_CTE + """,
z AS (SELECT zip AS series, date, sum(y) AS observed FROM counts GROUP BY zip, date),
f AS (SELECT DISTINCT ON (id, dt) * FROM fitted_days ORDER BY id, dt)
SELECT f.series, f.id, f.dt, f.date, f.mean, f.q5, f.q95, z.observed
FROM f LEFT JOIN z USING (series, date)"""

_S = "(SELECT DISTINCT ON (id, variable) * FROM posterior_summary ORDER BY id, variable)"


def _idx(name: str) -> str:
    return f"""(SELECT series, id, TRY_CAST(regexp_extract(variable, '^{name}\\[([0-9]+)\\]$', 1)
              AS INTEGER) AS idx, mean, q5, q95 FROM {_S}
       WHERE regexp_matches(variable, '^{name}\\[([0-9]+)\\]$'))"""


_ORIGIN = "DATE '2022-07-20'"

DECODE_SHOCKS_SQL = f"""
SELECT series, id, idx, CAST({_ORIGIN} + idx - 1 AS DATE) AS date, exp(mean) AS multiplier,
       exp(q5) AS lo, exp(q95) AS hi
FROM {_idx('kappa')} k WHERE idx > 0 AND {_ORIGIN} + idx - 1 >= {_ORIGIN}"""

FLAG_SHOCKS_SQL = f"""
SELECT series, id, date, multiplier, multiplier < 0.9 OR multiplier > 1.1 AS flag
FROM ({DECODE_SHOCKS_SQL})"""

_CP = f"""
SELECT series, id, idx,
       CAST({_ORIGIN} + CAST(round_even(mean, 0) AS INTEGER) - 1 AS DATE) AS date_mean,
       CAST({_ORIGIN} + CAST(round_even(q5, 0) AS INTEGER) - 1 AS DATE) AS date_lo,
       CAST({_ORIGIN} + CAST(round_even(q95, 0) AS INTEGER) - 1 AS DATE) AS date_hi
FROM {_idx('tau')} t WHERE idx > 0"""

DECODE_CHANGEPOINTS_SQL = _CP

SELECT_CHANGEPOINT_SQL = f"""
WITH cp AS ({_CP}),
span AS (SELECT series, id, {_ORIGIN} AS s0, CAST({_ORIGIN} + max(idx) - 1 AS DATE) AS s1
         FROM {_idx('kappa')} k WHERE idx > 0 GROUP BY series, id),
cand AS (SELECT cp.*, s0, s1 FROM cp JOIN span USING (series, id)
         WHERE date_lo <= s1 AND date_hi >= s0),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY series, id ORDER BY
           CASE WHEN date_mean BETWEEN s0 AND s1 THEN 0 ELSE 1 END,
           abs(date_mean - s1), idx) = 1)
SELECT series, id, idx, date_mean, greatest(date_lo, s0) AS date_lo, least(date_hi, s1) AS date_hi
FROM best"""

INDEX_TO_CALENDAR_SQL = f"""
WITH t AS (SELECT * FROM {_idx('tau')} x WHERE idx > 0),
cal AS (SELECT DISTINCT ON (id, dt) id, dt, date FROM fitted_days ORDER BY id, dt)
SELECT t.series, t.id, t.idx, a.date AS mean_date, b.date AS lo_date, c.date AS hi_date
FROM t
LEFT JOIN cal a ON a.id = TRY_CAST(t.id AS BIGINT) AND a.dt = CAST(trunc(t.mean) AS BIGINT)
LEFT JOIN cal b ON b.id = TRY_CAST(t.id AS BIGINT) AND b.dt = CAST(round_even(t.q5, 0) AS BIGINT)
LEFT JOIN cal c ON c.id = TRY_CAST(t.id AS BIGINT) AND c.dt = CAST(round_even(t.q95, 0) AS BIGINT)"""

ASSIGN_AS_OF_SQL = """
WITH ids AS (SELECT DISTINCT series, id FROM posterior_summary),
r AS (SELECT series, id, CAST(dense_rank() OVER (PARTITION BY series
        ORDER BY TRY_CAST(id AS DECIMAL(38, 0)), id) AS INTEGER) AS k FROM ids)
SELECT series, id, k, CAST(DATE '2024-01-01' + k - 1 AS DATE) AS as_of FROM r"""

LATEST_PER_FIT_SQL = """
SELECT series, id, max(date) AS last_date, 'As of ' || strftime(max(date), '%b %d, %Y') AS label
FROM fitted_days GROUP BY series, id"""

CHANGEPOINT_STRENGTH_SQL = f"""
WITH t AS (SELECT * FROM {_idx('tau')} x WHERE idx > 0),
d AS (SELECT * FROM {_idx('d')} y WHERE idx > 0),
top AS (SELECT series, id, max(mean) AS top FROM d GROUP BY series, id)
SELECT t.series, t.id, t.idx, d.mean AS companion_mean,
       CASE WHEN top.top <> 0 THEN d.mean / top.top END AS strength
FROM t LEFT JOIN d USING (series, id, idx) LEFT JOIN top USING (series, id)"""

CHANGEPOINT_CERTAINTY_SQL = f"""
WITH t AS (SELECT *, q95 - q5 AS width FROM {_idx('tau')} x WHERE idx > 0),
e AS (SELECT min(width) AS lo, max(width) AS hi FROM t),
c AS (SELECT t.*, CASE WHEN hi > lo THEN 0.55 - 0.5 * (width - lo) / (hi - lo) ELSE 0.30 END
             AS certainty FROM t, e)
SELECT series, id, idx, width, certainty FROM c
QUALIFY row_number() OVER (PARTITION BY series, id ORDER BY idx DESC) = 1"""

PACK_SERIES_SQL = f"""
SELECT series, id, list(date ORDER BY date) AS dates,
       list(round_even(multiplier, 6) ORDER BY date) AS multiplier,
       list(round_even(lo, 6) ORDER BY date) AS lo, list(round_even(hi, 6) ORDER BY date) AS hi
FROM ({DECODE_SHOCKS_SQL}) GROUP BY series, id"""

TRACK_CHANGES_SQL = f"""
WITH p AS ({PACK_SERIES_SQL}), a AS ({ASSIGN_AS_OF_SQL}), c AS ({SELECT_CHANGEPOINT_SQL})
SELECT p.series, p.id, a.as_of, p.dates, p.multiplier, c.date_mean AS cp_mean,
       c.date_lo AS cp_lo, c.date_hi AS cp_hi
FROM p LEFT JOIN a USING (series, id) LEFT JOIN c USING (series, id)"""

_DISTRICT_COLS = ", ".join(["amber", "basalt", "coral", "dorado", "ember", "flint", "garnet",
                            "hazel", "indigo", "jasper", "kelp"])

DISTRICT_TO_LONG_SQL = f"""
WITH w AS (SELECT DISTINCT ON (panel_id, week) * FROM district_weekly ORDER BY panel_id, week),
l AS (UNPIVOT w ON {_DISTRICT_COLS} INTO NAME district VALUE cases)
SELECT panel_id, district, week, CAST(cases AS BIGINT) AS cases,
       CAST(min(week) OVER (PARTITION BY panel_id, district) AS INTEGER) AS first
FROM l WHERE cases IS NOT NULL"""

ADJUST_DETECTION_SQL = f"""
WITH l AS ({DISTRICT_TO_LONG_SQL}),
e AS (SELECT panel_id, district, week, cases, cases / p AS est FROM l,
      (VALUES (0.2), (0.25), (0.3), (0.35), (0.4)) v(p))
SELECT panel_id, district, week, cases, avg(est) AS est_mean,
       quantile_cont(est, 0.05) AS est_q5, quantile_cont(est, 0.95) AS est_q95
FROM e GROUP BY panel_id, district, week, cases"""
