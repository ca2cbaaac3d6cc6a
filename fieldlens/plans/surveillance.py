"""Regional surveillance jobs over model-run signals, the zip dimension, zip
boundaries and case events."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from fieldlens.functions.parse import MDY_PATTERN, YMD_PATTERN
from fieldlens.operators import surveillance as sv
from fieldlens.sources import read_table
from fieldlens.sources.writers import write_json

PANEL_COLUMNS = ["model_id", "zip", "end_date", "outbreak_id", "first_detection_date", "score",
                 "alert_class", "metric", "max_pr_excess_gt2_last7", "max_pr_rate_mult_gt_1_10",
                 "major_city", "county"]

# The run window probed by the as-of lookup.
RUN_START = _dt.date(2024, 6, 1)
RUN_END = _dt.date(2024, 9, 28)


def _panel(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return sv.build_panel(read_table(spark, data_dir, "signals"),
                          read_table(spark, data_dir, "regions"))


def surveillance_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated, scored, classified and enriched signal panel."""
    return _panel(spark, data_dir)["panel"].select(PANEL_COLUMNS)


def panel_domains(spark: SparkSession, data_dir: str, preferred_zip: str = "84020") -> DataFrame:
    """What a dashboard offers to choose from in each model's panel, and its defaults."""
    return sv.panel_domains(_panel(spark, data_dir)["panel"], preferred_zip)


def outbreak_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early each labelled outbreak was first on alert, per model and zip."""
    return sv.outbreak_timeliness(_panel(spark, data_dir)["panel"])


def _drawable(spark, data_dir):
    return sv.drawable_zips(read_table(spark, data_dir, "zip_shapes"))


def surveillance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows per model and run date, and how many have a drawable boundary."""
    return sv.coverage_by_date(_panel(spark, data_dir)["panel"], _drawable(spark, data_dir))


def unmatched_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel zips without a drawable boundary."""
    return sv.unmatched_zips(_panel(spark, data_dir)["panel"], _drawable(spark, data_dir))


def signals_as_of(spark: SparkSession, data_dir: str, start: _dt.date = RUN_START,
                  end: _dt.date = RUN_END) -> DataFrame:
    """The panel row in force on every day of the run window, per model and zip."""
    panel = _panel(spark, data_dir)["panel"]
    probes = sv.probe_days(panel, start, end)
    return sv.as_of(panel, probes, ["score", "alert_class"])


def county_rollup(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """County view per model and run date, with recent distinct cases."""
    regions = read_table(spark, data_dir, "regions")
    panel = sv.build_panel(read_table(spark, data_dir, "signals"), regions)["panel"]
    return sv.county_rollup(panel, sv.zip_dimension(regions),
                            read_table(spark, data_dir, "case_events"), days)


def regional_levels(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Zips, counties, states and the whole area of every model run, each level ranked."""
    regions = read_table(spark, data_dir, "regions")
    return sv.regional_levels(_panel(spark, data_dir)["panel"], sv.zip_dimension(regions),
                              read_table(spark, data_dir, "case_events"), days)


def top_risk_areas(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """The ``k`` highest-scoring zips per model and run date."""
    return sv.top_areas(_panel(spark, data_dir)["panel"], k)


def region_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric history of each zip per model."""
    return sv.region_profiles(_panel(spark, data_dir)["panel"])


def zip_boundaries_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary rings in drawing-frame coordinates."""
    return sv.project_boundaries(read_table(spark, data_dir, "zip_shapes"))


def zip_points_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip centre points in drawing-frame coordinates."""
    return sv.project_points(read_table(spark, data_dir, "regions"))


def state_alert_maps(spark: SparkSession, data_dir: str, end_date: _dt.date | None = None) -> DataFrame:
    """An alert map of each state for every model, at its first run date or the given one."""
    return sv.alert_maps(_panel(spark, data_dir)["panel"], sv.zip_dimension(read_table(spark, data_dir, "regions")),
                         read_table(spark, data_dir, "zip_shapes"), end_date)


def write_surveillance(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the full typed panel by run date, the quarantined lines, coverage
    by run date and the unmatched zips, all as JSON with ISO dates."""
    built = _panel(spark, data_dir)
    panel = built["panel"].persist()
    write_json(panel, f"{out_dir}/panel", partition_by=["end_date"])
    write_json(built["quarantine"], f"{out_dir}/quarantine")
    drawable = _drawable(spark, data_dir)
    write_json(sv.coverage_by_date(panel, drawable), f"{out_dir}/coverage")
    write_json(sv.unmatched_zips(panel, drawable), f"{out_dir}/unmatched_zips")
    panel.unpersist()


# ---------------------------------------------------------------- DuckDB oracles

def _pad(c: str) -> str:
    return f"CASE WHEN length(trim({c})) < 5 THEN lpad(trim({c}), 5, '0') ELSE trim({c}) END"


def _date(c: str) -> str:
    t = f"trim({c})"

    def build(pattern, yi, mi, di):
        parts = [f"regexp_extract({t}, '{pattern}', {i})" for i in (yi, mi, di)]
        return (f"CAST(try_strptime({parts[0]} || '-' || lpad({parts[1]}, 2, '0') || '-' || "
                f"lpad({parts[2]}, 2, '0'), '%Y-%m-%d') AS DATE)")
    return (f"CASE WHEN regexp_matches({t}, '{YMD_PATTERN}') THEN {build(YMD_PATTERN, 1, 2, 3)} "
            f"WHEN regexp_matches({t}, '{MDY_PATTERN}') THEN {build(MDY_PATTERN, 3, 1, 2)} END")


def _num(c: str) -> str:
    d = f"TRY_CAST(trim({c}) AS DOUBLE)"
    return f"CASE WHEN isnan({d}) OR isinf({d}) THEN NULL ELSE {d} END"


PANEL_CTE = f"""
typed AS (
  SELECT line_no, model_id, {_pad('zip')} AS zip, {_date('end_date')} AS end_date, outbreak_id,
         {_date('anchor_date')} AS anchor_date,
         {_date('first_detection_date')} AS first_detection_date,
         {_num('max_pr_excess_gt2_last7')} AS max_pr_excess_gt2_last7,
         {_num('max_pr_rate_mult_gt_1_10')} AS max_pr_rate_mult_gt_1_10,
         {_num('latest_pr_excess_gt2')} AS latest_pr_excess_gt2,
         {_num('max_pr_excess_gt0_last7')} AS max_pr_excess_gt0_last7
  FROM signals),
latest AS (SELECT * FROM typed WHERE end_date IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY model_id, zip, end_date
                                      ORDER BY line_no DESC) = 1),
panel AS (
  SELECT l.model_id, l.zip, l.end_date, l.outbreak_id, l.anchor_date, l.first_detection_date,
         greatest(coalesce(max_pr_excess_gt2_last7, 0), coalesce(max_pr_rate_mult_gt_1_10, 0),
                  coalesce(latest_pr_excess_gt2, 0)) AS score,
         CASE WHEN max_pr_excess_gt2_last7 >= 0.8 THEN 'High excess'
              WHEN max_pr_rate_mult_gt_1_10 >= 0.9 THEN 'Supported ramp'
              WHEN max_pr_excess_gt0_last7 >= 0.9 THEN 'Any excess' ELSE 'Watch' END AS alert_class,
         coalesce(max_pr_excess_gt2_last7, latest_pr_excess_gt2) AS metric,
         max_pr_excess_gt2_last7, max_pr_rate_mult_gt_1_10, r.major_city, r.county,
         r.lat, r.lng
  FROM latest l LEFT JOIN regions r ON r.zip = l.zip),
shaped AS (SELECT DISTINCT {_pad('zip')} AS zip FROM zip_shapes
           WHERE geom_type IN ('Polygon', 'MultiPolygon'))
"""

SURVEILLANCE_PANEL_SQL = "WITH " + PANEL_CTE + f"""
SELECT {', '.join(PANEL_COLUMNS)} FROM panel"""

PANEL_DOMAINS_SQL = "WITH " + PANEL_CTE + """
SELECT model_id, list_sort(list(DISTINCT end_date)) AS dates, min(end_date) AS default_date,
       list_sort(list(DISTINCT zip)) AS zips,
       CASE WHEN bool_or(zip = '84020') THEN '84020' ELSE arg_min(zip, (end_date, zip)) END AS default_zip
FROM panel WHERE end_date IS NOT NULL GROUP BY model_id"""

OUTBREAK_TIMELINESS_SQL = "WITH " + PANEL_CTE + """,
o AS (SELECT model_id, zip, outbreak_id, any_value(county) AS county,
             arg_max(anchor_date, end_date) FILTER (anchor_date IS NOT NULL) AS anchor_date,
             min(end_date) FILTER (alert_class <> 'Watch') AS first_alert, count(*) AS runs,
             count(*) FILTER (alert_class <> 'Watch') AS alert_runs, max(score) AS peak_score
      FROM panel WHERE trim(outbreak_id) <> '' GROUP BY model_id, zip, outbreak_id)
SELECT model_id, zip, outbreak_id, county, anchor_date, first_alert,
       CAST(anchor_date - first_alert AS INTEGER) AS lead_days, runs, alert_runs, peak_score,
       (SELECT min(end_date) FROM panel p WHERE p.model_id = o.model_id AND p.zip = o.zip
        AND p.outbreak_id = o.outbreak_id AND p.score = o.peak_score) AS peak_date
FROM o"""

SURVEILLANCE_COVERAGE_SQL = "WITH " + PANEL_CTE + """
SELECT model_id, end_date, count(*) AS rows, count(s.zip) AS mapped
FROM panel p LEFT JOIN shaped s ON s.zip = p.zip GROUP BY model_id, end_date"""

UNMATCHED_ZIPS_SQL = "WITH " + PANEL_CTE + """
SELECT DISTINCT zip FROM panel WHERE zip NOT IN (SELECT zip FROM shaped)"""

SIGNALS_AS_OF_SQL = "WITH " + PANEL_CTE + """,
keys AS (SELECT DISTINCT model_id, zip FROM panel),
probes AS (SELECT model_id, zip, CAST(d AS DATE) AS probe_date FROM keys,
           generate_series(DATE '2024-06-01', DATE '2024-09-28', INTERVAL 1 DAY) g(d)),
prev AS (SELECT p.model_id, p.zip, p.probe_date, max(r.end_date) AS d
         FROM probes p LEFT JOIN panel r ON r.model_id = p.model_id AND r.zip = p.zip
              AND r.end_date <= p.probe_date GROUP BY 1, 2, 3),
firsts AS (SELECT model_id, zip, min(end_date) AS d FROM panel GROUP BY 1, 2),
pick AS (SELECT prev.model_id, prev.zip, prev.probe_date, coalesce(prev.d, f.d) AS end_date,
                CASE WHEN prev.d = prev.probe_date THEN 'exact'
                     WHEN prev.d IS NOT NULL THEN 'earlier' ELSE 'future' END AS match_kind
         FROM prev JOIN firsts f USING (model_id, zip))
SELECT k.model_id, k.zip, k.probe_date, k.end_date, k.match_kind, p.score, p.alert_class
FROM pick k JOIN panel p USING (model_id, zip, end_date)"""

COUNTY_ROLLUP_SQL = "WITH " + PANEL_CTE + f""",
agg AS (SELECT model_id, end_date, county, count(*) AS zips, avg(score) AS mean_score,
               avg(lat) AS lat, avg(lng) AS lng
        FROM panel WHERE county IS NOT NULL GROUP BY 1, 2, 3),
ev AS (SELECT DISTINCT r.county, e.event_id, CAST(timezone('UTC', e.event_ts) AS DATE) AS day
       FROM case_events e JOIN regions r ON r.zip = {_pad('e.zip')}),
cases AS (SELECT a.county, a.end_date, count(DISTINCT ev.event_id) AS cases
          FROM (SELECT DISTINCT county, end_date FROM agg) a
          JOIN ev ON ev.county = a.county AND ev.day BETWEEN a.end_date - 6 AND a.end_date
          GROUP BY 1, 2)
SELECT agg.model_id, agg.end_date, agg.county, zips, mean_score, lat, lng,
       coalesce(cases.cases, 0) AS cases,
       CASE WHEN mean_score >= 0.9 THEN 'Action' WHEN mean_score >= 0.8 THEN 'Warning'
            WHEN mean_score >= 0.65 THEN 'Watch' ELSE 'Normal' END AS level
FROM agg LEFT JOIN cases USING (county, end_date)"""

REGIONAL_LEVELS_SQL = "WITH " + PANEL_CTE + f""",
member AS (SELECT z.zip, u.area_level, u.state, u.area
           FROM (SELECT zip FROM panel UNION SELECT {_pad('zip')} FROM case_events WHERE zip IS NOT NULL) z
           LEFT JOIN regions r ON r.zip = z.zip,
           LATERAL (VALUES ('zip', coalesce(r.state, ''), z.zip), ('all', '', 'all'),
                           ('county', r.state, r.county), ('state', r.state, r.state)) u(area_level, state, area)
           WHERE u.area IS NOT NULL),
agg AS (SELECT model_id, end_date, area_level, m.state, area, count(*) AS zips, avg(score) AS mean_score,
               avg(lat) AS lat, avg(lng) AS lng
        FROM panel p JOIN member m ON m.zip = p.zip GROUP BY ALL),
ev AS (SELECT DISTINCT area_level, state, area, event_id, CAST(timezone('UTC', event_ts) AS DATE) AS day
       FROM case_events e JOIN member m ON m.zip = {_pad('e.zip')}
       WHERE event_ts >= TIMESTAMP '2024-05-20'),
cases AS (SELECT a.area_level, a.state, a.area, a.end_date, count(DISTINCT ev.event_id) AS cases
          FROM (SELECT DISTINCT area_level, state, area, end_date FROM agg) a
          JOIN ev ON ev.area_level = a.area_level AND ev.state = a.state AND ev.area = a.area
               AND ev.day BETWEEN a.end_date - 6 AND a.end_date GROUP BY ALL)
SELECT model_id, end_date, area_level, state, area, zips, mean_score, lat, lng, coalesce(cases, 0) AS cases,
       CASE WHEN mean_score >= 0.9 THEN 'Action' WHEN mean_score >= 0.8 THEN 'Warning'
            WHEN mean_score >= 0.65 THEN 'Watch' ELSE 'Normal' END AS level,
       CAST(row_number() OVER (PARTITION BY model_id, end_date, area_level
                               ORDER BY round(mean_score, 9) DESC, state, area) AS INTEGER) AS rank
FROM agg LEFT JOIN cases USING (area_level, state, area, end_date)"""

TOP_RISK_AREAS_SQL = "WITH " + PANEL_CTE + """
SELECT model_id, end_date, rank, zip, score FROM (
  SELECT model_id, end_date, zip, score,
         CAST(row_number() OVER (PARTITION BY model_id, end_date ORDER BY score DESC, zip)
              AS INTEGER) AS rank FROM panel) WHERE rank <= 8"""

REGION_PROFILES_SQL = "WITH " + PANEL_CTE + """
SELECT model_id, zip, list({'end_date': end_date, 'metric': metric} ORDER BY end_date) AS history
FROM panel GROUP BY model_id, zip"""

_SHAPE_BOX = """
kept AS (SELECT * FROM zip_shapes WHERE geom_type IN ('Polygon', 'MultiPolygon')),
box AS (SELECT min(lon) AS xmin, max(lon) AS xmax, min(lat) AS ymin, max(lat) AS ymax FROM kept)
"""

ZIP_BOUNDARIES_PROJECTED_SQL = "WITH " + _SHAPE_BOX + """,
pts AS (SELECT DISTINCT zip, poly, ring, pos,
          round_even(18 + (lon - xmin) / (xmax - xmin) * 964, 2) AS x,
          round_even(18 + (ymax - lat) / (ymax - ymin) * 684, 2) AS y FROM kept, box)
SELECT zip, poly, ring, list({'x': x, 'y': y} ORDER BY pos) AS points
FROM pts GROUP BY zip, poly, ring"""

ZIP_POINTS_PROJECTED_SQL = """
WITH kept AS (SELECT * FROM regions WHERE lat IS NOT NULL AND lng IS NOT NULL),
box AS (SELECT min(lng) AS xmin, max(lng) AS xmax, min(lat) AS ymin, max(lat) AS ymax FROM kept)
SELECT zip, 18 + (lng - xmin) / (xmax - xmin) * 964 AS x, 18 + (ymax - lat) / (ymax - ymin) * 684 AS y
FROM kept, box"""

STATE_ALERT_MAPS_SQL = "WITH " + PANEL_CTE + f""",
pts AS (SELECT DISTINCT r.state, r.zip, 'boundary' AS shape, poly, ring, pos, s.lon, s.lat
        FROM regions r JOIN zip_shapes s ON r.zip = {_pad('s.zip')}
        WHERE geom_type IN ('Polygon', 'MultiPolygon')
        UNION ALL SELECT state, zip, 'disc', 0, 0, 0, lng, lat FROM regions
        WHERE lat IS NOT NULL AND lng IS NOT NULL AND zip NOT IN (SELECT zip FROM shaped)),
box AS (SELECT state, min(lon) AS x0, max(lon) AS x1, min(lat) AS y0, max(lat) AS y1 FROM pts GROUP BY state),
xy AS (SELECT pts.*, CASE WHEN x1 = x0 THEN 500 ELSE round_even(18 + (lon - x0) / (x1 - x0) * 964, 2) END AS x,
              CASE WHEN y1 = y0 THEN 360 ELSE round_even(18 + (y1 - lat) / (y1 - y0) * 684, 2) END AS y
       FROM pts JOIN box USING (state)),
rings AS (SELECT state, zip, shape, poly, ring, list({{'x': x, 'y': y}} ORDER BY pos) AS p FROM xy GROUP BY ALL),
maps AS (SELECT state, zip, shape, list(p ORDER BY poly, ring) AS outline FROM rings GROUP BY state, zip, shape),
runs AS (SELECT model_id, min(end_date) AS end_date FROM panel GROUP BY model_id)
SELECT r.model_id, m.state, m.zip, r.end_date, shape, outline, score, alert_class
FROM runs r CROSS JOIN maps m
LEFT JOIN panel p ON p.model_id = r.model_id AND p.zip = m.zip AND p.end_date = r.end_date"""
