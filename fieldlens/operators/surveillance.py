"""Regional surveillance: typing model-run signals, scoring and classifying
each region, joining the zip dimension and boundaries, as-of lookups, county
rollups with recent case counts, and projection to a drawing frame.

The signal panel is keyed by (model_id, zip, end_date).  Superseded lines are
resolved with a grouped ``max_by`` on the line number (map-side partial
aggregation), the zip dimension and the set of drawable zips are small
fixed tables joined by a size-checked broadcast, and the as-of lookup is a
window per (model, zip), whose size is bounded by the number of run days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions import lenient_date, lenient_double, pad_code, utc_date
from fieldlens.session import cut_lineage

DATE_COLUMNS = ["end_date", "anchor_date", "first_detection_date",
                "first_excess_gt0_90_date_last7", "first_excess_gt2_80_date_last7",
                "earliest_supported_ramp_10_date", "earliest_supported_ramp_50_date"]
PROBABILITY_COLUMNS = ["latest_pr_excess_gt0", "latest_pr_excess_gt1", "latest_pr_excess_gt2",
                       "max_pr_excess_gt0_last7", "max_pr_excess_gt1_last7",
                       "max_pr_excess_gt2_last7", "max_pr_rate_mult_gt_1_10",
                       "max_pr_rate_mult_gt_1_25"]
DIAGNOSTIC_COLUMNS = ["n_divergent", "n_tree_max"]

# Alert classes, first true wins; a null measure never passes its test.
ALERT_RULES = [("max_pr_excess_gt2_last7", 0.80, "High excess"),
               ("max_pr_rate_mult_gt_1_10", 0.90, "Supported ramp"),
               ("max_pr_excess_gt0_last7", 0.90, "Any excess")]
ALERT_DEFAULT = "Watch"

# County risk levels by mean score, highest first.
COUNTY_LEVELS = [(0.90, "Action"), (0.80, "Warning"), (0.65, "Watch")]
COUNTY_DEFAULT = "Normal"

DRAWABLE_TYPES = ("Polygon", "MultiPolygon")

# Drawing frame: width, height and margin.
FRAME_W, FRAME_H, FRAME_PAD = 1000.0, 720.0, 18.0


def normalize_signals(raw: DataFrame) -> DataFrame:
    """Padded zips, parsed dates and numbers; unreadable values become null."""
    typed = {"zip": pad_code(F.col("zip"), 5)}
    typed.update({c: lenient_date(F.col(c)) for c in DATE_COLUMNS})
    typed.update({c: lenient_double(F.col(c)) for c in PROBABILITY_COLUMNS + DIAGNOSTIC_COLUMNS})
    return raw.withColumns(typed)


def split_quarantine(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows with a run date, rows whose run date could not be read)."""
    return typed.filter(F.col("end_date").isNotNull()), typed.filter(F.col("end_date").isNull())


def latest_lines(typed: DataFrame, keys=("model_id", "zip", "end_date")) -> DataFrame:
    """One row per key: the highest ``line_no`` supersedes earlier lines."""
    others = [c for c in typed.columns if c not in keys]
    return (typed.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("line_no")).alias("r"))
            .select(*keys, "r.*"))


def signal_score(df: DataFrame) -> Column:
    """Largest of the three headline probabilities, a null counting as 0."""
    return F.greatest(*[F.coalesce(F.col(c), F.lit(0.0)) for c in
                        ("max_pr_excess_gt2_last7", "max_pr_rate_mult_gt_1_10",
                         "latest_pr_excess_gt2")])


def alert_class(rules=ALERT_RULES, default: str = ALERT_DEFAULT) -> Column:
    expr = None
    for column, cut, label in rules:
        cond = F.coalesce(F.col(column) >= cut, F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def score_panel(df: DataFrame) -> DataFrame:
    """Adds score, alert_class and metric (7-day maximum, else the latest value)."""
    return df.withColumns({
        "score": signal_score(df),
        "alert_class": alert_class(),
        "metric": F.coalesce(F.col("max_pr_excess_gt2_last7"), F.col("latest_pr_excess_gt2")),
    })


def zip_dimension(regions: DataFrame) -> DataFrame:
    """zip, major_city, county, state, lat, lng with the zip padded like the panel."""
    return regions.select(pad_code(F.col("zip"), 5).alias("zip"), "major_city", "county",
                          "state", "lat", "lng")


def enrich_regions(panel: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join of city and county by zip; unmatched zips keep null attributes."""
    return panel.join(dim.select("zip", "major_city", "county"), "zip", "left")


def build_panel(raw_signals: DataFrame, regions: DataFrame) -> dict[str, DataFrame]:
    typed = normalize_signals(raw_signals)
    good, quarantined = split_quarantine(typed)
    panel = enrich_regions(score_panel(latest_lines(good)), zip_dimension(regions))
    return {"panel": panel, "quarantine": quarantined}


def outbreak_timeliness(panel: DataFrame) -> DataFrame:
    """Per model, zip and labelled outbreak: when it was first on alert, and how many days
    before its anchor date (negative: after it).

    The anchor date comes from the latest run that has one.  Either date may be missing,
    and then so is the lead.
    """
    alert = F.col("alert_class") != ALERT_DEFAULT
    anchored = F.when(F.col("anchor_date").isNotNull(), F.struct("end_date", "anchor_date"))
    return (panel.where(F.trim("outbreak_id") != "").groupBy("model_id", "zip", "outbreak_id")
            .agg(F.min("county").alias("county"), F.max(anchored)["anchor_date"].alias("anchor_date"),
                 F.min(F.when(alert, F.col("end_date"))).alias("first_alert"),
                 F.count("*").alias("runs"), F.count_if(alert).alias("alert_runs"),
                 F.max("score").alias("peak_score"),
                 F.min_by("end_date", F.struct(-F.col("score"), F.col("end_date"))).alias("peak_date"))
            .select("model_id", "zip", "outbreak_id", "county", "anchor_date", "first_alert",
                    F.datediff("anchor_date", "first_alert").alias("lead_days"), "runs", "alert_runs",
                    "peak_score", "peak_date"))


def drawable_zips(shapes: DataFrame) -> DataFrame:
    """Distinct zips with a Polygon or MultiPolygon boundary."""
    return (shapes.filter(F.col("geom_type").isin(*DRAWABLE_TYPES))
            .select(pad_code(F.col("zip"), 5).alias("zip")).distinct())


def coverage_by_date(panel: DataFrame, drawable: DataFrame) -> DataFrame:
    """Per model and run date: panel rows, and rows whose zip has a boundary."""
    flagged = panel.join(drawable.withColumn("_shape", F.lit(True)), "zip",
                         "left")
    return (flagged.groupBy("model_id", "end_date")
            .agg(F.count("*").alias("rows"), F.count("_shape").alias("mapped")))


def unmatched_zips(panel: DataFrame, drawable: DataFrame) -> DataFrame:
    return (panel.select("zip").distinct()
            .join(drawable, "zip", "left_anti"))


def probe_days(panel: DataFrame, start: _dt.date, end: _dt.date,
               keys=("model_id", "zip")) -> DataFrame:
    """Every day from ``start`` to ``end`` for every key of the panel."""
    return (panel.select(*keys).distinct()
            .withColumn("probe_date", F.explode(F.sequence(F.lit(start), F.lit(end)))))


def as_of(panel: DataFrame, probes: DataFrame, value_columns: list[str],
          keys=("model_id", "zip"), date_col: str = "end_date",
          future_fallback: bool = True) -> DataFrame:
    """For each probe, the row in force: same date ('exact'), else the latest
    earlier row ('earlier'), else the key's earliest row ('future').

    Rows and probes are unioned and swept once per key in date order; on
    a date tie the row sorts before the probe.  ``future_fallback`` False
    leaves probes before a key's first row unmatched (for backtests).
    """
    keys = list(keys)
    payload = F.struct(F.col(date_col).alias("_d"), *[F.col(c) for c in value_columns])
    rows = panel.select(*keys, F.col(date_col).alias("_t"), F.lit(0).alias("_probe"),
                        payload.alias("_row"))
    asks = probes.select(*keys, F.col("probe_date").alias("_t"), F.lit(1).alias("_probe"),
                         F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"))
    both = rows.unionByName(asks)
    w_run = (Window.partitionBy(*keys).orderBy("_t", "_probe")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*keys)
    swept = both.withColumn("_prev", F.last("_row", ignorenulls=True).over(w_run))
    if future_fallback:
        swept = swept.withColumn("_first", F.min("_row").over(w_all))
    else:
        swept = swept.withColumn("_first", F.lit(None).cast(rows.schema["_row"].dataType))
    chosen = F.coalesce(F.col("_prev"), F.col("_first"))
    kind = (F.when(F.col("_prev").isNotNull() & (F.col("_prev._d") == F.col("_t")), "exact")
            .when(F.col("_prev").isNotNull(), "earlier")
            .when(F.col("_first").isNotNull(), "future"))
    return (swept.filter(F.col("_probe") == 1)
            .select(*keys, F.col("_t").alias("probe_date"),
                    chosen["_d"].alias(date_col), kind.alias("match_kind"),
                    *[chosen[c].alias(c) for c in value_columns]))


def risk_level(score: Column, levels=COUNTY_LEVELS, default: str = COUNTY_DEFAULT) -> Column:
    expr = None
    for cut, label in levels:
        cond = score >= cut
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def region_areas() -> Column:
    """The areas a row counts for, from its ``zip``, ``county`` and ``state``: the zip, all,
    and for a zip with a region also its county within the state, and the state."""
    named = [("zip", F.coalesce("state", F.lit("")), F.col("zip")), ("all", F.lit(""), F.lit("all")),
             ("county", F.col("state"), F.col("county")), ("state", F.col("state"), F.col("state"))]
    areas = F.array(*[F.struct(F.lit(level).alias("area_level"), state.alias("state"), area.alias("area"))
                      for level, state, area in named])
    return F.filter(areas, lambda a: a["state"].isNotNull() & a["area"].isNotNull())


def recent_cases(events: DataFrame, dim: DataFrame, areas: Column, asked: DataFrame,
                 days: int = 7) -> DataFrame:
    """``asked`` (an ``area`` and an ``end_date``) with ``cases``: the distinct cases of the
    area with a UTC onset date in the ``days`` days ending that date.

    ``areas`` lists the areas of an event from the columns of ``dim``.  A case starts to count
    on its onset date and stops ``days`` later, so it adds two numbers to its area's calendar
    whatever the width of the window; a running sum gives the count of every date.  A second
    onset of the same case only extends the time it counts.
    """
    asked = asked.select("area", "end_date").distinct()
    limits = asked.select(F.min("end_date").alias("lo"), F.max("end_date").alias("hi"))
    day = utc_date(F.col("event_ts"))
    # The limits reach the scan as a range of timestamps.
    since = F.to_timestamp(F.date_sub(limits.select("lo").scalar(), days))
    until = F.to_timestamp(F.date_add(limits.select("hi").scalar(), 2))
    onsets = (events.where(F.col("zip").isNotNull() & (F.col("event_ts") >= since) & (F.col("event_ts") < until))
              .select(pad_code(F.col("zip"), 5).alias("zip"), "event_id", day.alias("day"))
              .join(dim, "zip", "left").select("event_id", "day", F.explode(areas).alias("area")))
    held = onsets.groupBy("area", "event_id").agg(F.sort_array(F.collect_set("day")).alias("d"))
    steps = F.flatten(F.transform("d", lambda on, i: F.array(
        F.struct(F.greatest(on, F.date_add(F.try_element_at("d", F.when(i > 0, i)), days)).alias("date"),
                 F.lit(1).alias("n")),
        F.struct(F.date_add(on, days).alias("date"), F.lit(-1).alias("n")))))
    changes = held.select("area", F.explode(steps).alias("s")).groupBy("area", F.col("s.date").alias("date")).agg(
        F.sum("s.n").alias("n"), F.lit(False).alias("asked"))
    calendar = changes.union(asked.select("area", "end_date", F.lit(0), F.lit(True)))
    so_far = F.sum("n").over(Window.partitionBy("area").orderBy("date"))
    return calendar.withColumn("cases", so_far).where("asked").select(
        "area", F.col("date").alias("end_date"), F.col("cases").cast("long").alias("cases"))


def area_rollup(panel: DataFrame, dim: DataFrame, events: DataFrame, areas: Column, days: int = 7) -> DataFrame:
    """Per model, run date and area of the panel: zips, mean score, centre, recent cases and level."""
    rows = cut_lineage(panel.select("model_id", "end_date", "zip", "score").join(dim, "zip", "left").select(
        "model_id", "end_date", "score", "lat", "lng", F.explode(areas).alias("area")).groupBy(
        "model_id", "end_date", "area").agg(
        F.count("*").alias("zips"), F.avg("score").alias("mean_score"), F.avg("lat").alias("lat"),
        F.avg("lng").alias("lng")))
    return rows.join(recent_cases(events, dim, areas, rows, days), ["area", "end_date"]).withColumn(
        "level", risk_level(F.col("mean_score")))


def county_rollup(panel: DataFrame, dim: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """The counties of the panel by name, whatever their state."""
    county = F.filter(F.array("county"), lambda name: name.isNotNull())
    return area_rollup(panel, dim, events, county, days).select(
        "model_id", "end_date", F.col("area").alias("county"), "zips", "mean_score", "lat", "lng", "cases", "level")


def regional_levels(panel: DataFrame, dim: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Zips, counties, states and the whole area of the panel side by side, each level ranked."""
    rows = area_rollup(panel, dim, events, region_areas(), days)
    best = Window.partitionBy("model_id", "end_date", "area.area_level").orderBy(
        -F.round("mean_score", 9), "area.state", "area.area")
    return rows.withColumn("rank", F.row_number().over(best)).select(
        "model_id", "end_date", "area.*", "zips", "mean_score", "lat", "lng", "cases", "level", "rank")


def panel_domains(panel: DataFrame, preferred_zip: str) -> DataFrame:
    """Run dates and zips of each model to choose from, with the ones to open on.

    The first date is the default, and the preferred zip if the model has it, else the
    zip of its first row by date and zip.
    """
    rows = panel.filter(F.col("end_date").isNotNull())
    first = F.min(F.struct("end_date", "zip"))["zip"]
    return rows.groupBy("model_id").agg(
        F.sort_array(F.collect_set("end_date")).alias("dates"),
        F.min("end_date").alias("default_date"), F.sort_array(F.collect_set("zip")).alias("zips"),
        F.when(F.bool_or(F.col("zip") == preferred_zip), F.lit(preferred_zip)).otherwise(first)
        .alias("default_zip"))


def top_areas(panel: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` highest-scoring zips per model and run date (score desc, zip asc)."""
    w = Window.partitionBy("model_id", "end_date").orderBy(F.desc("score"), F.asc("zip"))
    return (panel.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("model_id", "end_date", "rank", "zip", "score"))


def region_profiles(panel: DataFrame) -> DataFrame:
    """(model_id, zip, history): (end_date, metric) pairs in run-date order."""
    return (panel.groupBy("model_id", "zip")
            .agg(F.array_sort(F.collect_list(F.struct("end_date", "metric"))).alias("history")))


def _frame(lon: Column, lat: Column, box: dict) -> tuple[Column, Column]:
    """Drawing coordinates; points that share a latitude or longitude lie in the middle."""
    right = F.coalesce(F.try_divide(lon - box["xmin"], box["xmax"] - box["xmin"]), F.lit(0.5))
    down = F.coalesce(F.try_divide(box["ymax"] - lat, box["ymax"] - box["ymin"]), F.lit(0.5))
    return (FRAME_PAD + right * (FRAME_W - 2 * FRAME_PAD), FRAME_PAD + down * (FRAME_H - 2 * FRAME_PAD))


def _bbox(df: DataFrame, lon: str, lat: str) -> dict:
    """The bounding box as scalar subqueries, merged by the optimizer into one aggregate."""
    return {"xmin": df.select(F.min(lon)).scalar(), "xmax": df.select(F.max(lon)).scalar(),
            "ymin": df.select(F.min(lat)).scalar(), "ymax": df.select(F.max(lat)).scalar()}


def project_boundaries(shapes: DataFrame, digits: int = 2) -> DataFrame:
    """One row per (zip, poly, ring): its vertices in pos order projected to the frame.

    The bounding box is one global aggregate used as a constant by every task.
    """
    kept = shapes.filter(F.col("geom_type").isin(*DRAWABLE_TYPES))
    x, y = _frame(F.col("lon"), F.col("lat"), _bbox(kept, "lon", "lat"))
    pts = kept.select(
        "zip", "poly", "ring", "pos",
        F.bround(x, digits).alias("x"), F.bround(y, digits).alias("y"))
    return (pts.groupBy("zip", "poly", "ring")
            .agg(F.array_sort(F.array_distinct(F.collect_list(F.struct("pos", "x", "y"))))
                 .alias("_p"))
            .select("zip", "poly", "ring",
                    F.transform("_p", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
                    .alias("points")))


def project_points(regions: DataFrame) -> DataFrame:
    """Zip centre points with both coordinates, projected to the frame (not rounded)."""
    kept = regions.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    x, y = _frame(F.col("lng"), F.col("lat"), _bbox(kept, "lng", "lat"))
    return kept.select("zip", x.alias("x"), y.alias("y"))


def map_shapes(dim: DataFrame, shapes: DataFrame, digits: int = 2) -> DataFrame:
    """(state, zip, shape, outline): every drawable zip, each state in a frame of its own.

    A zip with a boundary has one list of points for each ring; one without has its centre
    as the only point, to be drawn as a disc.  Zips with neither are left out.
    """
    rings = shapes.filter(F.col("geom_type").isin(*DRAWABLE_TYPES)).select(
        pad_code(F.col("zip"), 5).alias("zip"), "poly", "ring", "pos", "lon", "lat")
    outlined = dim.select("zip", "state").join(rings, "zip").select(
        "state", "zip", F.lit("boundary").alias("shape"), "poly", "ring", "pos", "lon", "lat")
    discs = dim.where("lat IS NOT NULL AND lng IS NOT NULL").join(drawable_zips(shapes), "zip", "left_anti").select(
        "state", "zip", F.lit("disc"), F.lit(0), F.lit(0), F.lit(0), "lng", "lat")
    points = outlined.union(discs)
    boxes = points.groupBy("state").agg(F.min("lon").alias("xmin"), F.max("lon").alias("xmax"),
                                        F.min("lat").alias("ymin"), F.max("lat").alias("ymax"))
    x, y = _frame(F.col("lon"), F.col("lat"), {side: F.col(side) for side in ("xmin", "xmax", "ymin", "ymax")})
    spot = F.struct("pos", F.bround(x, digits).alias("x"), F.bround(y, digits).alias("y"))
    drawn = points.join(boxes, "state").groupBy("state", "zip", "shape", "poly", "ring").agg(
        F.array_sort(F.collect_set(spot)).alias("points"))
    ring = F.transform("points", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    outline = F.array_sort(F.collect_list(F.struct("poly", "ring", ring.alias("points"))))
    return drawn.groupBy("state", "zip", "shape").agg(outline["points"].alias("outline"))


def alert_maps(panel: DataFrame, dim: DataFrame, shapes: DataFrame, end_date: _dt.date | None = None) -> DataFrame:
    """Every drawable zip of every state for each model, with its alert at ``end_date``.

    By default each model shows its first run date.  Zips that the run does not cover have
    no score and no class.
    """
    date = F.min("end_date") if end_date is None else F.lit(end_date)
    runs = panel.groupBy("model_id").agg(date.alias("end_date"))
    # A few models: one value that every zip is repeated for.
    listed = runs.agg(F.collect_list(F.struct("model_id", "end_date"))).scalar()
    zips = map_shapes(dim, shapes).withColumn("run", F.explode(listed)).select("run.*", "state", "zip", "shape", "outline")
    alerts = panel.select("model_id", "zip", "end_date", "score", "alert_class")
    return zips.join(alerts, ["model_id", "zip", "end_date"], "left").select(
        "model_id", "state", "zip", "end_date", "shape", "outline", "score", "alert_class")
