"""Declared schemas of the raw inputs; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                         T.DateType(), T.TimestampType(), T.BooleanType())


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


CASE_EVENTS = _fields(
    ("event_id", L), ("zip", S), ("facility_id", S), ("syndrome", S), ("event_ts", TS),
    ("reported_ts", TS), ("age_band", S), ("sex", S), ("note", S))

AUTHORSHIP = _fields(
    ("author", _fields(("id", S), ("display_name", S))), ("raw_author_name", S))

WORKS = _fields(
    ("id", S), ("doi", S), ("display_name", S), ("publication_year", I),
    ("cited_by_count", D), ("type", S),
    ("primary_location", _fields(("source", _fields(("display_name", S))))),
    ("authorships", T.ArrayType(AUTHORSHIP)))

PUBLICATIONS = _fields(
    ("pubid", S), ("title", S), ("author", S), ("full_authors", S), ("journal", S),
    ("year", S), ("cites", S))

SIGNAL_TEXT_COLUMNS = [
    "model_id", "zip", "end_date", "outbreak_id", "outbreak_label", "anchor_date",
    "first_detection_date", "latest_pr_excess_gt0", "latest_pr_excess_gt1",
    "latest_pr_excess_gt2", "max_pr_excess_gt0_last7", "max_pr_excess_gt1_last7",
    "max_pr_excess_gt2_last7", "max_pr_rate_mult_gt_1_10", "max_pr_rate_mult_gt_1_25",
    "first_excess_gt0_90_date_last7", "first_excess_gt2_80_date_last7",
    "earliest_supported_ramp_10_date", "earliest_supported_ramp_50_date",
    "n_divergent", "n_tree_max",
]
SIGNALS = _fields(("line_no", L), *[(c, S) for c in SIGNAL_TEXT_COLUMNS])
# The same columns as a CSV export carries them: every field is text.
SIGNALS_CSV = _fields(("line_no", S), *[(c, S) for c in SIGNAL_TEXT_COLUMNS])

REGIONS = _fields(("zip", S), ("major_city", S), ("county", S), ("state", S),
                  ("lat", D), ("lng", D))

ZIP_SHAPES = _fields(("zip", S), ("geom_type", S), ("poly", I), ("ring", I), ("pos", I),
                     ("lon", D), ("lat", D))

SUBGROUP_METRICS = _fields(("fpr", D), ("tpr", D), ("cal", D))
MONITOR_DAILY = _fields(
    ("series", S), ("date", DT), ("observed", D), ("latent", D), ("low", D), ("high", D),
    ("anomaly_prob", D), ("drift", D), ("gap", D),
    ("subgroup", T.MapType(S, SUBGROUP_METRICS)))

SCORED = _fields(
    ("row_id", L), ("model_id", S), ("score_date", DT), ("group", S), ("label", I),
    ("score", D), ("predicted", I), ("features", T.ArrayType(D)))

DRAW_SCALARS = ["m0", "hs_tau", "inv_phi", "sigma_gamma", "sigma_eta", "sigma_kappa", "rho",
                "sigma_z", "sigma_season", "h0"]
DRAW_ARRAYS = ["d_raw", "lambda", "tau_unconstrained", "log_s", "gamma_raw", "eta_raw",
               "kappa_raw", "eps_z", "a_cos", "b_sin"]
POSTERIOR_DRAWS = _fields(
    ("fit_id", L), ("series", S), ("start_date", DT), ("as_of", DT), ("draw", I),
    *[(c, D) for c in DRAW_SCALARS], *[(c, T.ArrayType(D)) for c in DRAW_ARRAYS])

POSTERIOR_SUMMARY = _fields(("series", S), ("id", S), ("variable", S), ("mean", D),
                            ("q5", D), ("q95", D))

FITTED_DAYS = _fields(("series", S), ("id", L), ("dt", I), ("date", DT), ("mean", D),
                      ("q5", D), ("q95", D))

DISTRICTS = ["amber", "basalt", "coral", "dorado", "ember", "flint", "garnet", "hazel",
             "indigo", "jasper", "kelp"]
DISTRICT_WEEKLY = _fields(("panel_id", L), ("week", I), *[(c, L) for c in DISTRICTS])

TABLES: dict[str, T.StructType] = {
    "case_events": CASE_EVENTS,
    "works": WORKS,
    "publications": PUBLICATIONS,
    "signals": SIGNALS,
    "regions": REGIONS,
    "zip_shapes": ZIP_SHAPES,
    "monitor_daily": MONITOR_DAILY,
    "scored": SCORED,
    "posterior_draws": POSTERIOR_DRAWS,
    "posterior_summary": POSTERIOR_SUMMARY,
    "fitted_days": FITTED_DAYS,
    "district_weekly": DISTRICT_WEEKLY,
    # Daily totals of zips that report no single events.
    "sentinel_counts": "zip string, date date, cases long",
    "outbreak_counts": "zip string, date date, cases long",
}
