import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlens.functions import lenient_date, lenient_double, pad_code
from fieldlens.operators import surveillance as sv
from fieldlens.plans import surveillance as plans
from fieldlens.sources.readers import read_signals_csv
from fieldlens.sources.schemas import SIGNAL_TEXT_COLUMNS, SIGNALS
from tests.oracle import assert_same


def _signals(spark, rows):
    """Made-up signal lines: dicts of the text columns that matter for a test."""
    full = []
    for i, r in enumerate(rows):
        full.append(tuple([r.get("line_no", i)] + [r.get(c) for c in SIGNAL_TEXT_COLUMNS]))
    return spark.createDataFrame(full, SIGNALS)


def _regions(spark):
    return spark.createDataFrame([("01234", "Town", "Kent", "MD", 38.0, -76.0)],
                                 "zip string, major_city string, county string, state string, "
                                 "lat double, lng double")


def test_parsing_traps(spark):
    df = spark.createDataFrame([(" 2024-06-01 ", "1234", "0.5"), ("6/2/2024 12:30", "841011", "NaN"),
                                ("2024/6/3T10:00:00Z", " 12 ", "1e-3"), ("2024-02-30", None, "NA"),
                                ("13/13/2024", "", "")], "d string, z string, p string")
    got = df.select(lenient_date(F.col("d")).alias("d"), pad_code(F.col("z")).alias("z"),
                    lenient_double(F.col("p")).alias("p")).collect()
    assert [r.d for r in got] == [dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 3),
                                  None, None]
    assert [r.z for r in got] == ["01234", "841011", "00012", None, "00000"]
    assert [r.p for r in got] == [0.5, None, 0.001, None, None]


def test_score_class_and_supersede(spark):
    raw = _signals(spark, [
        {"line_no": 1, "model_id": "m", "zip": "1234", "end_date": "2024-06-01",
         "latest_pr_excess_gt2": "0.10"},
        {"line_no": 2, "model_id": "m", "zip": "01234", "end_date": "06/01/2024",
         "latest_pr_excess_gt2": "0.99"},
        {"line_no": 3, "model_id": "m", "zip": "1234", "end_date": "2024-06-02",
         "max_pr_excess_gt2_last7": "NaN", "max_pr_rate_mult_gt_1_10": "0.95"},
        {"line_no": 4, "model_id": "m", "zip": "1234", "end_date": "not a date"},
    ])
    built = sv.build_panel(raw, _regions(spark))
    rows = {r.end_date: r for r in built["panel"].collect()}
    assert built["quarantine"].count() == 1
    first = rows[dt.date(2024, 6, 1)]
    assert (first.score, first.alert_class, first.metric, first.county) == (0.99, "Watch", 0.99,
                                                                            "Kent")
    second = rows[dt.date(2024, 6, 2)]
    assert (second.score, second.alert_class, second.metric) == (0.95, "Supported ramp", None)


def test_as_of_three_branches(spark):
    panel = spark.createDataFrame([("m", "z", dt.date(2024, 1, 2), 0.2),
                                   ("m", "z", dt.date(2024, 1, 4), 0.4)],
                                  "model_id string, zip string, end_date date, score double")
    probes = spark.createDataFrame([("m", "z", dt.date(2024, 1, d)) for d in (1, 2, 3, 5)],
                                   "model_id string, zip string, probe_date date")
    got = sorted((r.probe_date.day, r.end_date.day, r.match_kind, r.score)
                 for r in sv.as_of(panel, probes, ["score"]).collect())
    assert got == [(1, 2, "future", 0.2), (2, 2, "exact", 0.2), (3, 2, "earlier", 0.2),
                   (5, 4, "earlier", 0.4)]
    strict = sv.as_of(panel, probes, ["score"], future_fallback=False)
    assert strict.filter(F.col("probe_date") == dt.date(2024, 1, 1)).first().end_date is None


@pytest.mark.parametrize("name", ["surveillance_panel", "surveillance_coverage",
                                  "unmatched_zips", "signals_as_of", "county_rollup",
                                  "top_risk_areas", "region_profiles", "regional_levels",
                                  "zip_boundaries_projected", "zip_points_projected",
                                  "outbreak_timeliness"])
def test_against_sql(spark, sf001, name):
    query = getattr(plans, name)
    assert assert_same(query(spark, sf001), sf001, getattr(plans, name.upper() + "_SQL")) >= 0


def test_projection_law(spark, sf001):
    pts = plans.zip_boundaries_projected(spark, sf001).select(F.inline("points"))
    b = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    assert 18 <= b[0] and b[1] <= 982 and 18 <= b[2] and b[3] <= 702


def test_odd_rows(spark, odd_dir):
    panel = plans.surveillance_panel(spark, odd_dir)
    keys = panel.select("model_id", "zip", "end_date")
    assert keys.distinct().count() == keys.count()
    assert panel.filter(F.col("end_date").isNull()).count() == 0


def test_signal_csv_first_existing_candidate(spark, tmp_path):
    # A made-up two-line export; only the second candidate exists.
    path = tmp_path / "signals.csv"
    header = ",".join(["line_no"] + SIGNAL_TEXT_COLUMNS)
    line = ["7", "m1", "841", "2024-06-03"] + [""] * (len(SIGNAL_TEXT_COLUMNS) - 3)
    path.write_text(header + "\n" + ",".join(line) + "\n")
    got = read_signals_csv(spark, [str(tmp_path / "missing.csv"), str(path)]).collect()
    assert [(r.line_no, r.model_id, r.zip) for r in got] == [(7, "m1", "841")]
    empty = read_signals_csv(spark, [str(tmp_path / "missing.csv")])
    assert empty.count() == 0 and empty.schema == SIGNALS


def test_panel_domains(spark, sf001):
    rows = [("m", "10002", "2024-06-02"), ("m", "10001", "2024-06-02"), ("m", "10003", "2024-06-05"),
            ("m", "10000", None), ("n", "84020", "2024-06-03"), ("n", "00001", "2024-06-01")]
    panel = spark.createDataFrame(rows, "model_id string, zip string, d string").selectExpr(
        "model_id", "zip", "to_date(d) AS end_date")
    got = {r.model_id: (len(r.dates), str(r.default_date), r.zips, r.default_zip)
           for r in sv.panel_domains(panel, "84020").collect()}
    assert got == {"m": (2, "2024-06-02", ["10001", "10002", "10003"], "10001"),
                   "n": (2, "2024-06-01", ["00001", "84020"], "84020")}
    assert assert_same(plans.panel_domains(spark, sf001), sf001, plans.PANEL_DOMAINS_SQL) > 0


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " 12.5 ", "1e3", "-.5", "12d", "0x1p3", "NaN", "1f", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(lenient_double(F.col("t"))).collect()]
    assert got == [12.0, 12.5, 1000.0, -0.5] + [None] * 6


def test_outbreak_timeliness(spark):
    def run(day, outbreak="o1", anchor="2024-07-10", any_excess="0.1"):
        return {"model_id": "m", "zip": "1234", "end_date": day, "outbreak_id": outbreak,
                "anchor_date": anchor, "max_pr_excess_gt0_last7": any_excess}

    signals = _signals(spark, [
        run("2024-07-01"), run("2024-07-04", any_excess="0.95"), run("2024-07-05", anchor="soon"),
        run("2024-07-06", outbreak=" "), run("2024-07-07", outbreak=None),
        run("2024-07-08", outbreak="o2", anchor=None)])
    panel = sv.build_panel(signals, _regions(spark))["panel"]
    got = {r.outbreak_id: r for r in sv.outbreak_timeliness(panel).collect()}
    assert set(got) == {"o1", "o2"}
    first = got["o1"]
    assert (first.county, first.anchor_date, first.first_alert) == (
        "Kent", dt.date(2024, 7, 10), dt.date(2024, 7, 4))
    assert (first.lead_days, first.runs, first.alert_runs, first.peak_date) == (
        6, 3, 1, dt.date(2024, 7, 1))
    assert (got["o2"].anchor_date, got["o2"].first_alert, got["o2"].lead_days) == (None, None, None)


def test_written_panel_reads_back(spark, sf001, tmp_path):
    plans.write_surveillance(spark, sf001, str(tmp_path / "out"))
    written = spark.read.json(str(tmp_path / "out" / "panel"))
    keys = ["model_id", "end_date", "score", "alert_class"]
    want = plans.surveillance_panel(spark, sf001).select(keys)
    assert sorted(written.select("model_id", F.col("end_date").cast("date"), "score", "alert_class")
                  .collect()) == sorted(want.collect())
    folders = {p.name for p in (tmp_path / "out" / "panel").iterdir() if p.is_dir()}
    assert folders == {f"end_date={r.end_date}" for r in want.select("end_date").distinct().collect()}


def test_points_on_one_line_lie_in_the_middle(spark):
    points = spark.createDataFrame([("1", 40.0, -111.0), ("2", 40.0, -112.0)], "zip string, lat double, lng double")
    got = {r.zip: (r.x, r.y) for r in sv.project_points(points).collect()}
    assert got["1"] == (sv.FRAME_W - sv.FRAME_PAD, sv.FRAME_H / 2) and got["2"] == (sv.FRAME_PAD, sv.FRAME_H / 2)


def test_regional_levels_by_hand(spark):
    # Two counties of one name, a zip without a region, a case with two onsets, and one that moved.
    dim = sv.zip_dimension(spark.createDataFrame(
        [("1", "A", "Kent", "MD", 38.0, -76.0), ("2", "B", "Kent", "MD", 40.0, None), ("3", "C", "Kent", "VA", 37.0, -77.0),
         ("4", "D", "Bath", "VA", None, None)],
        "zip string, major_city string, county string, state string, lat double, lng double"))
    day = dt.date(2024, 6, 10)
    panel = spark.createDataFrame([("m", day, "00001", 0.9), ("m", day, "00002", 0.5), ("m", day, "00003", 0.7),
                                   ("m", day, "00009", 0.95), ("m", day + dt.timedelta(days=3), "00001", 0.1)],
                                  "model_id string, end_date date, zip string, score double")
    events = spark.createDataFrame(
        [(1, "1", 4), (1, "1", 4), (1, "00001", 9), (2, "2", 3), (3, "2", 10), (3, "3", 10), (4, "4", 8), (5, "9", 5),
         (6, None, 9), (7, "1", 11), (8, "77777", 10)], "event_id long, zip string, d int").select(
        "event_id", "zip", F.make_timestamp(F.lit(2024), F.lit(6), "d", F.lit(12), F.lit(0), F.lit(0)).alias("event_ts"))
    got = {(r.end_date.day, r.area_level, r.state, r.area): (r.zips, round(r.mean_score, 6), r.cases, r.level, r["rank"])
           for r in sv.regional_levels(panel, dim, events).collect()}
    assert got == {
        (10, "zip", "MD", "00001"): (1, 0.9, 1, "Action", 2), (10, "zip", "MD", "00002"): (1, 0.5, 1, "Normal", 4),
        (10, "zip", "VA", "00003"): (1, 0.7, 1, "Watch", 3), (10, "zip", "", "00009"): (1, 0.95, 1, "Action", 1),
        (10, "county", "MD", "Kent"): (2, 0.7, 2, "Watch", 1), (10, "county", "VA", "Kent"): (1, 0.7, 1, "Watch", 2),
        (10, "state", "MD", "MD"): (2, 0.7, 2, "Watch", 1), (10, "state", "VA", "VA"): (1, 0.7, 2, "Watch", 2),
        (10, "all", "", "all"): (4, 0.7625, 5, "Watch", 1),
        (13, "zip", "MD", "00001"): (1, 0.1, 2, "Normal", 1), (13, "county", "MD", "Kent"): (1, 0.1, 3, "Normal", 1),
        (13, "state", "MD", "MD"): (1, 0.1, 3, "Normal", 1), (13, "all", "", "all"): (1, 0.1, 5, "Normal", 1)}
    counties = {(r.end_date.day, r.county): (r.zips, r.lat, r.lng, r.cases)
                for r in sv.county_rollup(panel.join(dim.select("zip", "county"), "zip", "left"), dim, events).collect()}
    assert counties == {(10, "Kent"): (3, pytest.approx(115 / 3), -76.5, 2), (13, "Kent"): (1, 38.0, -76.0, 3)}


def test_alert_maps_against_sql(spark, sf001):
    # Rings differ in length, so the points are compared in one list beside the number of rings.
    flat = plans.state_alert_maps(spark, sf001).select("*", F.size("outline").alias("rings")).withColumn(
        "outline", F.flatten("outline"))
    sql = f"SELECT * REPLACE (flatten(outline) AS outline), len(outline) AS rings FROM ({plans.STATE_ALERT_MAPS_SQL})"
    assert assert_same(flat, sf001, sql) > 0


def test_zips_without_a_boundary_are_drawn_as_discs(spark):
    dim = spark.createDataFrame([("00001", "t", "k", "MD", 5.0, 5.0), ("00002", "t", "k", "MD", 10.0, 20.0),
                                 ("00003", "t", "k", "MD", None, 1.0), ("00004", "t", "k", "VA", 1.0, 1.0)],
                                "zip string, major_city string, county string, state string, lat double, lng double")
    corners = [("1", "Polygon", 0, 0, i, lon, lat) for i, (lon, lat) in enumerate([(0.0, 0.0), (10.0, 0.0), (0.0, 5.0)])]
    shapes = spark.createDataFrame(corners + corners[:1] + [("2", "Point", 0, 0, 0, 90.0, 90.0)],
                                   "zip string, geom_type string, poly int, ring int, pos int, lon double, lat double")
    panel = sv.build_panel(_signals(spark, [
        {"model_id": "m", "zip": "1", "end_date": "2024-06-01", "latest_pr_excess_gt2": "0.5"},
        {"model_id": "m", "zip": "2", "end_date": "2024-06-02"}]), dim)["panel"]
    got = {r.zip: (r.state, r["shape"], [[tuple(p) for p in ring] for ring in r.outline], r.score)
           for r in sv.alert_maps(panel, dim, shapes).collect()}
    assert got == {"00001": ("MD", "boundary", [[(18.0, 702.0), (500.0, 702.0), (18.0, 360.0)]], 0.5),
                   "00002": ("MD", "disc", [[(982.0, 18.0)]], None),
                   "00004": ("VA", "disc", [[(500.0, 360.0)]], None)}
    later = sv.alert_maps(panel, dim, shapes, dt.date(2024, 6, 2)).where("score IS NOT NULL").collect()
    assert [r.zip for r in later] == ["00002"]
