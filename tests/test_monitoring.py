import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlens.operators import monitoring as mon
from fieldlens.plans import monitoring as plans
from fieldlens.sources.schemas import MONITOR_DAILY
from tests.oracle import assert_same


def _daily(spark, rows):
    """Made-up daily rows: (day, anomaly, drift, gap, subgroup fprs or None)."""
    out = []
    for day, a, d, g, fprs in rows:
        sub = None if fprs is None else {k: (v, 0.5, 1.0) for k, v in fprs.items()}
        out.append(("s", dt.date(2024, 3, day), 10.0, 9.0, 5.0, 15.0, a, d, g, sub))
    return spark.createDataFrame(out, MONITOR_DAILY)


def test_composite_example(spark):
    daily = mon.clean_daily(_daily(spark, [(1, 0.9, 0.8, 0.036, None)]))
    r = mon.rolling_kpis(daily).first()
    assert r.composite == pytest.approx(0.805)
    assert r.level == "Warning"
    assert r.trend_shift == pytest.approx(900.0)
    assert r.dispersion == pytest.approx(1.0)


def test_nan_and_copies(spark):
    daily = mon.clean_daily(_daily(spark, [(1, float("nan"), 0.8, 0.036, None),
                                           (1, float("nan"), 0.8, 0.036, None),
                                           (2, 0.2, 0.2, 0.01, None)]))
    rows = mon.rolling_kpis(daily).orderBy("date").collect()
    assert len(rows) == 2
    assert rows[0].composite is None and rows[0].level is None
    assert rows[1].anomaly7 == pytest.approx(0.2)


def test_gap_example(spark):
    fprs = {"female": 0.30, "male": 0.16, "age_lt_65": 0.22, "age_65_plus": 0.12}
    daily = mon.clean_daily(_daily(spark, [(1, 0.1, 0.1, 0.1, {"female": 0.5}),
                                           (2, 0.1, 0.1, 0.1, fprs), (3, 0.1, 0.1, 0.1, None)]))
    gaps = mon.subgroup_gaps(daily)
    status = {r.subgroup: (round(r.gap, 6), r.status)
              for r in mon.subgroup_status(gaps, 0.072).collect()}
    assert status == {"female": (0.10, "Breach"), "male": (0.04, "OK"),
                      "age_lt_65": (0.02, "OK"), "age_65_plus": (0.08, "Breach")}


def test_alert_feed_window(spark):
    rows = [(d, 0.95 if d % 2 else 0.0, 0.9, 0.1, None) for d in range(1, 31)]
    feed = mon.alert_feed(mon.clean_daily(_daily(spark, rows))).collect()
    assert [r.rank for r in feed] == list(range(1, 9))
    assert feed[0].date == dt.date(2024, 3, 29)
    assert all(r.reason == mon.GAP_REASON for r in feed)


def test_report_names_measures_over_their_limits(spark):
    rows = [(1, 0.9, 0.3, 0.09, None), (2, 0.9, 0.3, 0.09, None)]
    row = mon.monitor_report(mon.rolling_kpis(mon.clean_daily(_daily(spark, rows)))).first()
    # 0.5 * 0.9 + 0.35 * 0.3 + 0.15 = 0.705; 0.9 is 12.5% over 0.8, and 0.09 is 25% over 0.072.
    assert (row.level, row.review, row.action) == ("Watch", "48h", "Watch: next review 48h")
    assert row.runbook == "Watch: anomaly 13% over its limit, subgroup gap 25% over its limit"
    assert (row.anomaly_flag, row.drift_flag, row.gap_flag) == (True, False, True)
    calm = mon.monitor_report(mon.rolling_kpis(mon.clean_daily(_daily(spark, [(1, 0.1, 0.1, 0.0, None)])))).first()
    assert calm.runbook == "Normal: no measure over its limit"


@pytest.mark.parametrize("name", ["monitor_kpis", "subgroup_gaps", "subgroup_status",
                                  "alert_feed", "monitor_report", "subgroup_daily_metrics",
                                  "monitor_review"])
def test_against_sql(spark, sf001, name):
    query = getattr(plans, name)
    assert assert_same(query(spark, sf001), sf001, getattr(plans, name.upper() + "_SQL")) > 0


def test_odd_rows(spark, odd_dir):
    kpis = plans.monitor_kpis(spark, odd_dir)
    assert kpis.count() == kpis.select("series", "date").distinct().count()
    report = plans.monitor_report(spark, odd_dir)
    assert report.count() == kpis.select("series").distinct().count()
    assert report.filter(F.col("level").isNotNull() & F.col("action").isNull()).count() == 0


def test_review_starts_anew_in_every_range(spark):
    rows = [(1, 0.9, 0.9, 0.1, None), (2, 0.1, 0.2, 0.0, {"female": 0.3, "male": 0.1}),
            (3, 0.3, 0.4, 0.0, {"female": 0.1, "male": 0.1})]
    ranges = [(dt.date(2024, 3, 2), dt.date(2024, 3, 3)), (dt.date(2024, 3, 1), dt.date(2024, 3, 1)),
              (dt.date(2024, 5, 1), dt.date(2024, 5, 9))]
    daily = mon.clean_daily(_daily(spark, rows))
    got = {(r.start_date.day, r["profile"], r.focus): r
           for r in mon.review(daily, mon.given_ranges(F.col("date"), ranges)).collect()}
    assert len(got) == 2 * len(mon.PROFILES) * len(mon.FOCUSES)
    late = got[2, "balanced", "female"]
    assert (late.anomaly7, late.drift7, late.gap7) == pytest.approx((0.2, 0.3, 0.05))
    assert late.composite == pytest.approx(0.5 * 0.2 + 0.35 * 0.3 + 0.15 * 0.05 / 0.072)
    assert (late.level, late.alerts) == ("Normal", 0)
    assert got[2, "balanced", "age_lt_65"].composite is None
    early = got[1, "sensitive", "all"]
    assert (early.level, early.alerts) == ("Action", 1)


def test_written_monitoring_reads_back(spark, sf001, tmp_path):
    plans.write_monitoring(spark, sf001, str(tmp_path / "out"))
    for folder, query in (("report", plans.monitor_report), ("alerts", plans.alert_feed),
                          ("subgroups", plans.subgroup_status)):
        written = spark.read.json(str(tmp_path / "out" / folder))
        want = query(spark, sf001)
        assert set(written.columns) == set(want.columns)
        assert sorted(r.series for r in written.collect()) == sorted(r.series for r in want.collect())
