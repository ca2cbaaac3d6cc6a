import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlens.operators import counts as cnt
from fieldlens.operators import summaries as sm
from fieldlens.plans import series as plans
from fieldlens.sources.schemas import CASE_EVENTS, POSTERIOR_SUMMARY
from tests.oracle import assert_same


def _summary(spark, rows):
    return spark.createDataFrame(rows, POSTERIOR_SUMMARY)


def test_decode_examples(spark):
    s = _summary(spark, [("z", "1", "kappa[366]", 0.0, -0.1, 0.1),
                         ("z", "1", "kappa[0]", 0.0, 0.0, 0.0),
                         ("z", "1", "tau[1]", 440.5, 300.0, 450.7)])
    origin = dt.date(2019, 1, 1)
    shocks = sm.decode_shocks(s, origin, since=None).collect()
    assert [(r.idx, r.date, r.multiplier) for r in shocks] == [(366, dt.date(2020, 1, 1), 1.0)]
    cp = sm.decode_changepoints(s, origin).first()
    assert cp.date_mean == dt.date(2020, 3, 15)
    sel = sm.select_changepoint(s, origin).first()
    assert sel.date_hi == dt.date(2020, 1, 1)


def test_as_of_numeric_order(spark):
    s = _summary(spark, [("z", i, "m0", 0.0, 0.0, 0.0) for i in ("10", "9", "100")])
    got = {r.id: r.k for r in sm.assign_as_of(s).collect()}
    assert got == {"9": 1, "10": 2, "100": 3}


def test_counts_resolve_versions(spark):
    ts = dt.datetime
    rows = [  # made-up case events
        (1, " 1234", "f", "GI ", ts(2022, 1, 1, 5), ts(2022, 1, 2), None, None, None),
        (1, "01234", "f", "ili", ts(2022, 1, 1, 5), ts(2022, 1, 5), None, None, None),
        (2, "01234", "f", "ili", ts(2022, 1, 1, 23), ts(2022, 1, 2), None, None, None),
        (2, "01234", "f", "ili", ts(2022, 1, 1, 23), ts(2022, 1, 2), None, None, None),
        (3, None, "f", "ili", ts(2022, 1, 3), ts(2022, 1, 4), None, None, None),
        (4, "01234", "f", "rash", ts(2021, 12, 31), ts(2022, 1, 4), None, None, None),
    ]
    ev = spark.createDataFrame(rows, CASE_EVENTS)
    resolved = cnt.resolved_events(ev)
    assert resolved["quarantine"].count() == 1
    counts = cnt.daily_counts(resolved["events"])
    per_key = {(r.zip, r.syndrome): r.n for r in
               counts.groupBy("zip", "syndrome").agg(F.count("*").alias("n")).collect()}
    assert per_key == {("01234", "ili"): 1096, ("01234", "rash"): 1096}
    first = counts.filter(F.col("t") == 1).collect()
    assert {(r.syndrome, r.y, r.dow) for r in first} == {("ili", 2, 6), ("rash", 0, 6)}


def test_counts_law(spark, sf001):
    counts = plans.daily_case_counts(spark, sf001)
    sizes = counts.groupBy("zip", "syndrome").count().select("count").distinct().collect()
    assert [r[0] for r in sizes] == [1096]


@pytest.mark.parametrize("name", [
    "daily_case_counts", "fitted_vs_observed", "decode_shocks", "flag_shocks",
    "decode_changepoints", "select_changepoint", "index_to_calendar", "assign_as_of",
    "latest_per_fit", "changepoint_strength", "changepoint_certainty", "pack_series",
    "track_changes", "district_to_long", "adjust_detection"])
def test_against_sql(spark, sf001, name):
    query = getattr(plans, name)
    assert assert_same(query(spark, sf001), sf001, getattr(plans, name.upper() + "_SQL")) > 0


def test_odd_rows(spark, odd_dir):
    long = plans.district_to_long(spark, odd_dir)
    assert long.count() == long.select("panel_id", "district", "week").distinct().count()
    shocks = plans.decode_shocks(spark, odd_dir)
    assert shocks.count() == shocks.select("id", "idx").distinct().count()


def test_counts_as_reported(spark, sf0001):
    ts = dt.datetime
    days = [(1, "00001", 1, 1), (2, "00001", 1, 2), (3, "00001", 1, 20), (4, "00002", 1, 1), (4, "00001", 1, 3),
            (3, "00001", 1, 20)]
    rows = [(i, z, "f", "ili", ts(2022, 5, on, 12), ts(2022, 5, told, 12), None, None, None)  # made-up case events
            for i, z, on, told in days]
    got = {r.as_of.day: (r.known, r.final, r.completeness) for r in cnt.counts_as_reported(
        spark.createDataFrame(rows, CASE_EVENTS)).where("zip = '00001' AND year(as_of) = 2022 AND month(as_of) = 5").collect()}
    assert (got[1], got[2], got[3], got[7]) == ((1, 4, 0.25), (2, 4, 0.5), (3, 4, 0.75), (3, 4, 0.75))
    assert got[8] == got[20] == (0, 0, None)
    # The only event of the other zip moved away.
    assert cnt.counts_as_reported(spark.createDataFrame(rows, CASE_EVENTS)).select("zip").distinct().count() == 1
    assert assert_same(plans.counts_as_reported(spark, sf0001), sf0001, plans.COUNTS_AS_REPORTED_SQL) > 0
