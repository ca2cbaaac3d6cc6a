import datetime as dt
import os
import tempfile
import time

import numpy as np
import pandas as pd
import pytest

from fieldlens.plans import monitoring, streams, surveillance
from fieldlens.sources import read_table
from fieldlens.sources.schemas import CASE_EVENTS, MONITOR_DAILY, REGIONS, SIGNALS
from fieldlens.streaming import alerts, counts, monitor
from tests.oracle import assert_same


def _write_parts(spark, df, schema, folder, parts):
    """Write ``df`` (already in stored order) as ``parts`` files named in that order."""
    pdf = df.toPandas()
    size = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"part{i:02d}"))


def _events(spark):
    """Made-up case events in arrival order, with a copy, a correction and a late row."""
    t = dt.datetime
    rows = [
        (1, "01234", "f", "ili", t(2022, 3, 1, 9), t(2022, 3, 1, 10)),
        (2, "01234", "f", "ili", t(2022, 3, 1, 11), t(2022, 3, 1, 12)),
        (2, "01234", "f", "ili", t(2022, 3, 1, 11), t(2022, 3, 1, 12)),
        (3, "01234", "f", "gi", t(2022, 3, 2, 8), t(2022, 3, 2, 9)),
        (1, "01234", "f", "gi", t(2022, 3, 1, 9), t(2022, 3, 3, 9)),
        (4, "1234", "f", "ili", t(2022, 3, 9, 8), t(2022, 3, 9, 9)),
        (5, "01234", "f", "ili", t(2022, 3, 1, 20), t(2022, 3, 10, 9)),
        (6, "01234", "f", "ili", t(2022, 3, 10, 8), t(2022, 3, 10, 9)),
    ]
    return spark.createDataFrame(
        [(e, z, fac, s, ev, rep, None, None, None) for e, z, fac, s, ev, rep in rows], CASE_EVENTS)


def test_daily_counts_stream_bounds_and_restart(spark):
    base = tempfile.mkdtemp(prefix="fieldlens-stream-")
    src, root = os.path.join(base, "src"), os.path.join(base, "state")
    os.makedirs(src)
    ev = _events(spark).toPandas()
    chunks = [ev.iloc[0:4], ev.iloc[4:6], ev.iloc[6:8]]
    spark.createDataFrame(chunks[0], CASE_EVENTS).coalesce(1).write.parquet(f"{src}/p0")
    counts.start_daily_counts(spark, f"{src}/*", root, 3, max_files_per_trigger=1).awaitTermination()
    for i, c in enumerate(chunks[1:], start=1):
        spark.createDataFrame(c, CASE_EVENTS).coalesce(1).write.parquet(f"{src}/p{i}")
    # A restarted query picks up where the checkpoint left off.
    counts.start_daily_counts(spark, f"{src}/*", root, 3, max_files_per_trigger=1).awaitTermination()
    got = {(r.zip, r.syndrome, r.date): r["count"]
           for r in counts.current_counts(spark, root).collect()}
    # Event 5 is a late arrival (onset 9 days behind the feed); 1's correction is ignored.
    assert got == {("01234", "ili", dt.date(2022, 3, 1)): 2,
                   ("01234", "gi", dt.date(2022, 3, 2)): 1,
                   ("01234", "ili", dt.date(2022, 3, 9)): 1,
                   ("01234", "ili", dt.date(2022, 3, 10)): 1}
    closed = {(r.zip, r.syndrome, r.date) for r in counts.closed_counts(spark, root).collect()}
    assert ("01234", "ili", dt.date(2022, 3, 1)) in closed


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_daily_counts_stream_within_bounds(spark, request, folder):
    # The odd tables hold events whose first stored version is not the earliest reported one.
    base = tempfile.mkdtemp(prefix="fieldlens-stream-")
    src, root = os.path.join(base, "src"), os.path.join(base, "state")
    events = read_table(spark, request.getfixturevalue(folder), "case_events")
    _write_parts(spark, events, CASE_EVENTS, src, 4)
    counts.start_daily_counts(spark, f"{src}/*", root, 3, max_files_per_trigger=1).awaitTermination()
    got = {(r.zip, r.syndrome, r.date): r["count"]
           for r in counts.current_counts(spark, root).collect()}
    pdf = events.toPandas()
    pdf = pdf[pdf.zip.notna() & pdf.syndrome.notna()].copy()
    pdf["zip"] = pdf.zip.str.strip().apply(lambda z: z.zfill(5))
    pdf["syndrome"] = pdf.syndrome.str.strip().str.lower()
    pdf["day"] = pdf.event_ts.dt.date
    firsts = pdf.drop_duplicates("event_id", keep="first")
    upper = firsts.groupby(["zip", "syndrome", "day"]).size().to_dict()
    all_rows = events.toPandas()
    running = all_rows.event_ts.cummax().shift(1)
    on_time_ids = set(all_rows.event_id[(running.isna())
                                        | (all_rows.event_ts >= running - pd.Timedelta(days=3))])
    lower = firsts[firsts.event_id.isin(on_time_ids)].groupby(["zip", "syndrome", "day"]).size()
    for key, n in upper.items():
        assert lower.get(key, 0) <= got.get(key, 0) <= n, key
    assert set(got) <= set(upper)


def test_state_stays_flat_and_survives_a_lost_batch(spark, tmp_path):
    # Made-up feed: 20 files, one day of 50 events each; every file repeats the day before.
    def day(k):
        at = dt.datetime(2022, 3, 1, 12) + dt.timedelta(days=k)
        return [(50 * k + i, f"{i % 5}", "f", "ili", at, at, None, None, None) for i in range(50)]

    root, sizes = f"{tmp_path}/state", []
    for k in range(20):
        rows = day(k) + (day(k - 1) if k else [])
        spark.createDataFrame(rows, CASE_EVENTS).coalesce(1).write.parquet(f"{tmp_path}/src/p{k:02d}")
        if k == 11:
            # A run that stops before it has noted its progress leaves half of its output behind.
            spark.createDataFrame([(1, dt.date(2022, 3, 1))], counts.SCHEMAS["seen"]).write.parquet(
                f"{root}/seen/batch=11")
        counts.start_daily_counts(spark, f"{tmp_path}/src/*", root).awaitTermination()
        sizes.append(spark.read.parquet(f"{root}/seen/batch={k}").count())
    assert max(sizes) == 200 and sizes[3:] == [200] * 17
    got = {(r.zip, r.date): r["count"] for r in counts.current_counts(spark, root).collect()}
    assert len(got) == 100 and set(got.values()) == {10}
    assert counts.closed_counts(spark, root).count() == 80


def test_alert_stream_equals_batch_panel(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="fieldlens-stream-")
    src, root = os.path.join(base, "src"), os.path.join(base, "state")
    signals = read_table(spark, odd_dir, "signals").orderBy("line_no")
    _write_parts(spark, signals, SIGNALS, src, 3)
    regions = read_table(spark, odd_dir, "regions")
    alerts.start_panel(spark, f"{src}/*", regions, root, max_files_per_trigger=1).awaitTermination()
    cols = ["model_id", "zip", "end_date", "score", "alert_class", "major_city", "county"]
    got = sorted(tuple(r) for r in alerts.current_panel(spark, root).select(cols).collect())
    want = sorted(tuple(r) for r in surveillance.surveillance_panel(spark, odd_dir)
                  .select(cols).collect())
    assert got == want


def test_panel_is_merged_by_run_date_and_restarts(spark, tmp_path):
    # Made-up signals: each file corrects one line of the run date before.
    def lines(k):
        def line(no, zip_code, day, p):
            own = {"model_id": "m", "zip": zip_code, "end_date": f"2024-06-{day:02d}", "max_pr_excess_gt2_last7": p}
            return tuple([no] + [own.get(c) for c in SIGNALS.names[1:]])
        return [line(10 * k, "1", k + 1, "0.5"), line(10 * k + 1, "2", k + 1, "0.9")] + (
            [line(10 * k + 2, "1", k, "0.95")] if k else [])

    root = f"{tmp_path}/state"
    regions = spark.createDataFrame([("00001", "Town", "Kent", "MD", 38.0, -76.0)], REGIONS)
    files = []
    for k in range(6):
        spark.createDataFrame(lines(k), SIGNALS).coalesce(1).write.parquet(f"{tmp_path}/src/p{k}")
        if k == 3:
            # A run that stops before it lists its versions leaves a folder behind.
            spark.createDataFrame([(99,)], "line_no long").write.parquet(f"{root}/panel/batch=3/end_date=2024-06-01")
        alerts.start_panel(spark, f"{tmp_path}/src/*", regions, root).awaitTermination()
        files.append(len(alerts.current_panel(spark, root).inputFiles()))
    got = {(r.end_date.day, r.zip): (r.max_pr_excess_gt2_last7, r.alert_class, r.county)
           for r in alerts.current_panel(spark, root).collect()}
    assert got == {(d, z): (0.9, "High excess", None) if z == "00002" else
                   (0.95, "High excess", "Kent") if d < 6 else (0.5, "Watch", "Kent")
                   for d in range(1, 7) for z in ("00001", "00002")}
    assert files[-1] <= 2 * 6  # one version of each date, whatever the number of batches
    alerts.compact_panel(spark, root, f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == len(got)


def test_monitor_stream_equals_batch(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="fieldlens-stream-")
    src, root = os.path.join(base, "src"), os.path.join(base, "state")
    daily = read_table(spark, odd_dir, "monitor_daily")
    _write_parts(spark, daily, MONITOR_DAILY, src, 4)
    monitor.start_monitor(spark, f"{src}/*", root, max_files_per_trigger=1).awaitTermination()
    got = monitor.current_kpis(spark, root).toPandas()
    want = monitoring.monitor_kpis(spark, odd_dir).toPandas()
    m = got.merge(want, on=["series", "date"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    for c in ("composite", "trend_shift", "dispersion"):
        diff = (m[f"{c}_x"] - m[f"{c}_y"]).abs()
        assert (diff.isna() == m[f"{c}_y"].isna()).all() and (diff.fillna(0) < 1e-9).all(), c
    assert (m.level_x.fillna("-") == m.level_y.fillna("-")).all()


@pytest.mark.parametrize("name", ["stream_alerts", "stream_monitor"])
def test_stream_jobs_against_sql(spark, sf001, name):
    got = getattr(streams, name)(spark, sf001)
    assert assert_same(got, sf001, getattr(streams, name.upper() + "_SQL")) > 0


def test_monitor_stream_takes_rows_of_any_age(spark, tmp_path):
    # Made-up days over 600 days; two old ones arrive last.
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(600)]
    rows = [("s", d, 10.0 + i % 7, 9.0, 5.0, 15.0, (i % 10) / 10, (i % 8) / 8, 0.02)
            for i, d in enumerate(days)]
    schema = ("series string, date date, observed double, latent double, low double, high double, "
              "anomaly_prob double, drift double, gap double")
    late = {20, 90}
    for k, part in enumerate(([r for i, r in enumerate(rows) if i not in late], [rows[i] for i in late])):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{tmp_path}/in/{k}")
    root = f"{tmp_path}/out"
    for k in (0, 1):  # the second run restarts from the stored state
        source = f"{tmp_path}/feed"
        spark.read.parquet(f"{tmp_path}/in/{k}").write.mode("append").parquet(source)
        monitor.start_monitor(spark, source, root).awaitTermination()
    got = monitor.current_kpis(spark, root).toPandas().sort_values("date").reset_index(drop=True)
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
    want = monitor.kpi_rows(frame, "balanced")
    for name in ("composite", "trend_shift", "dispersion"):
        np.testing.assert_allclose(got[name].astype(float), want[name].astype(float))


def test_utc_days_do_not_follow_the_local_zone(monkeypatch):
    moment = dt.datetime(2024, 5, 1, 20, tzinfo=dt.UTC)
    for zone in ("Asia/Tokyo", "America/New_York", "UTC"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        local = dt.datetime.fromtimestamp(moment.timestamp())
        assert counts._utc_day(local) == dt.date(2024, 5, 1)
    monkeypatch.undo()
    time.tzset()
