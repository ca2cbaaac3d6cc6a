"""Daily case counts from raw case events, and the weekly district panel.

Case events arrive with resubmissions (exact copies) and corrections (the
same event with a later report time).  Each event is resolved to its latest
version with a grouped ``max_by`` keyed by event id, so a zip holding a
large share of events does not concentrate work; the counts per zip,
syndrome and day then use map-side partial aggregation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions import iso_dow, pad_code, type7_quantile, utc_date
from fieldlens.sources.schemas import DISTRICTS

SPAN_START = _dt.date(2022, 1, 1)
SPAN_END = _dt.date(2024, 12, 31)
DETECTION_DRAWS = (0.2, 0.25, 0.3, 0.35, 0.4)
COUNT_COLUMNS = ("zip", "syndrome", "day")  # what the daily counts need of an event


def normalized_events(events: DataFrame) -> DataFrame:
    """Events with padded zip, trimmed lower-case syndrome and UTC onset day."""
    return events.select(
        "event_id", pad_code(F.col("zip"), 5).alias("zip"),
        F.lower(F.trim(F.col("syndrome"))).alias("syndrome"),
        "event_ts", "reported_ts", utc_date(F.col("event_ts")).alias("day"))


def split_versions(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versions with zip and syndrome, quarantined versions missing either)."""
    ok = F.col("zip").isNotNull() & F.col("syndrome").isNotNull()
    return events.filter(ok), events.filter(~ok)


def latest_versions(events: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per event_id: its version with the latest reported_ts.

    ``keep`` limits the carried columns (default: all), so the shuffle by
    event id moves only what the caller uses.
    """
    others = list(keep) if keep else [c for c in events.columns if c != "event_id"]
    return (events.groupBy("event_id")
            .agg(F.max_by(F.struct(*others), F.col("reported_ts")).alias("v"))
            .select("event_id", "v.*"))


def resolved_events(events: DataFrame, keep: Sequence[str] | None = None) -> dict[str, DataFrame]:
    kept, quarantined = split_versions(normalized_events(events))
    return {"events": latest_versions(kept, keep), "quarantine": quarantined}


def daily_counts(resolved: DataFrame, start: _dt.date = SPAN_START,
                 end: _dt.date = SPAN_END) -> DataFrame:
    """Dense (zip, syndrome, date, t, dow, y) over every day of [start, end] for
    every (zip, syndrome) with an event; y counts events (one row per event id
    in ``resolved``), 0 if none.

    Events are counted per (zip, syndrome, day) with a map-side partial
    count, and each key's in-span days are collected in order (at most one
    entry per day of the span, whatever the event volume).  Every counted day
    then brings the zero days up to the next one: no self-join, no lookups.
    """
    in_span = (F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))
    per_day = resolved.groupBy("zip", "syndrome", "day").agg(F.count("*").alias("y"))
    per_key = per_day.groupBy("zip", "syndrome").agg(F.array_sort(
        F.collect_list(F.when(in_span, F.struct("day", "y")))).alias("_days"))
    # The days before the first counted one hang on an entry of their own.
    before = F.struct(F.date_sub(F.lit(start), 1).alias("day"), F.lit(0).cast("long").alias("y"))
    after = F.array(F.date_add(F.lit(end), 1))
    runs = F.arrays_zip(F.concat(F.array(before), "_days").alias("d"),
                        F.concat(F.col("_days.day"), after).alias("next"))
    day = F.col("r.d.day")
    return (per_key.select("zip", "syndrome", F.explode(runs).alias("r"))
            .select("zip", "syndrome", day.alias("_first"), F.col("r.d.y").alias("_y"),
                    F.explode(F.sequence(day, F.date_sub("r.next", 1))).alias("date"))
            .where(F.col("date") >= F.lit(start))
            .select("zip", "syndrome", "date",
                    (F.datediff("date", F.lit(start)) + 1).cast("int").alias("t"),
                    iso_dow(F.col("date")).cast("int").alias("dow"),
                    F.when(F.col("date") == F.col("_first"), F.col("_y")).otherwise(0).alias("y")))


def counts_as_reported(events: DataFrame, start: _dt.date = SPAN_START, end: _dt.date = SPAN_END,
                       days: int = 7) -> DataFrame:
    """(zip, as_of, known, final, completeness): cases of the ``days`` days ending ``as_of``, as
    the reports up to that day told them and as all reports do.

    A version of an event holds from the day it is reported until the next one is, and
    counts while its onset is recent.  So it adds one to its zip's calendar on one day and
    takes it back on another, and a running sum gives every day's total.
    """
    first = F.date_add(F.lit(start), days - 1)
    kept, _ = split_versions(normalized_events(events))
    held = kept.groupBy("event_id").agg(
        F.array_sort(F.collect_set(F.struct("reported_ts", "zip", "day"))).alias("v"))

    def steps(version, i):
        since = F.greatest(utc_date(version["reported_ts"]), version["day"])
        gone = F.date_add(version["day"], days)
        until = F.least(utc_date(F.get("v", i + 1)["reported_ts"]), gone)
        shown, last = (since < until).cast("int"), (i == F.size("v") - 1).cast("int")
        changes = [(since, shown, F.lit(0)), (until, -shown, F.lit(0)), (version["day"], F.lit(0), last),
                   (gone, F.lit(0), -last)]
        return F.array(*[F.struct(version["zip"].alias("zip"), F.greatest(date, first).alias("date"),
                                  known.alias("known"), final.alias("final"), last.alias("last"))
                         for date, known, final in changes])

    per_day = held.select(F.explode(F.flatten(F.transform("v", steps))).alias("s")).groupBy("s.zip", "s.date").agg(
        F.sum("s.known").alias("known"), F.sum("s.final").alias("final"), F.max("s.last").alias("last"))
    # Days after the end change nothing; a zip that lost all its events to corrections has no rows.
    change = F.when(F.col("date") <= F.lit(end), F.struct("date", "known", "final", F.lit(False).alias("asked")))
    none = F.lit(0).cast("long")
    calendar = F.transform(F.sequence(first, F.lit(end)), lambda d: F.struct(
        d.alias("date"), none.alias("known"), none.alias("final"), F.lit(True).alias("asked")))
    dated = per_day.groupBy("zip").agg(F.collect_list(change).alias("c"), F.max("last").alias("last")).where(
        "last = 1").select("zip", F.explode(F.concat("c", calendar)).alias("d")).select("zip", "d.*")
    so_far = Window.partitionBy("zip").orderBy("date")
    return dated.withColumns({c: F.sum(c).over(so_far) for c in ("known", "final")}).where("asked").select(
        "zip", F.col("date").alias("as_of"), "known", "final", F.try_divide("known", "final").alias("completeness"))


def zip_daily(counts: DataFrame) -> DataFrame:
    """Counts summed over syndromes: (zip, date, y)."""
    return counts.groupBy("zip", "date").agg(F.sum("y").alias("y"))


def counted_days(resolved: DataFrame, start: _dt.date = SPAN_START,
                 end: _dt.date = SPAN_END) -> DataFrame:
    """(zip, date, y) for the days of the span on which a zip has events; no zero days."""
    return (resolved.where(F.col("day").between(F.lit(start), F.lit(end)))
            .groupBy("zip", F.col("day").alias("date")).agg(F.count("*").alias("y")))


def fitted_vs_observed(fitted: DataFrame, zip_counts: DataFrame) -> DataFrame:
    """Each fitted day beside the observed count of its zip and date (null outside
    the counted span or for a zip without events)."""
    days = fitted.dropDuplicates(["id", "dt"])
    obs = zip_counts.select(F.col("zip").alias("series"), "date", F.col("y").alias("observed"))
    return (days.join(obs, ["series", "date"], "left")
            .select("series", "id", "dt", "date", "mean", "q5", "q95",
                    F.col("observed").cast("long").alias("observed")))


def district_long(panel: DataFrame, districts: Sequence[str] = DISTRICTS) -> DataFrame:
    """One row per (panel_id, week, district) with a count, plus the district's
    first reported week in that panel."""
    wide = panel.dropDuplicates(["panel_id", "week"])
    long = (wide.unpivot(["panel_id", "week"], list(districts), "district", "cases")
            .filter(F.col("cases").isNotNull()))
    first = F.min("week").over(Window.partitionBy("panel_id", "district"))
    return long.withColumn("first", first.cast("int")).select(
        "panel_id", "district", "week", F.col("cases").cast("long").alias("cases"), "first")


def adjust_detection(long: DataFrame, draws: Sequence[float] = DETECTION_DRAWS) -> DataFrame:
    """cases / p for each detection-probability draw p: mean and 5% / 95% quantiles."""
    est = F.array_sort(F.array(*[F.col("cases") / float(p) for p in draws]))
    return (long.withColumn("_e", est)
            .select("panel_id", "district", "week", "cases",
                    (F.aggregate("_e", F.lit(0.0), lambda a, x: a + x) / len(draws))
                    .alias("est_mean"),
                    type7_quantile(F.col("_e"), 0.05).alias("est_q5"),
                    type7_quantile(F.col("_e"), 0.95).alias("est_q95")))
