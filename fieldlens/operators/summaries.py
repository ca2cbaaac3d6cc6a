"""Saved posterior summaries of count-model fits: decoding daily shocks and
change-points to calendar dates, choosing each fit's current change-point,
dating successive fits, strength and certainty scores, and packing series
for transport.

Summaries hold one row per fit (``id``) and parameter element
(``variable`` such as ``kappa[12]`` or ``tau[2]``).  Every step is keyed by
fit, so the work spreads over fits; the only global values are the
extremes of the certainty scale, one aggregate broadcast back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_ORIGIN = _dt.date(2022, 7, 20)


def distinct_summary(summary: DataFrame) -> DataFrame:
    """One row per (id, variable); copies are identical, any one is kept."""
    return summary.dropDuplicates(["id", "variable"])


def indexed(summary: DataFrame, name: str) -> DataFrame:
    """Rows of ``name[i]`` with i a positive integer, as (series, id, idx, mean, q5, q95)."""
    pattern = rf"^{name}\[([0-9]+)\]$"
    idx = F.regexp_extract("variable", pattern, 1).try_cast("int")
    return (summary.filter(F.col("variable").rlike(pattern))
            .select("series", "id", idx.alias("idx"), "mean", "q5", "q95")
            .filter(F.col("idx") > 0))


def day_of(origin: _dt.date, index: Column) -> Column:
    """origin + index - 1."""
    return F.date_add(F.lit(origin), (index - 1).cast("int"))


def decode_shocks(summary: DataFrame, origin: _dt.date = DEFAULT_ORIGIN,
                  since: _dt.date | None = DEFAULT_ORIGIN) -> DataFrame:
    """Daily shock multipliers exp(kappa[i]) dated origin + i - 1, from ``since`` on."""
    k = indexed(summary, "kappa")
    out = k.select("series", "id", "idx", day_of(origin, F.col("idx")).alias("date"),
                   F.exp("mean").alias("multiplier"), F.exp("q5").alias("lo"),
                   F.exp("q95").alias("hi"))
    return out if since is None else out.filter(F.col("date") >= F.lit(since))


def decode_changepoints(summary: DataFrame, origin: _dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """tau[j] mean and bounds as dates origin + round(x) - 1, rounding half to even."""
    t = indexed(summary, "tau")
    return t.select("series", "id", "idx",
                    *[day_of(origin, F.bround(c, 0)).alias(n)
                      for c, n in (("mean", "date_mean"), ("q5", "date_lo"), ("q95", "date_hi"))])


def fit_spans(summary: DataFrame, origin: _dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """(series, id, span_start, span_end): origin to origin + T - 1, T the largest kappa index."""
    t = indexed(summary, "kappa").groupBy("series", "id").agg(F.max("idx").alias("T"))
    return t.select("series", "id", F.lit(origin).alias("span_start"),
                    day_of(origin, F.col("T")).alias("span_end"))


def select_changepoint(summary: DataFrame, origin: _dt.date = DEFAULT_ORIGIN) -> DataFrame:
    """The change-point overlapping each fit's span: mean inside first, then nearest
    the as-of date (the span end), then the lower index; bounds clipped to the span."""
    cps = decode_changepoints(summary, origin)
    spans = fit_spans(summary, origin)
    cand = (cps.join(spans, ["series", "id"])
            .filter((F.col("date_lo") <= F.col("span_end")) & (F.col("date_hi") >= F.col("span_start"))))
    inside = (F.col("date_mean") >= F.col("span_start")) & (F.col("date_mean") <= F.col("span_end"))
    rank = F.struct(F.when(inside, 0).otherwise(1),
                    F.abs(F.datediff("date_mean", "span_end")), F.col("idx"))
    best = cand.groupBy("series", "id").agg(
        F.min_by(F.struct("idx", "date_mean", "date_lo", "date_hi", "span_start", "span_end"),
                 rank).alias("b"))
    return best.select("series", "id", F.col("b.idx").alias("idx"),
                       F.col("b.date_mean").alias("date_mean"),
                       F.greatest("b.date_lo", "b.span_start").alias("date_lo"),
                       F.least("b.date_hi", "b.span_end").alias("date_hi"))


def calendar_lookup(summary: DataFrame, fitted: DataFrame) -> DataFrame:
    """tau[j] day indexes through the fit's own calendar of fitted days: the mean
    truncated toward zero, the bounds rounded half to even; null when absent.

    The three look-ups are one equi-join on (id, dt), pivoted back by group.
    """
    t = indexed(summary, "tau").withColumn("fit", F.col("id").try_cast("long"))
    asks = t.select("series", "id", "idx", "fit", F.explode(F.array(
        F.struct(F.lit("mean_date").alias("kind"), F.col("mean").cast("long").alias("dt")),
        F.struct(F.lit("lo_date").alias("kind"), F.bround("q5", 0).cast("long").alias("dt")),
        F.struct(F.lit("hi_date").alias("kind"), F.bround("q95", 0).cast("long").alias("dt")),
    )).alias("a")).select("series", "id", "idx", "fit", "a.kind", "a.dt")
    cal = (fitted.dropDuplicates(["id", "dt"])
           .select(F.col("id").alias("fit"), F.col("dt").cast("long").alias("dt"), "date"))
    got = asks.join(cal, ["fit", "dt"], "left")
    return (got.groupBy("series", "id", "idx")
            .agg(*[F.max(F.when(F.col("kind") == k, F.col("date"))).alias(k)
                   for k in ("mean_date", "lo_date", "hi_date")]))


def assign_as_of(summary: DataFrame, first_date: _dt.date = _dt.date(2024, 1, 1)) -> DataFrame:
    """The k-th fit of a series in numeric id order gets first_date + k - 1."""
    ids = summary.select("series", "id").distinct()
    w = Window.partitionBy("series").orderBy(F.col("id").try_cast("decimal(38,0)"), F.col("id"))
    ranked = ids.withColumn("k", F.dense_rank().over(w).cast("int"))
    return ranked.select("series", "id", "k",
                         F.date_add(F.lit(first_date), F.col("k") - 1).alias("as_of"))


def latest_per_fit(fitted: DataFrame) -> DataFrame:
    """Last fitted date per (series, id) with the label 'As of Mon dd, yyyy'."""
    last = fitted.groupBy("series", "id").agg(F.max("date").alias("last_date"))
    return last.withColumn("label", F.concat(F.lit("As of "),
                                             F.date_format("last_date", "MMM dd, yyyy")))


def changepoint_strength(summary: DataFrame, companion: str = "d") -> DataFrame:
    """companion[j] mean over the fit's largest companion mean, beside each tau[j]."""
    tau = indexed(summary, "tau").select("series", "id", "idx")
    comp = indexed(summary, companion).select("series", "id", "idx",
                                              F.col("mean").alias("companion_mean"))
    top = comp.groupBy("series", "id").agg(F.max("companion_mean").alias("_top"))
    return (tau.join(comp, ["series", "id", "idx"], "left").join(top, ["series", "id"], "left")
            .select("series", "id", "idx", "companion_mean",
                    F.when(F.col("_top") != 0, F.col("companion_mean") / F.col("_top"))
                    .alias("strength")))


def changepoint_certainty(summary: DataFrame, high: float = 0.55, low: float = 0.05,
                          flat: float = 0.30) -> DataFrame:
    """Interval width of every tau row scaled over all fits (narrowest ``high``,
    widest ``low``); per fit the row with the highest index."""
    tau = indexed(summary, "tau").withColumn("width", F.col("q95") - F.col("q5"))
    lo, hi = tau.select(F.min("width")).scalar(), tau.select(F.max("width")).scalar()
    span = hi - lo
    cert = F.when(span > 0, high - (high - low) * (F.col("width") - lo) / span
                  ).otherwise(F.lit(flat))
    scored = tau.withColumn("certainty", cert)
    last = scored.groupBy("series", "id").agg(
        F.max_by(F.struct("idx", "width", "certainty"), "idx").alias("r"))
    return last.select("series", "id", "r.idx", "r.width", "r.certainty")


def flag_shocks(shocks: DataFrame, band: float = 0.1) -> DataFrame:
    """Every decoded shock, flagged when its multiplier leaves [1 - band, 1 + band]."""
    m = F.col("multiplier")
    return shocks.select("series", "id", "date", "multiplier",
                         ((m < 1 - band) | (m > 1 + band)).alias("flag"))


def pack_series(shocks: DataFrame, digits: int = 6) -> DataFrame:
    """Per fit, date-ordered parallel arrays of dates and rounded multipliers and bounds."""
    packed = (shocks.groupBy("series", "id")
              .agg(F.array_sort(F.collect_list(F.struct("date", "multiplier", "lo", "hi")))
                   .alias("_s")))
    def rounded(field: str) -> Column:
        return F.transform("_s", lambda s: F.bround(s[field], digits)).alias(field)

    return packed.select("series", "id", F.transform("_s", lambda s: s["date"]).alias("dates"),
                         rounded("multiplier"), rounded("lo"), rounded("hi"))


def track_changes(summary: DataFrame, origin: _dt.date = DEFAULT_ORIGIN,
                  since: _dt.date | None = DEFAULT_ORIGIN,
                  first_date: _dt.date = _dt.date(2024, 1, 1)) -> DataFrame:
    """Per packed fit: its as-of date, shock arrays and current change-point."""
    packed = pack_series(decode_shocks(summary, origin, since))
    as_of = assign_as_of(summary, first_date).select("series", "id", "as_of")
    cp = select_changepoint(summary, origin).select(
        "series", "id", F.col("date_mean").alias("cp_mean"), F.col("date_lo").alias("cp_lo"),
        F.col("date_hi").alias("cp_hi"))
    return (packed.join(as_of, ["series", "id"], "left")
            .join(cp, ["series", "id"], "left")
            .select("series", "id", "as_of", "dates", "multiplier", "cp_mean", "cp_lo", "cp_hi"))
