"""Rolling monitoring KPIs maintained as daily model rows arrive.

A stateful ``applyInPandasWithState`` step keyed by series keeps that
series' days (deduplicated, in date order).  When rows arrive, the
KPIs of every day whose frames they touch are recomputed and emitted in
date order with a version number; the result is the emitted rows resolved
per (series, date), the latest version winning.  Rows may arrive in any date
order, however late: the state keeps every day of a series, which adds one
short row a day.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from fieldlens.functions import finite_or_null
from fieldlens.operators import monitoring as mon
from fieldlens.sources.schemas import MONITOR_DAILY

FIELDS = ["anomaly_prob", "drift", "gap", "observed", "latent"]
OUTPUT = "series string, date date, composite double, level string, trend_shift double, " \
         "dispersion double, version long"
STATE = "days string, version long"


def _frame_mean(values: np.ndarray, lo: int, hi: int) -> float:
    part = values[max(lo, 0):max(hi, 0)]
    part = part[~np.isnan(part)]
    return float(part.mean()) if part.size else float("nan")


def kpi_rows(days: pd.DataFrame, profile: str, frame: int = 7, history: int = 21,
             rows: np.ndarray | None = None) -> pd.DataFrame:
    """KPIs of one series' days (sorted by date), as the batch job defines them.

    ``rows`` picks the positions to compute; all by default.
    """
    rows = np.arange(len(days)) if rows is None else rows
    cuts, limit = mon.profile(profile)
    watch, warning, action = cuts
    a, d, g = (days[c].to_numpy(dtype=float) for c in ("anomaly_prob", "drift", "gap"))
    obs, lat = days["observed"].to_numpy(dtype=float), days["latent"].to_numpy(dtype=float)
    resid = np.abs(obs - lat)
    out = []
    for i in rows.tolist():
        a7, d7, g7 = (_frame_mean(v, i - frame + 1, i + 1) for v in (a, d, g))
        m7 = _frame_mean(obs, i - frame + 1, i + 1)
        m21 = _frame_mean(obs, i - frame - history + 1, i - frame + 1)
        m21 = 0.0 if np.isnan(m21) else m21
        if np.isnan(a7) or np.isnan(d7) or np.isnan(g7):
            comp, level = None, None
        else:
            comp = 0.5 * a7 + 0.35 * d7 + 0.15 * min(1.0, g7 / limit)
            level = ("Action" if comp >= action else "Warning" if comp >= warning
                     else "Watch" if comp >= watch else "Normal")
        trend = 100.0 * (m7 / max(1.0, m21) - 1.0)
        disp = _frame_mean(resid, i - frame + 1, i + 1)
        out.append((comp, level, None if np.isnan(trend) else trend,
                    None if np.isnan(disp) else disp))
    res = pd.DataFrame(out, columns=["composite", "level", "trend_shift", "dispersion"])
    res.insert(0, "date", days["date"].to_numpy()[rows])
    return res


def _update(profile: str, frame: int, history: int):
    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        (series,) = key
        days_json, version = state.get if state.exists else ("[]", 0)
        known = pd.DataFrame(json.loads(days_json), columns=["date"] + FIELDS)
        known["date"] = pd.to_datetime(known["date"]).dt.date
        incoming = pd.concat(list(batches), ignore_index=True)[["date"] + FIELDS]
        fresh = incoming[~incoming["date"].isin(set(known["date"]))].drop_duplicates("date")
        if fresh.empty:
            state.update((days_json, version))
            return
        parts = [known, fresh] if len(known) else [fresh]
        merged = (pd.concat(parts, ignore_index=True).sort_values("date")
                  .reset_index(drop=True))
        for c in FIELDS:
            merged[c] = pd.to_numeric(merged[c], errors="coerce").astype(float)
        # A new day changes its own frames and those of the rows that look back to it.
        new = np.flatnonzero(merged["date"].isin(set(fresh["date"])))
        changed = np.unique(new[:, None] + np.arange(frame + history))
        emit = kpi_rows(merged, profile, frame, history, changed[changed < len(merged)])
        version += 1
        emit.insert(0, "series", series)
        emit["version"] = version
        records = [[str(r[0])] + [None if pd.isna(v) else float(v) for v in r[1:]]
                   for r in merged[["date"] + FIELDS].itertuples(index=False, name=None)]
        state.update((json.dumps(records), version))
        yield emit
    return update


def monitor_stream(stream: DataFrame, profile: str = mon.DEFAULT_PROFILE,
                   frame: int = 7, history: int = 21) -> DataFrame:
    """The stateful KPI stream; one input row per (series, date) copy."""
    rows = stream.select("series", "date", *[finite_or_null(F.col(c)).alias(c) for c in FIELDS])
    return rows.groupBy("series").applyInPandasWithState(
        _update(profile, frame, history), OUTPUT, STATE, "append",
        GroupStateTimeout.NoTimeout)


def start_monitor(spark: SparkSession, source: str, root: str, profile: str = mon.DEFAULT_PROFILE,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over the daily model files at ``source``; output under ``root``."""
    reader = spark.readStream.schema(MONITOR_DAILY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    out = monitor_stream(reader.parquet(source), profile)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
              .option("path", f"{root.rstrip('/')}/kpis"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Emitted KPI rows resolved per (series, date): the latest version wins."""
    rows = spark.read.schema(OUTPUT).parquet(f"{root.rstrip('/')}/kpis")
    return (rows.groupBy("series", "date")
            .agg(F.max_by(F.struct("composite", "level", "trend_shift", "dispersion"), "version")
                 .alias("r"))
            .select("series", "date", "r.*"))
