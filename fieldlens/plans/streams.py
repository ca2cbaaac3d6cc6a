"""Streaming jobs run to completion over the stored tables.

Each job streams one stored table (``availableNow``) into a new folder
under the session's shared checkpoint folder and returns the maintained
result.  On a cluster the same ``start_*`` functions run continuously
against a folder that receives new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlens.plans import monitoring, surveillance
from fieldlens.session import scratch_path
from fieldlens.sources import read_table, table_path
from fieldlens.streaming import alerts, counts, monitor


def stream_source(data_dir: str, name: str) -> str:
    """A table file as a file-stream source: a glob matching just that file.

    A stream source must be a folder or a glob; a plain file path is
    rejected, so the last character becomes a one-character class.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def stream_daily_counts(spark: SparkSession, data_dir: str, delay_days: int = 3) -> DataFrame:
    """Daily counts per zip and syndrome maintained from the case event feed."""
    root = scratch_path(spark, "stream-daily-counts")
    counts.start_daily_counts(spark, stream_source(data_dir, "case_events"), root,
                              delay_days).awaitTermination()
    return counts.current_counts(spark, root)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surveillance panel maintained as signal lines arrive."""
    root = scratch_path(spark, "stream-alerts")
    alerts.start_panel(spark, stream_source(data_dir, "signals"),
                       read_table(spark, data_dir, "regions"), root).awaitTermination()
    return alerts.current_panel(spark, root).select(
        "model_id", "zip", "end_date", "score", "alert_class", "major_city", "county")


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling monitoring KPIs maintained as daily model rows arrive."""
    root = scratch_path(spark, "stream-monitor")
    monitor.start_monitor(spark, stream_source(data_dir, "monitor_daily"), root).awaitTermination()
    return monitor.current_kpis(spark, root)


# ---------------------------------------------------------------- DuckDB oracles

# Run to completion, each stream equals its batch twin.
STREAM_ALERTS_SQL = "WITH " + surveillance.PANEL_CTE + """
SELECT model_id, zip, end_date, score, alert_class, major_city, county FROM panel"""

STREAM_MONITOR_SQL = "WITH " + monitoring.KPI_CTE + """
SELECT series, date, composite, level, trend_shift, dispersion FROM kpis"""
