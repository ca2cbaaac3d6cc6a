"""The scored, enriched surveillance panel maintained as model-run signals arrive.

The panel is a table with one version of each run date.  Each micro-batch types its lines,
sends lines with an unreadable run date to a quarantine folder, scores, classifies and
enriches the others, and merges them into the run dates they touch: the highest line number
wins per (model_id, zip, end_date).  Only those dates are written anew, under the batch's id,
and then listed as its versions.  Readers take the latest listed version of each date, so
reading costs the same however many batches have run, and a batch that stops halfway is never
seen; replayed, it replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators import surveillance as sv
from fieldlens.sources.readers import path_exists
from fieldlens.sources.schemas import REGIONS, SIGNALS

PANEL_KEYS = ["model_id", "zip", "end_date"]


class PanelWriter:
    """The ``foreachBatch`` step; ``root`` is a shared folder owned by this stream."""

    def __init__(self, root: str, regions: DataFrame):
        self.root = root.rstrip("/")
        self.dim = sv.zip_dimension(regions)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        typed = sv.normalize_signals(batch)
        good, bad = sv.split_quarantine(typed)
        tag = f"batch={batch_id}"
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/{tag}")
        lines = sv.enrich_regions(sv.score_panel(sv.latest_lines(good)), self.dim).persist()
        # One row per run date; a batch touches few.
        dates = lines.select("end_date").distinct()
        touched = [r.end_date for r in dates.collect()]
        held = read_versions(batch.sparkSession, self.root, batch_id, touched)
        merged = sv.latest_lines(held.unionByName(lines), PANEL_KEYS)
        merged.write.mode("overwrite").partitionBy("end_date").parquet(f"{self.root}/panel/{tag}")
        dates.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/versions/{tag}")
        lines.unpersist()


def read_versions(spark: SparkSession, root: str, before: int | None = None,
                  dates: list | None = None) -> DataFrame:
    """The latest version of every run date, or of ``dates``, from batches before ``before``."""
    schema = sv.build_panel(spark.createDataFrame([], SIGNALS), spark.createDataFrame([], REGIONS))["panel"].schema
    found = []
    if path_exists(spark, f"{root}/versions"):
        listed = spark.read.schema("end_date date, batch long").option(
            "basePath", f"{root}/versions").parquet(f"{root}/versions")
        if before is not None:
            listed = listed.where(F.col("batch") < before)
        if dates is not None:
            listed = listed.where(F.col("end_date").isin(dates))
        found = listed.groupBy("end_date").agg(F.max("batch").alias("batch")).collect()
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/panel").parquet(
        *[f"{root}/panel/batch={r.batch}/end_date={r.end_date}" for r in found]).select(schema.names)


def start_panel(spark: SparkSession, source: str, regions: DataFrame, root: str,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over the signal files at ``source``."""
    reader = spark.readStream.schema(SIGNALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(PanelWriter(root, regions))
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_panel(spark: SparkSession, root: str) -> DataFrame:
    """The panel as of the last finished batch."""
    return read_versions(spark, root.rstrip("/"))


def compact_panel(spark: SparkSession, root: str, out: str) -> None:
    """Write the panel as one table of its own, partitioned by run date."""
    current_panel(spark, root).write.mode("overwrite").partitionBy("end_date").parquet(out)
