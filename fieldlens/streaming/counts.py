"""Daily case counts maintained from the case event feed as a stream.

A batch closes every day that lies more than ``delay`` behind the latest onset: from then on
no row of that day can be on time.  So the state holds only what is still open, the ids and
the counts of the last days, and its size does not grow with the age of the stream.  Each
micro-batch (a ``foreachBatch`` step)

1. drops versions with a null zip or syndrome and rows older than the watermark of the
   batches before, and keeps each event id's first stored version (stored order: file
   modification time, file path, row position in the file);
2. leaves out the ids that the state knows, so a later version of an event never counts;
3. adds the counts to those of the open days, appends the days it closes to the closed
   table, and writes the rest as the next state.

All versions of an event have one onset, so an id is forgotten when its day closes: any later
version is late by then.  What a batch writes goes to folders named after its id, in overwrite
mode, and it reads the state of the batch before.  A batch replayed after a failure thus
replaces its own output, and a restarted query neither loses nor double-counts events.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions import pad_code, utc_date
from fieldlens.sources.readers import path_exists
from fieldlens.sources.schemas import CASE_EVENTS

DEFAULT_DELAY_DAYS = 3


# Layouts of the folders a batch writes; the batch id is a partition folder.
SCHEMAS = {
    "seen": "event_id long, date date",
    "open": "zip string, syndrome string, date date, count long",
    "closed": "zip string, syndrome string, date date, count long, batch long",
    "progress": "max_event_ts timestamp, batch long",
}


ORDER_COLUMN = "_stored_order"


def with_stored_order(stream: DataFrame) -> DataFrame:
    """Add the stored order of each row: file modification time, file path, row position."""
    meta = F.col("_metadata")
    return stream.withColumn(ORDER_COLUMN, F.struct(
        meta["file_modification_time"].alias("mtime"), meta["file_path"].alias("path"),
        meta["row_index"].alias("row")))


def _state(spark: SparkSession, root: str, name: str, batch_id: int | None) -> DataFrame:
    """What batch ``batch_id`` left under ``name``; nothing before the first batch."""
    if batch_id is None:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}/batch={batch_id}")


def _progress(spark: SparkSession, root: str, before: int | None = None) -> tuple[int | None, _dt.datetime | None]:
    """The last finished batch (before ``before``, if given) and the latest onset up to it.

    A batch writes this folder last, so a batch named here has written all others.
    """
    if not path_exists(spark, f"{root}/progress"):
        return None, None
    rows = spark.read.schema(SCHEMAS["progress"]).option("basePath", f"{root}/progress").parquet(f"{root}/progress")
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    last = rows.orderBy(F.desc("batch")).first()
    return (last["batch"], last["max_event_ts"]) if last else (None, None)


def _utc_day(moment: _dt.datetime) -> _dt.date:
    """UTC date of a timestamp that Spark handed over in the local time zone."""
    return moment.astimezone(_dt.UTC).date()


class DailyCountWriter:
    """The ``foreachBatch`` step; ``root`` is a shared folder owned by this stream."""

    def __init__(self, root: str, delay_days: int = DEFAULT_DELAY_DAYS):
        self.root = root.rstrip("/")
        self.delay = _dt.timedelta(days=delay_days)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, tag = batch.sparkSession, f"batch={batch_id}"
        last, latest = _progress(spark, self.root, batch_id)
        watermark = None if latest is None else latest - self.delay
        rows = batch.select(
            "event_id", pad_code(F.col("zip"), 5).alias("zip"),
            F.lower(F.trim(F.col("syndrome"))).alias("syndrome"), "event_ts", ORDER_COLUMN)
        top = max((t for t in (latest, rows.agg(F.max("event_ts")).first()[0]) if t is not None), default=None)
        closed_to = None if top is None else _utc_day(top - self.delay)

        kept = rows.filter(F.col("zip").isNotNull() & F.col("syndrome").isNotNull())
        if watermark is not None:
            kept = kept.filter(F.col("event_ts") >= F.lit(watermark))
        seen = _state(spark, self.root, "seen", last)
        new = (kept.groupBy("event_id")
               .agg(F.min_by(F.struct("zip", "syndrome", "event_ts"), ORDER_COLUMN).alias("v"))
               .select("event_id", "v.zip", "v.syndrome", utc_date(F.col("v.event_ts")).alias("date"))
               .join(seen.select("event_id"), "event_id", "left_anti")).persist()
        counts = _state(spark, self.root, "open", last).union(
            new.groupBy("zip", "syndrome", "date").agg(F.count("*").alias("count"))).groupBy(
            "zip", "syndrome", "date").agg(F.sum("count").alias("count")).persist()
        still_open = F.lit(True) if closed_to is None else F.col("date") >= F.lit(closed_to)
        self._write(seen.union(new.select("event_id", "date")).where(still_open), "seen", tag)
        self._write(counts.where(still_open), "open", tag)
        self._write(counts.where(~still_open), "closed", tag)
        self._write(spark.createDataFrame([(top,)], "max_event_ts timestamp"), "progress", tag)
        new.unpersist()
        counts.unpersist()

    def _write(self, rows: DataFrame, name: str, tag: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/{tag}")


def start_daily_counts(spark: SparkSession, source: str, root: str,
                       delay_days: int = DEFAULT_DELAY_DAYS, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the stream over the Parquet files at ``source``; state and output under ``root``."""
    reader = spark.readStream.schema(CASE_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = with_stored_order(reader.parquet(source))
    writer = (stream.writeStream.foreachBatch(DailyCountWriter(root, delay_days))
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The counts so far, per (zip, syndrome, date): the closed days and the open ones."""
    root = root.rstrip("/")
    last, _ = _progress(spark, root)
    return closed_counts(spark, root).union(_state(spark, root, "open", last))


def closed_counts(spark: SparkSession, root: str) -> DataFrame:
    """The closed-days table: one final count per (zip, syndrome, date)."""
    root = root.rstrip("/")
    last, _ = _progress(spark, root)
    if last is None:
        return spark.createDataFrame([], SCHEMAS["open"])
    path = f"{root}/closed"
    rows = spark.read.schema(SCHEMAS["closed"]).option("basePath", path).parquet(path)
    return rows.where(F.col("batch") <= last).drop("batch")
