"""Readers for the raw inputs, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input table read as Parquet with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_works_json(spark: SparkSession, path: str) -> DataFrame:
    """A works dump as JSON lines (one work per line) with the declared schema."""
    return spark.read.schema(schemas.WORKS).json(path)


def read_api_pages(spark: SparkSession, path: str) -> DataFrame:
    """Works API response pages, each a JSON document with a ``results`` array."""
    from pyspark.sql import types as T

    page = T.StructType([T.StructField("results", T.ArrayType(schemas.WORKS), True)])
    return (spark.read.schema(page).option("multiLine", True).json(path)
            .select(F.explode("results").alias("w")).select("w.*"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_signals_csv(spark: SparkSession, candidates: list[str]) -> DataFrame:
    """The first existing signal export among ``candidates``, read as all-text CSV.

    Existence is checked through the path's own file system, so cluster
    storage works as well as local folders.  With no existing candidate the
    result is an empty table of the same shape.
    """
    for path in candidates:
        if path_exists(spark, path):
            raw = spark.read.schema(schemas.SIGNALS_CSV).option("header", True).csv(path)
            return raw.withColumn("line_no", F.col("line_no").try_cast("long"))
    return spark.createDataFrame([], schemas.SIGNALS)


def conform(df: DataFrame, schema) -> DataFrame:
    """Add every column of ``schema`` that ``df`` lacks as a typed null; keep the rest."""
    present = set(df.columns)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in present}
    return df.withColumns(missing) if missing else df
