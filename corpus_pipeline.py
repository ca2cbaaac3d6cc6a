"""From raw documents to packed token ids, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` that returns a DataFrame; all but
the last return the columns of the documents they were given.  ``run`` writes each
stage's result to the shared checkpoint folder and reads it again for the next, so a
lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm.decontamination import drop_contaminated
from fieldlens.llm.mixing import cycled_quotas, plan_mix, take_words, word_count
from fieldlens.llm.near_duplicates import near_duplicate_classes
from fieldlens.llm.packing import pack_tokens
from fieldlens.llm.quality import keep_good
from fieldlens.session import scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts do not."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class, the one with the least id.

    Of equal rows one stays.  Different texts under one id stay or go together, and rows
    without an id stay, as no class can name them.
    """
    path = scratch_path(spark, "classes")
    near_duplicate_classes(docs.where("doc_id IS NOT NULL")).write.parquet(path)
    first = spark.read.parquet(path).where("doc_id = class_id").select(F.col("doc_id").alias("_kept"))
    # The ids kept grow with the documents, so they are never broadcast.
    kept = docs.hint("merge").join(first, F.col("doc_id") == F.col("_kept"), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).union(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item; null and empty texts hold none."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it; a last part rounds.

    Texts without words are never taken.  Rows with null or repeated ids count as documents.
    """
    path = scratch_path(spark, "stage-sizes")
    measures = {"_sources": F.array("source"), "_words": word_count("text")}
    docs.select("doc_id", *[value.alias(name) for name, value in measures.items()]).write.parquet(path)
    sized = spark.read.parquet(path)
    sizes = {r.source: r.n for r in sized.groupBy(F.col("_sources")[0].alias("source")).agg(
        F.sum("_words").alias("n")).collect()}
    columns = {"sources_col": "_sources", "size_col": "_words"}
    taken = take_words(docs.withColumns(measures), plan_mix(sized, cycled_quotas(sizes), **columns), **columns)
    copies = F.coalesce(F.round(F.try_divide("taken", "_words")).cast("int"), F.lit(0))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed rows of token ids."""
    return pack_tokens(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
    ("token packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
