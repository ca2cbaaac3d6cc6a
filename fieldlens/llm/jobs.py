"""Ready-made corpus jobs: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.llm import language, toxicity
from fieldlens.llm.chat import repair_chats
from fieldlens.llm.decontamination import contaminated
from fieldlens.llm.mixing import cycled_quotas, mix_sources, word_count
from fieldlens.llm.near_duplicates import near_duplicate_classes
from fieldlens.llm.packing import pack_tokens
from fieldlens.llm.pieces import decode_pieces, encode_pieces, id_digests, read_model
from fieldlens.llm.pseudonyms import pseudonymize
from fieldlens.llm.quality import quality_verdicts
from fieldlens.llm.vector_codes import compress_vectors
from fieldlens.session import scratch_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of risk-controlled quality rules for every document."""
    return quality_verdicts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of sources at target sizes takes."""
    path = scratch_path(spark, "source-sizes")
    _table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")).write.parquet(path)
    sized = spark.read.parquet(path)
    sizes = {r.source: r.n for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    quotas = cycled_quotas(sizes)
    mixed = mix_sources(sized.withColumn("sources", F.array("source")), quotas)
    targets = spark.createDataFrame([(s, n, float(quotas[s])) for s, n in sizes.items()],
                                    "s string, source_size long, target double")
    return mixed.join(targets, F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_tokens(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    ``held_out`` marks the quarter that the model has not seen.
    """
    docs = _table(spark, data_dir, "documents")
    part = language.fold("doc_id", 4)
    model = language.train(docs.where(part != 2))
    return language.predict_languages(docs, model).select(
        "doc_id", (part == 2).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels.

    ``held_out`` marks the third whose labels the model has not seen.
    """
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    part = language.fold("doc_id", 3)
    model = toxicity.train(docs, labels.where(part != 1))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (part == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with their roles repaired, in chat markup."""
    return repair_chats(_table(spark, data_dir, "conversations"))


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by keyed pseudonyms of the same format.

    Without a ``key``, a new secret one is drawn, so nobody can map the pseudonyms back and
    two calls give different ones.
    """
    return pseudonymize(_table(spark, data_dir, "documents"), key or secrets.token_hex())


def piece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the subword ids of every document and of the text they decode to.

    ``model_path`` is a SentencePiece BPE model on the driver, by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, model).drop("text")
    return id_digests(decode_pieces(encoded, model), "doc_id", "piece_ids", "decoded")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every embedding, with its error and the error of all of its label."""
    coded, codebooks = compress_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "").alias(
            "code"), "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
