"""Jobs ``(spark, data_dir) -> DataFrame`` over a folder of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.llm.language_id import fit_language_models, identify_languages
from scorewell.llm.line_runs import repeated_lines
from scorewell.llm.near_copies import near_copy_groups
from scorewell.llm.packing import pack_documents
from scorewell.llm.quality_net import fit_quality_network, quality_score
from scorewell.llm.quality_rules import quality_verdicts
from scorewell.llm.source_mix import mix_sources
from scorewell.llm.token_files import read_token_files, write_token_files
from scorewell.llm.toxicity import fit_toxicity_model, toxicity_score
from scorewell.session import run_folder
from scorewell.sources.tables import table_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _held_out() -> Column:
    """A quarter of the ids, kept from all fitting."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_documents(_documents(spark, data_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def encoded_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files; what the files then hold of each."""
    folder = run_folder(spark, "token_files")
    write_token_files(_documents(spark, data_dir), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and the first document of its group of near copies."""
    groups = near_copy_groups(_documents(spark, data_dir), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    return quality_verdicts(_documents(spark, data_dir)).drop("lang", "source", "text_hash")


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier run of lines."""
    found = repeated_lines(_documents(spark, data_dir))
    return found.select("doc_id", F.sort_array("lines").alias("lines"), F.size("lines").alias("n_lines"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mix_sources(_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by models of three quarters of the documents."""
    docs = _documents(spark, data_dir)
    learned = docs.where(~_held_out() & F.col("lang").isNotNull())
    found = identify_languages(docs, fit_language_models(learned), known=learned)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")


def predicted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, by a network fitted on three quarters of the labels."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~_held_out())
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality_score(docs["text"], fit_quality_network(docs, labels)).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))


def predicted_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, by a classifier fitted on two thirds of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    score = toxicity_score(docs["text"], fit_toxicity_model(docs, labels))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
