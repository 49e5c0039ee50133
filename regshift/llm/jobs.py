"""Runnable jobs over the tables of a folder: ``job(spark, folder) -> DataFrame``.

Each reads whole tables (``documents``, ``pages``, ``embeddings``, ``labels``), runs one
operator of this package on them and returns a row for each input row unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.llm import (
    bpe, importance, jaccard_join, labelled, line_dedup, line_rules, main_text, neighbours, quality_model, source_mix, toxicity, warc)
from regshift.session import apply_runtime_settings, fresh_folder, saved


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    apply_runtime_settings(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file() -> str:
    """The vocabulary of lower-case words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as text, and its length."""
    return main_text.extract(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, store equal payloads once, and list the records of the new archives."""
    captures, archives = fresh_folder(spark, "captures"), fresh_folder(spark, "archives")
    warc.write_captures(read(spark, folder, "pages"), captures)
    warc.deduplicate(spark, captures, archives)
    return warc.read_records(spark, archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return neighbours.search(read(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text they decode to."""
    return bpe.encode_and_decode(read(spark, folder, "documents"), tokenizer_file()).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document has, and how many lines that took."""
    return line_dedup.remove_repeats(read(spark, folder, "documents")).select("doc.doc_id", "cleaned.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document under links of 85 % similarity on shingles of four words."""
    return jaccard_join.similar_components(read(spark, folder, "documents"), k=4, percent=85)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    """Learned from a bounded sample of the labels outside fold 0 of 5."""
    return toxicity.fit(saved(labelled.sample(docs, labels, "toxic", labelled.fold(F.col("doc_id"), 5) != 0)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, and whether its label was held out from learning."""
    docs = read(spark, folder, "documents")
    return toxicity.score(docs, toxicity_model(docs, read(spark, folder, "labels"))).select(
        "doc_id", (labelled.fold(F.col("doc_id"), 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return source_mix.mix(read(spark, folder, "documents")).select("doc.doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether its label was held out (fold 2 of 4) from learning."""
    docs, held_out = read(spark, folder, "documents"), labelled.fold(F.col("doc_id"), 4) == 2
    model = quality_model.fit(labelled.sample(docs, read(spark, folder, "labels"), "quality", ~held_out))
    return quality_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's text, and whether it is kept: long enough, not repetitive, and clean line by line."""
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return line_rules.clean_lines(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document looks like the texts of ``benchmark``, and the ranks of the 5 % drawn by that."""
    return importance.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark")).select("doc_id", "n_features", "weight", "score", "rank")
