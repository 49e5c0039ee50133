"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Each stage takes the documents that the one before kept and returns those it keeps, with
the same columns; the last returns tokens. ``run`` writes every stage's result to the
shared output folder and goes on from there, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regshift.llm import bpe, jaccard_join, jobs, line_dedup, source_mix, toxicity
from regshift.session import saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages, as learned from the table ``labels``."""
    return toxicity.reject(docs, jobs.toxicity_model(docs, jobs.read(spark, sf_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cleaned = line_dedup.remove_repeats(docs).where("cleaned.n_removed = 0 OR cleaned.text RLIKE '[^\\\\x09-\\\\x0D ]'")
    changed = {"text": F.col("cleaned.text"), "n_chars": F.length("cleaned.text")}
    return cleaned.select(*(
        F.when(F.col("cleaned.n_removed") > 0, changed[name]).otherwise(F.col(f"doc.`{name}`")).cast(kind).alias(name)
        if name in changed else F.col(f"doc.`{name}`") for name, kind in docs.dtypes))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of at least 80 % similarity, and repeated rows once."""
    groups = saved(jaccard_join.similar_components(docs, k=5, percent=80))
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates()


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for, up to three times."""
    copies = source_mix.mix(docs).where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, their number and digest, and the text that they decode to."""
    return bpe.encode_and_decode(docs, jobs.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
