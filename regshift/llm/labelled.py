"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regshift.llm import jaccard_join
from regshift.session import saved

#: Most labelled documents a classifier is fitted on.
SAMPLE_ROWS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, 0 to ``folds - 1``, from a checksum of its id's digits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, the same ones in every run.

    ``learn_from`` is a condition on ``doc_id``. Documents with a null label or id are left out;
    the choice depends on the ids only, so it is spread evenly over the corpus. Of near copies
    in the sample (80 % of their five-word shingles, see ``similar_components``) only one stays, else their
    chance words would look telling. Texts without words count as copies of each other.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & learn_from).select("doc_id", F.col(label).cast("int").alias("label")) \
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    texts = saved(docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id"))
    groups = jaccard_join.similar_components(texts, k=5, percent=80)
    first = groups.groupBy(F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component")).agg(F.min("doc_id").alias("doc_id"))
    return texts.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("one")).select("one.*")
