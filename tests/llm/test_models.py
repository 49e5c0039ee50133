"""Classifiers by held-out accuracy, and the parts they are made of."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regshift.llm import jobs, labelled, quality_model, toxicity


def segments_by_definition(weights):
    """All maximal segments by repeatedly taking the best one left (ties: the shortest) and searching on both sides."""
    best = None
    for a in range(len(weights)):
        total = 0
        for b in range(a, len(weights)):
            total += weights[b]
            if total > 0 and (best is None or (total, a - b) > (best[2], best[0] - best[1] + 1)):
                best = (a, b + 1, total)
    if best is None:
        return []
    left = segments_by_definition(weights[: best[0]])
    return left + [best] + [(a + best[1], b + best[1], s) for a, b, s in segments_by_definition(weights[best[1] :])]


def test_segments_are_maximal():
    rng = random.Random(1)
    for _ in range(300):
        weights = [rng.choice([-7.31, -3.17, -1.03, 2.11, 4.57]) + rng.random() / 100 for _ in range(rng.randint(0, 14))]
        got = toxicity.maximal_segments(weights)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in segments_by_definition(weights)]
    assert toxicity.maximal_segments([]) == []


def accuracy(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull()).select("predicted", label).collect()
    return sum(a == b for a, b in rows) / len(rows), len(rows)


def test_toxicity_on_held_out_labels(spark, mid_dir):
    share, n = accuracy(jobs.toxicity_scores(spark, mid_dir), jobs.read(spark, mid_dir, "labels"), "toxic")
    assert n > 50 and share > 0.93


def test_quality_on_held_out_labels(spark, mid_dir):
    share, n = accuracy(jobs.quality_scores(spark, mid_dir), jobs.read(spark, mid_dir, "labels"), "quality")
    assert n > 50 and share > 0.95


def test_passages_are_where_the_words_are(spark):
    rng = random.Random(6)
    plain = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("alo", "emi", "ino", "oru")]
    rows = []
    for i in range(600):
        text = rng.choices(plain, k=80)
        if i % 3 == 0:
            text[40:43] = ["nastyword", "vileword", "nastyword"]  # invented stand-ins for insults
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs)
    scored = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all((r.toxicity >= 0.5) == (i % 3 == 0) for i, r in scored.items())
    assert [(p.start, p.end) for p in scored[0].passages] == [(40, 43)]
    assert toxicity.reject(docs, model).count() == 400


def test_long_harmless_texts_are_not_toxic(spark):
    rng = random.Random(8)
    plain = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("alo", "emi", "ino", "oru")]
    rows = []
    for i in range(900):
        # Toxic texts are longer, so that each common word is in more of them.
        text = rng.choices(plain, k=80 if i % 3 == 0 else 25)
        if i % 3 == 0:
            text[40:43] = ["nastyword", "vileword", "nastyword"]  # invented stand-ins for insults
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit(docs)
    long_texts = spark.createDataFrame([(i, " ".join(rng.choices(plain, k=400))) for i in range(20)], "doc_id long, text string")
    assert toxicity.reject(long_texts, model).count() == 20
    assert all((r.toxicity >= 0.5) == (r.doc_id % 3 == 0) for r in toxicity.score(docs, model).collect())


def test_cost_outweighs_chance_gains(spark):
    texts = spark.createDataFrame([("alo alo emi ino",), (None,)], "text string")
    assert toxicity._cost(texts, {"alo$": 3.0}, 0.05) == pytest.approx(6.0)
    assert toxicity._cost(texts, {}, 0.05) == 0.05


def test_additive_model_learns_an_interaction():
    random_numbers = np.random.default_rng(0)
    features = random_numbers.uniform(-1, 1, (4000, 4))
    labels = ((features[:, 0] * features[:, 1] > 0) ^ (features[:, 2] > 0.9)).astype(float)
    model = quality_model.fit_tables(features[:3000], labels[:3000])
    assert (0, 1) in model.pair_tables
    assert ((model.predict(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.85


def test_scores_of_odd_rows(odd_docs, no_docs):
    labels = odd_docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS bad").limit(0)
    assert toxicity.fit(labelled.sample(odd_docs, labels, "bad", F.lit(True))) is None
    for score, column in ((toxicity.score, "toxicity"), (quality_model.score, "quality")):
        rows = score(odd_docs, None).collect()
        assert len(rows) == odd_docs.count() and all(r[column] == 0 for r in rows)
        assert score(no_docs, None).count() == 0


def test_sample_is_bounded_and_counts_copies_once(spark):
    docs = spark.createDataFrame([(i, "the same text each time" if i < 50 else f"alpha{i} beta{i} gamma{i} delta{i}") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, good int")
    texts = [r.text for r in labelled.sample(docs, labels, "good", F.col("doc_id") < 100).collect()]
    assert len(texts) == len(set(texts)) == 51
    assert labelled.sample(docs, labels, "good", F.lit(True), rows=20).count() == pytest.approx(15, abs=5)


def test_segments_of_many_lone_hits_take_linear_time():
    def steps(n: int) -> int:
        class Counted(float):
            seen = 0

            def __ge__(self, other):
                Counted.seen += 1
                return float(self) >= other

            def __add__(self, other):
                return Counted(float(self) + other)

            __radd__ = __add__

        weights = [Counted(1.0 if i % 2 else -1.5) for i in range(n)]
        assert len(toxicity.maximal_segments(weights)) == n // 2
        return Counted.seen

    assert steps(16_000) < 3 * steps(8_000)


def test_sample_keeps_unlike_documents_and_one_of_near_copies(spark):
    rng = random.Random(9)
    # Made-up texts that all share a common word pair and little else; then ten near copies of one.
    unlike = [" ".join(["of", "the", *rng.choices([f"v{i}" for i in range(3000)], k=60)]) for _ in range(40)]
    copies = [unlike[0] + f" end{i}" for i in range(10)]
    docs = spark.createDataFrame(list(enumerate(unlike + copies)), "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    got = sorted(row.text for row in labelled.sample(docs, labels, "toxic", F.lit(True)).collect())
    assert got == sorted(unlike)
