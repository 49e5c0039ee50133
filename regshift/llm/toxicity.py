"""Toxic passages of documents by maximum-scoring segments of token log-odds.

*Learning.* From labelled documents, every word and every word beginning is
counted once per document and class. Its log-odds between the classes are
smoothed by a Dirichlet prior in proportion to its overall rate, and divided by
their standard deviation; terms that stand out and are several times likelier in
toxic documents are kept with their log-odds. All other words cost a constant, large
enough for the words of harmless texts to lose on average: else long texts would gain
by their length alone, and chance could not be told from evidence.

*Search.* A linear scan over the words of a text finds every maximal segment:
those whose score no extension or part exceeds.

*Calibration.* The best segment of a harmless text of ``n`` words follows an
extreme-value law: about ``K * n * exp(-decay * s)`` segments reach score ``s`` by
chance. Segments that would hardly arise by chance are the toxic passages. Their
evidence adds up, and a logistic curve turns the sum into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.llm import words

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count as terms of their own.
BEGINNINGS = range(4, 9)


@dataclass(frozen=True)
class ToxicityModel:
    """``terms``: log-odds of each telling term; the rest as in the module's description."""

    terms: dict[str, float]
    cost: float
    decay: float
    rate: float
    offset: float
    slope: float

    def weight(self, word: str) -> float:
        """The score of one lower-case word: that of its longest known term, else the cost of any word."""
        found = self.terms.get(word + "$")
        for length in reversed(BEGINNINGS) if found is None else ():
            if len(word) >= length and (found := self.terms.get(word[:length])) is not None:
                break
        return -self.cost if found is None else found

    def passages(self, weights: Iterable[float]) -> list[tuple[int, int, float]]:
        """(first word, word after the last, evidence) of each segment that chance hardly explains."""
        weights = list(weights)
        by_chance = math.log(max(self.rate * len(weights), 1e-9))
        found = ((start, end, self.decay * score - by_chance) for start, end, score in maximal_segments(weights))
        return [x for x in found if x[2] > 0]

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.offset + self.slope * evidence))))


def maximal_segments(weights: Iterable[float]) -> list[tuple[int, int, float]]:
    """(start, end, sum) of all maximal-scoring segments of a sequence, in order, in linear time."""
    # Start, end, total before it, total after it, and the place of the last earlier segment with a lower total before it.
    stack: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, weight in enumerate(weights):
        before, total = total, total + weight
        if weight <= 0:
            continue
        start, left = i, before
        while True:
            # Segments that begin higher can't be the left part of a better one.
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= left:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= total:
                break
            start, left = stack[j][0], stack[j][2]
            del stack[j:]
        stack.append((start, i + 1, left, total, j))
    return [(start, end, after - before) for start, end, before, after, _ in stack]


def _terms(text: str) -> set[str]:
    found = set(WORD.findall(text.lower()))
    out = {word + "$" for word in found}
    for length in BEGINNINGS:
        out.update(word[:length] for word in found if len(word) >= length)
    return out


def _term_counts(labelled: DataFrame) -> DataFrame:
    """(term, toxic, clean): documents of each class that hold the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                seen = (Counter(), Counter())
                for text, label in zip(piece.column("text").to_pylist(), piece.column("label").to_pylist(), strict=True):
                    seen[label].update(_terms(text or ""))
                terms = list(seen[0].keys() | seen[1].keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string()), *(pa.array([seen[k][t] for t in terms], pa.int64()) for k in (1, 0))],
                    ["term", "toxic", "clean"])

    return labelled.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _telling_terms(counts: DataFrame, toxic: int, clean: int, prior: float, least: float, least_odds: float, most_terms: int) -> dict[str, float]:
    """Log-odds of the ``most_terms`` terms that stand out most for toxic documents."""
    share = prior * (F.col("toxic") + F.col("clean")) / (toxic + clean)
    odds = [F.log((F.col(name) + share) / (total + prior - F.col(name) - share)) for name, total in (("toxic", toxic), ("clean", clean))]
    spread = F.sqrt(1 / (F.col("toxic") + share) + 1 / (F.col("clean") + share))
    rows = counts.where("toxic >= 3").select("term", (odds[0] - odds[1]).alias("odds"), ((odds[0] - odds[1]) / spread).alias("z")) \
        .where((F.col("z") >= least) & (F.col("odds") >= least_odds)).orderBy(F.desc("z"), "term").limit(most_terms).collect()
    return {row["term"]: row["odds"] for row in rows}


def _cost(harmless: DataFrame, terms: dict[str, float], least: float) -> float:
    """What a word without weight costs, so that the words of harmless texts lose at least as much as they gain by chance."""
    known = ToxicityModel(terms, 0.0, 1.0, 1.0, 0.0, 1.0)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [known.weight(word) for text in batch.column("text").to_pylist() for word in WORD.findall((text or "").lower())]
            yield pa.RecordBatch.from_pylist([{"gain": math.fsum(weights), "others": sum(x <= 0 for x in weights)}])

    gain, others = harmless.select("text").mapInArrow(gains, "gain double, others long").agg(F.sum("gain"), F.sum("others")).first()
    return max(least, 2 * (gain or 0.0) / max(1, others or 0))


def _decay(weights: np.ndarray, counts: np.ndarray) -> float:
    """The positive root of ``mean(exp(decay * weight)) == 1`` over the words of harmless texts."""
    share = counts / counts.sum()
    low, high = 1e-6, 5.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * weights)).sum() < 1 else (low, middle)
    return low


def fit(labelled: DataFrame, prior: float = 100.0, least: float = 4.0, least_odds: float = 2.0, most_terms: int = 50_000,
        cost: float = 0.05) -> ToxicityModel | None:
    """Learn from the columns ``text`` and ``label`` (1 toxic, 0 not; other rows are left out).

    ``labelled`` should be a bounded sample: it is read three times, and per document a
    word count and its segment scores come to the driver. ``prior`` is the weight of the Dirichlet prior in documents,
    ``least`` the standard deviations and ``least_odds`` the log-odds from which a term is telling, and ``cost``
    the least that every other word costs. Returns None if a class has no document.
    """
    labelled = labelled.where("label IN (0, 1)").select("text", F.col("label").cast("int").alias("label"))
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    terms = _telling_terms(_term_counts(labelled), sizes[1], sizes[0], prior, least, least_odds, most_terms)
    cost = _cost(labelled.where("label = 0"), terms, cost)
    draft = ToxicityModel(terms, cost, 1.0, 1.0, 0.0, 1.0)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                weights = [draft.weight(word) for word in WORD.findall((text or "").lower())]
                rows.append({"label": label, "n": len(weights), "hits": [x for x in weights if x > 0],
                             "scores": [score for _, _, score in maximal_segments(weights)]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("label", pa.int32()), ("n", pa.int64()), ("hits", pa.list_(pa.float64())), ("scores", pa.list_(pa.float64()))]))

    rows = labelled.mapInArrow(segments, "label int, n long, hits array<double>, scores array<double>").collect()
    clean = [row for row in rows if row["label"] == 0]
    hits = np.array([x for row in clean for x in row["hits"]])
    n_words = max(1, sum(row["n"] for row in clean))
    decay = _decay(np.append(hits, -cost), np.append(np.ones(len(hits)), n_words - len(hits) + 1))
    reached = sum(math.exp(min(50.0, decay * max(row["scores"]))) > 2 for row in clean if row["scores"])
    model = ToxicityModel(terms, cost, decay, max(1.0, reached) * 2 / n_words, 0.0, 1.0)
    evidence = np.array([sum(max(0.0, model.decay * s - math.log(max(model.rate * row["n"], 1e-9))) for s in row["scores"]) for row in rows])
    offset, slope = _logistic(evidence, np.array([row["label"] for row in rows], float))
    return ToxicityModel(terms, cost, decay, model.rate, offset, slope)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a lightly damped logistic regression on one feature."""
    spread = max(float(x.std()), 1e-9)
    design = np.stack([np.ones(len(x)), x / spread], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 1e-2 * beta
        beta += np.clip(np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), slope), -2, 2)
    return float(beta[0]), float(beta[1] / spread)


class Scorer:
    """A model with a bounded memory of word weights, one for each task."""

    def __init__(self, model: ToxicityModel | None):
        self.model = model
        self.known: dict[str, float] = {}

    def __call__(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's toxicity and its toxic passages."""
        if not self.model:
            return 0.0, []
        if len(self.known) > 200_000:
            self.known.clear()
        weights = []
        for word in WORD.findall((text or "").lower()):
            if (weight := self.known.get(word)) is None:
                weight = self.known[word] = self.model.weight(word)
            weights.append(weight)
        passages = self.model.passages(weights) if weights and max(weights) > 0 else []
        return self.model.probability(sum(evidence for _, _, evidence in passages)), passages


def score(docs: DataFrame, model: ToxicityModel | None, id_column: str = "doc_id") -> DataFrame:
    """(id, toxicity, passages) of every document.

    ``toxicity`` is a probability from 0 to 1. ``passages`` lists each toxic passage as
    its first word, the word after its last, and its evidence; words are runs of letters.
    Null and empty texts are scored like a text without any telling word. Without a model (no labels
    of both classes to learn from) every score is 0. Other columns are ignored; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for piece in words.pieces(batch):
                found = [scorer(text) for text in piece.column("text").to_pylist()]
                passages = [[{"start": a, "end": b, "evidence": c} for a, b, c in spans] for _, spans in found]
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array([x for x, _ in found], pa.float64()), pa.array(passages, pa.list_(kind))],
                                                 ["id", "toxicity", "passages"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, f"id {id_type}, toxicity double, passages array<struct<start:int,end:int,evidence:double>>") \
        .withColumnRenamed("id", id_column)


def reject(docs: DataFrame, model: ToxicityModel | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``text`` has a toxicity under ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            for piece in words.pieces(batch):
                yield piece.filter(pa.array([scorer(text)[0] < least for text in piece.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
