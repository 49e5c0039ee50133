"""Quality of documents by a generalised additive model with pairwise interactions.

Each feature is cut into bins. Boosting visits the features in turn, again and
again, and fits a shallow tree to what the model still gets wrong; a tree on one
binned feature is a step function, so all its trees add up to one lookup table per
feature. Then the pairs of features that explain most of the rest get tables of
their own, learned the same way from trees with one cut on each side. A score is the sum of the
tables' entries, and each entry says what a feature contributes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.llm import words
from regshift.llm.text_features import FEATURES, measure

BINS, PAIR_BINS, PAIRS = 64, 8, 8


@dataclass
class AdditiveModel:
    """``cuts`` and ``tables`` by feature; ``pair_cuts`` by feature and ``pair_tables`` by pair."""

    base: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pair_cuts: list[np.ndarray]
    pair_tables: dict[tuple[int, int], np.ndarray]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        total = np.full(len(features), self.base)
        for column, cuts, table in zip(features.T, self.cuts, self.tables, strict=True):
            total += table[np.searchsorted(cuts, column)]
        coarse = [np.searchsorted(cuts, column) for column, cuts in zip(features.T, self.pair_cuts, strict=True)]
        for (i, j), table in self.pair_tables.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, damping: float) -> np.ndarray:
    """The value of each bin under a tree of ``depth`` levels on a binned feature."""
    g, w = gradient.sum(), weight.sum()
    if depth and len(gradient) > 1:
        left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
        gain = left_g**2 / (left_w + damping) + (g - left_g) ** 2 / (w - left_w + damping)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g * g / (w + damping) + 1e-9:
            return np.concatenate([_tree(gradient[s], weight[s], depth - 1, damping) for s in (slice(cut), slice(cut, None))])
    return np.full(len(gradient), g / (w + damping))


def _cross(gradient: np.ndarray, weight: np.ndarray, damping: float) -> tuple[np.ndarray, float]:
    """The best table with one cut on each side, and its gain."""
    sums = [np.pad(x, ((1, 0), (1, 0))).cumsum(0).cumsum(1) for x in (gradient, weight)]
    best, table = 0.0, np.zeros_like(gradient)
    for a in range(1, gradient.shape[0]):
        for b in range(1, gradient.shape[1]):
            g, w = (np.array([[s[a, b], s[a, -1] - s[a, b]], [s[-1, b] - s[a, b], s[-1, -1] - s[a, -1] - s[-1, b] + s[a, b]]]) for s in sums)
            if (gain := float((g * g / (w + damping)).sum())) > best:
                best, value = gain, g / (w + damping)
                table = np.repeat(np.repeat(value, [a, gradient.shape[0] - a], 0), [b, gradient.shape[1] - b], 1)
    return table, best


def fit_tables(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, damping: float = 5.0) -> AdditiveModel:
    """Boost the tables on rows of features with labels 0 or 1."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))), [_cuts(c, BINS) for c in features.T], [], [_cuts(c, PAIR_BINS) for c in features.T], {})
    binned = [np.searchsorted(cuts, column) for column, cuts in zip(features.T, model.cuts, strict=True)]
    model.tables = [np.zeros(len(cuts) + 1) for cuts in model.cuts]
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for bins, table in zip(binned, model.tables, strict=True):
            gradient, weight = (np.bincount(bins, x, minlength=len(table)) for x in slopes())
            step = rate * _tree(gradient, weight, 2, damping)
            table += step
            total += step[bins]

    coarse = [np.searchsorted(cuts, column) for column, cuts in zip(features.T, model.pair_cuts, strict=True)]

    def cells(i: int, j: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.pair_cuts[i]) + 1, len(model.pair_cuts[j]) + 1
        where = coarse[i] * shape[1] + coarse[j]
        gradient, weight = (np.bincount(where, x, minlength=shape[0] * shape[1]).reshape(shape) for x in slopes())
        return gradient, weight

    gains = {pair: _cross(*cells(*pair), damping)[1] for pair in combinations(range(features.shape[1]), 2)}
    model.pair_tables = {pair: np.zeros([len(model.pair_cuts[i]) + 1 for i in pair]) for pair in sorted(gains, key=gains.get)[-PAIRS:]}
    for _ in range(rounds // 5):
        for (i, j), table in model.pair_tables.items():
            step = rate * _cross(*cells(i, j), damping)[0]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def fit(labelled: DataFrame) -> AdditiveModel | None:
    """Learn from ``text`` and ``label`` (1 good, 0 not) of a bounded sample, whose features come to the driver.

    Returns None if there is no labelled document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                rows = measure(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("label"), *map(pa.array, rows.T)], ["label", *(f"f{i}" for i in range(len(FEATURES)))])

    rows = labelled.where("label IN (0, 1)").select("text", F.col("label").cast("int").alias("label")) \
        .mapInArrow(run, "label int, " + ", ".join(f"f{i} double" for i in range(len(FEATURES)))).toArrow()
    if not rows.num_rows:
        return None
    table = np.stack([column.to_numpy() for column in rows.columns], axis=1)
    table = table[np.lexsort(table.T)]  # the same sums in every run
    return fit_tables(table[:, 1:], table[:, 0])


def score(docs: DataFrame, model: AdditiveModel | None, id_column: str = "doc_id") -> DataFrame:
    """(id, quality): the probability of good quality of every whole text.

    Null and empty texts have zeros for features and are scored by them. Without a model every score is 0.
    Other columns are ignored; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                scores = shared.value.predict(measure(piece.column("text"))) if shared.value else np.zeros(piece.num_rows)
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(scores)], ["id", "quality"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(run, f"id {kind}, quality double").withColumnRenamed("id", id_column)
