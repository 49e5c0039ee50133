"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

Each node of a tree cuts the vectors in half along the line between two random
centres. The forest is fitted on a bounded sample; every vector is then sent down all
trees. A query walks all trees at once: one priority queue holds the branches not yet
taken, those whose cuts it lies farthest inside of first, and gives the leaves to
visit. The vectors in these leaves are compared with the query exactly, the most
promising leaves first: what they hold sets the score that all others have to beat.

How many leaves a query needs depends on the data: few where vectors form clusters,
many where they are spread evenly. It is measured: for a few queries, the true
neighbours are found by comparing with all vectors, and the number of leaves is set
so that the wanted recall is reached on them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regshift.session import saved

TREES = 8
SAMPLE_ROWS = 32_768
LEAF_ROWS = 800
#: Queries whose true neighbours set the number of leaves to visit.
PROBES = 100
PROBE_RECALL = 0.96
#: Leaves searched first; from the others only vectors that beat the best found there are taken.
FIRST_LEAVES = 5


@dataclass
class Tree:
    """A complete binary tree: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``; a vector goes right if its
    product with the node's normal is over its threshold."""

    normals: np.ndarray
    thresholds: np.ndarray

    @property
    def leaves(self) -> int:
        return len(self.thresholds) + 1

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        while self.leaves > 1 and node[0] < self.leaves - 1:
            right = np.einsum("ij,ij->i", vectors, self.normals[node]) > self.thresholds[node]
            node = 2 * node + 1 + right
        return node - (self.leaves - 1)


def _centres(rows: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """The line between the centres of two groups of rows, from a few steps of 2-means."""
    pair = rows[random.choice(len(rows), 2, replace=len(rows) < 2)]
    for _ in range(4):
        side = rows @ (pair[0] - pair[1]) > (pair[0] @ pair[0] - pair[1] @ pair[1]) / 2
        if side.all() or not side.any():
            break
        pair = np.stack([rows[side].mean(0), rows[~side].mean(0)])
    line = pair[0] - pair[1]
    length = np.linalg.norm(line)
    return line / length if length > 1e-12 else random.normal(size=len(line)) / np.sqrt(len(line))


def grow(sample: np.ndarray, depth: int, trees: int = TREES, seed: int = 1) -> list[Tree]:
    """Trees of ``depth`` levels whose cuts halve the sample."""
    forest = []
    for number in range(trees):
        random = np.random.default_rng([seed, number])
        tree = Tree(np.zeros((2**depth - 1, sample.shape[1])), np.zeros(2**depth - 1))
        groups = [sample]
        for node in range(2**depth - 1):
            rows = groups[node] if len(groups[node]) else sample[:1]
            tree.normals[node] = _centres(rows, random)
            across = rows @ tree.normals[node]
            tree.thresholds[node] = np.median(across)
            groups += [rows[across <= tree.thresholds[node]], rows[across > tree.thresholds[node]]]
        forest.append(tree)
    return forest


def visits(forest: list[Tree], queries: np.ndarray, most: int) -> Iterator[list[tuple[int, int]]]:
    """For each query the first ``most`` (tree, leaf) that the shared queue gives."""
    margins = [queries @ tree.normals.T - tree.thresholds for tree in forest]
    for row in range(len(queries)):
        queue = [(-np.inf, number, 0) for number in range(len(forest))]
        found: list[tuple[int, int]] = []
        sides = [margin[row].tolist() for margin in margins]
        while queue and len(found) < most:
            distance, number, node = heapq.heappop(queue)
            inner = len(sides[number])
            if node >= inner:
                found.append((number, node - inner))
                continue
            margin = sides[number][node]
            heapq.heappush(queue, (max(distance, -margin), number, 2 * node + 2))
            heapq.heappush(queue, (max(distance, margin), number, 2 * node + 1))
        yield found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of each query's ``k`` largest products, ties to smaller ids, in no order."""
    rows, columns = [], []
    for start in range(0, len(queries), 256):
        scores = queries[start : start + 256] @ vectors.T
        if len(ids) > k:  # a little more than k, as the last digits of a fast product may differ
            row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k][:, None] - 1e-9 * max(1.0, np.abs(scores).max()))
        else:
            row, column = (x.ravel() for x in np.indices(scores.shape))
        rows.append(row + start)
        columns.append(column)
    row, column = np.concatenate(rows), np.concatenate(columns)
    score = (queries[row] * vectors[column]).sum(axis=1)
    order = np.lexsort((ids[column], -score, row))
    row, column, score = row[order], column[order], score[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], ids[column[best]], score[best]


def _usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """(id, vector) of the rows that can take part."""
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _leaves_needed(index: DataFrame, queries: np.ndarray, own: np.ndarray, forest: list[Tree], k: int) -> int:
    """Leaves to visit for the wanted recall on ``queries``, whose true neighbours are found among all vectors."""
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, ids = _matrix(batch.column("vector")), batch.column("id").to_numpy()
                row, found, score = nearest(shared.value, vectors, ids, k + 1)
                place = np.argsort(ids, kind="stable")
                at = place[np.searchsorted(ids[place], found)]
                yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(found), pa.array(score), batch.column("vector").take(pa.array(at))], ["query", "id", "score", "vector"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    table = index.mapInArrow(run, "query long, id long, score double, vector array<double>") \
        .withColumn("rank", rank).where(F.col("rank") <= k + 1).toArrow()
    total = sum(tree.leaves for tree in forest)
    order = [{leaf: i for i, leaf in enumerate(found)} for found in visits(forest, queries, total)]
    query, found, vectors = table["query"].to_numpy(), table["id"].to_numpy(), _matrix(table["vector"])
    leaves = np.stack([tree.leaf(vectors) for tree in forest], axis=1)
    needed = sorted(min(order[q][number, leaf] for number, leaf in enumerate(row)) for q, i, row in zip(query, found, leaves.tolist(), strict=True) if i != own[q])
    return needed[min(len(needed) - 1, int(PROBE_RECALL * len(needed)))] + 1 if needed else total


def search(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other vectors of every row for which ``is_query`` holds.

    ``is_query`` is a condition on the column ``id``. Score is the inner product in double precision, ties go to
    the smaller id. Rows with a null id, or a vector that is null, zero, of another length than most, or that holds a
    null or a number that is not finite, take no part. Other columns are ignored; rows that repeat id and vector count once.

    Of equal vectors only the ``k + 1`` smallest ids can be among the nearest, so only these are indexed,
    and equal queries are searched once.
    """
    usable = _usable(vectors, id_column, column)
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    schema = f"query_id long, rank int, {id_column} long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = saved(usable.where(F.size("vector") == lengths[0]["n"]).distinct())
    copies = Window.partitionBy("vector").orderBy("id")
    index = saved(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    rows = index.count()
    sample = _matrix(index.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"])
    depth = max(0, min(int(np.log2(rows / LEAF_ROWS)) if rows > LEAF_ROWS else 0, int(np.log2(len(sample) / 16)) if len(sample) > 16 else 0))
    forest = grow(sample, depth, TREES if depth else 1)
    asked = usable.where(is_query)
    probes = asked.orderBy(F.xxhash64("id", F.lit(1))).limit(PROBES).toArrow()
    most = _leaves_needed(index, _matrix(probes["vector"]), probes["id"].to_numpy(), forest, k) if depth and probes.num_rows else 1
    # Leaves of a very large index are searched in blocks, so that no task holds more than a block.
    blocks = max(1, round(rows / 2**depth / (4 * LEAF_ROWS)))
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                data = _matrix(batch.column("vector"))
                for number, tree in enumerate(shared.value):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(data), number)), pa.array(tree.leaf(data)), *batch.columns], ["tree", "leaf", "id", "vector"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                found = [(i, *leaf, turn) for i, leaves in enumerate(visits(shared.value, _matrix(piece.column("vector")), most)) for turn, leaf in enumerate(leaves)]
                row, tree, leaf, turn = (pa.array(x, pa.int64()) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([tree, leaf, piece.column("id").take(row), piece.column("vector").take(row), turn], ["tree", "leaf", "id", "vector", "turn"])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        row, found, score = nearest(_matrix(left["vector"]), _matrix(right["vector"]), right["id"].to_numpy(), k + 1) \
            if left.num_rows and right.num_rows else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        good = score >= left["floor"].to_numpy()[row]
        row, found, score = row[good], found[good], score[good]
        return pa.table({"first": left["id"].to_numpy()[row], "id": found, "score": score})

    placed = "tree long, leaf long, id long, vector array<double>"
    firsts = asked.groupBy("vector").agg(F.min("id").alias("first"))
    wanted = saved(firsts.select(F.col("first").alias("id"), "vector").mapInArrow(route, placed + ", turn long")
                   .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    held = index.select("id", "vector").mapInArrow(place, placed).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    keys = ["tree", "leaf", "block"]
    best = Window.partitionBy("first").orderBy(F.desc("score"), "id")

    def top_of(queries: DataFrame, before: DataFrame | None = None) -> DataFrame:
        found = queries.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, "first long, id long, score double")
        found = (found.union(before) if before else found).distinct()
        return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)

    early = saved(top_of(wanted.where(F.col("turn") < FIRST_LEAVES).withColumn("floor", F.lit(float("-inf")))))
    floors = early.where(F.col("place") == k + 1).select(F.col("first").alias("id"), F.col("score").alias("floor"))
    later = wanted.where(F.col("turn") >= FIRST_LEAVES).join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    top = top_of(later, early.drop("place")) if most > FIRST_LEAVES else early
    own = asked.select(F.col("id").alias("query_id"), "vector").join(firsts, "vector").select("query_id", "first")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return own.join(top, "first").where("query_id != id").withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
