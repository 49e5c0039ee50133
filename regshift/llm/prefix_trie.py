"""The prefix trie of conversations: which beginnings they share, and what storing each once would save.

A node is a distinct sequence of first turns. Each conversation gives one row for every depth it
reaches, keyed by a running hash of its turns, so nodes are groups of equal keys and a beginning that
very many conversations share is counted before the shuffle. Sums over subtrees come from ``tree_sums``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regshift.llm.tree_sums import subtree_sums
from regshift.operators.joins import skew_join
from regshift.operators.keys import number_within
from regshift.session import saved

#: A running hash is taken over so many turns at a time, so a very long conversation is spread over tasks.
_BLOCK_BITS = 10
#: Ids of conversations that end together are joined to texts of at most two to this power.
_ID_BITS = 12


def _paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, depth, key, parent, n_bytes): every beginning of every conversation, the empty one included."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", "turn", *(F.xxhash64(F.lit(seed), role, text).alias(c) for seed, c in ((1, "a"), (2, "b"))), F.octet_length(text).alias("n_bytes"))
    placed = number_within(said, "conv_id", [F.asc_nulls_first("turn")], "depth").select(
        "conv_id", "depth", "n_bytes", F.shiftright(F.col("depth") - 1, _BLOCK_BITS).alias("block"), *(F.xxhash64("depth", c).alias(c) for c in "ab"))
    # The hash of a beginning is the exclusive or of its turns' hashes, each of which holds its place.
    blocks = placed.groupBy("conv_id", (F.col("block") + 1).alias("block")).agg(*(F.bit_xor(c).alias(c) for c in "ab"))
    so_far = Window.partitionBy("conv_id").orderBy("block")
    before = blocks.select("conv_id", "block", *(F.bit_xor(c).over(so_far).alias(f"before_{c}") for c in "ab"))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    hashed = placed.select("*", *(F.bit_xor(c).over(inside).alias(f"run_{c}") for c in "ab")).join(before, ["conv_id", "block"], "left") \
        .select("conv_id", "depth", "n_bytes", "a", "b", *(F.col(f"run_{c}").bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))).alias(f"run_{c}") for c in "ab"))
    parent = F.concat_ws(" ", F.col("depth") - 1, *(F.col(f"run_{c}").bitwiseXOR(F.col(c)) for c in "ab"))
    paths = hashed.select("conv_id", "depth", F.concat_ws(" ", "depth", "run_a", "run_b").alias("key"), parent.alias("parent"), F.col("n_bytes").cast("long"))
    return paths.union(ids.select("conv_id", F.lit(0).cast("long"), F.lit("0 0 0"), F.lit(None).cast("string"), F.lit(0).cast("long")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids of a key, comma-joined; rows come sorted, so only one digest is open at a time."""
    key, digest = None, None
    for batch in batches:
        done = []
        for row_key, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "ids")), strict=True):
            if row_key == key:
                digest.update(b"," + ids.encode())
            else:
                done.append((key, digest and digest.hexdigest()))
                key, digest = row_key, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([(key, digest and digest.hexdigest())])


def _digest_rows(rows: list[tuple[str | None, str | None]]) -> pa.RecordBatch:
    rows = [row for row in rows if row[0] is not None]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.string()) for i in (0, 1)], ["key", "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    """(key, ends_sha256): a digest of the ids of all conversations that end at a node."""
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "key"))["key"].alias("key"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    joined = last.groupBy("key", F.shiftright("conv_id", _ID_BITS).alias("block")).agg(ids.alias("ids"))
    return joined.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(_digests, "key string, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each node, from the root (depth 0, no turns) down.

    Reads ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are ignored. ``ids`` may name further
    conversations (``conv_id``) that have no turns and so end at the root. A node is known by its ``depth`` and
    ``conv_id``, the smallest conversation that begins so; ``parent_conv_id`` is its parent's. ``n_convs`` counts the
    conversations that begin so, ``n_children`` the nodes below it. Over its subtree, itself included, ``n_leaves`` counts
    nodes without children and ``saved_tokens`` the bytes of text that repeats save. ``ends_sha256``: digest of the
    ids, in ascending order, of those that end here.

    Turns are ordered by number, nulls first; those of equal number by their content, in a fixed order. A null role or
    text counts as empty; repeated rows are turns of their own; rows without ``conv_id`` are left out. No conversations, no nodes.
    """
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    known = turns.select("conv_id")
    if ids is not None:
        known = known.union(ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    paths = saved(_paths(turns, known.distinct()))
    nodes = saved(paths.groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"), F.first("n_bytes").alias("n_bytes")))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    nodes = saved(skew_join(nodes, parents, "parent", "left").join(children, "key", "left").join(_ends(paths), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
    parent = F.when(F.col("parent_conv_id").isNotNull(), F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")))
    sums = subtree_sums(nodes.select(F.struct("conv_id", "depth").alias("id"), parent.alias("parent"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                     F.col("saved").alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    return nodes.join(sums.select("id.*", "n_leaves", "saved_tokens"), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
