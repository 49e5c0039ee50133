"""Similarity join of documents on the Jaccard index of their word shingles, by grouped prefixes.

Two documents that reach the threshold share at least one of their rarest
shingles: with all shingles in one global order, a set of ``n`` needs only its
first ``n - ceil(t * n) + 1`` (its prefix) to be compared. Steps:

1. Count the shingles that repeat across documents; the order is rare shingles
   first, then the frequent ones by count.
2. Collapse documents with the same prefix and set size into one group, and list
   groups by prefix shingle.
3. Pair each group of a list with the one whose shingle comes first in its order: it has the
   fewest shingles of its own, so it is mostly the text that the others are copies of. Pairs whose sizes and shared
   prefix shingles leave room for the threshold are expanded to their distinct member
   sets and verified on the whole sets. This joins most copies of one text with as many
   pairs as copies.
4. Pair what is still apart: members of one list in different components, filtered
   by size, bit signature and the shingle's place in both sets: what comes before the
   first shared one is in one set only. Long sets fill their signatures, so the prefixes
   are compared as well. Verify these, too.

Equal sets are one member from the start, and a pair whose ends are already
connected is never built, so thousands of copies cost thousands of rows, not
millions. No link between components is lost: every filter is a bound on the
overlap, not an estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regshift.llm import words
from regshift.llm.frequent import most_frequent
from regshift.operators.graph import connected_components
from regshift.session import saved

#: Most shingles whose frequency decides the order; bounds what the driver and each task hold of them.
FREQUENT_SHINGLES = 1 << 20
#: A task looks for repeated shingles among so many at a time.
COUNTED_SHINGLES = 1 << 22
#: 64-bit words of a set's signature.
SIGNATURE_LONGS = 16


class Frequencies:
    """How often the frequent shingles of a corpus occur; all others count as rare (0)."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self.shingles, self.counts = shingles[order], counts[order]

    def of(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.zeros(len(shingles), np.int64)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.counts[at], 0)


def shingle_frequencies(docs: DataFrame, k: int) -> Frequencies:
    """Shingles that several documents of ``COUNTED_SHINGLES`` in a row have, with their number over all documents.

    Any order of shingles gives right results. A shingle that a fixed share of all documents has is
    found at every size of the corpus, and those are the ones whose lists would outgrow it.
    """

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(sets), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets: list[np.ndarray] = []
        for batch in batches:
            for piece in words.pieces(batch):
                sets.append(words.shingle_sets(piece.column("text"), k)[0])
                if sum(map(len, sets)) > COUNTED_SHINGLES:
                    yield repeated(sets)
                    sets = []
        if sets:
            yield repeated(sets)

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = most_frequent(counted, FREQUENT_SHINGLES).select("shingle", "n").toArrow()
    return Frequencies(table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy())


def _profiles(docs: DataFrame, k: int, percent: int, frequencies: Frequencies) -> DataFrame:
    """For each document its set's size, fingerprint (two hashes), prefix and signature."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                found, at = words.shingle_sets(piece.column("text"), k)
                n = np.diff(at)
                doc = np.repeat(np.arange(len(n)), n)
                prints = []
                for seed in (1, 2):
                    mixed = np.concatenate([[np.uint64(0)], np.cumsum(words.mix(found * np.uint64(2 * seed + 1) + np.uint64(seed)))])
                    prints.append((mixed[at[1:]] - mixed[at[:-1]]).view(np.int64))
                bits = np.zeros(len(n) * SIGNATURE_LONGS, np.uint64)
                np.bitwise_or.at(bits, doc * SIGNATURE_LONGS + (found & np.uint64(SIGNATURE_LONGS - 1)).astype(np.int64),
                                 np.uint64(1) << ((found >> np.uint64(8)) & np.uint64(63)))
                frequency = shared.value.of(found)
                ranked = found[np.lexsort((found, frequency, doc))]
                length = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
                kept = ranked[np.arange(len(found)) - np.repeat(at[:-1], n) < np.repeat(length, n)]
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array(n), *map(pa.array, prints),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(kept.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * SIGNATURE_LONGS), pa.array(bits.view(np.int64))),
                ], ["doc_id", "n", "print_a", "print_b", "prefix", "signature"])

    return docs.mapInArrow(profile, "doc_id long, n long, print_a long, print_b long, prefix array<long>, signature array<long>")


def _sets(docs: DataFrame, k: int) -> DataFrame:
    """The whole shingle set of each document."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in words.pieces(batch):
                found, at = words.shingle_sets(piece.column("text"), k)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(found.view(np.int64)))],
                    ["node", "shingles"])

    return docs.mapInArrow(whole, "node long, shingles array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (src, dst) of documents whose whole sets reach the threshold."""
    named = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    sets = saved(_sets(docs.join(named, "doc_id", "left_semi"), k))
    both = F.size(F.array_intersect("a", "b"))
    return pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("a")), "src") \
        .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b")), "dst") \
        .where(100 * both >= percent * (F.size("a") + F.size("b") - both)).select("src", "dst")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _room_for_overlap(percent: int) -> Column:
    """False if the signatures prove that the overlap of sets ``l`` and ``r`` stays below the threshold.

    Every bit that only one signature has stands for at least one shingle that only its set has.
    """
    sizes = F.col("l.n") + F.col("r.n")
    differ = sum(F.bit_count(F.col(f"l.bits_{i}").bitwiseXOR(F.col(f"r.bits_{i}"))) for i in range(SIGNATURE_LONGS))
    return (100 + percent) * (sizes - differ) >= 2 * percent * sizes


def _places_allow(percent: int) -> Column:
    """False if a shingle that sets ``l`` and ``r`` share, as the first one in the global order, comes too late in one of them.

    ``pos`` shingles come before it, which only one set has. Sets that reach the threshold keep their first shared shingle.
    """
    return (100 + percent) * F.least(F.col("l.n") - F.col("l.pos"), F.col("r.n") - F.col("r.pos")) >= percent * (F.col("l.n") + F.col("r.n"))


def _prefixes_allow(common: Column, a: Column, b: Column, percent: int) -> Column:
    """False if ``common`` shingles in both prefixes are too few for sets of sizes ``a`` and ``b``.

    Of the prefix that ends first in the global order, every shared shingle is in the other, too; the
    overlap can only grow by what its set has after it.
    """
    rest = F.ceil(F.greatest(a, b) * percent / 100) - 1
    return (100 + percent) * (common + rest) >= percent * (a + b)


def _overlapping(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose prefixes share enough shingles for the threshold."""
    named = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    prefixes = saved(prefixes.join(named, "doc_id", "left_semi").select("doc_id", "n", "prefix"))
    one, other = (prefixes.select(F.col("doc_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("prefix").alias(f"prefix_{end}"))
                  for end in ("src", "dst"))
    common = F.size(F.array_intersect("prefix_src", "prefix_dst"))
    return pairs.join(one, "src").join(other, "dst") \
        .where(_prefixes_allow(common, F.col("n_src"), F.col("n_dst"), percent)).select("src", "dst")


def similar_components(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents connected by links of at least ``percent`` % similarity.

    Reads the columns ``doc_id`` (long) and ``text`` and ignores all others. Words are
    ``[^\\x20\\x09-\\x0D]+`` with A-Z lower-cased. ``n_shingles`` is the number of distinct
    shingles of ``k`` words; a text with fewer words is one shingle. ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document's own included.

    A null, empty or blank text has no shingles and is linked with nothing. Repeated rows give
    repeated rows. A row without ``doc_id`` takes the component of its equals, if it has any.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = saved(_profiles(docs, k, percent, shingle_frequencies(docs, k)))
    filled = profiles.where("n > 0 AND doc_id IS NOT NULL")

    members = saved(filled.groupBy("print_a", "print_b").agg(
        F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first(F.xxhash64("prefix")).alias("prefix_hash")))
    groups = filled.groupBy("n", F.xxhash64("prefix").alias("prefix_hash")).agg(
        F.min("doc_id").alias("group"), F.first("prefix").alias("prefix"), (F.min("print_a") != F.max("print_a")).alias("varied"))
    listed = groups.select(F.posexplode("prefix").alias("pos", "shingle"), "group", "n", "varied")
    shared = listed.groupBy("shingle").agg(F.count("*").alias("groups"), F.max("varied").alias("varied"))
    lists = saved(listed.drop("varied").join(shared.where("groups > 1 OR varied").select("shingle"), "shingle"))

    group_nodes = members.groupBy("n", "prefix_hash").agg(F.min("node").alias("group"))
    grouped = members.join(group_nodes, ["n", "prefix_hash"])
    within = grouped.where("node != group").select(F.col("group").alias("src"), F.col("node").alias("dst"))
    # Where a shingle comes first, few shingles are rarer: the text that the others are copies of.
    leaders = lists.groupBy("shingle").agg(F.min(F.struct("pos", "group", "n")).alias("r"))
    leads = lists.alias("l").join(leaders, "shingle").where((F.col("l.group") != F.col("r.group")) & _sizes_fit(F.col("l.n"), F.col("r.n"), percent) & _places_allow(percent)) \
        .select(F.col("r.group").alias("leader"), "l.group").distinct()
    signatures = filled.select(F.col("doc_id").alias("node"), "n", *(F.col("signature")[i].alias(f"bits_{i}") for i in range(SIGNATURE_LONGS)))
    leads = leads.join(signatures.alias("l"), F.expr("group = l.node")).join(signatures.alias("r"), F.expr("leader = r.node")) \
        .where(_room_for_overlap(percent)).select(F.col("leader").alias("src"), F.col("group").alias("dst"))
    led = _overlapping(saved(leads), filled, percent).withColumnRenamed("dst", "group") \
        .join(grouped.select("group", "node"), "group").select("src", F.col("node").alias("dst"))
    links = saved(_verified(saved(led.union(within).distinct()), docs, k, percent))
    labels = connected_components(links)

    apart = lists.join(grouped.select("group", "node"), "group").join(labels, "node", "left") \
        .select("shingle", "pos", "node", "n", F.coalesce("label", "node").alias("label"))
    mixed = apart.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    signed = saved(apart.join(mixed.select("shingle"), "shingle", "left_semi").join(signatures.drop("n"), "node"))
    rest = signed.alias("l").join(signed.alias("r"), F.expr("l.shingle = r.shingle AND l.label < r.label")
                                  & _sizes_fit(F.col("l.n"), F.col("r.n"), percent) & _places_allow(percent) & _room_for_overlap(percent)) \
        .select(F.col("l.node").alias("src"), F.col("r.node").alias("dst")).distinct()
    more = saved(_verified(saved(_overlapping(saved(rest), filled, percent)), docs, k, percent))
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    found = members.select("print_a", "print_b", "node").join(labels, "node", "left") \
        .select("print_a", "print_b", F.coalesce("label", "node").alias("component"))
    return profiles.join(found, ["print_a", "print_b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))
