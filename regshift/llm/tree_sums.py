"""Sums over all subtrees of a forest by parallel tree contraction.

Each round first rakes the leaves: their sums are final and go to their parents. Then it
compresses chains: of the nodes with a single child, every other one is taken out and its
child linked to its parent. Both are joins on unique ids, and the tree is gone after a
number of rounds that grows with the logarithm of its depth. At the end the nodes taken out
of chains are put back in reverse order, each with its child's sum plus what lay between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.session import saved


def _rake(tree: DataFrame, values: list[str]) -> DataFrame:
    """The nodes with children, after their leaves have passed on their sums; ``only`` is one child that is left."""
    given = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(
        F.count_if(F.col("kids") > 0).alias("kids"), F.min(F.when(F.col("kids") > 0, F.col("id"))).alias("only"),
        *(F.coalesce(F.sum(F.when(F.col("kids") == 0, F.col(v) + F.col(f"above_{v}"))), F.lit(0)).alias(f"given_{v}") for v in values))
    return tree.where("kids > 0").drop("kids").join(given, "id").select(
        "id", "parent", "depth", "kids", "only", *((F.col(v) + F.col(f"given_{v}")).alias(v) for v in values), *(f"above_{v}" for v in values))


def _compress(tree: DataFrame, values: list[str]) -> DataFrame:
    """Take nodes out of chains, no two of them neighbours; the child of each keeps its id (``gone``) and what it adds to the child's sum."""
    # Odd depths go first, then odd multiples of 2, 4 and so on: about half of a chain in each round.
    chain = tree.where("kids = 1 AND parent IS NOT NULL").withColumn("turn", F.expr("struct(depth & -depth, depth)"))
    child, parent = chain.select(F.col("id").alias("only"), F.col("turn").alias("child")), chain.select(F.col("only").alias("id"), F.col("turn").alias("over"))
    taken = chain.join(child, "only", "left").join(parent, "id", "left").where("coalesce(turn < child, true) AND coalesce(turn < over, true)")
    told = taken.select(F.col("only").alias("id"), F.col("id").alias("gone"), F.col("parent").alias("next"),
                        *(F.col(v).alias(f"gone_{v}") for v in values), *(F.col(f"above_{v}").alias(f"over_{v}") for v in values))
    added = {v: F.col(f"above_{v}") + F.coalesce(f"gone_{v}", F.lit(0)) for v in values}
    return tree.join(taken.select("id"), "id", "left_anti").join(told, "id", "left").select(
        "id", F.coalesce("next", "parent").alias("parent"), "depth", "kids", *values, "gone",
        *((added[v] + F.coalesce(f"over_{v}", F.lit(0))).alias(f"above_{v}") for v in values), *(added[v].alias(f"added_{v}") for v in values))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(id, *values): the sum of each value over the node and all that is below it.

    ``nodes`` has a unique ``id``, its ``parent`` (null for a root), the ``depth`` (long, one more than the parent's)
    and the ``values`` (longs without nulls). Every parent must be a node.
    """
    kids = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("kids"))
    tree = saved(nodes.join(kids, "id", "left").select(
        "id", "parent", "depth", F.coalesce("kids", F.lit(0)).alias("kids"), *values, *(F.lit(0).cast("long").alias(f"above_{v}") for v in values)))
    raked, compressed = [], []
    while True:
        raked.append(tree.where("kids = 0").select("id", *values))
        left = saved(_rake(tree, values))
        if left.isEmpty():
            break
        tree = saved(_compress(left, values))
        compressed.append(tree.where("gone IS NOT NULL").select("gone", "id", *(f"added_{v}" for v in values)))
    known = raked.pop()
    for leaves, chain in zip(reversed(raked), reversed(compressed), strict=True):
        back = chain.join(known, "id").select(F.col("gone").alias("id"), *((F.col(v) + F.col(f"added_{v}")).alias(v) for v in values))
        known = saved(known.union(back).union(leaves))
    return known
