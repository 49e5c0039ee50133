"""People tied together by shared devices or shared MACs.

A tie group (all owners of one serial, or all owners of the serials one MAC
is registered on) is never expanded into all pairs: each member gets one
edge to the group's smallest member, which keeps the same connectivity with
as many edges as memberships.

Components are found by contraction. Each round, every node hooks onto its
smallest neighbour, the hooks are followed to their roots by pointer jumping,
and the edges are rewritten between roots, so whole trees merge at once and
the graph left to work on shrinks. Rounds end when no edge is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regshift.functions.rut import trim_space
from regshift.operators.joins import skew_join
from regshift.session import checkpoint_root, saved

# RUT values that do not stand for a person in identity clusters.
NON_PERSON_RUTS = (0, 11111111, 22222222, 44444444)


def person_rut(text) -> F.Column:
    """Integer RUT of an all-digit text (trimmed); NULL otherwise."""
    t = trim_space(text)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("long"))


def tie_groups(devices: DataFrame, macs: DataFrame) -> DataFrame:
    """(group, person) memberships: one group per non-empty serial and one
    per non-NULL MAC, holding the people tied by it."""
    owners = (
        devices.select("serial", person_rut(F.col("rut")).alias("person"))
        .where(F.col("person").isNotNull() & ~F.col("person").isin(*NON_PERSON_RUTS))
        .distinct()
    )
    # A group is named by a fixed two-character kind prefix and its serial or MAC.
    by_serial = owners.where(F.col("serial") != "").select(
        F.concat(F.lit("s:"), F.col("serial")).alias("group"), "person")
    mac_serials = macs.where(F.col("mac").isNotNull()).select("mac", "serial").distinct()
    by_mac = skew_join(mac_serials, owners, "serial").select(
        F.concat(F.lit("m:"), F.col("mac")).alias("group"), "person").distinct()
    return by_serial.unionByName(by_mac)


def star_edges(groups: DataFrame) -> DataFrame:
    """(src, dst) edges from every member to its group's smallest member.

    A group holding a large share of all memberships is salted in the join.
    """
    anchors = groups.groupBy("group").agg(F.min("person").alias("anchor"))
    return skew_join(groups, anchors, "group").select(F.col("person").alias("src"), F.col("anchor").alias("dst"))


def _roots(parents: DataFrame) -> DataFrame:
    """Follow (node, parent) hooks to their roots; each step halves the way left."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = saved(parents.join(above, "parent").select(
            "node", F.col("above").alias("parent"), (F.col("above") != F.col("parent")).alias("moved")))
        parents = jumped.select("node", "parent")
        if jumped.where("moved").isEmpty():
            return parents


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of the node's component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type. A node
    named only by an edge to itself is a component of its own; edges with a
    NULL end are left out; repeated edges change nothing. The number of rounds
    grows with the logarithm of the component size, whatever its shape.
    """
    ends = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    left = saved(ends.select("src", "dst").distinct())
    levels = []
    while not levels or not left.isEmpty():
        directed = F.array(F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
                           F.struct(F.col("dst").alias("node"), F.col("src").alias("other")))
        hooks = left.select(F.explode(directed).alias("_e")).select("_e.*") \
            .groupBy("node").agg(F.min("other").alias("other")) \
            .select("node", F.least("node", "other").alias("parent"))
        roots = _roots(saved(hooks))
        levels.append(roots)
        between = left.join(roots.select(F.col("node").alias("src"), F.col("parent").alias("a")), "src") \
            .join(roots.select(F.col("node").alias("dst"), F.col("parent").alias("b")), "dst") \
            .where(F.col("a") != F.col("b"))
        left = saved(between.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())
    labels = levels.pop()
    while levels:
        above = labels.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        labels = levels.pop().join(above, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"))
    return labels.withColumnRenamed("parent", "label")


def identity_clusters(devices: DataFrame, macs: DataFrame) -> DataFrame:
    """(rut, cluster, size) for every person in a cluster of two or more."""
    checkpoint_root(devices.sparkSession)
    # Memberships feed both sides of the anchor join; they are computed once.
    groups = tie_groups(devices, macs).checkpoint()
    labels = connected_components(star_edges(groups))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    # A giant component's label is a hot key of ``labels``.
    return skew_join(labels, sizes, "label").where(F.col("size") >= 2).select(
        F.col("node").alias("rut"), F.col("label").alias("cluster"), "size")
