"""Mixing the sources of a corpus to target weights by Pareto order sampling.

A source's target says how often each of its documents is wanted on average, for
example 2.3 times. Everyone gets the whole copies (2); the rest (0.3) is the
inclusion probability of one more. For it, each document draws a rank: its random
odds divided by its inclusion odds. The documents of lowest rank are taken until the
source's target is reached, so the size of the sample is fixed though chances differ.

Where a source's cut lies is found from sums over ranges of ranks, refined twice:
no source is sorted or held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regshift.session import saved

WORD = r"[^\x20\x09-\x0D]+"
#: What the mix takes from each source.
PLAN_COLUMNS = pa.schema([("source_key", pa.string()), ("source_size", pa.int64()), ("target", pa.float64()), ("whole", pa.int32()),
                          ("inclusion", pa.float64()), ("wanted", pa.float64())])
#: Ranges into which each step of the search for a cut divides the ranks.
RANGES = 4096


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], most_copies: float) -> dict[str | None, float]:
    """The words wanted from each source.

    Sources in code-point order, null last, take ``weights`` in turn and share the total of all sizes.
    A target stops at ``most_copies`` times its source's size; what is over is shared among the others.
    """
    ordered = sorted(sizes, key=lambda source: (source is None, source or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(ordered)}
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), ordered
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if unit * weight[s] > most_copies * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: float(most_copies * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def _rank(inclusion: Column, seed: int) -> Column:
    """Random odds over inclusion odds, drawn from the document itself, as a number from 0 to 1."""
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    odds = chance / (1 - chance) / (inclusion / (1 - inclusion))
    return odds / (1 + odds)


def _cuts(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """(source_key, cut, left): ranks below ``cut`` are taken; ``left`` words are then missing to the target."""
    open_ranges = wanted.select("source_key", F.col("wanted").alias("left"), F.lit(0).cast("double").alias("low"))
    for level in (1, 2, 3):
        place = F.floor(F.col("rank") * float(RANGES**level)).cast("double") if level < 3 else F.col("rank")
        rows = ranked.withColumn("place", place)
        if level > 1:  # only the range in which the cut lies
            above = F.floor(F.col("rank") * float(RANGES ** (level - 1))).cast("double")
            rows = rows.withColumn("low", above).join(open_ranges, ["source_key", "low"]).drop("low")
        else:
            rows = rows.join(open_ranges.drop("low"), "source_key")
        sums = rows.groupBy("source_key", "left", "place").agg(F.sum("size").alias("size"))
        so_far = F.sum("size").over(Window.partitionBy("source_key").orderBy("place"))
        open_ranges = saved(sums.withColumn("so_far", so_far).where(F.col("so_far") > F.col("left")).groupBy("source_key").agg(
            F.min(F.struct("place", (F.col("left") - F.col("so_far") + F.col("size")).alias("left"))).alias("first"))
            .select("source_key", F.col("first.place").alias("low"), F.col("first.left").alias("left")))
    return open_ranges.withColumnRenamed("low", "cut")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_copies: int = 3, seed: int = 1) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    Reads ``doc_id``, ``source`` and ``text``; all other columns pass through inside ``doc``. ``size`` is the
    number of words (0 for null texts), ``source_size`` and ``target`` belong to the row's source,
    ``copies`` (0 to ``most_copies``) says how often the mix takes the document and ``taken`` the words that makes.
    A null source is a source of its own. Rows that repeat id and text share their rank. Where the cut
    leaves words missing, one more document of the source is taken: that whose size fits best, if it helps.
    One row for each source comes to the driver.
    """
    sized = docs.select(F.struct("*").alias("doc")).withColumns({
        "size": F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long"),
        # A null source gets a key that no name has.
        "source_key": F.coalesce(F.concat(F.lit("s"), F.col("doc.source")), F.lit("")),
    })
    sizes = {row[0]: row[1] for row in sized.groupBy("doc.source").agg(F.sum("size")).collect()}
    targets = source_targets(sizes, weights, most_copies)
    rows = []
    for source, target in targets.items():
        size = sizes[source]
        whole = min(most_copies, int(target / size)) if size else 0
        values = ("" if source is None else "s" + source, size, target, whole, target / size - whole if size else 0.0, target - whole * size)
        rows.append(dict(zip(PLAN_COLUMNS.names, values, strict=True)))
    spark = docs.sparkSession
    # An Arrow table needs no worker processes of its own, which rows of Python objects would leave behind on the executors.
    # Written and read back, the plan has a known size, so a join with it leaves the documents where they are.
    plan = saved(spark.createDataFrame(pa.Table.from_pylist(rows, PLAN_COLUMNS)))
    ranked = sized.join(plan, "source_key").withColumn("rank", F.when((F.col("inclusion") > 1e-9) & (F.col("size") > 0), _rank(F.col("inclusion"), seed)))
    slim = saved(ranked.where("rank IS NOT NULL").select("source_key", "rank", "size"))
    cuts = _cuts(slim, plan.where("inclusion > 1e-9"))
    misses = F.abs(F.col("size") - F.col("left"))
    last = slim.join(cuts, "source_key").where((F.col("rank") >= F.col("cut")) & (misses < F.col("left"))) \
        .groupBy("source_key").agg(F.min(F.struct(misses.alias("misses"), "rank")).getField("rank").alias("last"))
    cuts = saved(plan.select("source_key").join(cuts, "source_key", "left").join(last, "source_key", "left"))
    extra = F.col("rank").isNotNull() & (F.coalesce(F.col("rank") < F.col("cut"), F.lit(True)) | F.coalesce(F.col("rank") == F.col("last"), F.lit(False)))
    return ranked.join(cuts, "source_key").withColumn("copies", F.col("whole") + extra.cast("int")) \
        .select("doc", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
