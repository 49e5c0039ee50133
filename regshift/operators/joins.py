"""Joins of a large side whose few hot key values may hold a large share of
its rows (a catch-all serial, a placeholder owner).

Hot values are found from a sample; each one's rows are spread over salt
values, as many as its estimated size needs, and the other side's rows for it
are copied to every salt, so no single task receives a hot key whole. Other keys
join as usual. Dimensions need none of this: Catalyst and adaptive execution
broadcast them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Estimated rows from which a key value counts as hot.
HOT_ROWS_SETTING = "regshift.skew.hotRows"
DEFAULT_HOT_ROWS = 1_000_000
SAMPLE_FRACTION_SETTING = "regshift.skew.sampleFraction"
DEFAULT_SAMPLE_FRACTION = 0.01
# A hot value also holds at least this share of all rows, so there can't be more
# hot values than one over it.
HOT_SHARE = 0.001
# Salt buckets of a hot value when its row count is not estimated.
DEFAULT_BUCKETS = 64


# Hot values already estimated, by plan of the counted key column. A join's
# result never depends on the hot list (only its speed does), so a list
# reused after the data changed is harmless.
_HOT_CACHE: dict[tuple, dict] = {}
_HOT_CACHE_SIZE = 64


def hot_counts(df: DataFrame, key: str, min_rows: int | None = None,
               fraction: float | None = None, seed: int = 17) -> dict:
    """Key values whose estimated row count reaches ``min_rows``, each with
    its estimated row count (largest first).

    Counts come from a seeded sample and cost one pass of map-side counting; a job
    asking again for the same column of the same input reuses them. Where more
    values reach ``min_rows`` than can hold ``HOT_SHARE`` of all rows, only
    those that do are hot; the others are too small a part of the table to
    hold up a task.
    """
    conf = df.sparkSession.conf
    min_rows = min_rows or int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    fraction = fraction or float(conf.get(SAMPLE_FRACTION_SETTING, str(DEFAULT_SAMPLE_FRACTION)))
    sampled = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=seed)
    cache_key = (sampled.semanticHash(), min_rows, fraction)
    if cache_key in _HOT_CACHE:
        return dict(_HOT_CACHE[cache_key])
    scale = min(fraction, 1.0)
    threshold = max(1, int(min_rows * scale))
    counted = sampled.groupBy(key).count()
    reaching = counted.where(F.col("count") >= threshold)
    most = int(1 / HOT_SHARE)
    rows = reaching.orderBy(F.desc("count")).limit(most + 1).collect()
    if len(rows) > most:
        least = HOT_SHARE * sampled.count()
        rows = [r for r in rows if r[1] >= least]
    counts = {r[0]: int(r[1] / scale) for r in rows}
    if len(_HOT_CACHE) >= _HOT_CACHE_SIZE:
        _HOT_CACHE.pop(next(iter(_HOT_CACHE)))
    _HOT_CACHE[cache_key] = counts
    return dict(counts)


def hot_values(df: DataFrame, key: str, min_rows: int | None = None,
               fraction: float | None = None, seed: int = 17) -> list:
    """Key values whose estimated row count reaches ``min_rows``, largest first."""
    return list(hot_counts(df, key, min_rows, fraction, seed))


def bucket_counts(counts: dict, rows_per_bucket: int) -> dict:
    """Salt buckets per hot value: about ``rows_per_bucket`` estimated rows each, at least 2."""
    return {v: max(2, -(-n // rows_per_bucket)) for v, n in counts.items()}


def skew_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner", *,
              hot: list | dict | None = None, buckets: int | None = None,
              min_hot_rows: int | None = None) -> DataFrame:
    """Equi-join ``big`` (left) with ``small`` on one column ``key``.

    Supports inner, left, left_semi and left_anti joins. ``hot`` lists the
    hot key values, or maps each to its estimated row count; when omitted it
    is estimated from ``big``. Each hot value is spread over ``buckets``
    salts when given, else over enough salts for about the hot-row threshold
    of rows each (so a value holding a third of a huge table still reaches
    many tasks); the other side's rows for that value are copied per salt.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if hot is None:
        hot = hot_counts(big, key, min_rows=min_hot_rows)
    if not hot:
        return big.join(small, key, how)
    if buckets is not None or not isinstance(hot, dict):
        per_value = {v: buckets or DEFAULT_BUCKETS for v in hot}
    else:
        conf = big.sparkSession.conf
        rows_per_bucket = min_hot_rows or int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
        per_value = bucket_counts(hot, rows_per_bucket)
    salt = "_skew_salt"
    pairs = [c for v, b in per_value.items() for c in (F.lit(v), F.lit(b))]
    # Salt count of the row's key: NULL for keys that are not hot.
    n_salts = F.element_at(F.create_map(*pairs), F.col(key)) if pairs else F.lit(None)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), n_salts.cast("long"))
    salted_big = big.withColumn(salt, F.coalesce(spread, F.lit(0).cast("long")))
    small_n = F.element_at(F.create_map(*pairs), F.col(key))
    copies = F.when(F.col(key).isNotNull() & small_n.isNotNull(),
                    F.sequence(F.lit(0).cast("long"), small_n.cast("long") - 1)).otherwise(F.array(F.lit(0).cast("long")))
    salted_small = small.withColumn(salt, F.explode(copies))
    return salted_big.join(salted_small, [key, salt], how).drop(salt)
