"""Skew-aware joins give the plain join's rows whatever the hot list."""

from __future__ import annotations

import pytest

from regshift.operators.joins import bucket_counts, hot_counts, hot_values, skew_join
from regshift.operators.reconcile import without_devices
from tests.conftest import rows_of


def _sides(spark):
    # Made-up rows: one hot key, exact copies on the hot key, NULL keys on both sides, a key only on one side.
    big = [("hot", i % 7) for i in range(400)] + [("hot", 1)] * 20 + [("a", 1), ("b", 2), (None, 3), ("only_big", 4)]
    small = [("hot", "x"), ("hot", "y"), ("a", "z"), ("c", "w"), (None, "n")]
    return (spark.createDataFrame(big, "k string, v int"),
            spark.createDataFrame(small, "k string, s string"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [None, [], ["hot"], ["hot", "a", "absent"]])
def test_skew_join_equals_plain_join(spark, how, hot):
    big, small = _sides(spark)
    want = rows_of(big.join(small, "k", how))
    got = skew_join(big, small, "k", how, hot=hot, buckets=8)
    assert rows_of(got) == want
    assert got.columns == big.join(small, "k", how).columns


def test_hot_values_finds_the_hot_key(spark):
    big, _ = _sides(spark)
    assert hot_values(big, "k", min_rows=100, fraction=1.0) == ["hot"]
    assert hot_values(big, "k", min_rows=100, fraction=1.0) == ["hot"]
    assert hot_values(big, "k", min_rows=10_000, fraction=1.0) == []


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_estimated_buckets_equal_plain_join(spark, how):
    big, small = _sides(spark)
    want = rows_of(big.join(small, "k", how))
    assert rows_of(skew_join(big, small, "k", how, min_hot_rows=50)) == want
    assert rows_of(skew_join(big, small, "k", how, hot={"hot": 420, "a": 1})) == want


def test_long_keys_with_estimated_buckets(spark):
    # Made-up numeric keys: one value far above 32-bit range, one hot small value.
    big = spark.createDataFrame([(7, i) for i in range(300)] + [(2**40, 1), (None, 2)], "k bigint, v int")
    small = spark.createDataFrame([(7, "x"), (2**40, "y"), (None, "n")], "k bigint, s string")
    want = rows_of(big.join(small, "k", "left"))
    assert rows_of(skew_join(big, small, "k", "left", hot={7: 300, 2**40: 1}, min_hot_rows=10)) == want


def test_bucket_counts_follow_estimates(spark):
    assert bucket_counts({"a": 10, "b": 1_000, "c": 10**8}, rows_per_bucket=100) == \
        {"a": 2, "b": 10, "c": 10**6}
    big, _ = _sides(spark)
    assert hot_counts(big, "k", min_rows=100, fraction=1.0) == {"hot": 420}


def test_device_with_a_third_of_all_macs_is_salted(spark):
    # Made-up target: device 1 holds 300 of 900 MACs.
    macs = spark.createDataFrame([(i, f"m{i}", 1 if i < 300 else i) for i in range(900)], "id long, mac string, iddispositivo long")
    gone = spark.createDataFrame([(1,), (500,)], "iddispositivo long")
    want = rows_of(macs.join(gone, "iddispositivo", "left_anti").select(macs.columns))
    spark.conf.set("regshift.skew.hotRows", "100")
    spark.conf.set("regshift.skew.sampleFraction", "1.0")
    try:
        kept = without_devices(macs, gone, "iddispositivo")
        assert "_skew_salt" in kept._jdf.queryExecution().analyzed().toString()
        assert rows_of(kept) == want
    finally:
        spark.conf.unset("regshift.skew.hotRows")
        spark.conf.unset("regshift.skew.sampleFraction")
