"""Test that the Bloom filter split has no false negatives and few false positives."""

import pytest

from clickmart.operators.sieve import split_by_bloom_filter
from tests.compare import assert_rows


@pytest.mark.parametrize("wanted_cnt", [0, 600, 10**10])
def test_split_has_no_lost_rows_or_false_negatives_at_any_filter_size(
    spark, wanted_cnt
):
    df = spark.range(4_000).selectExpr("id", "nullif(id % 2000, 0) AS key")
    lookup_keys_df = spark.range(600).selectExpr("int(nullif(id % 300, 0)) AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, lookup_keys_df, "key", wanted_cnt
    )
    assert_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.where("key < 300 OR key IS NULL").isEmpty()


def test_false_positive_rate_is_low_and_empty_filter_matches_nothing(spark):
    absent_keys_df = spark.range(10_000, 60_000)
    assert (
        split_by_bloom_filter(
            absent_keys_df, spark.range(10_000), "id", 10_000
        ).candidates.count()
        < 50_000 / 40
    )
    assert (
        split_by_bloom_filter(absent_keys_df, spark.range(0), "id", 0).rest.count()
        == 50_000
    )
