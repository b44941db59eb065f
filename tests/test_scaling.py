"""Test the properties that let jobs scale: column pruning, single scans, shuffle reuse and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from clickmart.feeds import FEEDS, GEO
from clickmart.ingest.snapshot import (
    get_loaded_rows,
    build_member_report,
    stage_entries,
)
from clickmart.jobs import incremental
from clickmart.operators.joins import lookup_join, salted_lookup_join
from clickmart.operators.sequences import with_running_aggregates
from clickmart.plans import marts, sketches
from clickmart.plans.bucketed import BucketedClickstream
from clickmart.plans.clickstream import Clickstream
from clickmart.plans.flat import FlatClickstream
from clickmart.sources.archives import unpack_objects
from clickmart.sources.folders import Scratch
from clickmart.sources.inputs import read_input
from clickmart.sources.live import KeyedTable, merge_by_sum
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture(autouse=True)
def cluster_like(settings):
    """Disable automatic broadcast joins and partition coalescing to get the plans used for large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return skewed events where 90% of the rows have key 0."""
    time_expr = "TIMESTAMP_NTZ '2025-01-06' AS time"
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key", time_expr
    )


def max_partition_share(df: DataFrame) -> float:
    sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total shuffle records written. Requires AQE to be disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if node.nodeName() == "Exchange" else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_funnel_prunes_columns_and_shuffles_each_feed_once(
    spark, small_dir, final_plan
):
    plan = final_plan(marts.hourly_funnel(Clickstream.from_folder(spark, small_dir)))
    scanned_columns = set(
        re.findall(r"(\w+)#", ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)))
    )
    assert scanned_columns == {
        "event_id",
        "event_timestamp",
        "page_url_path",
        "load_id",
        "row_seq",
    }
    assert plan.count("Exchange hashpartitioning(event_id") == 2
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


@pytest.mark.parametrize(
    ("mart", "feed_cnt"),
    [
        (marts.hourly_product_purchases, 2),
        (marts.top_purchase_pages_by_platform, 3),
        (marts.buyer_profile, 4),
    ],
)
def test_purchase_marts_scan_each_feed_once_and_stay_in_jvm(
    spark, small_dir, final_plan, mart, feed_cnt
):
    plan = final_plan(mart(Clickstream.from_folder(spark, small_dir)))
    assert plan.count("FileScan") == feed_cnt
    assert not re.search(
        "Python|InArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize(
    ("mart", "shuffle_cnt"),
    [
        (marts.hourly_funnel, 3),
        (marts.hourly_product_purchases, 7),
        (marts.buyer_profile, 9),
    ],
)
def test_marts_have_expected_shuffle_count(
    spark, small_dir, final_plan, mart, shuffle_cnt
):
    plan = final_plan(mart(Clickstream.from_folder(spark, small_dir)))
    assert plan.count("- Exchange ") == shuffle_cnt


def test_url_sketches_are_merged_in_two_levels(spark, small_dir, final_plan):
    plan = final_plan(
        sketches.approx_frequent_urls(Clickstream.from_folder(spark, small_dir))
    )
    assert re.findall(r"Exchange (?:hashpartitioning\()?(\w+)", plan)[1:] == [
        "merger",
        "event_id",
    ]


def test_bucketed_clickstream_joins_views_without_shuffle(spark, messy_dir, final_plan):
    with Scratch(spark) as scratch:
        clickstream = BucketedClickstream(
            Clickstream.from_folder(spark, messy_dir), scratch, bucket_cnt=8
        )
        assert "Exchange" not in final_plan(clickstream.views)
        assert_matches_sql(marts.buyer_profile(clickstream), "buyer_profile", messy_dir)
    assert spark.catalog.listTables() == []


def test_mart_refresh_prunes_aggregate_partitions_by_grain(
    spark, empty_dir, messy_dir, final_plan
):
    with Scratch(spark) as scratch:
        empty, messy = (
            FlatClickstream(Clickstream.from_folder(spark, path), scratch)
            for path in (empty_dir, messy_dir)
        )
        assert re.search(
            r"PartitionFilters: \[[^]]*= purchase", final_plan(messy.purchases())
        )
        for mart in (
            marts.hourly_funnel,
            marts.user_share_by_source,
            marts.buyer_profile,
        ):
            assert_matches_sql(mart(empty), mart.__name__, empty_dir)
            assert_matches_sql(mart(messy), mart.__name__, messy_dir)


def test_raw_table_load_prunes_staged_partitions_by_feed(spark, messy_dir, final_plan):
    with Scratch(spark) as scratch:
        entries_df = unpack_objects(read_input(spark, messy_dir, "bucket_objects"))
        staged_df = stage_entries(entries_df, scratch)
        loaded_df = get_loaded_rows(
            staged_df, scratch.stage(build_member_report(staged_df)), GEO
        )
        assert re.search(
            r"PartitionFilters: \[[^]]*= geo_events", final_plan(loaded_df)
        )

        entry_counts = entries_df.groupBy("feed").count().collect()
        assert len(entry_counts) > len(FEEDS)
        assert_rows(staged_df.groupBy("feed").count(), entry_counts)


def test_lookup_spanning_most_buckets_does_not_shuffle_stored_table(
    spark, warehouse, settings
):
    keyed_table = KeyedTable(
        warehouse, "t", "id bigint, n bigint", "id", merge_by_sum("n")
    )
    keyed_table.apply(spark.range(400_000).selectExpr("id", "1 AS n"), "large")
    settings({"spark.sql.adaptive.enabled": "false"})
    matched_df = keyed_table.matching(spark.range(399_000, 419_000))
    assert count_shuffled_rows(matched_df) < 3 * 20_000
    assert_rows(matched_df, [(key, 1) for key in range(399_000, 400_000)])


def test_incremental_load_shuffles_new_events_once(
    spark, warehouse, settings, monkeypatch
):
    views_df = spark.range(40_000).selectExpr(
        "string(id) AS event_id",
        "string(id div 1000) AS click_id",
        "TIMESTAMP_NTZ '2025-01-06' AS event_timestamp",
        "if(id % 1000 = 0, '/confirmation', '/product_a') AS page_url_path",
        "'mail' AS utm_source",
        "'promo' AS utm_campaign",
        "1L AS load_id",
        "id AS row_seq",
    )
    original_stage = Scratch.stage
    shuffled_row_counts = []

    def stage_spy(scratch: Scratch, df: DataFrame) -> DataFrame:
        shuffled_row_counts.append(count_shuffled_rows(df))
        return original_stage(scratch, df)

    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(Scratch, "stage", stage_spy)
    incremental.apply_new_loads(warehouse, Clickstream(lambda feed: views_df))
    assert 2 * 40_000 <= sum(shuffled_row_counts) < 2.1 * 40_000
    assert_rows(
        incremental.daily_campaign_purchases_table(warehouse).read(),
        [(date(2025, 1, 6), "mail", "promo", 39_960)],
    )


def test_aqe_skew_join_applies_to_lookup_join_but_not_plain_join(
    skewed, settings, final_plan
):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    counts_df = skewed.groupBy("key").count()
    assert "skew=true" in final_plan(lookup_join(skewed, counts_df, "key"))
    assert "skew=true" not in final_plan(skewed.join(counts_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_distributes_hot_key_and_matches_plain_join(skewed, how):
    counts_df = skewed.where("key % 20 = 0").groupBy("key").count()
    salted_df = salted_lookup_join(skewed, counts_df, "key", ["id"], how)
    assert max_partition_share(salted_df) < 0.25
    assert_rows(salted_df, skewed.join(counts_df, "key", how))


def test_running_aggregates_distribute_hot_key_with_identical_timestamps(skewed):
    running_totals_df = with_running_aggregates(
        skewed, "key", ["time", "id"], total=(F.sum, col("id"))
    )
    assert max_partition_share(running_totals_df.where("total >= 0")) < 0.25
