"""Test sketch error bounds and row fingerprints against exact results."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from clickmart.feeds import BROWSER, DEVICE, GEO, LOCATION, ZERO_UUID
from clickmart.plans import quality, queries, sketches
from clickmart.plans.clickstream import Clickstream
from clickmart.sql_definitions import sql_definition
from tests.compare import select
from tests.shops import Shop

VISITS = "views JOIN current_device USING (click_id)"


@pytest.fixture(params=["messy_dir", "large_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_user_shares_within_tolerance(spark, data_dir):
    statement = f"SELECT utm_source, count(DISTINCT user_custom_id) FROM {VISITS} GROUP BY ROLLUP (utm_source)"
    exact_counts = dict(select(data_dir, statement))
    total = exact_counts.pop(None)
    rows = queries.approx_user_share_by_source(spark, data_dir).collect()
    assert {row.utm_source: row.user_cnt for row in rows} == {
        source: approx_count(count) for source, count in exact_counts.items()
    }
    for row in rows:
        assert row.user_total_cnt == approx_count(total)
        assert 0 < row.share == row.user_cnt / row.user_total_cnt <= 1


def test_approx_reach_within_tolerance(spark, data_dir):
    expected = {
        (grain, start, source): (views, approx_count(users))
        for grain in ("day", "week", "month")
        for start, source, views, users in select(
            data_dir,
            f"SELECT CAST(date_trunc('{grain}', event_date) AS DATE), utm_source, count(*), "
            f"count(DISTINCT user_custom_id) FROM {VISITS} GROUP BY ALL",
        )
    }
    assert {
        row[:3]: row[3:]
        for row in queries.approx_reach_rollup(spark, data_dir).collect()
    } == expected


def test_approx_source_overlap_within_tolerance(spark, data_dir):
    source_users = select(
        data_dir,
        f"SELECT utm_source, list(DISTINCT user_custom_id) FROM {VISITS} GROUP BY ALL",
    )
    audiences = {source: set(users) for source, users in source_users}
    rows = queries.approx_source_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_intersection in rows:
        exact_union = len(audiences[a] | audiences[b])
        exact_intersection = len(audiences[a] & audiences[b])
        assert approx_union == approx_count(exact_union)
        assert 0 <= approx_intersection <= approx_union and abs(
            approx_intersection - exact_intersection
        ) <= max(0.05 * exact_union, 2)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    """Sources 0 and 1 each have 200,000 users, with an overlap of 100,000."""
    events_df = spark.range(400_000).selectExpr(
        "string(id) AS event_id",
        "string(id) AS click_id",
        "string(id div 200000) AS utm_source",
        "string(id - id div 200000 * 100000) AS user_custom_id",
    )
    schemas = {
        feed: spark.createDataFrame([], feed.raw_schema).schema
        for feed in (BROWSER, LOCATION, DEVICE)
    }
    clickstream = Clickstream(lambda feed: events_df.to(schemas[feed]))
    assert sketches.approx_source_overlap(clickstream).collect() == [
        ("0", "1", approx_count(300_000), approx_count(100_000))
    ]
    shares_df = sketches.approx_user_share_by_source(clickstream).select(
        "user_cnt", "user_total_cnt"
    )
    assert shares_df.collect() == [(approx_count(200_000), approx_count(300_000))] * 2


def test_approx_frequent_urls_within_tolerance(spark, data_dir):
    exact_counts = dict(
        select(data_dir, "SELECT page_url, count(*) FROM current_location GROUP BY ALL")
    )
    total = sum(exact_counts.values())
    rows = queries.approx_frequent_urls(spark, data_dir).collect()
    assert {url for url, count in exact_counts.items() if count >= 0.002 * total} <= {
        row.page_url for row in rows
    }
    for url, estimate, total_cnt in rows:
        assert (
            exact_counts[url] >= 0.001 * total
            and abs(estimate - exact_counts[url]) <= 0.001 * total
            and total_cnt == total
        )


def test_approx_time_to_purchase_within_tolerance(spark, data_dir):
    durations_by_device = dict(
        select(
            data_dir,
            "SELECT device_type, list_sort(list((epoch_us(confirmed_at) - epoch_us(started_at)) // 1000000)) "
            "FROM clicks JOIN current_device USING (click_id) WHERE converted GROUP BY ALL",
        )
    )
    rows = queries.approx_time_to_purchase(spark, data_dir).collect()
    assert {row.device_type: row.click_cnt for row in rows} == {
        device: len(durations) for device, durations in durations_by_device.items()
    }
    for device, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low, high = (
                durations_by_device[device][
                    math.ceil(count * (quantile + rank_error)) - 1
                ]
                for rank_error in (-0.005, 0.005)
            )
            assert low <= estimate <= high


def test_fingerprints_match_iff_rows_are_equal(spark, data_dir):
    statement = f", {sql_definition('keyed_rows')} SELECT feed, load_id, row_seq, record_key, state FROM keyed_rows"
    states = {row[:4]: row[4] for row in select(data_dir, statement)}
    hashes = queries.row_fingerprints(spark, data_dir).collect()
    assert sorted(row[:4] for row in hashes) == sorted(states)
    state_hash_pairs = {(states[row[:4]], row.row_hash) for row in hashes}
    assert (
        len(state_hash_pairs)
        == len(set(states.values()))
        == len({row.row_hash for row in hashes})
    )


def test_fingerprints_respect_column_boundaries_and_treat_nulls_as_defaults(opened):
    shop = Shop()
    for country, timezone in [
        ("ab", ""),
        ("a", "b"),
        ("b", "a"),
        ("", "ab"),
        ("A", "b"),
        ("é", ""),
        ("é", ""),
        ("", ""),
    ]:
        shop.add(GEO, click_id=ZERO_UUID, geo_country=country, geo_timezone=timezone)
    shop.add(GEO, load=2)
    assert quality.row_fingerprints(opened(shop)).agg(
        F.count("*"), count_distinct("row_hash")
    ).first() == (9, 8)
