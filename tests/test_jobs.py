"""Tests for warehouse job outputs and failure recovery."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickmart.feeds import BROWSER, DEVICE, FEEDS, LOCATION
from clickmart.jobs import history, incremental, queries, refresh, versions
from clickmart.plans import queries as reports
from clickmart.plans.clickstream import Clickstream
from clickmart.plans.marts import MARTS, count_purchases
from clickmart.sources.inputs import batch_feed_reader
from clickmart.sources.tables import StoredTable
from clickmart.sources.warehouse import Load, parse_load_tag
from tests.compare import assert_matches_sql, assert_rows, select
from tests.reads import CountingFeedReader
from tests.shops import Shop, at, make_golden_shop, uid
from tests.stops import stopped_at


def test_init_creates_all_layers_and_fails_on_rerun(spark, golden_dir, warehouse):
    queries.init_history(spark, golden_dir, warehouse.root)

    for feed in FEEDS:
        assert_rows(
            warehouse.read_history(feed).drop("insert_time"), warehouse.read_raw(feed)
        )
    for mart in MARTS.values():
        table = mart.table(warehouse)
        parquet_df = spark.read.parquet(*table.live_folders())
        assert parquet_df.schema == table.schema and parquet_df.isEmpty()
    with pytest.raises(FileExistsError):
        queries.init_history(spark, golden_dir, warehouse.root)


@pytest.mark.parametrize(
    ("name", "table", "tag"),
    [
        ("append_history", "history/device_events", "load-3"),
        ("upsert_current_devices", "derived/current_devices", "load-5"),
        ("incremental_campaign_refresh", "marts/daily_campaign_purchases", "load-5"),
        ("incremental_campaign_refresh", "derived/campaign_events", "load-3"),
        ("device_version_history", "derived/device_versions", ""),
    ],
)
def test_job_resumes_after_failure_and_is_idempotent(
    spark, messy_dir, warehouse, name, table, tag
):
    job = getattr(queries, name)
    with stopped_at(table, tag):
        job(spark, messy_dir, warehouse.root)
    for _ in range(2):
        assert_matches_sql(job(spark, messy_dir, warehouse.root), name, messy_dir)


def test_multi_load_append_scans_once_and_writes_each_load_separately(
    spark, messy_dir, warehouse
):
    # Load 5 is omitted, load 3 is passed twice and load 11 is empty. The data includes null keys and duplicates.
    loads = [
        Load(load_id, at(f"{day} 08:00:00.9"))
        for day, load_id in enumerate((2, 3, 3, 10, 11), 20)
    ]
    timestamps = {
        2: at("20 08:00"),
        3: at("21 08:00"),
        10: at("23 08:00"),
        11: at("24 08:00"),
    }
    reader = CountingFeedReader(spark, messy_dir)
    for _ in range(2):
        history.append_history(warehouse, reader, *loads)

    for feed in FEEDS:
        table, raw_rows = (
            warehouse.history(feed),
            batch_feed_reader(spark, messy_dir)(feed).collect(),
        )
        assert reader.passes(feed) == 1
        assert [parse_load_tag(write.tag) for write in table.live_writes()] == list(
            timestamps
        )
        for (load_id, timestamp), folder in zip(
            timestamps.items(), table.live_folders()
        ):
            assert_rows(
                spark.read.parquet(folder),
                [(*row, timestamp) for row in raw_rows if row.load_id == load_id],
            )


def test_compaction_keeps_latest_rows_intact_and_recovers_from_failure(
    spark, messy_dir, warehouse
):
    clickstream = Clickstream.from_folder(spark, messy_dir)
    history.import_history(warehouse, clickstream.delivered)
    with stopped_at("history/browser_events"):
        history.compact_history(warehouse)
    assert_rows(
        warehouse.read_history(BROWSER).drop("insert_time"),
        clickstream.delivered(BROWSER),
    )

    history.compact_history(warehouse)
    for feed in FEEDS:
        assert_rows(
            warehouse.read_history(feed).drop("insert_time"), clickstream.latest(feed)
        )
    assert history.compact_history(warehouse).agg(F.sum("dropped_cnt")).first()[0] == 0


def test_daily_mart_is_correct_with_compaction_before_each_update(
    spark, messy_dir, warehouse
):
    clickstream = Clickstream.from_folder(spark, messy_dir)
    group_cols = ("event_date", "utm_source", "utm_campaign")
    for load_id in clickstream.load_ids(*FEEDS):
        history.append_history(
            warehouse, clickstream.delivered, Load(load_id, at("20 08:00"))
        )
        history.compact_history(warehouse)
        incremental.apply_new_loads(warehouse)
        purchases = clickstream.where(col("load_id") <= load_id).purchases(
            *group_cols, joined=[DEVICE]
        )
        assert_rows(
            incremental.daily_campaign_purchases_table(warehouse).read(),
            count_purchases(purchases, *group_cols),
        )

    for report in (
        reports.purchase_restatements,
        reports.load_change_report,
        reports.late_arrival_report,
    ):
        with pytest.raises(ValueError, match="compacted"):
            report(spark, warehouse.root)


def test_backlog_is_read_in_bulk_and_published_per_load(
    spark, messy_dir, warehouse, monkeypatch
):
    clickstream = Clickstream.from_folder(spark, messy_dir)
    group_cols = ("event_date", "utm_source", "utm_campaign")
    original_replace_partitions = StoredTable.replace_partitions
    published = {}

    def replace_and_record(mart: StoredTable, rows, dates, tag: str) -> None:
        original_replace_partitions(mart, rows, dates, tag)
        published[parse_load_tag(tag)] = set(dates), mart.read().collect()

    monkeypatch.setattr(StoredTable, "replace_partitions", replace_and_record)
    reader = CountingFeedReader(spark, messy_dir)
    assert incremental.apply_new_loads(
        warehouse, clickstream.where(col("load_id") == 2)
    ) == [2]
    assert incremental.apply_new_loads(warehouse, Clickstream(reader)) == [3, 5, 10]
    assert list(published) == [2, 3, 5, 10]

    previous_rows = []
    for load_id, (overwritten_dates, current_rows) in published.items():
        purchases = clickstream.where(col("load_id") <= load_id).purchases(
            *group_cols, joined=[DEVICE]
        )
        assert_rows(current_rows, count_purchases(purchases, *group_cols))
        assert overwritten_dates == {
            row.event_date for row in set(previous_rows) ^ set(current_rows)
        }
        previous_rows = current_rows
    assert [reader.passes(feed) for feed in FEEDS] == [
        2,
        2,
        2,
        0,
    ]  # One scan for the load IDs, one for the rows


def test_backlog_handles_null_keys_duplicates_and_loads_without_views(
    opened, warehouse
):
    shop = Shop()
    shop.add(BROWSER, 1)
    shop.add(LOCATION, 2, page_url_path="/product_a")
    shop.add(LOCATION, 2, event_id=uid(1), page_url_path="/confirmation")
    shop.tables[BROWSER.name].append(shop.add(BROWSER, 2, event_id=uid(1)))
    shop.add(DEVICE, 3)
    shop.add(BROWSER, 4, event_id=uid(1))
    assert incremental.apply_new_loads(warehouse, opened(shop)) == [1, 2, 3, 4]
    assert_rows(
        incremental.daily_campaign_purchases_table(warehouse).read(),
        [(date(1970, 1, 1), "", "", 1)],
    )


def test_import_history_skips_duplicate_imports(
    spark, golden_dir, messy_dir, warehouse
):
    golden = batch_feed_reader(spark, golden_dir)
    messy = batch_feed_reader(spark, messy_dir)
    for reader in (golden, messy, golden):
        history.import_history(warehouse, reader)
    assert_rows(
        warehouse.read_history(BROWSER).drop("insert_time"),
        golden(BROWSER).union(messy(BROWSER)),
    )


def test_validity_tables_contain_complete_current_rows(spark, messy_dir, warehouse):
    queries.validity_columns(spark, messy_dir, warehouse.root)
    for feed in FEEDS:
        actual_df = warehouse.table(
            f"derived/valid_{feed.name}", f"{feed.schema}, is_active int"
        ).read()
        current_view = f"current_{feed.name.removesuffix('_events')}"
        assert_rows(
            actual_df,
            select(
                messy_dir, f"SELECT {', '.join(feed.columns)}, 1 FROM {current_view}"
            ),
        )


def test_device_upsert_is_independent_of_load_order(spark, messy_dir, warehouse):
    for load_id in (5, 10, 2, 10, 3):
        versions.upsert_devices(
            warehouse, batch_feed_reader(spark, messy_dir)(DEVICE), load_id
        )
    assert_matches_sql(
        versions.current_devices_table(warehouse).read(),
        "upsert_current_devices",
        messy_dir,
    )


def test_failed_mart_build_leaves_all_marts_unchanged(
    spark, golden_dir, warehouse, monkeypatch
):
    def buyer_profile(clickstream: Clickstream):
        raise MemoryError

    monkeypatch.setitem(
        MARTS, "buyer_profile", replace(MARTS["buyer_profile"], build=buyer_profile)
    )
    with pytest.raises(MemoryError):
        refresh.refresh_marts(
            warehouse,
            Clickstream.from_folder(spark, golden_dir),
            ["hourly_funnel", "buyer_profile"],
        )
    assert not MARTS["hourly_funnel"].table(warehouse).exists()


def test_refresh_without_history_publishes_nothing(warehouse):
    with pytest.raises(FileNotFoundError):
        refresh.refresh_marts(warehouse)
    assert not Path(warehouse.root).exists()


def test_load_overwrites_only_changed_date_partitions(opened, warehouse):
    shop = make_golden_shop()
    mart = incremental.daily_campaign_purchases_table(warehouse)
    assert incremental.apply_new_loads(warehouse, opened(shop)) == [1]
    original_partition_dirs = mart.live_folders([date(2025, 1, 6)])

    shop.view(
        2, 1, at("06 10:10"), "/product_a", source="search", campaign="spring", load=2
    )
    shop.add(
        BROWSER, 2, event_id=uid(11), click_id=uid(3), event_timestamp=at("08 09:00")
    )
    assert incremental.apply_new_loads(warehouse, opened(shop)) == [2]

    assert mart.live_folders([date(2025, 1, 6)]) == original_partition_dirs
    expected = [
        (6, "mail", "promo", 4),
        (6, "search", "spring", 2),
        (8, "search", "spring", 1),
    ]
    assert_rows(mart.read(), [(date(2025, 1, day), *rest) for day, *rest in expected])
    assert incremental.apply_new_loads(warehouse, opened(shop)) == []


def test_late_arriving_device_row_backfills_daily_mart(opened, warehouse):
    shop = make_golden_shop()
    incremental.apply_new_loads(warehouse, opened(shop))
    shop.add(DEVICE, 2, click_id=uid(5))
    incremental.apply_new_loads(warehouse, opened(shop))
    assert (
        date(2025, 1, 6),
        "ads",
        "brand",
        1,
    ) in incremental.daily_campaign_purchases_table(warehouse).read().collect()
