"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from unittest.mock import patch

import pytest

from clickmart.feeds import BROWSER, FEEDS, LOCATION
from clickmart.ingest.snapshot import load_raw_snapshot
from clickmart.sources.bucket import Bucket
from clickmart.sources.inputs import batch_feed_reader, stream_feed_reader
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming import landing, queries, views
from clickmart.streaming.batches import await_all, start_stateful_foreach_batch
from tests.compare import assert_matches_sql, assert_rows
from tests.exports import make_messy_bucket, read_members, write_bucket, make_zip
from tests.shops import Shop, at, make_golden_shop, make_messy_shop, uid, write_table
from tests.stops import stopped_at


def run_with_interruption(spark, query, landing_dir, warehouse, table):
    """Ingest the messy dataset in three parts, interrupting the job while it writes the second to `table`."""
    shop = make_messy_shop(seed=2)
    query(spark, shop.land(landing_dir, 0, 3), warehouse.root)
    with stopped_at(table):
        query(spark, shop.land(landing_dir, 1, 3), warehouse.root)
    return query(spark, shop.land(landing_dir, 2, 3), warehouse.root)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_history", "history/geo_events"),
        ("stream_page_views", "live/page_views"),
        ("stream_hourly_funnel", "live/hourly_funnel"),
        ("stream_hourly_funnel", "live/hourly_funnel_views"),
        ("stream_product_purchases", "live/product_purchases_tallies"),
        ("stream_product_purchases", "live/product_purchases_views"),
        ("stream_active_clicks", "live/active_clicks"),
        ("stream_click_visits", "live/click_visits"),
    ],
)
def test_stream_resumes_after_interruption(spark, tmp_path, warehouse, name, table):
    result_df = run_with_interruption(
        spark, getattr(queries, name), tmp_path / "landing", warehouse, table
    )
    assert_matches_sql(result_df, name, str(tmp_path / "landing"))


@pytest.mark.parametrize("job", ["active_clicks", "click_visits", "hourly_funnel"])
def test_replay_of_written_but_unacknowledged_batch_is_idempotent(
    spark, tmp_path, warehouse, job
):
    name = f"stream_{job}"
    shop = make_messy_shop(seed=3)
    table = "live/hourly_funnel_views" if job == "hourly_funnel" else f"live/{job}"
    with stopped_at(table, after_marker=True):
        getattr(queries, name)(spark, shop.land(tmp_path, 0, 2), warehouse.root)
    assert_matches_sql(
        getattr(queries, name)(spark, shop.land(tmp_path, 1, 2), warehouse.root),
        name,
        str(tmp_path),
    )


def test_archives_are_ingested_exactly_once(spark, tmp_path, warehouse):
    result_df = run_with_interruption(
        spark,
        queries.stream_archive_ingest,
        tmp_path / "landing",
        warehouse,
        "landed/geo_events",
    )

    members = list(read_members(make_messy_bucket()))
    lines = [
        (m.feed, (m.object_key, m.member_no, line_no), row)
        for m in members
        for line_no, row in m.rows.items()
    ]
    positions_by_key = {}
    for feed, position, row in lines:
        positions_by_key.setdefault((feed, row[0]), []).append(position)
    assert_rows(
        result_df,
        [
            (*key, len(positions), *max(positions))
            for key, positions in positions_by_key.items()
        ],
    )
    for feed in FEEDS:
        expected = [
            (*position, *row) for name, position, row in lines if name == feed.name
        ]
        assert_rows(landing.landed_rows(warehouse, feed).read(), expected)
    report_df = (
        landing.landing_report(warehouse)
        .read()
        .select("object_key", "member_no", "status")
    )
    assert_rows(report_df, [(m.object_key, m.member_no, m.status) for m in members])


def test_batch_readers_see_streamed_history(spark, golden_dir, warehouse):
    queries.stream_history(spark, golden_dir, warehouse.root)
    for feed in FEEDS:
        history_df = warehouse.read_history(feed).dropna(subset="insert_time")
        assert_rows(
            history_df.drop("insert_time"), batch_feed_reader(spark, golden_dir)(feed)
        )


def test_running_stream_keeps_mart_up_to_date(spark, tmp_path, warehouse):
    shop = make_golden_shop()
    original_conf = spark.conf.getAll
    feed_reader = stream_feed_reader(spark, shop.land(tmp_path, 0, 2))
    query = views.start_hourly_funnel(warehouse, feed_reader, every="1 second")
    try:
        query.processAllAvailable()
        assert_matches_sql(
            views.live_funnel(warehouse).read().drop("view_cnt"),
            "hourly_funnel",
            str(tmp_path),
        )
        shop.land(tmp_path, 1, 2)
        query.processAllAvailable()
        assert_matches_sql(
            views.live_funnel(warehouse).read().drop("view_cnt"),
            "hourly_funnel",
            str(tmp_path),
        )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_missing_source_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.stream_hourly_funnel(spark, str(tmp_path / "mistyped"))


def test_watch_bucket_report_matches_snapshot_load(spark, tmp_path, warehouse):
    initial_objects = {
        "_late/geo_events.jsonl.zip": make_zip("{}"),
        "empty.zip": b"",
        "notes.txt": b"no archive",
    }
    new_objects = {
        ".hidden/geo_events.jsonl.zip": make_zip("{}", "{"),
        "a/geo_events.jsonl.zip": make_zip("{}"),
    }
    bucket = Bucket.at(write_bucket(tmp_path / "bucket", initial_objects))
    with stopped_at("audit/landing_report"):
        landing.ingest_new_archives(warehouse, bucket)
    write_bucket(tmp_path / "bucket", new_objects)
    query = landing.watch_bucket(warehouse, bucket, every="1 hour", files_per_batch=1)
    while not (query.awaitTermination(1) or query.lastProgress):
        pass
    query.stop()

    assert_rows(
        landing.landing_report(warehouse).read(),
        load_raw_snapshot(spark, bucket, warehouse.root),
    )
    assert [row.row_cnt for row in landing.landed_keys(warehouse).collect()] == [3]


def test_restart_with_different_checkpoint_raises(
    spark, golden_dir, tmp_path, warehouse
):
    queries.stream_history(spark, golden_dir, warehouse.root)
    with patch.object(Warehouse, "checkpoint", lambda _, name: str(tmp_path / name)):
        with pytest.raises(Exception, match="another checkpoint"):
            queries.stream_history(spark, golden_dir, warehouse.root)


def test_only_updated_views_require_lookup(spark, tmp_path):
    shop, batches = Shop(), []

    def write_and_process_feeds() -> None:
        for feed in (BROWSER, LOCATION):
            write_table(
                tmp_path / f"{feed.name}.parquet/{len(batches)}.parquet",
                feed.name,
                shop.tables[feed.name],
            )
        updates_df = views.view_updates(
            stream_feed_reader(spark, str(tmp_path))
        ).select("event_id", "is_new")
        await_all(
            start_stateful_foreach_batch(
                updates_df,
                lambda batch_df, _: batches.append(batch_df.collect()),
                f"{tmp_path}/state",
            )
        )

    for event in (1, 2):
        shop.view(event, 1, at("06 10:00"), "/home")
    shop.add(BROWSER, event_id=uid(3))
    write_and_process_feeds()
    for event, path in ((1, "/home"), (2, "/cart"), (3, "/home")):
        shop.add(LOCATION, event_id=uid(event), page_url_path=path)
    write_and_process_feeds()
    assert list(map(sorted, batches)) == [
        [(uid(1), True), (uid(2), True)],
        [(uid(2), False), (uid(3), True)],
    ]
