"""Streaming job entry points. Each processes the available files in a data directory and returns its result table.

Calls that share a `warehouse_dir` read only new files. Without one, a job starts from scratch.
"""

from pyspark.sql import DataFrame, SparkSession

from clickmart.jobs.history import summarize_stored_loads
from clickmart.sources.inputs import stream_input, stream_feed_reader
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming import landing, traffic, views
from clickmart.streaming.batches import await_all


def stream_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the four feeds into history tables, and count the stored rows, keys and current rows of each load."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_all(
        *landing.start_history_ingest(warehouse, stream_feed_reader(spark, data_dir))
    )
    return summarize_stored_loads(warehouse)


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each new archive once, and return the ingested record keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_all(
        landing.start_archive_ingest(
            warehouse, stream_input(spark, data_dir, "bucket_objects")
        )
    )
    return landing.landed_keys(warehouse)


def stream_page_views(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join the browser and location streams into page views, regardless of which side arrives first."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_all(views.start_page_views(warehouse, stream_feed_reader(spark, data_dir)))
    return views.live_views(warehouse).read().drop("version")


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Incrementally update the hourly funnel, handling late data and corrections."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_all(views.start_hourly_funnel(warehouse, stream_feed_reader(spark, data_dir)))
    return views.live_funnel(warehouse).read().drop("view_cnt")


def stream_product_purchases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain purchase counts per product page, attributing purchases to views when the confirmation arrives."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_all(
        views.start_product_purchases(warehouse, stream_feed_reader(spark, data_dir))
    )
    return views.live_purchases(warehouse).read()


def stream_active_clicks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct events and clicks per browser in one-hour windows that slide every 15 minutes."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_all(
        traffic.start_active_clicks(warehouse, stream_feed_reader(spark, data_dir))
    )
    return traffic.live_activity(warehouse).read()


def stream_click_visits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize each click's events into visits with a 30-minute inactivity timeout."""
    warehouse = Warehouse(spark, warehouse_dir)
    await_all(
        traffic.start_click_visits(warehouse, stream_feed_reader(spark, data_dir))
    )
    return traffic.live_visits(warehouse).read()
