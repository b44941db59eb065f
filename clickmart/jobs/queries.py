"""Entry points that run a warehouse job on a data directory and return results from the tables it wrote.

Each job uses `warehouse_dir`, or a new warehouse if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from clickmart.feeds import DEVICE
from clickmart.jobs import history, incremental, refresh, versions
from clickmart.plans.clickstream import Clickstream
from clickmart.plans.dashboard import chart_extracts
from clickmart.plans.quality import keyed_rows
from clickmart.sources.inputs import (
    batch_feed_reader,
    read_loads,
    read_input,
    require_superseded_rows,
)
from clickmart.sources.warehouse import Warehouse


def init_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize a warehouse from the first listed load, and return row and key counts per history table."""
    warehouse = Warehouse(spark, warehouse_dir)
    initial_loads = read_loads(spark, data_dir)[:1]
    if initial_loads:
        history.init_history(
            warehouse, batch_feed_reader(spark, data_dir), initial_loads[0]
        )
    growth = history.summarize_history_growth(warehouse, initial_loads).drop(
        "appended_cnt"
    )
    return growth.withColumnsRenamed(
        {"history_row_cnt": "row_cnt", "history_key_cnt": "key_cnt"}
    )


def append_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the listed loads to history in order, and return a summary of table growth."""
    warehouse = Warehouse(spark, warehouse_dir)
    loads = read_loads(spark, data_dir)
    if loads:
        history.append_history(warehouse, batch_feed_reader(spark, data_dir), *loads)
    return history.summarize_history_growth(warehouse, loads)


def compact_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import the input feeds as history, compact it, and return the row retained for each key."""
    warehouse = Warehouse(spark, warehouse_dir)
    history.import_history(warehouse, batch_feed_reader(spark, data_dir))
    return history.compact_history(warehouse)


def upsert_current_devices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the device snapshots in order, and return the current device and user for each click."""
    warehouse = Warehouse(spark, warehouse_dir)
    clickstream = Clickstream.from_folder(spark, data_dir)
    for load_id in clickstream.load_ids(DEVICE):
        versions.upsert_devices(warehouse, clickstream.delivered(DEVICE), load_id)
    return versions.current_devices_table(warehouse).read()


def validity_columns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the current rows of all feeds with validity columns, and return those columns per key."""
    clickstream = Clickstream.from_folder(spark, data_dir)
    load_runs = read_input(spark, data_dir, "load_runs")
    tables_by_feed = versions.store_valid_rows(
        clickstream, load_runs, Warehouse(spark, warehouse_dir)
    )
    return keyed_rows(tables_by_feed.get, "load_id", "dt_from", "dt_to", "is_active")


def device_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the SCD Type 2 history of each click's device record."""
    require_superseded_rows(spark, data_dir)
    clickstream = Clickstream.from_folder(spark, data_dir)
    load_runs = read_input(spark, data_dir, "load_runs")
    device_versions = versions.build_scd2_history(clickstream, DEVICE, load_runs)
    return Warehouse(spark, warehouse_dir).store(
        "derived/device_versions", device_versions
    )


def refresh_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all nine marts from the input history, and return each mart's row count and total."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh.refresh_marts(warehouse, Clickstream.from_folder(spark, data_dir))
    return refresh.compute_mart_totals(warehouse)


def dashboard_report_extracts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the marts, and extract the data points for the dashboard's eleven charts."""
    warehouse = Warehouse(spark, warehouse_dir)
    refresh.refresh_marts(warehouse, Clickstream.from_folder(spark, data_dir))
    return chart_extracts(refresh.read_published_marts(warehouse))


def incremental_campaign_refresh(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply new input loads to the daily campaign purchases mart one at a time, and return the mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    incremental.apply_new_loads(warehouse, Clickstream.from_folder(spark, data_dir))
    return incremental.daily_campaign_purchases_table(warehouse).read()
