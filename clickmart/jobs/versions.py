"""Record versioning: validity columns, SCD Type 2 history and the current devices table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    to_date,
)

from clickmart.feeds import ARRIVAL_COLUMNS, DEVICE, FEEDS, Feed
from clickmart.operators.relational import latest_by_key
from clickmart.plans.clickstream import Clickstream
from clickmart.session import run_concurrently
from clickmart.sources.live import LiveTable
from clickmart.sources.warehouse import Warehouse, load_tag

# Sentinel end date for the current version of a record.
OPEN_END_DATE = date(2077, 1, 1)


def _load_dates(load_runs: DataFrame) -> DataFrame:
    return broadcast(
        load_runs.select("load_id", to_date("loaded_at").alias("dt_from"))
    )  # one row per load


def with_validity(rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Add validity columns to current rows. `dt_from` is the load date, or null if the load is not in `load_runs`."""
    joined_df = rows.join(_load_dates(load_runs), "load_id", "left")
    return joined_df.select(
        *rows.columns,
        "dt_from",
        lit(OPEN_END_DATE).alias("dt_to"),
        lit(1).alias("is_active"),
    )


def store_valid_rows(
    clickstream: Clickstream, load_runs: DataFrame, warehouse: Warehouse
) -> dict[Feed, DataFrame]:
    """Store each feed's current rows `with_validity` as `derived/valid_<feed>`, and return the stored tables."""

    def store_feed(feed: Feed) -> DataFrame:
        return warehouse.store(
            f"derived/valid_{feed.name}",
            with_validity(clickstream.latest(feed), load_runs),
        )

    return dict(zip(FEEDS, run_concurrently(warehouse.spark, store_feed, FEEDS)))


def build_scd2_history(
    clickstream: Clickstream, feed: Feed, load_runs: DataFrame
) -> DataFrame:
    """Build a feed's SCD Type 2 history, closing each version at the next load that changes the record.

    Loads missing from `load_runs` are ignored. Only the last row per key in each load is used, so a redelivered
    snapshot adds no version.
    """
    key_window = Window.partitionBy(feed.key).orderBy("load_id")
    attributes = struct(*feed.attributes)
    next_start = lead("dt_from").over(key_window)
    return (
        latest_by_key(clickstream.history(feed), [feed.key, "load_id"], ["row_seq"])
        .join(_load_dates(load_runs), "load_id")
        .withColumn(
            "is_change", ~attributes.eqNullSafe(lag(attributes).over(key_window))
        )
        .where("is_change")
        .select(
            feed.key,
            row_number().over(key_window).alias("version_no"),
            *feed.attributes,
            "load_id",
            "dt_from",
            coalesce(next_start, lit(OPEN_END_DATE)).alias("dt_to"),
            next_start.isNull().cast("int").alias("is_active"),
        )
    )


def current_devices_table(warehouse: Warehouse) -> LiveTable:
    """Return the table of each click's current device row and the load in which the click first appeared."""
    table = warehouse.table(
        "derived/current_devices", f"{DEVICE.raw_schema}, first_load_id bigint"
    )
    return LiveTable(table, _get_latest_devices)


def upsert_devices(warehouse: Warehouse, raw_devices: DataFrame, load_id: int) -> None:
    """Upsert one load's device rows into `current_devices_table`. Loads may arrive out of order or be replayed.

    A snapshot can update clicks of any age, so its rows are appended to avoid rewriting the table.
    """
    snapshot = DEVICE.normalize(raw_devices.where(col("load_id") == load_id))
    latest = _get_latest_devices(snapshot.withColumn("first_load_id", col("load_id")))
    current_devices_table(warehouse).apply(latest, load_tag(load_id))


def _get_latest_devices(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("click_id").agg(
        F.max(struct(*ARRIVAL_COLUMNS, *DEVICE.attributes)).alias("last"),
        F.min("first_load_id").alias("first_load_id"),
    )
    return merged.select(
        "click_id",
        *[f"last.{name}" for name in (*DEVICE.attributes, *ARRIVAL_COLUMNS)],
        "first_load_id",
    )
