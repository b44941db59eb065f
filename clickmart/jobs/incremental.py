"""Incremental refresh of the daily campaign purchases mart.

The job keeps two state tables: the latest browser and location record per event, and row counts per click.
It reads only the rows of new loads from history, so history can safely be compacted at any time.

Deltas for all pending loads are computed together, each labeled with the `load_id` in which it takes effect.
Rows from the state tables have a null `load_id`, so they sort first.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    lag,
    lead,
    struct,
    to_date,
    when,
)

from clickmart.feeds import ARRIVAL_COLUMNS, BROWSER, DEVICE, LOCATION
from clickmart.functions.numbers import is_in_integers
from clickmart.functions.pages import is_confirmation, is_product
from clickmart.operators.joins import lookup_join
from clickmart.operators.sieve import split_by_bloom_filter
from clickmart.plans.clickstream import Clickstream
from clickmart.sources.folders import Scratch
from clickmart.sources.live import KeyedTable, merge_by_sum
from clickmart.sources.tables import StoredTable
from clickmart.sources.warehouse import Warehouse, load_tag, parse_load_tag

_GROUP_COLUMNS = ("event_date", "utm_source", "utm_campaign")
_GROUP_SCHEMA = "event_date date, utm_source string, utm_campaign string"
_SUM_ROW_COUNTS = merge_by_sum("row_cnt")
_SUM_PURCHASES = merge_by_sum("user_buy_cnt")


def daily_campaign_purchases_table(warehouse: Warehouse) -> StoredTable:
    """Return the date-partitioned table of purchases per day, source and campaign, for clicks with a device row."""
    schema = f"{_GROUP_SCHEMA}, user_buy_cnt bigint"
    return warehouse.table(
        "marts/daily_campaign_purchases", schema, partition_by="event_date"
    )


def get_last_applied_load(warehouse: Warehouse) -> int | None:
    """Return the ID of the last fully applied load, read from the table that each load writes last."""
    tag = _campaign_events_table(warehouse).table.last_tag()
    return parse_load_tag(tag) if tag else None


def apply_new_loads(
    warehouse: Warehouse, clickstream: Clickstream | None = None
) -> list[int]:
    """Apply the pending loads of `clickstream` to the mart in order, and return their IDs.

    Each load rewrites only the date partitions whose counts change. `clickstream` defaults to the warehouse's
    history. Run this only after a load has been written to all of its tables.
    """
    clickstream = clickstream or Clickstream(warehouse.read_history)
    last_load_id = get_last_applied_load(warehouse)
    unapplied = (
        clickstream
        if last_load_id is None
        else clickstream.where(col("load_id") > last_load_id)
    )
    pending_ids = unapplied.load_ids(BROWSER, LOCATION, DEVICE)
    if pending_ids:
        _apply_loads(
            warehouse,
            clickstream.where(is_in_integers("load_id", pending_ids)),
            pending_ids,
        )
    return pending_ids


def _apply_loads(
    warehouse: Warehouse, clickstream: Clickstream, load_ids: list[int]
) -> None:
    """Apply the loads, writing each table before those its deltas derive from so that a retry sees the same inputs."""
    mart = daily_campaign_purchases_table(warehouse)
    counts_table = _click_counts_table(warehouse)
    events_table = _campaign_events_table(warehouse)
    is_backlog = len(load_ids) > 1
    with Scratch(warehouse.spark) as scratch:
        stage_by_load = (
            partial(scratch.stage_partitioned, column="load_id")
            if is_backlog
            else scratch.stage
        )
        incoming_events = stage_by_load(
            _get_latest_event_parts(_union_event_parts(clickstream), "load_id")
        )
        existing_events = scratch.stage(events_table.matching(incoming_events))
        recurring_events = (
            scratch.stage(_find_recurring_events(existing_events, incoming_events))
            if is_backlog
            else existing_events
        )
        view_deltas = _compute_count_deltas(
            _build_event_versions(existing_events, incoming_events, recurring_events)
        )
        device_deltas = clickstream.history(DEVICE).selectExpr(
            "load_id", "click_id", "'device' AS kind", "1 AS row_cnt"
        )
        count_deltas = stage_by_load(
            _SUM_ROW_COUNTS(
                view_deltas.unionByName(device_deltas, allowMissingColumns=True)
            )
        )

        # An interrupted run may have applied a load to the mart and the counts table, but not to the events table.
        uncounted_load_ids = [
            load_id
            for load_id in load_ids
            if not counts_table.table.holds(load_tag(load_id))
        ]
        pending_deltas = count_deltas.where(
            is_in_integers("load_id", uncounted_load_ids)
        )
        purchase_deltas = stage_by_load(
            _compute_purchase_deltas(
                scratch.stage(counts_table.matching(pending_deltas)), pending_deltas
            )
        )
        affected_dates = dict(
            purchase_deltas.groupBy("load_id").agg(collect_set("event_date")).collect()
        )

        for load_id in load_ids:
            tag, dates = load_tag(load_id), affected_dates.get(load_id, [])
            updated = _SUM_PURCHASES(
                mart.read(dates).unionByName(_filter_by_load(purchase_deltas, load_id))
            )
            mart.replace_partitions(updated.hint("rebalance", "event_date"), dates, tag)
            counts_table.apply(_filter_by_load(count_deltas, load_id), tag)
            events_table.apply(_filter_by_load(incoming_events, load_id), tag)


def _filter_by_load(df: DataFrame, load_id: int) -> DataFrame:
    return df.where(col("load_id") == load_id).drop("load_id")


def _campaign_events_table(warehouse: Warehouse) -> KeyedTable:
    schema = (
        "event_id string, browser struct<load_id: bigint, row_seq: bigint, click_id: string, event_date: date>, "
        "location struct<load_id: bigint, row_seq: bigint, kind: string, utm_source: string, utm_campaign: string>"
    )
    return KeyedTable(
        warehouse,
        "derived/campaign_events",
        schema,
        "event_id",
        _get_latest_event_parts,
    )


def _click_counts_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of per-click counts: device rows, confirmations, and product views by day, source and campaign."""
    schema = f"click_id string, kind string, {_GROUP_SCHEMA}, row_cnt bigint"
    return KeyedTable(
        warehouse, "derived/campaign_tallies", schema, "click_id", _SUM_ROW_COUNTS
    )


def _union_event_parts(clickstream: Clickstream) -> DataFrame:
    kind = (
        when(is_product(), "product")
        .when(is_confirmation(), "confirmation")
        .alias("kind")
    )
    browser = struct(
        *ARRIVAL_COLUMNS, "click_id", to_date("event_timestamp").alias("event_date")
    ).alias("browser")
    location = struct(*ARRIVAL_COLUMNS, kind, "utm_source", "utm_campaign").alias(
        "location"
    )
    location_df = clickstream.history(LOCATION).select("load_id", "event_id", location)
    return (
        clickstream.history(BROWSER)
        .select("load_id", "event_id", browser)
        .unionByName(location_df, allowMissingColumns=True)
    )


def _get_latest_event_parts(halves: DataFrame, *by: str) -> DataFrame:
    return halves.groupBy(*by, "event_id").agg(
        F.max("browser").alias("browser"), F.max("location").alias("location")
    )


def _find_recurring_events(
    existing_events: DataFrame, incoming_events: DataFrame
) -> DataFrame:
    """Return the IDs of incoming events that are already stored or appear in multiple loads."""
    event_ids = existing_events.select("event_id").unionByName(
        incoming_events.select("event_id")
    )
    return event_ids.groupBy("event_id").count().where("count > 1").select("event_id")


def _build_event_versions(
    existing_events: DataFrame, incoming_events: DataFrame, recurring_events: DataFrame
) -> DataFrame:
    """Return each event's stored version and its version after each load, with the superseding load in `replaced_in`.

    An event has at most one row per load. Events that the Bloom filter rules out as recurring skip the shuffle.
    """
    maybe_recurring, new_events = split_by_bloom_filter(
        incoming_events, recurring_events, "event_id", recurring_events.count()
    )
    event_window = Window.partitionBy("event_id").orderBy("load_id")
    versions = existing_events.unionByName(
        maybe_recurring, allowMissingColumns=True
    ).select(
        "load_id",
        "event_id",
        F.max("browser").over(event_window).alias("browser"),
        F.max("location").over(event_window).alias("location"),
        lead("load_id").over(event_window).alias("replaced_in"),
    )
    return versions.unionByName(new_events, allowMissingColumns=True)


def _compute_count_deltas(versions: DataFrame) -> DataFrame:
    """Emit +1 for each page view in the load that adds it, and -1 in the load that supersedes it."""
    view_cols = (
        "browser.click_id",
        "browser.event_date",
        "location.kind",
        "location.utm_source",
        "location.utm_campaign",
    )
    deltas = versions.selectExpr(
        *view_cols, "stack(2, load_id, 1, replaced_in, -1) AS (load_id, row_cnt)"
    ).dropna()
    group_cols = [
        when(col("kind") == "product", col(name)).alias(name) for name in _GROUP_COLUMNS
    ]
    return deltas.select("load_id", "click_id", "kind", *group_cols, "row_cnt")


def _compute_purchase_deltas(
    existing_counts: DataFrame, count_deltas: DataFrame
) -> DataFrame:
    """Compute the net change in purchases per load for the affected clicks.

    A click's weight is its confirmation count, or 0 until it has a device row. Purchases are product views times
    weight, so each view delta is multiplied by each weight delta (`step`) and assigned to the later of their loads.
    """
    counts = existing_counts.unionByName(count_deltas, allowMissingColumns=True)
    kind = col("kind")
    click_window = Window.partitionBy("click_id").orderBy("load_id")
    confirm_cnt = F.sum(when(kind == "confirmation", col("row_cnt")).otherwise(0)).over(
        click_window
    )
    weight_deltas = (
        counts.where(kind != "product")  # at most two rows per click and load
        .withColumn(
            "weight",
            when(bool_or(kind == "device").over(click_window), confirm_cnt).otherwise(
                0
            ),
        )
        .withColumn("step", col("weight") - lag("weight", 1, 0).over(click_window))
        .where("step != 0")
        .selectExpr("click_id", "load_id AS step_load_id", "step")
    )
    product_views = lookup_join(
        counts.where(kind == "product"), weight_deltas, "click_id"
    )
    purchase_deltas = product_views.selectExpr(
        "greatest(load_id, step_load_id) AS load_id",
        *_GROUP_COLUMNS,
        "row_cnt * step AS user_buy_cnt",
    )
    return _SUM_PURCHASES(purchase_deltas.where("load_id IS NOT NULL"))
