"""Live traffic metrics from the browser stream. Redelivered rows count once, and corrections never retract counts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    posexplode,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from clickmart.feeds import BROWSER
from clickmart.functions.times import period_index, period_start
from clickmart.operators.sequences import merge_intervals
from clickmart.sources.inputs import FeedReader
from clickmart.sources.live import LiveTable, merge_by_sum
from clickmart.sources.warehouse import Warehouse
from clickmart.streaming.batches import (
    deduplicate_stream,
    only_in_this_batch,
    start_stateful_foreach_batch,
    with_batch_timestamp,
)

WINDOW_LENGTH = timedelta(hours=1)
WINDOW_SLIDE = timedelta(minutes=15)
MAX_IDLE = timedelta(minutes=30)

_WINDOWS_PER_ENTRY = 12


def live_activity(warehouse: Warehouse) -> LiveTable:
    """Return the table of exact distinct event and click counts per sliding window and browser."""
    schema = "window_start timestamp_ntz, browser_name string, event_cnt bigint, click_cnt bigint"
    table = warehouse.table("live/active_clicks", schema)
    return LiveTable(table, merge_by_sum("event_cnt", "click_cnt"), batches_per_fold=1)


def start_active_clicks(
    warehouse: Warehouse, streams: FeedReader, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `live_activity`.

    An id increments a window's count when it first appears in that window. State is keyed by id to spread it across
    all tasks. Keeping a set of ids per window would cause skew, sending the top browser's entire hour to one task.
    """
    activity = live_activity(warehouse)
    ids_df = _read_hits(streams).unpivot(
        ["browser_name", "event_timestamp"], ["event_id", "click_id"], "kind", "id"
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        counts = [
            count_if(col("kind") == f"{kind}_id").alias(f"{kind}_cnt")
            for kind in ("event", "click")
        ]
        activity.apply(
            batch_df.groupBy("window_start", "browser_name").agg(*counts), tag
        )

    return start_stateful_foreach_batch(
        _deduplicate_window_ids(ids_df),
        write_batch,
        warehouse.checkpoint("active_clicks"),
        every,
    )


def _deduplicate_window_ids(ids_df: DataFrame) -> DataFrame:
    """Deduplicate ids per window, like `deduplicate_stream` but with consecutive windows sharing a state entry.

    Each hit falls in four windows, so sharing usually reduces four state store lookups to one.
    """
    last_window = col("newest")
    first_window = col("newest") - (WINDOW_LENGTH // WINDOW_SLIDE - 1)
    base_windows = sequence(
        first_window - first_window % _WINDOWS_PER_ENTRY,
        last_window,
        lit(_WINDOWS_PER_ENTRY),
    )
    in_window_flags = [
        (col("base") + offset).between(first_window, last_window)
        for offset in range(_WINDOWS_PER_ENTRY)
    ]
    return (
        with_batch_timestamp(ids_df)
        .withColumn("newest", period_index(col("event_timestamp"), WINDOW_SLIDE))
        .withColumn("base", explode(base_windows))
        .groupBy("browser_name", "kind", "id", "base")
        .agg(array(*map(only_in_this_batch, in_window_flags)).alias("are_new"))
        .select(
            "browser_name",
            "kind",
            "base",
            posexplode("are_new").alias("offset", "is_new"),
        )
        .where("is_new")
        .withColumn(
            "window_start", period_start(col("base") + col("offset"), WINDOW_SLIDE)
        )
        .select("window_start", "browser_name", "kind")
    )


def live_visits(warehouse: Warehouse) -> LiveTable:
    """Return the table of visits per click. A visit is a sequence of hits with no gap longer than `MAX_IDLE`."""
    schema = "click_id string, started_at timestamp_ntz, ended_at timestamp_ntz, hit_cnt bigint"
    return LiveTable(warehouse.table("live/click_visits", schema), _merge_visits)


def start_click_visits(
    warehouse: Warehouse, streams: FeedReader, every: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `live_visits`.

    Each batch sessionizes its own new hits, and compaction merges those visits with any that they extend or bridge.
    Spark's session windows would either drop late hits or emit all visits in every batch, and would send all of a
    click's hits to one task.
    """
    visits = live_visits(warehouse)
    hits_df = deduplicate_stream(
        _read_hits(streams).select("click_id", "event_id", "event_timestamp")
    )

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        event_time = col("event_timestamp")
        visits.apply(
            _merge_visits(
                batch_df.withColumns(
                    {
                        "started_at": event_time,
                        "ended_at": event_time,
                        "hit_cnt": lit(1),
                    }
                )
            ),
            tag,
        )

    return start_stateful_foreach_batch(
        hits_df, write_batch, warehouse.checkpoint("click_visits"), every
    )


def _read_hits(streams: FeedReader) -> DataFrame:
    return BROWSER.normalize(streams(BROWSER).where(col("event_timestamp").isNotNull()))


def _merge_visits(spans: DataFrame) -> DataFrame:
    return merge_intervals(spans, "click_id", MAX_IDLE)
