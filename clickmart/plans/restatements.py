"""Restatements of previously published metrics caused by later loads.

A late-arriving confirmation turns earlier product views into purchases, and a correction can move an event to
another hour, click or page, so a load can affect any earlier date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, to_date, when

from clickmart.feeds import ARRIVAL_COLUMNS, BROWSER, LOCATION
from clickmart.functions.pages import is_confirmation, is_product
from clickmart.functions.times import hour_start
from clickmart.operators.changes import (
    join_changelogs,
    net_changes,
    states_to_changelog,
)
from clickmart.operators.relational import latest_by_key
from clickmart.plans.clickstream import Clickstream
from clickmart.session import materialize


def purchase_changes(
    clickstream: Clickstream, by: Sequence[str], base_load: int
) -> DataFrame:
    """Return the net change in purchase count (`weight`) per load, grouped by the `by` columns.

    Loads up to `base_load` are collapsed into `base_load`.
    `by` may include `dt_hour`, `event_date` and any column of the browser or location feed.
    """
    effective_load_id = greatest("load_id", lit(base_load).cast("bigint"))

    def build_changelog(history: DataFrame, required_column: str) -> DataFrame:
        columns = [
            required_column,
            *(
                name
                for name in by
                if name in history.columns and name != required_column
            ),
        ]
        states = latest_by_key(
            history.withColumn("as_of", effective_load_id),
            ["event_id", "as_of"],
            ARRIVAL_COLUMNS,
        )
        return states_to_changelog(
            states.withColumn("load_id", col("as_of")), "event_id", columns
        )

    events = clickstream.history(BROWSER).withColumns(
        {"dt_hour": hour_start(), "event_date": to_date("event_timestamp")}
    )
    page_changes = build_changelog(
        clickstream.history(LOCATION), "page_url_path"
    ).where(is_product() | is_confirmation())
    view_changes = materialize(
        join_changelogs(build_changelog(events, "click_id"), page_changes, "event_id")
    )

    confirmation_changes = net_changes(
        view_changes.where(is_confirmation()), "click_id"
    )
    return net_changes(
        join_changelogs(
            view_changes.where(is_product()),
            confirmation_changes,
            "click_id",
            spread_by=["event_id"],
        ),
        *by
    )


def purchase_restatements(clickstream: Clickstream) -> DataFrame:
    """Return the purchase counts per hour and product page that the latest load added, changed or removed."""
    latest_load_id = max(clickstream.load_ids(BROWSER, LOCATION), default=0)
    previous_weight = when(col("load_id") < latest_load_id, col("weight")).otherwise(0)
    return (
        purchase_changes(
            clickstream, ["dt_hour", "page_url_path"], base_load=latest_load_id - 1
        )
        .groupBy("dt_hour", "page_url_path")
        .agg(F.sum(previous_weight).alias("old_cnt"), F.sum("weight").alias("new_cnt"))
        .withColumn("delta", col("new_cnt") - col("old_cnt"))
        .where(col("delta") != 0)
    )
