"""Schema drift detection between incoming JSON and the fixed feed schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    map_keys,
    when,
)

from clickmart.feeds import FEEDS, FEED_NAMES
from clickmart.ingest.parsing import route_lines_to_feeds, with_json_object
from clickmart.session import materialize


def detect_field_drift(lines_df: DataFrame) -> DataFrame:
    """Count, per feed and top-level field, the JSON objects in which the field is populated, null or missing.

    The load ignores fields outside the schema and fills missing or null fields with their defaults.
    """
    known_feed_df = route_lines_to_feeds(lines_df).where(col("feed").isin(*FEED_NAMES))
    parsed_df = with_json_object(known_feed_df, "map<string, string>").where(
        col("fields").isNotNull()
    )

    # Append a null field name as a sentinel to count total lines in the same pass.
    field_names = array_append(
        array_distinct(map_keys("fields")), lit(None).cast("string")
    )
    is_null = col("fields")[col("field")].isNull()
    field_counts_df = materialize(
        parsed_df.withColumn("field", explode(field_names))
        .groupBy("feed", "field")
        .agg(count_if(~is_null).alias("value_cnt"), count_if(is_null).alias("null_cnt"))
    )
    line_counts_df = field_counts_df.where(col("field").isNull()).select(
        "feed", col("null_cnt").alias("line_cnt")
    )

    feed_columns = coalesce(
        *[when(col("feed") == feed.name, lit(feed.columns)) for feed in FEEDS]
    )
    schema_fields_df = line_counts_df.select(
        "feed", explode(feed_columns).alias("field"), lit(True).alias("in_schema")
    )
    return (
        schema_fields_df.join(
            field_counts_df.where(col("field").isNotNull()), ["feed", "field"], "full"
        )
        .fillna({"in_schema": False, "value_cnt": 0, "null_cnt": 0})
        .join(
            broadcast(line_counts_df), "feed"
        )  # Safe to broadcast: at most one row for each of the four feeds
        .withColumn("missing_cnt", col("line_cnt") - col("value_cnt") - col("null_cnt"))
        .drop("line_cnt")
    )
