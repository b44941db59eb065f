"""Reports by visitor location and local time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    count_if,
    expr,
    hour,
    lit,
    weekday,
    when,
)

from clickmart.feeds import GEO
from clickmart.functions.numbers import sum_columns
from clickmart.functions.text import floor_coordinate
from clickmart.plans.clickstream import Clickstream, aggregate_click_activity

# IANA time zone names missing from Java's available zone IDs, mapped to equivalents that Java accepts.
_ZONE_ALIASES = {
    "EST": "-05:00",
    "GMT+0": "UTC",
    "GMT-0": "UTC",
    "HST": "-10:00",
    "MST": "-07:00",
    "ROC": "Asia/Taipei",
}


def purchases_by_local_hour(clickstream: Clickstream) -> DataFrame:
    """Count purchases by the visitor's local weekday (Monday is 1) and hour. Both are null for unknown time zones."""
    purchases = clickstream.purchased_views(joined=[GEO])
    zone = _resolve_iana_zone(purchases.sparkSession, "geo_timezone")
    return (
        purchases.withColumn(
            "local_time", convert_timezone(lit("UTC"), zone, "event_timestamp")
        )
        .groupBy(
            (weekday("local_time") + 1).alias("local_weekday"),
            hour("local_time").alias("local_hour"),
        )
        .agg(*sum_columns("purchase_cnt"))
    )


def conversion_map_grid(clickstream: Clickstream) -> DataFrame:
    """Count clicks and converted clicks per one-degree grid cell. Invalid coordinates are grouped in a null cell."""
    latitude = floor_coordinate(col("geo_latitude"), 90)
    longitude = floor_coordinate(col("geo_longitude"), 180)
    has_coordinates = col("lat").isNotNull() & col("lon").isNotNull()
    return (
        aggregate_click_activity(clickstream.views)
        .join(clickstream.current(GEO), "click_id")
        .withColumns({"lat": latitude, "lon": longitude})
        .groupBy(
            when(has_coordinates, col("lat")).alias("lat_cell"),
            when(has_coordinates, col("lon")).alias("lon_cell"),
        )
        .agg(
            count("*").alias("click_cnt"),
            count_if(col("confirm_page") > 0).alias("converted_cnt"),
        )
    )


def _resolve_iana_zone(spark: SparkSession, column: str) -> Column:
    """Return the time zone ID if `column` exactly matches an IANA name, otherwise null.

    Spark fails on unknown zones, and would accept non-IANA values such as `PST` or `UTC+3`.
    """
    java = spark._jvm.java
    available_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zone_literals = ", ".join(
        f"'{name}'" for name in available_zones if not name.startswith("SystemV/")
    )
    alias_clauses = " ".join(
        f"WHEN {column} = '{name}' THEN '{equivalent}'"
        for name, equivalent in _ZONE_ALIASES.items()
    )
    return expr(
        f"CASE WHEN {column} IN ({zone_literals}) THEN {column} {alias_clauses} END"
    )
