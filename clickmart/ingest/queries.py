"""Ingestion steps exposed as queries over a data directory. See `clickmart.sources.inputs` for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmart.feeds import BROWSER, DEVICE, GEO, LOCATION
from clickmart.ingest.drift import detect_field_drift
from clickmart.ingest.parsing import parse_feed, get_rejected_lines
from clickmart.operators.joins import lookup_join
from clickmart.sources.archives import (
    LINE_KEY,
    MEMBER_KEY,
    is_member_header,
    unpack_objects,
)
from clickmart.sources.inputs import read_input
from clickmart.sources.warehouse import Warehouse


def archive_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """The numbered lines of every archive. What cannot be read is listed in `audit/unreadable_members`."""
    warehouse = Warehouse(spark, warehouse_dir)
    entries_df = warehouse.store(
        "derived/archive_entries",
        unpack_objects(read_input(spark, data_dir, "bucket_objects")),
    )
    unreadable_df = entries_df.where(col("error").isNotNull()).select(
        *MEMBER_KEY, "member_name", "feed", "error"
    )
    unreadable_df = warehouse.store("audit/unreadable_members", unreadable_df)
    lines_df = lookup_join(
        entries_df.where(~is_member_header()), unreadable_df, MEMBER_KEY, "left_anti"
    )
    return lines_df.select(*LINE_KEY, "member_name", "feed", "line")


def parse_browser_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported lines into typed browser rows, validating UUIDs and timestamps."""
    return parse_feed(read_input(spark, data_dir, "export_lines"), BROWSER)


def parse_location_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported lines into typed page and campaign rows, leaving text values unchanged."""
    return parse_feed(read_input(spark, data_dir, "export_lines"), LOCATION)


def parse_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported lines into typed device rows, validating UUIDs and the mobile flag."""
    return parse_feed(read_input(spark, data_dir, "export_lines"), DEVICE)


def parse_geo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse exported lines into typed geo rows, keeping coordinates as strings even if they are JSON numbers."""
    return parse_feed(read_input(spark, data_dir, "export_lines"), GEO)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the lines of rejected members, with rejection reasons, to `audit/quarantine` for repair."""
    lines_df = read_input(spark, data_dir, "export_lines")
    return Warehouse(spark, warehouse_dir).store(
        "audit/quarantine", get_rejected_lines(lines_df)
    )


def field_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields in exported lines that the load ignores or fills with defaults."""
    return detect_field_drift(read_input(spark, data_dir, "export_lines"))
