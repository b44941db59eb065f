"""Readers for a data directory, which has one Parquet file or directory per input table, named `<table>.parquet`.

Batch queries also accept a warehouse directory, reading feeds from its history layer and `load_runs` from audit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from clickmart.feeds import FEEDS, Feed
from clickmart.sources.folders import Folder
from clickmart.sources.warehouse import Load, Warehouse

SCHEMAS = {feed.name: feed.raw_schema for feed in FEEDS} | {
    "load_runs": "load_id bigint, loaded_at timestamp_ntz",
    "bucket_objects": "object_key string, modified_at timestamp_ntz, content binary",
    "export_lines": "object_key string, member_no bigint, line_no bigint, line string",
}

# Returns the DataFrame for a feed. Jobs accept a reader so that they load only the feeds they need.
FeedReader = Callable[[Feed], DataFrame]


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its fixed schema from `SCHEMAS`."""
    folder = Folder(spark, data_dir)
    warehouse_table = f"audit/{table}" if table == "load_runs" else f"history/{table}"
    if not folder.has(f"{table}.parquet") and folder.has(warehouse_table):
        return Warehouse(spark, data_dir).table(warehouse_table, SCHEMAS[table]).read()
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def require_superseded_rows(
    spark: SparkSession, data_dir: str, of_last_load: bool = False
) -> None:
    """Raise if compaction has dropped rows superseded by any load, or only by the last load if `of_last_load`."""
    for feed in FEEDS:
        writes = Warehouse(spark, data_dir).history(feed).live_writes()
        if writes and writes[-1 if of_last_load else 0].mode == "replace":
            raise ValueError(
                f"This report needs superseded rows, but {feed.name} in {data_dir} has been compacted."
            )


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default Spark skips files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    if not Folder(spark, data_dir).has(f"{table}.parquet"):
        raise FileNotFoundError(f"There is no {table}.parquet in {data_dir}.")
    # The file source rejects a single-file path, but accepts a glob that matches only that file or directory.
    return file_stream_reader(spark, SCHEMAS[table], files_per_batch).parquet(
        f"{data_dir}/{table}.{{parquet}}"
    )


def batch_feed_reader(spark: SparkSession, data_dir: str) -> FeedReader:
    """Return a batch reader for the raw feeds in a data directory."""
    return lambda feed: read_input(spark, data_dir, feed.name)


def stream_feed_reader(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> FeedReader:
    """Return a streaming reader for the feeds in a data directory."""
    return lambda feed: stream_input(spark, data_dir, feed.name, files_per_batch)


def read_loads(spark: SparkSession, data_dir: str) -> list[Load]:
    """Collect the loads in `load_runs`, oldest first. There is one row per loader run, regardless of data volume."""
    return sorted(
        Load(*row) for row in read_input(spark, data_dir, "load_runs").collect()
    )
