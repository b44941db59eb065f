"""Warehouse directory layout.

raw/<feed>          the latest snapshot, typed; overwritten by every load
history/<feed>      all snapshots to date; the latest row per key is current
marts/<name>        report tables read by the dashboard
derived/<name>      other tables derived from history
landed/<feed>       rows ingested incrementally as archives arrive
live/<name>         tables maintained by streaming jobs
audit/<name>        the load log, load reports and rejected lines
checkpoints/<name>  progress and state of streaming jobs
exposed/<database>  marker for a database whose views are kept in sync with the marts
"""

import os
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickmart.feeds import Feed
from clickmart.session import new_scratch_path
from clickmart.sources.folders import Folder
from clickmart.sources.tables import StoredTable

_TABLE_LAYERS = ("raw", "history", "marts", "derived", "landed", "live", "audit")


def load_tag(load_id: int) -> str:
    """Return the idempotency tag for a load's writes, so that each table commits the load only once."""
    return f"load-{load_id}"


def parse_load_tag(tag: str) -> int | None:
    """Return the load ID from a tag created by `load_tag`, or None for any other tag."""
    return int(tag.removeprefix("load-")) if tag.startswith("load-") else None


class Load(NamedTuple):
    """The ID and UTC timestamp of one snapshot of the source bucket."""

    load_id: int
    loaded_at: datetime

    @property
    def tag(self) -> str:
        return load_tag(self.load_id)

    @property
    def insert_time(self) -> datetime:
        return self.loaded_at.replace(microsecond=0)


class Warehouse:
    """The tables under a root directory. `root` defaults to a new, empty location under the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike | None = None):
        self.spark = spark
        self.root = (
            os.fspath(root).rstrip("/")
            if root
            else new_scratch_path(spark, "warehouse")
        )

    def table(
        self, name: str, schema: str, partition_by: str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def raw(self, feed: Feed) -> StoredTable:
        return self.table(f"raw/{feed.name}", feed.raw_schema)

    def history(self, feed: Feed, *extra_columns: str) -> StoredTable:
        return self.table(
            f"history/{feed.name}", ", ".join([feed.history_schema, *extra_columns])
        )

    def read_raw(self, feed: Feed) -> DataFrame:
        return self.raw(feed).read()

    def read_history(self, feed: Feed) -> DataFrame:
        """Read a feed's history. Raise if the table is missing, so that a wrong path does not publish empty reports."""
        table = self.history(feed)
        if not table.exists():
            raise FileNotFoundError(f"There is no history table at {table.path}.")
        return table.read()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and read it back."""
        table = self.table(
            name, ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        )
        table.replace(df)
        return table.read()

    def superseded_files(self) -> Iterator[str]:
        """Yield superseded data paths across all tables. They are safe to delete once no running job reads them."""
        folder = Folder(self.spark, self.root)
        for layer in _TABLE_LAYERS:
            for name in folder.names(layer):
                yield from self.table(f"{layer}/{name}", "struct<>").superseded_files()

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"
