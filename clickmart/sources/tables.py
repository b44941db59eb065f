"""Parquet tables with atomic writes.

Spark's overwrite mode clears the directory before writing, so a failed job loses the table. Here every
write goes to a new subdirectory and is committed by creating a marker file:

    history/geo_events/00000001-append-load-1/_COMPLETE
    history/geo_events/00000002-append-load-2/                  uncommitted, ignored
    history/geo_events/00000003-append-load-2/_COMPLETE

Readers start at the latest committed `replace`; a `replace7` supersedes only the writes from number 7 onward.
Files are never deleted, which gives readers snapshot isolation. A table supports one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from clickmart.sources.folders import Folder

_COMMIT_MARKER = "_COMPLETE"
_PARTITION_COLUMN = "part"
_WRITE_NAME_PATTERN = re.compile(r"([0-9]+)-(replace[0-9]*|append)-?(.*)")
_STREAM_TAG_SEPARATOR = "-of-"

log = logging.getLogger(__name__)


class Write(NamedTuple):
    """Metadata for one table write, parsed from its subdirectory name."""

    number: int
    mode: str
    tag: str
    name: str


def batch_tag(stream_id: str, batch_id: int) -> str:
    """Return the idempotency tag for a micro-batch's writes. A table accepts batches from only one stream."""
    return f"batch-{batch_id}{_STREAM_TAG_SEPARATOR}{stream_id}"


class StoredTable:
    """A table with a fixed schema, optionally partitioned by one date or integer column.

    A write may have a `tag` that identifies its input, such as `load-7`. A write whose tag is already committed is
    skipped, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)
        self._partition_by = partition_by

    @property
    def path(self) -> str:
        return self._folder.path

    def exists(self) -> bool:
        return self.last_tag() is not None

    def holds(self, tag: str) -> bool:
        """Return whether a write with this tag was ever committed."""
        return any(
            write.tag == tag and self._is_complete(write) for write in self._writes()
        )

    def last_tag(self) -> str | None:
        """Return the tag of the latest committed write, or None if there is none."""
        return next(
            (
                write.tag
                for write in reversed(self._writes())
                if self._is_complete(write)
            ),
            None,
        )

    def live_writes(self) -> list[Write]:
        """Return the writes in the current snapshot, oldest first."""
        live, replaced_from = [], float("inf")
        for write in reversed(self._writes()):
            if write.number < replaced_from and self._is_complete(write):
                live.append(write)
                if write.mode != "append":
                    replaced_from = int(write.mode.removeprefix("replace") or 0)
        return live[::-1]

    def live_sizes(self) -> list[int]:
        return [self._folder.size(write.name) for write in self.live_writes()]

    def superseded_files(self) -> Iterator[str]:
        """Yield data paths that new readers no longer need. Excludes commit markers, which record committed tags."""
        live, newer_partitions = self.live_writes(), set()
        for write in reversed(
            [write for write in self._writes() if live and write <= live[-1]]
        ):
            names = set(self._folder.names(write.name)) - {_COMMIT_MARKER}
            for name in sorted(names & newer_partitions if write in live else names):
                yield f"{self.path}/{write.name}/{name}"
            if write in live:
                newer_partitions |= {
                    name for name in names if name.startswith(_partition_folder(""))
                }

    def live_folders(self, partitions: Collection | None = None) -> list[str]:
        """Return the Parquet directories in the current snapshot, optionally limited to `partitions`."""
        names = [write.name for write in self.live_writes()]
        if self._partition_by:
            latest_writes = {
                part: name
                for name in names
                for part in self._folder.names(name)
                if part.startswith(_PARTITION_COLUMN)
            }
            selected = (
                latest_writes
                if partitions is None
                else {_partition_folder(value) for value in partitions}
            )
            names = [
                f"{name}/{part}"
                for part, name in latest_writes.items()
                if part in selected
            ]
        uri = self._folder.uri
        return [f"{uri}/{name}" for name in names]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            *self.live_folders(partitions)
        )

    def read_latest(self, write_cnt: int) -> DataFrame:
        """Read the last `write_cnt` live writes of an unpartitioned table."""
        return self.spark.read.schema(self.schema).parquet(
            *self.live_folders()[-write_cnt:]
        )

    def create(self) -> None:
        """Create an empty table if it does not exist, so that other tools can discover its schema."""
        if not self.exists():
            self.replace(self.read())

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with `df`."""
        self._write(df, "replace", tag)

    def replace_latest(self, write_cnt: int, df: DataFrame, tag: str) -> None:
        """Replace the last `write_cnt` live writes with `df`."""
        retained = self.live_writes()[:-write_cnt]
        self._write(
            df, f"replace{retained[-1].number + 1}" if retained else "replace", tag
        )

    def prepare(self, df: DataFrame) -> Callable[[], None]:
        """Stage `df` as an uncommitted overwrite and return a callback that commits it atomically."""
        name = self._write_files(df, "replace")
        return lambda: self._mark_complete(name)

    def append(self, df: DataFrame, tag: str) -> None:
        """Append `df` to an unpartitioned table."""
        if self._partition_by:
            raise ValueError(f"{self.path} is partitioned; use replace_partitions.")
        self._write(df, "append", tag)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection, tag: str = ""
    ) -> None:
        """Overwrite `partitions` with `df`, emptying any that receive no rows. Other partitions are unchanged."""
        self._write(df, "append", tag, partitions)

    def _write(
        self, df: DataFrame, mode: str, tag: str, partitions: Collection = ()
    ) -> None:
        if tag and self.holds(tag):
            log.info("%s already holds %s.", self.path, tag)
            return
        if _STREAM_TAG_SEPARATOR in tag:
            self._require_stream(tag.partition(_STREAM_TAG_SEPARATOR)[2])
        name = self._write_files(df, mode, tag)
        if partitions:
            for empty_partition in set(map(_partition_folder, partitions)).difference(
                self._folder.names(name)
            ):
                self._folder.make_folder(f"{name}/{empty_partition}")
        self._mark_complete(name)

    def _require_stream(self, stream_id: str) -> None:
        """Raise if another stream has committed here. A new checkpoint reprocesses the input and would double-count."""
        conflicts = (
            write
            for write in self._writes()
            if write.tag.partition(_STREAM_TAG_SEPARATOR)[2] not in ("", stream_id)
        )
        if any(map(self._is_complete, conflicts)):
            raise RuntimeError(
                f"{self.path} was filled under another checkpoint. Restore it or use a new warehouse."
            )

    def _write_files(self, df: DataFrame, mode: str, tag: str = "") -> str:
        write_no = max((write.number for write in self._writes()), default=0) + 1
        name = f"{write_no:08d}-{mode}-{tag}".rstrip("-")
        typed_df = df.to(self.schema)
        if self._partition_by:
            writer = typed_df.withColumn(
                _PARTITION_COLUMN, col(self._partition_by)
            ).write.partitionBy(_PARTITION_COLUMN)
        else:
            writer = typed_df.write
        writer.parquet(f"{self.path}/{name}")
        return name

    def _mark_complete(self, name: str) -> None:
        self._folder.make_marker(f"{name}/{_COMMIT_MARKER}")

    def _writes(self) -> list[Write]:
        matches = filter(None, map(_WRITE_NAME_PATTERN.fullmatch, self._folder.names()))
        return sorted(
            Write(int(match[1]), match[2], match[3], match[0]) for match in matches
        )

    def _is_complete(self, write: Write) -> bool:
        return self._folder.has(f"{write.name}/{_COMMIT_MARKER}")


class StagedWrite(NamedTuple):
    """Data that has been written to the table subdirectory `name` but not yet committed."""

    name: str


class StagedAppendTable(StoredTable):
    """An unpartitioned table that can stage several appends in one pass. `append` also accepts a `StagedWrite`."""

    def __init__(self, table: StoredTable):
        super().__init__(table.spark, table.path, table.schema.toDDL())

    def split(
        self, df: DataFrame, column: str, values: Collection[int]
    ) -> dict[int, DataFrame | StagedWrite]:
        """Split `df` by `column`, which must contain only `values`. Values with no rows may be omitted.

        The staging write is never committed, so anything left behind by an interrupted job becomes superseded files.
        """
        if len(values) < 2:
            return dict.fromkeys(values, df)
        staging_table = StoredTable(
            self.spark, self.path, self.schema.toDDL(), partition_by=column
        )
        name = staging_table._write_files(df, "append", "parts")
        folders = {value: _partition_folder(value) for value in values}
        written = self._folder.names(name)
        return {
            value: StagedWrite(f"{name}/{folder}")
            for value, folder in folders.items()
            if folder in written
        }

    def _write_files(
        self, data: DataFrame | StagedWrite, mode: str, tag: str = ""
    ) -> str:
        if not isinstance(data, StagedWrite):
            return super()._write_files(data, mode, tag)
        name = f"{self._writes()[-1].number + 1:08d}-{mode}-{tag}"
        self._folder.move(data.name, name)
        return name


def _partition_folder(value) -> str:
    return f"{_PARTITION_COLUMN}={value}"
