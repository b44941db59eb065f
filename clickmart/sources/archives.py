"""Extract ZIP archives of JSON Lines on the executors, since Spark has no built-in ZIP reader.

Extraction produces *entries*. Each member yields one entry per non-blank line, plus a header with `line_no` 0 whose
`error` is set if the member is unreadable. Corruption may only be detected at the end of a member, so callers must
discard all lines of a member that has an error. An invalid ZIP yields only a header, with `member_no` 0.

Python decompresses each member once and emits line-aligned chunks, which the JVM splits into lines.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    posexplode_outer,
    replace,
    sequence,
    split,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clickmart.session import materialize
from clickmart.sources.bucket import Bucket

ARCHIVE_SUFFIX = ".zip"
FEED_SUFFIX = ".jsonl.zip"
BLANK_CHARS = " \t\r"

MEMBER_KEY = ("object_key", "member_no")
LINE_KEY = (*MEMBER_KEY, "line_no")

# Target compressed bytes per task, and the estimated cost of opening an archive, in bytes.
BYTES_PER_TASK = 64 * 2**20
_OPEN_COST_BYTES = 32 * 2**10

_CHUNK_BYTES = 4 * 2**20
_ENTRY_ARROW_SCHEMA = pa.schema(
    [
        ("object_key", pa.string()),
        ("member_no", pa.int64()),
        ("member_name", pa.string()),
        ("line_no", pa.int64()),
        ("line", pa.string()),
        ("error", pa.string()),
    ]
)

# Exceptions raised by `zipfile` and its codecs on truncated, corrupt, encrypted or non-UTF-8 content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """Raised when a storage read fails. This does not imply a corrupt archive, so the task is retried."""


class _ObjectReader(io.RawIOBase):
    """File wrapper that raises `StorageError` on read failures to distinguish them from archive corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {
                io.SEEK_SET: 0,
                io.SEEK_CUR: self._position,
                io.SEEK_END: self._file.size(),
            }[whence]
        )
        if position < 0:
            raise OSError("Seek to before the start of the object.")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self._file.size() - self._position)
        try:
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()


def feed_name() -> Column:
    """Derive an archive's feed name from the basename of its `object_key`."""
    return replace(substring_index("object_key", "/", -1), lit(FEED_SUFFIX), lit(""))


def is_member_header() -> Column:
    """Return a predicate that matches member headers rather than data lines."""
    return col("line_no") == 0


def list_archives(spark: SparkSession, bucket: Bucket) -> DataFrame:
    """List the `object_key` and `size` of every archive currently in the bucket."""
    return materialize(
        bucket.list_objects(spark).where(col("object_key").endswith(ARCHIVE_SUFFIX))
    )


def unpack_bucket(
    spark: SparkSession, bucket: Bucket, share_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Extract entries from all archives in a bucket."""
    return unpack_archives(list_archives(spark, bucket), bucket, share_bytes)


def unpack_archives(
    archives: DataFrame, bucket: Bucket, share_bytes: int = BYTES_PER_TASK
) -> DataFrame:
    """Extract entries from the listed archives without loading an entire archive or member into memory.

    The members of a large archive are assigned round-robin to splits, one split per `share_bytes` of archive size. A
    huge member is still decompressed by a single task, so chunks of large archives are shuffled before being exploded.
    """
    total_cost, max_size = (
        archives.agg(F.sum(col("size") + _OPEN_COST_BYTES), F.max("size"))
        .fillna(0)
        .first()
    )
    task_cnt = max(
        archives.sparkSession.sparkContext.defaultParallelism,
        total_cost // BYTES_PER_TASK,
    )

    def open_archive(row: dict) -> BinaryIO:
        return io.BufferedReader(
            _ObjectReader(bucket.open(row["object_key"])), _CHUNK_BYTES
        )

    def read_chunks(condition: Column) -> DataFrame:
        splits = (
            archives.where(condition)
            .withColumn("share_cnt", floor(col("size") / share_bytes) + 1)
            .withColumn("share_no", explode(sequence(lit(0), col("share_cnt") - 1)))
        )
        return _unpack_splits(
            splits.repartition(task_cnt, "object_key", "share_no"), open_archive
        )

    is_small = col("size") < share_bytes
    small_df = read_chunks(is_small)
    return _explode_lines(
        small_df
        if max_size < share_bytes
        else small_df.union(read_chunks(~is_small).hint("rebalance"))
    )


def unpack_objects(objects: DataFrame) -> DataFrame:
    """Extract entries from the archives in a DataFrame of objects (`object_key`, `content`).

    A few small input files can expand into a lot of data, so both the archives and their chunks are rebalanced
    across tasks.
    """
    archives = objects.where(col("object_key").endswith(ARCHIVE_SUFFIX))
    splits = archives.select(
        "object_key", "content", lit(0).alias("share_no"), lit(1).alias("share_cnt")
    )
    return _explode_lines(
        _unpack_splits(
            splits.hint("rebalance"), lambda row: io.BytesIO(row["content"])
        ).hint("rebalance")
    )


def _unpack_splits(
    splits: DataFrame, open_archive: Callable[[dict], BinaryIO]
) -> DataFrame:
    """Read splits into header and chunk entries. A chunk's `line` holds multiple lines, starting at `line_no`."""

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_archive(row) as file:
                    yield from _read_archive_entries(
                        row["object_key"], file, row["share_no"], row["share_cnt"]
                    )

    return splits.mapInArrow(
        lambda batches: _to_arrow_batches(read_entries(batches)),
        from_arrow_schema(_ENTRY_ARROW_SCHEMA),
    )


def _explode_lines(chunks: DataFrame) -> DataFrame:
    lines = chunks.select(
        "*", posexplode_outer(split("line", "\n")).alias("place", "text")
    )
    line_expr = "if(endswith(text, '\\r'), left(text, length(text) - 1), text) AS line"
    return (
        lines.where(is_member_header() | col("text").rlike(f"[^{BLANK_CHARS}]"))
        .selectExpr(
            *MEMBER_KEY,
            "member_name",
            "line_no + zeroifnull(place) AS line_no",
            line_expr,
            "error",
        )
        .withColumn("feed", feed_name())
    )


def _read_archive_entries(
    object_key: str, file: BinaryIO, split_no: int, split_cnt: int
) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(file)
    except _CORRUPTION_ERRORS as error:
        if split_no == 0:
            yield object_key, 0, None, 0, None, _format_error(error)
        return
    for member_no, member in list(enumerate(archive.infolist(), 1))[
        split_no::split_cnt
    ]:
        line_no, error_message = 1, None
        try:
            with io.BufferedReader(archive.open(member)) as reader:
                while chunk := reader.read(_CHUNK_BYTES) + reader.readline():
                    yield object_key, member_no, member.filename, line_no, chunk.decode(), None
                    line_no += chunk.count(b"\n")
        except _CORRUPTION_ERRORS as error:
            error_message = _format_error(error)
        yield object_key, member_no, member.filename, 0, None, error_message


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _to_arrow_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Pack entries into Arrow batches of a few megabytes."""
    rows, batch_size = [], 0
    for entry in entries:
        object_key, *_, line, _ = entry
        rows.append(entry)
        batch_size += len(object_key) + len(line or "")
        if batch_size >= _CHUNK_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_ARROW_SCHEMA)
            rows, batch_size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_ARROW_SCHEMA)
