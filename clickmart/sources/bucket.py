"""Access to the source bucket, the directory tree where the tracker uploads its archives.

Uses Arrow file systems rather than Spark's `binaryFile` source, which silently skips empty files and
names that start with `_` or `.`, loads each file fully into memory, and fails on files above 2 GiB.
"""

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from clickmart.sources.folders import Folder

_LISTING_SCHEMA = "object_key string, size bigint, is_folder boolean"
_LISTING_ARROW_SCHEMA = pa.schema(
    [("object_key", pa.string()), ("size", pa.int64()), ("is_folder", pa.bool_())]
)

_FOLDERS_PER_TASK = 4


@dataclass(frozen=True)
class Bucket:
    """A collection of objects, keyed by their path relative to `root`."""

    files: fs.FileSystem
    root: str

    @classmethod
    def at(
        cls,
        location: "str | os.PathLike | Bucket",
        anonymous: bool = False,
        endpoint: str | None = None,
    ) -> "Bucket":
        """The bucket at a URI such as `s3://exports/shop`, or at a path on the session's default file system.

        An S3 bucket can be read without credentials, and from the `endpoint` of another provider.
        """
        if isinstance(location, Bucket):
            return location
        uri = os.fspath(location)
        if "://" not in uri:
            uri = Folder(SparkSession.active(), uri).uri
        scheme, path = re.fullmatch(r"([^:]+):(?://)?(.*?)/?", uri, re.DOTALL).groups()
        if anonymous or endpoint:
            if scheme not in ("s3", "s3a"):
                raise ValueError(
                    f"Anonymous access and endpoints apply to S3, not to {uri}."
                )
            region = None if endpoint else fs.resolve_s3_region(path.partition("/")[0])
            return cls(
                fs.S3FileSystem(
                    anonymous=anonymous, endpoint_override=endpoint, region=region
                ),
                path,
            )
        if scheme == "file":
            return cls(fs.LocalFileSystem(), path)
        filesystem, root = fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", uri))
        return cls(filesystem, root.rstrip("/"))

    def path(self, object_key: str) -> str:
        return f"{self.root}/{object_key}"

    def open(self, object_key: str) -> pa.NativeFile:
        """Open an object for random-access reads."""
        return self.files.open_input_file(self.path(object_key))

    def list_objects(self, spark: SparkSession) -> DataFrame:
        """Return one row (`object_key`, `size`) per object.

        A single task expands the top of the tree until there are enough directories to list in parallel.
        A missing root raises an error, so that a mistyped path is not treated as an empty snapshot.
        """
        if self.files.get_file_info(self.root).type != fs.FileType.Directory:
            raise FileNotFoundError(f"There is no source folder at {self.root}.")
        task_cnt = spark.sparkContext.defaultParallelism
        root_df = spark.range(1, numPartitions=1).selectExpr(
            "'' AS object_key", "0L AS size", "true AS is_folder"
        )
        return (
            root_df.mapInArrow(
                lambda batches: self._walk(batches, task_cnt * _FOLDERS_PER_TASK),
                _LISTING_SCHEMA,
            )
            .repartition(task_cnt)
            .mapInArrow(self._walk, _LISTING_SCHEMA)
            .drop("is_folder")
        )

    def _walk(
        self, batches: Iterator[pa.RecordBatch], max_pending: float = float("inf")
    ) -> Iterator[pa.RecordBatch]:
        """Expand directories breadth-first. Once `max_pending` directories are queued, yield them unexpanded."""
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_pylist(
                [row for row in rows if not row["is_folder"]], _LISTING_ARROW_SCHEMA
            )
            pending_dirs = deque(row for row in rows if row["is_folder"])
            while 0 < len(pending_dirs) < max_pending:
                children = self._entries(pending_dirs.popleft()["object_key"])
                pending_dirs.extend(row for row in children if row["is_folder"])
                yield pa.RecordBatch.from_pylist(
                    [row for row in children if not row["is_folder"]],
                    _LISTING_ARROW_SCHEMA,
                )
            yield pa.RecordBatch.from_pylist(list(pending_dirs), _LISTING_ARROW_SCHEMA)

    def _entries(self, dir_key: str) -> list[dict]:
        return [
            {
                "object_key": info.path.removeprefix(self.path("")),
                "size": info.size,
                "is_folder": info.type == fs.FileType.Directory,
            }
            for info in self.files.get_file_info(
                fs.FileSelector(self.path(dir_key).rstrip("/"))
            )
        ]
