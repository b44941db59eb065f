"""Distributed reading and writing of WARC archive folders."""

import io
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from clickmart.functions.times import utc_now
from clickmart.llm.batches import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    split_batch,
    whole_text,
)
from clickmart.llm.tables import broadcast_if_small
from clickmart.llm.warc_records import (
    Record,
    hex_digest,
    labelled_digest,
    pack_record,
    read_records,
)
from clickmart.operators.joins import lookup_join
from clickmart.session import materialize, shuffle_partitions
from clickmart.sources.bucket import Bucket
from clickmart.sources.folders import Folder, Scratch

SUFFIX = ".warc.gz"

# Standard WARC profile URI for a revisit record whose payload duplicates another record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BUFFER_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def read_archives(
    spark: SparkSession,
    folder: str,
    payloads: bool = True,
    max_record_bytes: int = 1 << 28,
) -> DataFrame:
    """Read the `*.warc.gz` files under `folder` into one row per record. Each file is streamed by a single task.

    Each row has the record's `archive` and `offset`, its header `fields` keyed by lowercase name, `record_type`,
    `url`, `payload_bytes`, `payload_digest` (the declared value, in hex) and, if `payloads` is true, `payload`.
    Revisit records have a digest but no payload. Lengths and digests are verified. A record that is corrupt,
    truncated or larger than `max_record_bytes` has an `error` instead of a payload, and reading continues.
    Empty files produce no rows.
    """
    bucket = Bucket.at(Folder(spark, folder).uri)

    def to_row(archive: str, record: Record) -> tuple:
        digest = None if record.error else record.fields.get("warc-payload-digest")
        size = None if record.payload is None else len(record.payload)
        payload = record.payload if payloads else None
        return (
            archive,
            record.offset,
            record.fields,
            size,
            digest and hex_digest(digest),
            payload,
            record.error,
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in chain.from_iterable(
            batch["object_key"].tolist() for batch in batches
        ):
            with io.BufferedReader(bucket.open(archive), _BUFFER_BYTES) as file:
                for record in read_records(file, max_record_bytes):
                    rows.append(to_row(archive, record))
                    batch_bytes += (
                        len(archive)
                        + len(record.payload or b"")
                        + sum(map(len, record.fields.values()))
                    )
                    if batch_bytes > SLICE_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                        rows, batch_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)

    archives = bucket.list_objects(spark).where(col("object_key").endswith(SUFFIX))
    records = archives.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumns(
        {
            "record_type": col("fields")["warc-type"],
            "url": col("fields")["warc-target-uri"],
        }
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compression_level: int = 4,
) -> None:
    """Write a record for each row of `pages` (`page_id`, `url`, `html`) to a new folder, one archive per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest `page_id` is stored as a
    response and the others as revisits that refer to it. Null html becomes an empty payload, a null url becomes
    `about:blank`, and null ids sort lowest. Duplicate rows produce duplicate records. Each archive is written to a
    temporary path and renamed when complete, so a retried task overwrites its own file.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target.make_folder("")
    bucket, now = Bucket.at(target.uri), utc_now()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(split_batch(batch.columns) for batch in batches)
        rows = chain.from_iterable(
            zip(*(column.tolist() for column in chunk)) for chunk in chunks
        )
        if first_row := next(rows, None):
            name = f"pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
            temp_path = bucket.path(f"{name}.{uuid.uuid4().hex}.open")
            with bucket.files.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                for row in chain([first_row], rows):
                    file.write(
                        pack_record(*_build_page_record(*row, now), compression_level)
                    )
            bucket.files.move(temp_path, bucket.path(name))
            yield pa.record_batch({"archive": [name]})

    df = pages.select(
        "page_id", "url", whole_text("html").cast("binary").alias("payload")
    )
    df = df.withColumn("content", sha2("payload", 256))
    limit_arrow_batch_size(pages.sparkSession)
    with Scratch(pages.sparkSession) as scratch:
        originals = scratch.stage(
            df.where(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(when(count("*") > 1, F.max("page_id")).alias("original_id"))
            .dropna()
        )
        df = lookup_join(df, broadcast_if_small(originals), "content", "left")
        df.select("page_id", "url", "payload", "original_id").mapInArrow(
            write_partition, "archive string"
        ).count()
    target.make_marker("_SUCCESS")


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract pages from `write_archives` records, resolving each revisit to the response it `refers_to`."""
    get_field = col("fields").getItem
    pages = materialize(
        records.select(
            get_field("page-id").try_cast("bigint").alias("page_id"),
            coalesce(get_field("warc-refers-to"), get_field("warc-record-id")).alias(
                "response_id"
            ),
            *("payload_bytes", "payload_digest", "record_type", "url", "error"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = pages.where(~is_revisit)
    responses = non_revisits.select(
        "response_id", "payload_bytes", col("page_id").alias("refers_to")
    ).distinct()
    # Force a sort-merge join: Spark estimates size from the file listing and would broadcast any number of records.
    revisits = lookup_join(
        pages.where(is_revisit).drop("payload_bytes"),
        responses.hint("merge"),
        "response_id",
        "left",
    )
    resolved = non_revisits.unionByName(revisits, allowMissingColumns=True)
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    timestamp: datetime,
) -> tuple[dict, bytes]:
    digest = labelled_digest(payload)
    is_revisit = original_id not in (None, page_id)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_page_id}/{digest}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return fields, http_header.encode() + (b"" if is_revisit else payload)
