"""Tests for WARC round trips and corrupt record reporting. All pages and corrupt records are synthetic."""

import gzip
import io
import random
from hashlib import sha1, sha256

import pytest
from pyspark.sql.functions import lit

from clickmart.llm import queries
from clickmart.llm.warc import extract_pages, read_archives, write_archives
from clickmart.llm.warc_records import labelled_digest, pack_record, read_records
from tests.compare import assert_rows
from tests.llm.corpora import make_df, prose, store, read_parquet_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_resource_record(payload: bytes) -> bytes:
    return pack_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(payload)},
        payload,
        1,
    )


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = prose(1, 300_000)
    embedded_header = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    pages = [
        (1, large),
        (9, large),
        (4, large),
        (4, large),
        (None, large),
        (2, small),
        (3, small),
    ]
    pages += [(5, None), (6, ""), (7, embedded_header), (8, huge), (9, large)]
    urls = [
        "https://example.org/a b\r\nWARC-Type: revisit",
        None,
        *["https://example.org/"] * 10,
    ]
    pages_df = make_df(
        spark,
        [(page_id, url, html) for (page_id, html), url in zip(pages, urls)],
        PAGES_SCHEMA,
    )
    write_archives(pages_df.withColumn("payload", lit("clash")), str(tmp_path))

    def expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 9
        return (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            *(("revisit", 9) if is_revisit else ("response", None)),
        )

    records_df = read_archives(spark, str(tmp_path))
    assert_rows(
        extract_pages(records_df).drop("url", "error"),
        [expected_row(*page) for page in pages],
    )
    rows = records_df.collect()
    assert {row.payload.decode() for row in rows if row.payload} == {
        large,
        small,
        huge,
        embedded_header,
    }
    assert {"about:blank", "https://example.org/a%20b%0D%0AWARC-Type:%20revisit"} < {
        row.url for row in rows
    }
    for row in rows:
        assert gzip.decompress(
            (tmp_path / row.archive).read_bytes()[row.offset :]
        ).startswith(b"WARC/1.1")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (
            replace_in_gzip_member(make_resource_record(b"hello"), b"hello", b"jello"),
            "warc-block-digest",
        ),
        (
            pack_record(
                {"WARC-Payload-Digest": labelled_digest(b"other")}, b"hello", 1
            ),
            "warc-payload-digest",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"hello"), b"Length: 5", b"Length: 4"
            ),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(
                make_resource_record(b"hello"), b"Content-Length", b"Length"
            ),
            "Content-Length",
        ),
        (
            replace_in_gzip_member(make_resource_record(b"hello"), b"sha1:", b"sha0:"),
            "sha0",
        ),
        (gzip.compress(b"plain text"), "no WARC record"),
        (make_resource_record(b"hello")[:-8] + bytes(8), "incorrect data check"),
        (make_resource_record(bytes(10**7)), "longer than"),
        (bytes(40_000), "header"),
    ],
    ids=range(9),
)
def test_corrupt_record_does_not_affect_adjacent_records(damaged, complaint):
    before = random.Random(1).randbytes(50_000)
    after = b""
    first, corrupt, last = read_records(
        io.BytesIO(
            make_resource_record(before) + damaged + make_resource_record(after)
        ),
        10**6,
    )
    assert (first.payload, corrupt.payload, last.payload) == (before, None, after)
    assert complaint in corrupt.error and last.offset - corrupt.offset == len(damaged)


def test_reads_third_party_record_and_reports_truncated_file():
    digest = sha256(b"hi").hexdigest()
    raw_record = (
        f"WARC/1.0\r\nwarc-type: a\r\n\tb\r\nWARC-Block-Digest: sha256:{digest}\r\n"
    )
    raw_record += "CONTENT-LENGTH: 2\r\n\r\nhi\r\n\r\n"
    complete, truncated = read_records(
        io.BytesIO(
            gzip.compress(raw_record.encode()) + make_resource_record(b"hello")[:-20]
        ),
        10**6,
    )
    assert (complete.fields["warc-type"], complete.payload, complete.error) == (
        "a b",
        b"hi",
        None,
    )
    assert "ends within" in truncated.error


def test_warc_round_trip_query_preserves_payloads(spark, small_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_parquet_rows(small_dir, "pages")
    }
    pages_df = queries.warc_round_trip(spark, small_dir).select(
        "page_id", "payload_bytes", "payload_digest", "error"
    )
    assert_rows(
        pages_df,
        [
            (page_id, len(payload), sha1(payload).hexdigest(), None)
            for page_id, payload in payloads.items()
        ],
    )


def test_empty_input(spark, tmp_path):
    store(tmp_path, "pages", [], PAGES_SCHEMA)
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []
