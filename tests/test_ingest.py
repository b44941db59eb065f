"""Tests for archive extraction and ingestion, checked against a pure Python reference implementation."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from clickmart.feeds import BROWSER, FEEDS, GEO, LOCATION
from clickmart.ingest import queries
from clickmart.ingest.loads import get_raw_load
from clickmart.ingest.snapshot import RejectedMembersError, load_raw_snapshot
from clickmart.sources.archives import unpack_bucket
from clickmart.sources.bucket import Bucket
from tests.compare import assert_rows
from tests.exports import (
    bucket_objects,
    to_jsonl,
    make_messy_bucket,
    read_members,
    write_bucket,
    make_zip,
)
from tests.shops import uid, write_table
from tests.stops import stopped_at


def make_geo_archive(*regions: str) -> bytes:
    return make_zip(
        to_jsonl(
            [{"click_id": uid(1), "geo_region_name": region} for region in regions]
        )
    )


@pytest.mark.parametrize("folder", ["messy_dir", "small_dir", "empty_dir"])
def test_archive_lines(spark, request, folder, warehouse):
    data_dir = request.getfixturevalue(folder)
    members = list(read_members(bucket_objects(data_dir)))

    lines = [
        (m.object_key, m.member_no, no, m.name, m.feed, line)
        for m in members
        for no, line in m.lines.items()
    ]
    assert_rows(queries.archive_lines(spark, data_dir, warehouse.root), lines)
    audit_df = warehouse.table(
        "audit/unreadable_members", "object_key string, member_no bigint"
    ).read()
    assert_rows(
        audit_df,
        [(m.object_key, m.member_no) for m in members if m.status == "unreadable"],
    )


@pytest.mark.parametrize("folder", ["messy_dir", "small_dir", "empty_dir"])
def test_snapshot_report_and_raw_tables(spark, request, folder, warehouse, tmp_path):
    objects = bucket_objects(request.getfixturevalue(folder))
    members = list(read_members(objects))

    report = load_raw_snapshot(
        spark, write_bucket(tmp_path / "bucket", objects), warehouse.root
    )

    assert_rows(
        report.drop("detail"),
        [(m.object_key, m.member_no, m.feed, m.status, len(m.rows)) for m in members],
    )
    for feed in FEEDS:
        raw = warehouse.read_raw(feed).orderBy("row_seq").collect()
        assert [row[:-2] for row in raw] == [
            row for m in members if m.feed == feed.name for row in m.rows.values()
        ]
        assert len({row.row_seq for row in raw}) == len(raw)


def test_new_snapshot_overwrites_all_raw_tables(spark, warehouse, tmp_path):
    first = {
        "geo_events.jsonl.zip": make_geo_archive("North"),
        "browser_events.jsonl.zip": make_zip("{}"),
    }
    load_raw_snapshot(spark, write_bucket(tmp_path / "first", first), warehouse.root)
    second = {"geo_events.jsonl.zip": make_geo_archive("South")}
    load_raw_snapshot(spark, write_bucket(tmp_path / "second", second), warehouse.root)

    assert_rows(
        warehouse.read_raw(GEO).select("geo_region_name", "load_id"), [("South", 2)]
    )
    assert warehouse.read_raw(BROWSER).count() == 0


def test_interrupted_load_is_unavailable_until_rerun(spark, warehouse, tmp_path):
    bucket = write_bucket(
        tmp_path / "bucket",
        {"geo_events.jsonl.zip": make_geo_archive("North", "South")},
    )
    with stopped_at("raw/geo_events"):
        load_raw_snapshot(spark, bucket, warehouse.root)
    with pytest.raises(RuntimeError, match="no complete snapshot"):
        get_raw_load(warehouse)

    load_raw_snapshot(spark, bucket, warehouse.root)
    assert get_raw_load(warehouse).load_id == 1
    assert_rows(
        warehouse.read_raw(GEO).select("geo_region_name", "row_seq"),
        [("North", 1), ("South", 2)],
    )


def test_strict_load_writes_nothing_when_member_is_rejected(spark, warehouse, tmp_path):
    bucket = write_bucket(
        tmp_path / "bucket",
        {"geo_events.jsonl.zip": make_zip("{}", '{}\n{"click_id": 7}')},
    )
    with pytest.raises(RejectedMembersError, match="bad_uuid in line 2"):
        load_raw_snapshot(spark, bucket, warehouse.root, strict=True)
    assert not Path(warehouse.root).exists()


def test_missing_source_raises_file_not_found(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_raw_snapshot(spark, tmp_path / "mistyped", warehouse.root)


def test_unpacked_rows_are_independent_of_split_size(spark, tmp_path):
    bucket = Bucket.at(write_bucket(tmp_path, make_messy_bucket()).as_uri())
    assert_rows(
        unpack_bucket(spark, bucket, share_bytes=150), unpack_bucket(spark, bucket)
    )


def test_member_larger_than_batch_is_fully_extracted(spark, tmp_path):
    lines = [f"{number} {'é' * 1000}" for number in range(1, 10_001)]
    bucket = write_bucket(
        tmp_path, {f"{LOCATION.name}.jsonl.zip": make_zip("\n".join(lines))}
    )
    lines_df = unpack_bucket(spark, Bucket.at(bucket)).where("line_no > 0")
    assert_rows(lines_df.select("line_no", "line"), enumerate(lines, 1))


def test_member_with_trailing_corruption_yields_no_lines(spark, tmp_path):
    content = make_zip(
        (b"x" * 999 + b"\n") * 5000 + b"\xff", "sound"
    )  # Deliberately invalid UTF-8
    write_table(
        tmp_path / "bucket_objects.parquet",
        "bucket_objects",
        [{"object_key": "a.zip", "content": content}],
    )
    assert_rows(
        queries.archive_lines(spark, str(tmp_path)).select("member_no", "line"),
        [(2, "sound")],
    )


def test_json_numbers_are_parsed_verbatim(spark, tmp_path):
    lines = [
        (GEO, '{"geo_latitude": 55.123456789012345678901, "geo_longitude": -0.0005 }'),
        (
            GEO,
            f'{{"note": "\\" 1, 2]", "extra": [{"7" * 1500}], "geo_latitude": "{"a, 1}" * 20_000}"}}',
        ),
        (GEO, '{"geo_latitude": 055}'),
        (GEO, "{1: 2}"),
        (BROWSER, '{"event_timestamp": -0}'),
        (BROWSER, '{"event_timestamp": 0}'),
    ]
    rows = [
        {
            "object_key": f"{feed.name}.jsonl.zip",
            "member_no": member_no,
            "line_no": 1,
            "line": line,
        }
        for member_no, (feed, line) in enumerate(lines)
    ]
    write_table(tmp_path / "export_lines.parquet", "export_lines", rows)
    geo_df = queries.parse_geo_events(spark, str(tmp_path)).select(
        "member_no", "geo_latitude", "geo_longitude"
    )
    assert_rows(
        geo_df, [(0, "55.123456789012345678901", "-0.0005"), (1, "a, 1}" * 20_000, "")]
    )
    assert_rows(
        queries.parse_browser_events(spark, str(tmp_path)).select("member_no"), [(5,)]
    )


def test_bucket_supports_anonymous_s3_with_custom_endpoint(spark, tmp_path):
    bucket = Bucket.at(
        "s3://exports/shop/", anonymous=True, endpoint="https://storage.example.org"
    )
    assert (bucket.files.type_name, bucket.root) == ("s3", "exports/shop")
    with pytest.raises(ValueError, match="apply to S3"):
        Bucket.at(tmp_path, anonymous=True)


def test_lists_all_objects_in_wide_and_deep_directory_tree(spark, tmp_path):
    objects = {
        f"{a}/{b}/deep/er/file": b"x" * b for a in range(12) for b in range(12)
    } | {"top": b""}
    listing = Bucket.at(write_bucket(tmp_path, objects)).list_objects(spark)
    assert_rows(listing, [(key, len(content)) for key, content in objects.items()])


def test_storage_error_is_not_reported_as_corrupt_archive(spark, tmp_path):
    class FailingFile:
        def size(self):
            return 100

        def read_at(self, nbytes, offset):
            raise OSError("connection reset")

        def close(self):
            pass

    class FailingBucket(Bucket):
        def open(self, object_key):
            return FailingFile()

    bucket = FailingBucket.at(
        write_bucket(tmp_path, {"geo_events.jsonl.zip": make_geo_archive("North")})
    )
    with pytest.raises(PythonException, match="connection reset"):
        unpack_bucket(spark, bucket).collect()
