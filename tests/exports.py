"""Test archives and JSON lines, with a pure Python reference parser. All data corruption is synthetic."""

import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq

from clickmart.feeds import FEEDS, ZERO_UUID, Feed, FieldType

SAMPLE_ID = "ABCDEF01-2345-4789-8bcd-ef0123456789"

INVALID_JSON_OBJECTS = [
    "null",
    "42",
    "[{}]",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]}",
    '{}],"seal":1}',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"\\x"}',
    '{"a":"tab\there"}',
    '{"a":{"b":1}',
    "﻿{}",
    "\x0b",
    "upstream timed out",
]
EDGE_CASE_IDS = [
    SAMPLE_ID,
    None,
    "",
    7,
    SAMPLE_ID + "\n",
    SAMPLE_ID.replace("-", ""),
    SAMPLE_ID.replace("A", "Z"),
    [SAMPLE_ID],
]
EDGE_CASE_FLAGS = [True, False, 1, 0, "true", "0", None, "True", "yes", 2, 1.0, ""]
EDGE_CASE_TIMESTAMPS = [
    "2025-03-09 02:30:00",
    "2024-02-29T23:59:59.9999999",
    "1969-12-31 23:59:59.5",
    1741487400,
    "0000000001",
    9999999999,
    17414874000,
    -5,
    1.5,
    "2025-02-29 00:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 02:30:60",
    "2025-03-09 02:30:00Z",
    "2025-03-09 02:30:00.",
    "2025-3-9 2:30:00",
    "2025-03-09",
    "١٢٣",
    "",
]
EDGE_CASE_TEXTS = [
    " Ünï 🌱 ",
    "a b\nc\\",
    "%20" * 6000,
    "",
    None,
    -21.5,
    0.0005,
    "5.0E-4",
    7,
    True,
]


def make_zip(*members: bytes | str, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for member_no, member in enumerate(members, 1):
            archive.writestr(f"часть-{member_no}", member)
    return buffer.getvalue()


def to_jsonl(rows: list[dict]) -> str:
    return "".join(json.dumps(row, default=str) + "\n" for row in rows)


def write_bucket(folder: Path, objects: dict[str, bytes]) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for key, content in objects.items():
        (folder / key).parent.mkdir(parents=True, exist_ok=True)
        (folder / key).write_bytes(content)
    return folder


def bucket_objects(data_dir: str) -> dict[str, bytes]:
    rows = pq.read_table(Path(data_dir, "bucket_objects.parquet")).to_pylist()
    return {row["object_key"]: row["content"] for row in rows}


def make_edge_case_objects() -> list[str]:
    """Build JSON objects covering the edge-case values of each field type, plus fields that are in no schema."""
    rows = [{}, {"Event_Id": "x", "extra": {"click_id": "x"}, "": None, "a.b": []}]
    rows += [
        {"event_id": "x", "event_timestamp": "x"},
        {"user_domain_id": "x", "device_is_mobile": "x"},
    ]
    rows += [
        {name: value}
        for name in ("event_id", "click_id", "user_domain_id")
        for value in EDGE_CASE_IDS
    ]
    rows += [{"event_timestamp": value} for value in EDGE_CASE_TIMESTAMPS]
    rows += [{"device_is_mobile": value} for value in EDGE_CASE_FLAGS]
    rows += [{"geo_latitude": value} for value in EDGE_CASE_TEXTS]
    rows += [
        dict.fromkeys(["browser_name", "page_url", "os"], value)
        for value in EDGE_CASE_TEXTS[:6]
    ]
    return [
        json.dumps(row, ensure_ascii=index % 2 == 0) for index, row in enumerate(rows)
    ]


def make_messy_lines() -> list[dict]:
    """Build export lines where each archive member has one edge-case line among valid and blank lines."""
    valid_line = f' {{"event_id": "{SAMPLE_ID}", "click\\u005fid": "{SAMPLE_ID}"}}\t'
    keys = [f"b/{feed.name}.jsonl.zip" for feed in FEEDS] + [
        "b/orders.jsonl.zip",
        "b/old_geo_events.jsonl.zip",
    ]
    return [
        {"object_key": key, "member_no": member_no, "line_no": line_no, "line": line}
        for key in keys
        for member_no, edge_case in enumerate(
            [*make_edge_case_objects(), *INVALID_JSON_OBJECTS[:6]], 1
        )
        for line_no, line in enumerate(
            [valid_line, " \t\r", edge_case, "", valid_line], 1
        )
    ]


def make_messy_bucket() -> dict[str, bytes]:
    valid_line = json.dumps(
        {"event_id": SAMPLE_ID, "click_id": SAMPLE_ID, "page_url": "a b\x85c"},
        ensure_ascii=False,
    )
    members = [
        f"{valid_line}\r\n \t\r\n{edge_case}\n\n{valid_line}\r\r"
        for edge_case in (*make_edge_case_objects(), *INVALID_JSON_OBJECTS)
    ]
    uncompressed_zip = make_zip(
        valid_line, '{"os": "flipped"}', valid_line, compression=zipfile.ZIP_STORED
    )
    return {f"a/{feed.name}.jsonl.zip": make_zip(*members) for feed in FEEDS} | {
        "browser_events.jsonl.zip": make_zip("", valid_line),
        "_late/.retry/10:30 [é]%20/geo_events.jsonl.zip": make_zip(
            valid_line, compression=zipfile.ZIP_BZIP2
        ),
        "a/_geo_events.jsonl.zip": make_zip(valid_line),
        "a/geo_events.zip": make_zip(valid_line, b"\xff"),
        "a/geo_events.jsonl.ZIP": make_zip(valid_line),
        "a/notes.txt": b"not an archive",
        "bad-checksum/device_events.jsonl.zip": uncompressed_zip.replace(
            b"flipped", b"flopped"
        ),
        "cut/device_events.jsonl.zip": make_zip(valid_line)[:-10],
        "headless/device_events.jsonl.zip": make_zip(valid_line)[20:],
        "latin/location_events.jsonl.zip": make_zip(
            valid_line.encode() + b'\n{"page_url": "caf\xe9"}', valid_line
        ),
        "no-bytes/geo_events.jsonl.zip": b"",
        "no-members/geo_events.jsonl.zip": make_zip(),
    }


class Member(NamedTuple):
    """An archive member as read by the reference parser. `lines` and `rows` are keyed by line number."""

    object_key: str
    member_no: int
    name: str | None
    feed: str
    status: str
    lines: dict[int, str]
    rows: dict[int, tuple]


def read_members(objects: dict[str, bytes]) -> Iterator[Member]:
    """Yield every member of the archives in `objects`, in load order."""
    feeds = {feed.name: feed for feed in FEEDS}
    for key in sorted(key for key in objects if key.endswith(".zip")):
        feed_name = key.rpartition("/")[2].replace(".jsonl.zip", "")
        for member_no, name, text in _read_member_texts(objects[key]):
            numbered_lines = enumerate((text or "").split("\n"), 1)
            lines = {
                line_no: line.removesuffix("\r")
                for line_no, line in numbered_lines
                if line.strip(" \t\r")
            }
            if text is None or feed_name not in feeds:
                status = "unreadable" if text is None else "unknown_feed"
                rows = {}
            else:
                rows = {
                    line_no: _parse_line(line, feeds[feed_name])
                    for line_no, line in lines.items()
                }
                status, rows = (
                    ("loaded", rows) if all(rows.values()) else ("bad_lines", {})
                )
            yield Member(key, member_no, name, feed_name, status, lines, rows)


def _read_member_texts(content: bytes) -> Iterator[tuple]:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        yield 0, None, None
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    for member_no, info in enumerate(archive.infolist(), 1):
        try:
            yield member_no, info.filename, archive.read(info).decode()
        except (zipfile.BadZipFile, zlib.error, ValueError):
            yield member_no, info.filename, None


def _parse_line(line: str, feed: Feed) -> tuple | None:
    try:
        record = json.loads(
            line, parse_constant=int
        )  # int("NaN") raises, rejecting NaN as strict JSON requires
        if not isinstance(record, dict):
            return None
        return tuple(
            _parse_field(record.get(name), field_type)
            for name, field_type in feed.fields.items()
        )
    except ValueError:
        return None


def _parse_field(value, field_type: FieldType):
    if value is None:
        return {
            FieldType.UUID: ZERO_UUID,
            FieldType.TIME: datetime(1970, 1, 1),
            FieldType.FLAG: False,
        }.get(field_type, "")
    text = value if isinstance(value, str) else json.dumps(value)
    if field_type is FieldType.TEXT:
        return text
    if field_type is FieldType.UUID and re.sub("[0-9a-fA-F]", "0", text) == ZERO_UUID:
        return text.lower()
    if field_type is FieldType.FLAG and text in ("true", "false", "1", "0"):
        return text in ("true", "1")
    if field_type is FieldType.TIME and re.fullmatch("[0-9]{1,10}", text):
        return datetime(1970, 1, 1) + timedelta(seconds=int(text))
    if field_type is FieldType.TIME and re.fullmatch(
        r"0000-00-00[ T]00:00:00(\.0+)?", re.sub("[0-9]", "0", text)
    ):
        return datetime(*map(int, re.findall("[0-9]+", text)[:6]))
    raise ValueError(text)
