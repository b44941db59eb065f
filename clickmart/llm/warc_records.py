"""Serialize and parse WARC records (ISO 28500), one record per gzip member."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14


class Record(NamedTuple):
    """A parsed gzip member: its byte offset, header `fields` (keyed by lowercase name), and payload or error."""

    offset: int
    fields: dict[str, str]
    payload: bytes | None
    error: str | None


def pack_record(fields: dict[str, str], block: bytes, compression_level: int) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        compression_level,
        _GZIP_WBITS,
    )


def labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def hex_digest(digest: str) -> str:
    """Convert an `<algorithm>:<Base32 or hex>` digest to its lowercase hex value."""
    algorithm, _, value = digest.partition(":")
    if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
        return bytes.fromhex(value).hex()
    return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()


def read_records(file: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream records in file order, holding one in memory at a time. On corrupt data, resume at the next gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        try:
            content, buffer = _inflate_member(file, buffer, max_record_bytes)
        except (zlib.error, ValueError) as error:
            yield Record(offset, {}, None, str(error))
            buffer = _seek_next_member(file, offset + 1)
        else:
            yield _parse_record(offset, content)
        offset = file.tell() - len(buffer)


def _inflate_member(
    file: BinaryIO, chunk: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress the gzip member starting at `chunk`. Return its content and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while chunk:
        content += decompressor.decompress(chunk)
        if len(content) > max_bytes:
            raise ValueError(f"The record is longer than {max_bytes} bytes.")
        if decompressor.eof:
            return bytes(content), decompressor.unused_data
        chunk = file.read(_READ_BYTES)
    raise ValueError("The file ends within a record.")


def _seek_next_member(file: BinaryIO, start: int) -> bytes:
    file.seek(start)
    buffer = b""
    while chunk := file.read(_READ_BYTES):
        buffer = buffer[-len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""


def _parse_record(offset: int, content: bytes) -> Record:
    header, _, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    try:
        if not version.startswith("WARC/"):
            raise ValueError("The member holds no WARC record.")
        length = int(fields.get("content-length", -1))
        if length < 0 or body[length:] != _BLANK_LINE:
            raise ValueError("The block does not end where Content-Length says.")
        block = body[:length]
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        if (
            fields.get("warc-type") == "revisit"
        ):  # A revisit's payload digest describes the referenced record.
            payload = None
        _verify_digest(fields, "warc-block-digest", block)
        _verify_digest(fields, "warc-payload-digest", payload)
    except ValueError as error:
        return Record(offset, fields, None, str(error))
    return Record(offset, fields, payload, None)


def _verify_digest(fields: dict[str, str], name: str, data: bytes | None) -> None:
    if name in fields:
        expected = hex_digest(fields[name])
        if (
            data is not None
            and hashlib.new(fields[name].partition(":")[0], data).hexdigest()
            != expected
        ):
            raise ValueError(f"The {name} does not match.")
