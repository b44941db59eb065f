"""Expressions that parse unvalidated string fields: URLs and coordinates."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

_URL_AUTHORITY_PATTERN = r"(?i)\Ahttps?://([^/?#]*)"
_PORT_PATTERN = r":[0-9]+\z"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether `pattern` matches all of `text`. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host of an HTTP(S) URL, without user info or port. Return '' for other strings.

    `parse_url` cannot parse hosts with escapes, spaces or non-ASCII letters, which browsers do send.
    """
    host_and_port = substring_index(
        regexp_extract(url, _URL_AUTHORITY_PATTERN, 1), "@", -1
    )
    return translate(
        regexp_replace(host_and_port, _PORT_PATTERN, ""),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def floor_coordinate(text: Column, limit: int) -> Column:
    """Return the floor of a plain decimal string, or null if it is malformed or outside `[-limit, limit]`.

    Operates on the digits, because casting to double could round a long fraction to the next whole degree.
    """
    integer_part = substring_index(text, ".", 1).try_cast("int").cast("bigint")
    has_fraction = text.rlike(r"\.0*[1-9]")
    in_range = F.abs(integer_part) + has_fraction.cast("int") <= limit
    floor = integer_part - (has_fraction & text.startswith("-")).cast("int")
    return when(is_full_match(text, _DECIMAL_PATTERN) & in_range, floor.cast("int"))
