"""Parsing and validation of JSON lines against the fixed feed schemas.

Input rows have `object_key`, `member_no`, `line_no` and `line`. Each archive member is accepted or rejected as a
whole: one invalid line rejects all of it, so a repaired member can be reloaded without creating duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    crc32,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    substring_index,
    when,
)

from clickmart.feeds import FEEDS, FEED_NAMES, Feed, FieldType
from clickmart.functions.text import is_full_match
from clickmart.functions.times import from_epoch_seconds
from clickmart.operators.joins import lookup_join
from clickmart.session import materialize
from clickmart.sources.archives import (
    BLANK_CHARS,
    FEED_SUFFIX,
    LINE_KEY,
    MEMBER_KEY,
    feed_name,
)

# Accepted formats for typed fields.
_UUID_PATTERN = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
)
_EPOCH_SECONDS_PATTERN = r"[0-9]{1,10}"
_TRUE_VALUES = ("true", "1")
_FALSE_VALUES = ("false", "0")

# Matches the next JSON number: group 1 is the preceding strings and punctuation, and group 2 is the number.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN})*+)({_JSON_NUMBER_PATTERN})(?=\s*[,}}\]])'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _parse_uuid(text: Column) -> Column:
    return when(is_full_match(text, _UUID_PATTERN), text)


def _parse_timestamp(text: Column) -> Column:
    iso_timestamp = substring_index(text, ".", 1).try_cast("timestamp_ntz")
    epoch_timestamp = from_epoch_seconds(text.try_cast("decimal(10,0)"))
    return when(is_full_match(text, _TIMESTAMP_PATTERN), iso_timestamp).when(
        is_full_match(text, _EPOCH_SECONDS_PATTERN), epoch_timestamp
    )


def _parse_boolean(text: Column) -> Column:
    return when(text.isin(*_TRUE_VALUES), True).when(text.isin(*_FALSE_VALUES), False)


# Each parser returns null for invalid input. Text fields need no parser.
_PARSERS = {
    FieldType.UUID: _parse_uuid,
    FieldType.TIME: _parse_timestamp,
    FieldType.FLAG: _parse_boolean,
}

# Rejection reason for each field type. Only the first matching reason is reported.
_REJECTION_REASONS = {
    FieldType.UUID: "bad_uuid",
    FieldType.TIME: "bad_timestamp",
    FieldType.FLAG: "bad_boolean",
}


def route_lines_to_feeds(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add a `feed` column derived from the archive name."""
    return lines_df.where(col("line").rlike(f"[^{BLANK_CHARS}]")).withColumn(
        "feed", feed_name()
    )


def with_json_object(lines_df: DataFrame, object_schema: str) -> DataFrame:
    """Parse each line into `fields`, a struct or map of strings that is null unless the line is exactly one JSON object.

    `from_json` ignores trailing content after the first value. To detect it, the line is wrapped in an array
    followed by its checksum, and is valid only if that parses to one element and a matching checksum. Numbers are
    quoted first, because the parser would round long ones, reformat others and reject extremely long ones.
    """
    checksum = crc32("line")
    quoted_line = regexp_replace("line", _NEXT_NUMBER_PATTERN, '$1"$2"')
    envelope = concat(
        lit('{"enclosed_line":['),
        quoted_line,
        lit('],"seal":'),
        checksum.cast("string"),
        lit("}"),
    )
    parsed = from_json(
        envelope,
        f"enclosed_line array<{object_schema}>, seal bigint, broken string",
        _STRICT_JSON_OPTIONS,
    )
    objects = col("_parsed.enclosed_line")
    is_single_object = (
        col("_parsed.broken").isNull()
        & (col("_parsed.seal") == checksum)
        & (size(objects) == 1)
    )
    # The explode blocks predicate pushdown. Without it, Spark would re-parse the line for each filter.
    return (
        lines_df.withColumn("_parsed", explode(array(parsed)))
        .withColumn("fields", when(is_single_object, get(objects, 0)))
        .drop("_parsed")
    )


def validate_lines(lines_df: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add the typed columns of `feeds` (null where absent) to routed lines, plus a rejection `reason` for invalid ones."""
    field_types = {
        name: field_type for feed in feeds for name, field_type in feed.fields.items()
    }
    raw_columns = {name: col(f"fields.{name}") for name in field_types}
    typed_columns = {
        name: (
            _PARSERS[field_types[name]](text) if field_types[name] in _PARSERS else text
        )
        for name, text in raw_columns.items()
    }

    reason = when(~col("feed").isin(*FEED_NAMES), "unknown_feed").when(
        col("fields").isNull(), "not_object"
    )
    for field_type, reason_code in _REJECTION_REASONS.items():
        for name in (name for name in field_types if field_types[name] is field_type):
            in_schema = col("feed").isin(
                [feed.name for feed in feeds if name in feed.fields]
            )
            reason = reason.when(
                in_schema & raw_columns[name].isNotNull() & col(name).isNull(),
                reason_code,
            )

    object_schema = f"struct<{', '.join(f'{name}: string' for name in field_types)}>"
    return (
        with_json_object(lines_df, object_schema)
        .withColumns(typed_columns)
        .withColumn("reason", reason)
        .drop("fields")
    )


def get_rejected_members(validated_df: DataFrame) -> DataFrame:
    """Return the keys of archive members with at least one invalid line."""
    return validated_df.where(col("reason").isNotNull()).select(*MEMBER_KEY).distinct()


def parse_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the lines of `feed` into typed rows with defaults filled, excluding members with any invalid line."""
    feed_lines_df = lines_df.where(
        substring_index("object_key", "/", -1) == feed.name + FEED_SUFFIX
    )
    validated_df = materialize(
        validate_lines(route_lines_to_feeds(feed_lines_df), [feed]).select(
            *LINE_KEY, *feed.columns, "reason"
        )
    )
    accepted_df = lookup_join(
        validated_df, get_rejected_members(validated_df), MEMBER_KEY, "left_anti"
    )
    return feed.normalize(accepted_df.select(*LINE_KEY, *feed.columns))


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return all lines of rejected members with their `reason`. Valid lines in those members get `same_member`."""
    validated_df = materialize(
        validate_lines(route_lines_to_feeds(lines_df)).select(
            *LINE_KEY, "feed", "reason", "line"
        )
    )
    return lookup_join(
        validated_df, get_rejected_members(validated_df), MEMBER_KEY, "left_semi"
    ).fillna({"reason": "same_member"})
