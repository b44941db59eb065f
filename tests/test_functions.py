"""Edge case tests for column expressions."""

from datetime import datetime

from pyspark.sql.functions import col

from clickmart.functions.numbers import safe_divide, round_half_even
from clickmart.functions.text import extract_host, floor_coordinate
from clickmart.functions.times import hour_start, timestamp_literal


def apply(spark, expression, dtype: str, values) -> dict:
    return dict(
        spark.createDataFrame([(value,) for value in values], f"x {dtype}")
        .select("x", expression)
        .collect()
    )


def test_ratios_are_scaled_then_rounded_half_even(spark):
    expected = {(1, 16): 0.062, (3, 16): 0.188, (203, 400): 0.507, (1, 0): None}
    assert (
        apply(
            spark,
            round_half_even(safe_divide("x.a", "x.b"), 3),
            "struct<a: bigint, b: bigint>",
            expected,
        )
        == expected
    )


def test_hour_start_ignores_session_time_zone(spark):
    expected = {
        datetime(2025, 3, 9, 2, 59, 59, 999_999): datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 30): datetime(1969, 12, 31, 23),
    }
    assert apply(spark, hour_start("x"), "timestamp_ntz", expected) == expected


def test_timestamp_literal_converts_aware_datetime_to_utc(spark):
    timestamp = timestamp_literal(datetime.fromisoformat("2025-03-09T05:30+03:00"))
    assert spark.range(1).select(timestamp).first()[0] == datetime(2025, 3, 9, 2, 30)


def test_extract_host(spark):
    # The username and password are dummy values.
    expected = {
        "HTTPS://WWW.Shop.example:443/a@b": "www.shop.example",
        "http://user:word@mail@Ünï.example?x": "Ünï.example",
        "https://shop.example%20/": "shop.example%20",
        "https://shop.example:": "shop.example:",
        "shop.example/page": "",
        "https://": "",
    }
    assert apply(spark, extract_host("x"), "string", expected) == expected


def test_floor_coordinate(spark):
    valid = {
        "-0.5": -1,
        "-0.0": 0,
        "90": 90,
        "-90.000": -90,
        "0" * 40 + "7.9": 7,
        "0." + "9" * 40: 0,
    }
    invalid = [
        "90." + "0" * 40 + "1",
        "9" * 30,
        "-2147483648",
        "55,75",
        "+5",
        "5.",
        ".5",
        "1e1",
        "NaN",
        "5\n",
        "٥",
        "",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply(spark, floor_coordinate(col("x"), 90), "string", expected) == expected
