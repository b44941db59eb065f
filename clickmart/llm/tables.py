"""Helpers for reading text tables, locating vocabulary files and working with id tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, shiftrightunsigned, xxhash64

# Rows of ids and digests take under 100 bytes each, so a broadcast stays below 50 MB.
_MAX_BROADCAST_ROWS = 500_000

_FRACTION_BITS = 52


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_vocabulary_path(path: str | os.PathLike | None, default_name: str) -> Path:
    """Return `path` if set, otherwise the file `default_name` under TOKENIZER_DIR."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized table of fixed-width `keys` if it is small, to avoid shuffling the texts in a join."""
    return broadcast(keys) if keys.count() <= _MAX_BROADCAST_ROWS else keys


def deterministic_uniform(seed: int, *columns: str | Column) -> Column:
    """Return a hash-based uniform value in the open interval (0, 1) that is stable across task retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(1 << _FRACTION_BITS)
