"""Bloom filtering to separate rows whose key cannot match before a shuffle."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Each key sets four bits of one 64-bit word. At six keys per word, the false positive rate is about 1 in 60.
_KEYS_PER_WORD = 6
_HASH_SHIFTS = (40, 46, 52, 58)
_MAX_WORDS = 1 << 21


class BloomSplit(NamedTuple):
    """`candidates` holds all matching rows plus false positives. `rest` holds the remaining rows."""

    candidates: DataFrame
    rest: DataFrame


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, key: str, build_row_cnt: int
) -> BloomSplit:
    """Split `df` without shuffling it, using a Bloom filter of the keys of the `build_row_cnt` rows in `build_df`.

    Only the filter is broadcast. It is capped at 16 MB of bits, or 12 million keys; beyond that the false positive
    rate increases. Always follow with an exact join or grouping of the candidates.
    """
    key_hash = f"xxhash64(string({key}))"
    word_index = (
        f"pmod({key_hash}, {min(build_row_cnt // _KEYS_PER_WORD + 1, _MAX_WORDS)})"
    )
    bit_positions = [
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in _HASH_SHIFTS
    ]
    mask = " | ".join(f"shiftleft(1L, {bit})" for bit in bit_positions)
    bloom_filter = broadcast(
        build_df.groupBy(expr(word_index).alias("_word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
    )
    might_contain = expr(
        " AND ".join(
            [
                f"_word = {word_index}",
                *[f"getbit(_bits, {bit}) = 1" for bit in bit_positions],
            ]
        )
    )
    # Avoid an inner join here: Spark would push a later semi join, and its shuffle, ahead of it.
    return BloomSplit(
        df.join(bloom_filter, might_contain, "left_semi"),
        df.join(bloom_filter, might_contain, "left_anti"),
    )
