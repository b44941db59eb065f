"""Item co-occurrence counts that avoid generating every pair in the largest baskets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickmart.operators.joins import lookup_join
from clickmart.session import materialize

TILE_SIZE = 128


def tiled_self_join(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    group_size: Column,
    tile_size: int,
) -> DataFrame:
    """Self-join on `keys`, returning structs `a` and `b` of `columns`, where `a` < `b` on the first column.

    `group_size` is the number of rows with those keys. Rows are hashed into tiles of about `tile_size`, and each
    pair of tiles gets its own join key, which spreads a large group across tasks.
    """
    with_tile_count = df.withColumn("_tile_cnt", ceil(group_size / tile_size))
    row_tile = pmod(xxhash64(columns[0]), "_tile_cnt")
    all_tiles = explode(sequence(lit(0), col("_tile_cnt") - 1))
    left = with_tile_count.select(
        *keys,
        row_tile.alias("_left"),
        all_tiles.alias("_right"),
        struct(*columns).alias("a"),
    )
    right = with_tile_count.select(
        *keys,
        all_tiles.alias("_left"),
        row_tile.alias("_right"),
        struct(*columns).alias("b"),
    )
    pairs = left.join(right, [*keys, "_left", "_right"])
    return pairs.where(col("a")[columns[0]] < col("b")[columns[0]]).select(
        *keys, "a", "b"
    )


def find_frequent_pairs(baskets: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return item pairs `a` < `b` that share at least two baskets, with exact `pair_cnt`, `a_cnt` and `b_cnt`.

    `baskets` holds distinct rows of `basket` and `item`, and should be materialized.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item is removed from the largest basket
    containing it. Two items that shared two baskets still share one, so no pair is lost, while a bot's basket
    of the whole catalogue becomes empty. A pair's count can only be missing the smaller of its items' largest
    baskets, and one lookup corrects for that.
    """
    sized_baskets = lookup_join(
        baskets, baskets.groupBy("basket").agg(count("*").alias("size")), "basket"
    )
    item_stats = materialize(
        sized_baskets.groupBy("item").agg(
            count("*").alias("cnt"), F.max(struct("size", "basket")).alias("largest")
        )
    )
    pruned_baskets = lookup_join(sized_baskets, item_stats, "item").where(
        col("basket") != col("largest.basket")
    )
    candidates = (
        tiled_self_join(pruned_baskets, ["basket"], ["item"], col("size"), tile_size)
        .groupBy(col("a.item").alias("a"), col("b.item").alias("b"))
        .agg(count("*").alias("pair_cnt"))
    )
    for side in "ab":
        candidates = lookup_join(
            candidates, item_stats.toDF(side, f"{side}_cnt", f"{side}_largest"), side
        )

    excluded_basket = least("a_largest", "b_largest")["basket"]
    other_item = when(col("a_largest") <= col("b_largest"), col("b")).otherwise(
        col("a")
    )
    probes = candidates.withColumns({"basket": excluded_basket, "item": other_item})
    return (
        lookup_join(
            probes, baskets.withColumn("shared", lit(1)), ["basket", "item"], "left"
        )
        .select(
            "a",
            "b",
            (col("pair_cnt") + zeroifnull("shared")).alias("pair_cnt"),
            "a_cnt",
            "b_cnt",
        )
        .where(col("pair_cnt") >= 2)
    )
