"""Split a corpus into stratified shards that preserve its source distribution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, lit, row_number, struct

from clickmart.llm.batches import unused_name
from clickmart.llm.tables import deterministic_uniform
from clickmart.session import materialize, shuffle_partitions

_BUCKETS_PER_PARTITION = 16


def assign_shards(
    docs: DataFrame,
    shard_cnt: int = 16,
    seed: int = 0,
    source_col: str = "source",
    key_col: str = "doc_id",
) -> DataFrame:
    """Add `shard` (zero-based) and `slot` (consecutive from 0 per shard) by proportional stratified interleaving.

    Rows are ranked within each source by a seeded hash of `key_col`. Dividing the rank by the source's row count
    spreads every source evenly between 0 and 1. All rows are ordered by this relative rank and split into shards whose
    row counts differ by at most one, so every shard and every range of slots has the same source distribution.

    Null sources form their own stratum. Rows with equal or null keys, including duplicate rows, get distinct slots
    in an unspecified order. If there are fewer rows than shards, some shards are empty.
    """
    if shard_cnt < 1:
        raise ValueError("There must be at least one shard.")
    source_rank_col = unused_name("in_source")
    global_rank_col = unused_name("overall")
    stratum = struct(col(source_col).alias("name"))
    ranked = materialize(
        _with_rank(
            docs,
            source_rank_col,
            stratum,
            deterministic_uniform(seed, key_col),
            [col(key_col)],
        )
    )

    # A random offset per source prevents many small sources from clustering at the midpoint.
    relative_rank = (
        col(source_rank_col)["rank"] + deterministic_uniform(seed + 1, source_col)
    ) / col(source_rank_col)["total"]
    interleaved = _with_rank(
        ranked, global_rank_col, lit(True), relative_rank, [stratum]
    )

    global_rank = col(global_rank_col)["rank"]
    total = col(global_rank_col)["total"]
    shard = call_function("div", global_rank * shard_cnt, total)
    shard_start = call_function("div", shard * total + shard_cnt - 1, lit(shard_cnt))
    return interleaved.withColumns(
        {"shard": shard.cast("int"), "slot": global_rank - shard_start}
    ).drop(source_rank_col, global_rank_col)


def _with_rank(
    df: DataFrame,
    output_col: str,
    group_key: Column,
    sort_key: Column,
    tiebreakers: list[Column],
) -> DataFrame:
    """Add a struct `output_col` with the row's zero-based `rank` in its group by `sort_key` and the group's `total`.

    `sort_key` is uniform between 0 and 1, so equal-width buckets distribute even the largest group across all tasks.
    Rows are numbered within each bucket, then offset by the row count of the preceding buckets.
    """
    bucket_cnt = _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucket_col = unused_name("cell")
    df = df.withColumn(
        bucket_col,
        struct(group_key.alias("group"), floor(sort_key * bucket_cnt).alias("band")),
    )

    group_window = Window.partitionBy(col(bucket_col)["group"])
    bucket_offset = F.sum("count").over(
        group_window.orderBy(col(bucket_col)["band"])
    ) - col("count")
    stats = struct(
        bucket_offset.alias("rank"), F.sum("count").over(group_window).alias("total")
    )
    bucket_stats = (
        df.groupBy(bucket_col).count().select(bucket_col, stats.alias(output_col))
    )

    rank = (
        col(output_col)["rank"]
        + row_number().over(
            Window.partitionBy(bucket_col).orderBy(sort_key, *tiebreakers)
        )
        - 1
    )
    return (
        df.join(bucket_stats, bucket_col)
        .withColumn(output_col, col(output_col).withField("rank", rank))
        .drop(bucket_col)
    )
