"""Helpers for running a stream as micro-batches with exactly-once writes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickmart.session import is_local, unless_set
from clickmart.sources.folders import Scratch
from clickmart.sources.tables import batch_tag

# State never expires, so keep it in RocksDB with changelog checkpointing rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call `write_batch(batch_df, tag)` for each micro-batch. A batch replayed after a restart has the same tag.

    If `every` sets a trigger interval, such as "5 minutes", the query keeps running. Otherwise it stops after
    processing all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df,
            batch_tag(
                stream.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch)
    return (
        writer.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_stateful_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run `start_foreach_batch` on a streaming aggregation. `write_batch` receives the groups each batch updated."""

    def stage_and_write(batch_df: DataFrame, tag: str) -> None:
        # Evaluating the batch updates the state, so materialize it exactly once, whatever `write_batch` does.
        with Scratch(stream.sparkSession) as scratch:
            write_batch(scratch.stage(batch_df), tag)

    spark = stream.sparkSession
    settings = dict(_STATE_SETTINGS)
    if is_local(
        spark
    ):  # Each partition opens its own state store, and Spark's default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with unless_set(spark, settings):
        return start_foreach_batch(stream, stage_and_write, checkpoint, every)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the batch start time as `batch_mark`, for use by `only_in_this_batch`. It is stable across replays."""
    return stream.withColumn("batch_mark", current_timestamp())


def only_in_this_batch(condition: Column) -> Column:
    """Return an aggregate that is true if this is the first batch in which a row of the group meets `condition`.

    Batch timestamps are only checked for equality, so setting the clock back between batches has no effect.
    """
    batch_timestamp = when(condition, col("batch_mark"))
    return (F.min(batch_timestamp) == current_timestamp()) & (
        F.max(batch_timestamp) == current_timestamp()
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation merges them before the shuffle.
    """
    flagged_df = (
        with_batch_timestamp(stream)
        .groupBy(*stream.columns)
        .agg(only_in_this_batch(lit(True)).alias("is_new"))
    )
    return flagged_df.where("is_new").drop("is_new")
