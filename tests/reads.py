"""Test helper for counting how many times a job scans each input feed."""

from pyspark.sql import DataFrame, SparkSession

from clickmart.feeds import FEEDS, Feed
from clickmart.sources.inputs import batch_feed_reader


class CountingFeedReader:
    """Batch feed reader that uses accumulators to count the rows read from each feed in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._read = batch_feed_reader(spark, data_dir)
        self._drawn = {feed: spark.sparkContext.accumulator(0) for feed in FEEDS}

    def __call__(self, feed: Feed) -> DataFrame:
        df = self._read(feed)
        rows_read = self._drawn[feed]

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def passes(self, feed: Feed) -> float:
        return self._drawn[feed].value / self._read(feed).count()
