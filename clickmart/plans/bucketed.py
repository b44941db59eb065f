"""A bucketed clickstream for Spark sessions that run many reports on the same history."""

from pyspark.sql import DataFrame

from clickmart.feeds import FEEDS, Feed
from clickmart.plans.clickstream import Clickstream
from clickmart.session import run_concurrently
from clickmart.sources.folders import Scratch


class BucketedClickstream(Clickstream):
    """A clickstream that deduplicates each feed once and stages it in `scratch`, bucketed and sorted by key.

    Deduplicating and joining the two event feeds dominates the cost of nearly every report. On these tables
    it needs no shuffle. Choose `bucket_cnt` so that a bucket of the browser feed is a few hundred megabytes.
    """

    def __init__(self, clickstream: Clickstream, scratch: Scratch, bucket_cnt: int):
        super().__init__(clickstream.delivered)

        def stage_feed(feed: Feed) -> DataFrame:
            return scratch.stage_bucketed(
                clickstream.latest(feed), feed.key, bucket_cnt
            )

        self._latest = dict(
            zip(FEEDS, run_concurrently(scratch.spark, stage_feed, FEEDS))
        )

    def latest(self, feed: Feed) -> DataFrame:
        return self._latest[feed]
