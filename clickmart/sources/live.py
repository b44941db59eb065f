"""Merge-on-read tables that are updated incrementally, one batch at a time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, count, lit, pmod, xxhash64

from clickmart.functions.numbers import is_in_integers, sum_columns
from clickmart.operators.sieve import split_by_bloom_filter
from clickmart.sources.tables import StoredTable
from clickmart.sources.warehouse import Warehouse

# Number of writes a large table accumulates before compaction is triggered.
BATCHES_PER_COMPACTION = 24

_KEY_BUCKET = "key_bucket"
_KEY_BUCKETS = 1 << 14

MergeFn = Callable[[DataFrame], DataFrame]


class LiveTable:
    """A merge-on-read table. Changes are appended, and `merge_fn` reduces any sequence of them to current rows.

    Once there are `batches_per_fold` writes, the latest are compacted into one. Compaction is size-tiered: an older
    write is included only if it is no larger than the newer ones combined, so a row is rewritten once per doubling of
    its write and small batches never rewrite a large table. A value of 1 suits small marts and keeps them compacted.
    """

    def __init__(
        self,
        table: StoredTable,
        merge_fn: MergeFn,
        batches_per_fold: int = BATCHES_PER_COMPACTION,
    ):
        self.table = table
        self._fold = merge_fn
        self._batches_per_fold = batches_per_fold

    def read(self) -> DataFrame:
        """Return the current rows, with all changes merged."""
        return self._fold(self.table.read().drop(_KEY_BUCKET))

    def apply(self, changes: DataFrame, tag: str) -> None:
        if len(self.table.live_folders()) < self._batches_per_fold:
            self.table.append(self._laid_out(changes), tag)
            return

        sizes = self.table.live_sizes()
        write_cnt = min(2, len(sizes))
        while write_cnt < len(sizes) and sizes[-write_cnt - 1] <= sum(
            sizes[-write_cnt:]
        ):
            write_cnt += 1
        compacted = self._fold(
            self.table.read_latest(write_cnt).drop(_KEY_BUCKET).unionByName(changes)
        )
        self.table.replace_latest(write_cnt, self._laid_out(compacted), tag)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(LiveTable):
    """A live table optimized for looking up the keys in a batch.

    Files are sorted by the key's hash bucket, so Parquet can skip row groups that contain no requested bucket.
    A large batch hits every bucket, so a Bloom filter is also applied to avoid shuffling the whole table per batch.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, key: str, merge_fn: MergeFn
    ):
        super().__init__(
            warehouse.table(name, f"{schema}, {_KEY_BUCKET} bigint"), merge_fn
        )
        self._key = key

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `df`. Note that `df` is evaluated three times."""
        keys = df.select(self._key)
        key_stats = keys.agg(collect_set(self._bucket()), count("*"))
        buckets, key_cnt = key_stats.first() if self.table.exists() else ([], 0)
        pruned_df = (
            self.table.read()
            .where(is_in_integers(_KEY_BUCKET, buckets))
            .drop(_KEY_BUCKET)
        )
        candidates = split_by_bloom_filter(
            pruned_df, keys, self._key, key_cnt
        ).candidates
        return self._fold(candidates.join(keys.distinct(), self._key, "left_semi"))

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._key), lit(_KEY_BUCKETS))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        bucketed = df.withColumn(_KEY_BUCKET, self._bucket())
        return bucketed.hint("rebalance", _KEY_BUCKET).sortWithinPartitions(_KEY_BUCKET)


def merge_by_sum(*count_cols: str) -> MergeFn:
    """Return a merge function that sums signed `count_cols`, grouped by the other columns, and drops all-zero rows."""

    def merge(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in count_cols]
        return (
            df.groupBy(*keys)
            .agg(*sum_columns(*count_cols))
            .where(" OR ".join(f"{name} != 0" for name in count_cols))
        )

    return merge
