"""The load registry, which assigns each snapshot a load ID that stays the same across job restarts."""

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from clickmart.feeds import FEEDS
from clickmart.functions.times import timestamp_literal, utc_now
from clickmart.sources.tables import StoredTable
from clickmart.sources.warehouse import Load, Warehouse, parse_load_tag


def load_registry_table(warehouse: Warehouse) -> StoredTable:
    """Return the registry table, with one row per load. `digest` is a hash of the load's accepted lines."""
    return warehouse.table(
        "audit/load_runs", "load_id bigint, loaded_at timestamp_ntz, digest bigint"
    )


def register_load(warehouse: Warehouse, digest: int) -> Load:
    """Return the latest load if its digest matches; otherwise register a new load with an ID above all existing ones."""
    latest_entry = _get_latest_registry_entry(warehouse)
    max_load_id = _get_max_load_id(
        warehouse, latest_entry.load_id if latest_entry else 0
    )
    if (
        latest_entry
        and latest_entry.load_id == max_load_id
        and latest_entry.digest == digest
    ):
        return Load(latest_entry.load_id, latest_entry.loaded_at)

    load = Load(max_load_id + 1, utc_now())
    entry_columns = {
        "load_id": lit(load.load_id),
        "loaded_at": timestamp_literal(load.loaded_at),
        "digest": lit(digest),
    }
    load_registry_table(warehouse).append(
        warehouse.spark.range(1, numPartitions=1).withColumns(entry_columns), load.tag
    )
    return load


def get_raw_load(warehouse: Warehouse) -> Load:
    """Return the load stored in the raw tables. Raise `RuntimeError` unless all four contain the latest load."""
    latest_entry = _get_latest_registry_entry(warehouse)
    load = latest_entry and Load(latest_entry.load_id, latest_entry.loaded_at)
    if not load or any(warehouse.raw(feed).last_tag() != load.tag for feed in FEEDS):
        raise RuntimeError(
            f"The raw tables in {warehouse.root} hold no complete snapshot. Load the bucket first."
        )
    return load


def _get_latest_registry_entry(warehouse: Warehouse) -> Row | None:
    return load_registry_table(warehouse).read().orderBy(desc("load_id")).first()


def _get_max_load_id(warehouse: Warehouse, max_known_id: int) -> int:
    """Return the highest load ID in use, with `max_known_id` as a lower bound.

    IDs of appended loads are parsed from their write tags. For imported, streamed and compacted files, Parquet
    statistics prune every row group without a higher ID, so no rows are read unless one exists.
    """
    paths_to_scan = []
    for table in map(warehouse.history, FEEDS):
        for write in table.live_writes():
            if (load_id := parse_load_tag(write.tag)) is None:
                paths_to_scan.append(f"{table.path}/{write.name}")
            else:
                max_known_id = max(max_known_id, load_id)
    if not paths_to_scan:
        return max_known_id
    higher_ids_df = (
        warehouse.spark.read.schema("load_id bigint")
        .parquet(*paths_to_scan)
        .where(col("load_id") > max_known_id)
    )
    return higher_ids_df.agg(F.max("load_id")).first()[0] or max_known_id
