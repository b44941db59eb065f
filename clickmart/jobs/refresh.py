"""Full refresh of the marts, and the end-to-end pipeline from the source bucket to the marts."""

import logging
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from clickmart.ingest.loads import get_raw_load
from clickmart.ingest.snapshot import load_raw_snapshot
from clickmart.jobs.history import append_history
from clickmart.operators.relational import union_all
from clickmart.plans.clickstream import Clickstream
from clickmart.plans.flat import FlatClickstream
from clickmart.plans.marts import MARTS, Mart
from clickmart.session import run_concurrently
from clickmart.sources.bucket import Bucket
from clickmart.sources.folders import Folder, Scratch
from clickmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def refresh_marts(
    warehouse: Warehouse,
    clickstream: Clickstream | None = None,
    names: Iterable[str] = tuple(MARTS),
) -> None:
    """Fully recompute the named marts from `clickstream`, which defaults to the warehouse's history.

    All marts are written before any is committed, so the dashboard mixes old and new data only briefly. If a mart
    fails to compute, the run aborts with every mart unchanged. Views from `create_mart_views` are updated afterwards.
    """
    marts = [MARTS[name] for name in dict.fromkeys(names)]
    with Scratch(warehouse.spark) as scratch:
        flat_clickstream = FlatClickstream(
            clickstream or Clickstream(warehouse.read_history), scratch
        )
        commit_callbacks = run_concurrently(
            warehouse.spark,
            lambda mart: mart.prepare(flat_clickstream, warehouse),
            marts,
        )
    for mart, commit in zip(marts, commit_callbacks):
        commit()
        log.info("Published %s.", mart.name)
    for database in Folder(warehouse.spark, warehouse.root).names("exposed"):
        create_mart_views(warehouse, database)


def read_published_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the latest published version of all nine marts, keyed by name."""
    return {name: mart.table(warehouse).read() for name, mart in MARTS.items()}


def create_mart_views(warehouse: Warehouse, database: str) -> None:
    """Create a view in `database` over each mart's published files, giving SQL tools a stable name to query.

    The database is registered in the warehouse, so later refreshes point the views at the new files.
    """
    warehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, mart in MARTS.items():
        for folder in mart.table(
            warehouse
        ).live_folders():  # empty until first published, then exactly one folder
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.{name} AS SELECT * FROM parquet.`{folder}`"
            )
    root = Folder(warehouse.spark, warehouse.root)
    if not root.has(f"exposed/{database}"):
        root.make_marker(f"exposed/{database}")


def compute_mart_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row per published mart with its `row_cnt` and the `total` of its measures."""

    def summarize_mart(mart: Mart) -> DataFrame:
        total_expr = f"coalesce(sum({' + '.join(mart.measures)}), 0) AS total"
        return (
            mart.table(warehouse)
            .read()
            .selectExpr(f"'{mart.name}' AS mart", "count(*) AS row_cnt", total_expr)
        )

    return union_all(map(summarize_mart, MARTS.values()))


def bucket_to_marts(
    spark: SparkSession,
    source: str | os.PathLike | Bucket,
    warehouse_dir: str | os.PathLike,
    strict: bool = False,
) -> DataFrame:
    """Ingest the bucket into history as one new load, republish all marts, and return `compute_mart_totals`.

    The load is identified by its contents, so retrying after a failure at any stage stores it exactly once.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_raw_snapshot(spark, source, warehouse.root, strict)
    append_history(warehouse, warehouse.read_raw, get_raw_load(warehouse))
    refresh_marts(warehouse)
    return compute_mart_totals(warehouse)
