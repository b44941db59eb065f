"""End-to-end CLI tests, from an empty directory to published marts."""

import os
import time

import pytest

from clickmart.catalog import QUERIES
from clickmart.cli import main
from clickmart.feeds import FEEDS, GEO
from clickmart.jobs.incremental import daily_campaign_purchases_table
from clickmart.jobs.refresh import read_published_marts
from clickmart.streaming.landing import landed_rows
from clickmart.streaming.traffic import live_visits
from tests.compare import assert_matches_sql
from tests.exports import to_jsonl, write_bucket, make_zip
from tests.shops import make_golden_shop


def test_batch_jobs_run_end_to_end(spark, warehouse, golden_dir, tmp_path, capsys):
    tables = make_golden_shop().tables
    archives = {
        f"2025/{feed.name}.jsonl.zip": make_zip(to_jsonl(tables[feed.name]))
        for feed in FEEDS
    }
    source = str(write_bucket(tmp_path / "bucket", archives))

    commands = [
        ["load", "--source", source],
        ["init"],
        ["append"],
        ["compact"],
        ["update"],
    ]
    for command in [
        *commands,
        ["refresh", "--marts", "buyer_profile"],
        ["expose", "--database", "shop"],
    ]:
        main([*command, "--warehouse", warehouse.root])
    main(
        [
            "query",
            "lead_ratio",
            "--data",
            warehouse.root,
            "--output",
            str(tmp_path / "result"),
        ]
    )

    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "lead_ratio", golden_dir
    )
    assert_matches_sql(spark.table("shop.buyer_profile"), "buyer_profile", golden_dir)
    assert spark.table("shop.hourly_funnel").isEmpty()
    assert_matches_sql(
        daily_campaign_purchases_table(warehouse).read(),
        "incremental_campaign_refresh",
        golden_dir,
    )

    main(["refresh", "--marts", "hourly_funnel", "--warehouse", warehouse.root])
    assert_matches_sql(spark.table("shop.hourly_funnel"), "hourly_funnel", golden_dir)
    main(["superseded", "--warehouse", warehouse.root])
    assert "history/geo_events/00000001-append-load-1/part-" in capsys.readouterr().out


def test_stream_respects_files_per_batch(warehouse, tmp_path):
    for part in range(2):
        data_dir = make_golden_shop().land(tmp_path / "landing", part, 2)
    main(
        [
            "stream",
            "click_visits",
            "--data",
            data_dir,
            "--files-per-batch",
            "1",
            "--warehouse",
            warehouse.root,
        ]
    )
    assert len(live_visits(warehouse).table.live_folders()) == 2
    assert_matches_sql(live_visits(warehouse).read(), "stream_click_visits", data_dir)


def test_stream_ingests_archives_regardless_of_file_age(warehouse, tmp_path):
    keys = ["a b/é%20/geo_events.jsonl.zip", "geo_events.jsonl.zip"]
    for key, mtime in zip(keys, (time.time(), 1)):
        os.utime(
            write_bucket(tmp_path / "bucket", {key: make_zip("{}")}) / key,
            (mtime, mtime),
        )
        main(
            [
                "stream",
                "archives",
                "--data",
                str(tmp_path / "bucket"),
                "--warehouse",
                warehouse.root,
            ]
        )
    assert (
        sorted(row.object_key for row in landed_rows(warehouse, GEO).read().collect())
        == keys
    )


def test_list_prints_every_query_with_its_docstring(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}


def test_job_requires_warehouse_argument():
    with pytest.raises(SystemExit):
        main(["refresh"])
