"""Local SparkSession setup for tests."""

from contextlib import chdir
from pathlib import Path

from pyspark.sql import SparkSession

from clickmart.session import build_session

_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


def local_session(work_dir: Path) -> SparkSession:
    """Start a session in `work_dir` so that, as on a cluster, its tasks cannot import this package."""
    with chdir(work_dir):
        spark = build_session(_SETTINGS)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
