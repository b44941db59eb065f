"""Directory operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickmart.session import new_scratch_path


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the form Spark uses when reporting file paths."""
        return self._files.makeQualified(self._locate("")).toString().rstrip("/")

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self, subdir: str = "") -> list[str]:
        """List the entry names in this directory, or in `subdir` if given.

        The listing is fetched as one string, since a Py4J call per entry takes seconds on a long-lived stream's output.
        """
        if not self.has(subdir):
            return []
        statuses = self._files.listStatus(self._locate(subdir))
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        listing = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._locate(name))

    def move(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}.")

    def make_marker(self, name: str) -> None:
        """Create an empty marker file. Unlike a directory rename, this is atomic even on object stores."""
        self._files.create(self._locate(name), False).close()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class Scratch(Folder):
    """Context manager for a temporary staging directory under the checkpoint directory, deleted on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self._catalog_names = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        for table_name in self._catalog_names:
            self.spark.sql(f"DROP TABLE {table_name}")
        self._files.delete(self._locate(""), True)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and read it back.

        Unlike a checkpoint, the result supports column pruning and gives the planner accurate size statistics.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_partitioned(self, df: DataFrame, column: str) -> DataFrame:
        """Stage `df` partitioned by `column`, so that filters on it benefit from partition pruning."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.partitionBy(column).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stage_bucketed(self, df: DataFrame, key: str, bucket_cnt: int) -> DataFrame:
        """Stage `df` as one sorted file per bucket. Registers a table, as bucketing metadata requires the catalog."""
        table_name = f"clickmart_scratch_{uuid.uuid4().hex}"
        writer = (
            df.repartition(bucket_cnt, key).write.bucketBy(bucket_cnt, key).sortBy(key)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=f"{self.uri}/{table_name}"
        )
        self._catalog_names.append(table_name)
        return self.spark.table(table_name)
