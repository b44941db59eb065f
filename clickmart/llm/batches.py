"""Helpers for running vectorized functions over a DataFrame in size-bounded slices of Arrow batches."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Vectorized code needs up to ~30x the slice size in memory. Code that loops over distinct words benefits from large slices.
SLICE_BYTES = 1 << 20
LARGE_SLICE_BYTES = 10 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def whole_text(column: str | Column) -> Column:
    """Sanitize a text column for all operators: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def unused_name(purpose: str) -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{purpose}_{uuid.uuid4().int % 10**18}"


def limit_arrow_batch_size(spark: SparkSession, slice_bytes: int = SLICE_BYTES) -> None:
    """Limit Arrow batches to about one slice, unless the session already sets a limit.

    The default batch is 10,000 documents, and each task holds several copies of it off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(
            _MAX_BATCH_BYTES_KEY, slice_bytes * 4 // 5
        )  # Spark's batches slightly exceed the limit.


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], object]
) -> Callable[[], object]:
    """Return a getter for tasks that lazily calls `factory` once per worker process and caches the result for the job."""
    cache = spark.sparkContext.broadcast(
        []
    )  # Workers reuse broadcast values across tasks.

    def get_or_create() -> object:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def split_batch(
    arrays: Sequence[pa.Array], most_bytes: int = SLICE_BYTES
) -> Iterator[Sequence[pa.Array]]:
    """Recursively split equal-length arrays in half until each slice fits in `most_bytes` or is a single row."""
    row_cnt = len(arrays[0])
    if row_cnt > 1 and sum(array.nbytes for array in arrays) > most_bytes:
        yield from split_batch([array[: row_cnt // 2] for array in arrays], most_bytes)
        yield from split_batch([array[row_cnt // 2 :] for array in arrays], most_bytes)
    elif row_cnt:
        yield arrays


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each slice of `inputs` in an Arrow UDF.

    `compute` must return the columns in schema order. Only the inputs are sent to Python, and there is no shuffle.
    """
    limit_arrow_batch_size(df.sparkSession, slice_bytes)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_batch(
                batch if isinstance(batch, tuple) else [batch], slice_bytes
            ):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(*batch_slice), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    result_col = unused_name("result")
    df = df.withColumn(result_col, compute_udf.asNondeterministic()(*inputs))
    return df.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)
