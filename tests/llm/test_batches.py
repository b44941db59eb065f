"""Tests for the Arrow batch and array helpers shared by the text operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col

from clickmart.llm.arrays import to_byte_buffer, hash_spans
from clickmart.llm.batches import split_batch, whole_text, with_arrow_columns


def test_split_batch_limits_size_and_preserves_rows():
    texts = pa.array(["x" * size for size in (10, 5000, 10, 10, 400, 400, 400, 0)])
    chunks = [chunk for (chunk,) in split_batch([texts], most_bytes=1000)]
    assert pa.concat_arrays(chunks) == texts
    assert all(chunk.nbytes <= 1000 or len(chunk) == 1 for chunk in chunks)


def test_with_arrow_columns_replaces_existing_columns_and_evaluates_once(spark):
    input_df = spark.sql(
        "SELECT string(X'61FF') AS text, 'old' AS size, map(1, 2) AS `odd.name`, 1 AS twin, 2 AS twin"
    )
    schema = "size int, seen string"
    result_df = with_arrow_columns(
        input_df,
        [whole_text("text")],
        lambda texts: [pc.utf8_length(texts), texts],
        schema,
    )
    filtered_df = result_df.where(col("size") > 0).drop("text")
    assert [tuple(row) for row in filtered_df.collect()] == [(2, {1: 2}, 1, 2, "a�")]
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_span_hashes_depend_only_on_content_order_and_length():
    thue_morse = "".join("ab"[index.bit_count() % 2] for index in range(2048))
    complement = thue_morse.translate(
        str.maketrans("ab", "ba")
    )  # These two strings collide under polynomial hashes.
    texts = [
        "",
        "\0",
        "a",
        "a\0",
        "12345678abcdefgh",
        "abcdefgh12345678",
        thue_morse,
        complement,
    ]
    data, offsets = to_byte_buffer(pa.array(texts + texts[::-1]))
    hashes = hash_spans(data, offsets[:-1], offsets[1:])
    assert len(set(hashes)) == len(texts)
    assert np.array_equal(hashes, hashes[::-1])
