"""Synthetic texts and tables for tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "x",
    "  two  spaces   and a tail  ",
    "It's O'Neil's; they'll've 1234567 cafés and more\x1c\x85.",
    "漢字とかな, Ελληνικά, \U0001f9ee\U0001f469‍\U0001f4bb, \x00, � and ▁ signs",
    "a  <|endoftext|> b<|endoftext|><|endoftext|><s></s><unk><0x41>",
    "same",
    "same",
]

_SYLLABLES = "ka lo mi ren tu sa vel or ni da pe shi mun ba".split()
_EDGE_CASE_FRAGMENTS = [
    *"angithe=-*.'1é漢▁\n\0\xa0 ",
    "  ",
    " " * 15,
    "'s",
    "<s>",
    "<|endoftext|>",
    "\U0001f9ee",
]


def random_words(seed: int, word_cnt: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_cnt)
    ]


def prose(seed: int, word_cnt: int = 120) -> str:
    return " ".join(random_words(seed, word_cnt))


def random_texts(text_cnt: int) -> list[str]:
    """Generate texts from tiny alphabets, so that tokenizer merges frequently overlap and tie."""
    rng = random.Random(1)
    alphabets = (
        rng.sample(_EDGE_CASE_FRAGMENTS, rng.randint(1, 6)) for _ in range(text_cnt)
    )
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(150))) for alphabet in alphabets
    ]


def make_long_texts() -> list[str]:
    long_word = "".join(random.Random(2).choices("acgt", k=50_000))
    return [prose(3, 100_000), long_word, "a" * 100_001, " " * 100_003, "ng" * 50_000]


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def make_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, list(enumerate(texts)))


def store(folder: Path, name: str, rows: list[tuple], schema: str) -> None:
    pq.write_table(_to_arrow_table(rows, schema), folder / f"{name}.parquet")


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
