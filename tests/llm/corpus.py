"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, to_tuples
from threadmill.llm.queries import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "Two  words",
    "ÉCOLE École école İI ΟΔΟΣ Straße",
    "no\u00a0break\u2003and\x1cother\x85spaces \u00a0 \u3000 x",
    "日本語のテキスト 🙂🙂 e\u0301 \ufeff\x00 \U0010ffff",
    "it's 1,234.5 <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> <s> \u2581 a\u2581b  \n\n  end ",
    "x" * 3_000,
    " ".join(f"w{number % 9_973}" for number in range(70_000)),
]
# Column names that the operators use internally, plus two that differ from an input column only by case.
CONFLICTING_COLUMNS = (
    "key kept bits tile digest content group limits size n_words n_repeat_words count words origin shard epoch draws "
    "row rare tokens ids lines host path rule score cues features toxic weight _hash _input_0 TEXT Doc_Id"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_rows() -> list[tuple]:
    """Return a row per edge-case text, plus a duplicate row, a duplicate id with different text, and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "One"),
        (4, "another text"),
        (None, "without an id"),
    ]


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def random_text(rng: random.Random, n_words: int, syllables: int = 2) -> str:
    choices = ["ka", "lo", "mi", "nu", "re", "sa", "ti", "vo"]
    return " ".join("".join(rng.choices(choices, k=syllables)) for _ in range(n_words))
