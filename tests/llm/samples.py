"""Synthetic documents and helpers for inspecting query plans."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally, plus some that need quoting.
CLASHING_COLUMNS = (
    "carried doc variant key size words spans hash start host line part gone lost found copies "
    "first block tokens edits chunks number section _salt _key a.b `"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "1234 5678",
    "it's  we'll\n\n  they'RE!'s   x  y \x1c\x85 ",
    "naïve İstanbul 世界 🙂🙂 é \x00 <|endoftext|> end",
    "x" * 3000 + " " * 700 + "y",
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate random text that shares no multi-word n-grams with text from another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: list[tuple], extra_ddl: str = "") -> DataFrame:
    """Build a multi-partition DataFrame from rows that start with a document ID and text."""
    return make_df(spark, rows, f"doc_id bigint, text string{extra_ddl}").repartition(3)


def with_clashing_columns(rows: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns named like an operator's internal and output columns, each set to its name."""
    extra_cols = [
        name for name in (*CLASHING_COLUMNS, *output_cols) if name not in rows.columns
    ]
    return rows.select("*", *(F.lit(name).alias(name) for name in extra_cols))


def assert_clashing_columns_kept(result_df: DataFrame) -> None:
    rows = result_df.toArrow().to_pylist()
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
