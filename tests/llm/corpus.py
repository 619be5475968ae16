"""Synthetic data builders and shared assertions for the corpus tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_executed_plan, create_df

SYLLABLES = "ba be da do fi ga ke la lu mi no pa re sa ti vo zu ö é ñ".split()
WHITESPACE = " \t\n\x0b\x0c\r"


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    common_names = (
        "id",
        "row",
        "document",
        "key",
        "count",
        "bucket",
        "_salt",
        "odd.name",
    )
    return df.withColumns(
        {name: lit("clutter") for name in (*common_names, *extra_names)}
    )


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(df)
    )
