"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, get_sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
_FUNCTION_WORDS = "the of and to in".split()


def generate_text(seed: object, num_words: int = 80) -> str:
    """Generate seeded random text in which every fourth word is a function word."""
    rng = Random(seed)
    random_words = (
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )
    return (
        " ".join(
            word if i % 4 else rng.choice(_FUNCTION_WORDS)
            for i, word in enumerate(random_words)
        )
        + "."
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, duplicate rows and duplicate IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two Words",
        "a\xa0b \x1c É 😀\0",
        generate_text("long", 30_000),
    ]
    return [
        *((doc_id, text, "en", "web") for doc_id, text in enumerate(texts)),
        *[(20, generate_text(20), "en", "books")] * 2,
        (21, generate_text("first"), None, None),
        (21, generate_text("second"), "xx", "Web"),
        (None, generate_text("no id"), "en", None),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with IDs starting at 0."""
    return make_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add a column for each of the space-separated ``names``, plus one whose name requires quoting."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*names.split(), "odd.name"])
    )


def read_sample_rows(
    table: str, columns: Sequence[str], scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table without using Spark."""
    return list(
        zip(
            *pq.read_table(
                Path(get_sample_dir(scale), f"{table}.parquet"), columns=columns
            )
            .to_pydict()
            .values()
        )
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs entirely in the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Python", "Pandas", "Arrow", "ExistingRDD") if node in plan
    ]
