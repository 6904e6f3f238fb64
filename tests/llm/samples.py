"""Small test inputs for the corpus operators. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemart.session import create_report_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "_work0",
    "_FIELDS0",
    "_key0",
    "key",
    "value",
    "print",
    "id",
    "document",
    "a.b`c",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ri mon el us ka no pe"
) -> str:
    """Generate random pseudo-words, twelve per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + (" " if n % 12 else ".\n") for n, word in enumerate(words, 1)
    ).strip()


def generate_fuzz_texts(
    fragments: Sequence[str], count: int, max_fragments: int = 30
) -> list[str]:
    """Generate ``count`` texts by concatenating randomly chosen fragments."""
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def make_edge_case_rows(texts: Sequence[str] = ()) -> list[tuple]:
    """Return ``(doc_id, text)`` rows for ``texts`` plus null, empty, long and duplicate cases."""
    edge_cases = [
        None,
        "",
        " \t\n",
        "Ünï 😀 ſ İ\x00  x y\r\n﻿",
        generate_text(0, 30_000),
        "x" * 9_000,
    ]
    rows = list(enumerate([*texts, *edge_cases]))
    return [*rows, rows[0], (None, generate_text(1, 30)), (0, generate_text(2, 30))]


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], *extra_cols: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns set to their own names."""
    literals = [F.lit(name).alias(name) for name in (*PASSTHROUGH_COLUMNS, *extra_cols)]
    return (
        create_report_df(spark, rows, "doc_id long, text string")
        .coalesce(2)
        .select("*", *literals)
    )


def assert_each_row(
    result: DataFrame,
    rows: Sequence[tuple],
    get_actual: Callable,
    get_expected: Callable,
) -> None:
    """Assert that rows and passthrough columns are preserved and each output is as expected."""
    result_rows = result.toArrow().to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in result_rows) == Counter(rows)
    for row in result_rows:
        assert tuple(row[name] for name in PASSTHROUGH_COLUMNS) == PASSTHROUGH_COLUMNS
        assert get_actual(row) == get_expected(row["text"] or ""), repr(row["text"])[
            :300
        ]


def span_tuples(row: dict) -> list[tuple]:
    """Return a row's ``spans`` as tuples."""
    return [tuple(span.values()) for span in row["spans"]]


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample document texts, keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
