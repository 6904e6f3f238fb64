"""Tests for the FM-index and benchmark decontamination. All benchmark items are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gablemart.llm import decontamination, jobs
from gablemart.llm.fm_index import FMIndex, suffix_array
from gablemart.session import create_report_df
from gablemart.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.llm import samples
from tests.planning import get_physical_plan

SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (9, "a b, a c B"),
    (10, "A b a"),
    (10, "é😀 c"),
    (10, "é😀 c"),
    (None, "c c c"),
    (2, "7"),
    (3, None),
    (4, "?!"),
    (5, "never seen words"),
]


def find_words(text: str | None) -> list[re.Match]:
    return list(
        re.finditer("[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode())
    )


def contamination(text: str, window: int = 3) -> tuple:
    matches = find_words(text)
    words = [match[0] for match in matches]
    hit_words = set()
    hit_chars = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = [match[0] for match in find_words(item_text)]
        for ngram in (
            item_words[i : i + window]
            for i in range(max(len(item_words) - window + 1, bool(item_words)))
        ):
            for pos in (
                i for i in range(len(words)) if words[i : i + len(ngram)] == ngram
            ):
                hit_words.update(range(pos, pos + len(ngram)))
                hit_chars.update(
                    range(matches[pos].start(), matches[pos + len(ngram) - 1].end())
                )
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(hit_words),
        sorted(item_ids),
        sorted(hit_chars),
        bool(hit_words),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200), st.lists(st.integers(1, 3), min_size=1)
)
def test_fm_index_locates_every_occurrence(sequence, pattern):
    sequence = [3, *sequence]
    terminated = [*sequence, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert suffix_array(np.array(terminated)).tolist() == expected_suffix_array
    index = FMIndex(np.array(sequence))
    (first,), (count,) = index.search(np.array([[0, *pattern]]))
    expected = [
        i for i in range(len(sequence)) if sequence[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [2**20, 20])
def test_contamination_matches_brute_force_reference(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2000)
    fragments = ["a ", "b ", "a B ", "c\n", "c ", "é😀-", "É😀 ", "7", "_", "d "]
    rows = samples.make_edge_case_rows(
        ["x a", "b a x", *samples.generate_fuzz_texts(fragments, 300), "c " * 5000]
    )
    docs = samples.make_documents_df(spark, rows, "spans", "n_hit", "item_id")
    result = decontamination.find_contamination(
        docs, create_report_df(spark, BENCHMARK_ITEMS, SCHEMA), window=3
    )

    def get_actual(row: dict) -> tuple:
        hit_chars = [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ]
        return (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            hit_chars,
            row["contaminated"],
        )

    samples.assert_each_row(result, rows, get_actual, contamination)


def test_decontaminate_drops_documents_or_removes_spans(spark):
    docs = samples.make_documents_df(
        spark, [(1, "é: a b a c b!"), (2, "clean"), (3, None)], "spans"
    )
    benchmark = create_report_df(spark, BENCHMARK_ITEMS, SCHEMA)
    for keep_rest, expected in (
        (False, ["clean", None]),
        (True, ["é: !", "clean", None]),
    ):
        cleaned = decontamination.decontaminate(
            docs, benchmark, window=3, keep_rest=keep_rest
        )
        assert cleaned.columns == docs.columns
        assert [row.text for row in cleaned.sort("doc_id").collect()] == expected


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), ([(1, "a")], []), ([(1, None)], BENCHMARK_ITEMS)],
)
def test_empty_inputs_report_no_contamination(spark, rows, items):
    docs = samples.make_documents_df(spark, rows)
    benchmark = create_report_df(spark, items, SCHEMA)
    result = decontamination.find_contamination(docs, benchmark)
    assert [row.contaminated for row in result.collect()] == [False] * len(rows)


def test_sample_overlap_matches_sql_without_a_shuffle(spark, sample_dir):
    report = jobs.benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(report)
    assert_matches_sql(report, build_statement("benchmark_overlap"), sample_dir)
