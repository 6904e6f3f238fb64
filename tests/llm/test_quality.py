"""Tests for document quality rules."""

import re
from collections import Counter

from gablemart.llm import jobs
from gablemart.llm.quality import QualityRule, apply_quality_rules
from gablemart.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.llm import samples
from tests.planning import get_physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_dup_lines",
    "n_repeat_words",
)


def count(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        sum(map(str.isupper, text)),
        len(lines) - len(set(lines)),
        len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(8)
            }
        ),
    )


def test_counts_match_python_reference(spark):
    fragments = [
        "a ",
        "a ",
        "a b ",
        "É#\v",
        "a a a a ",
        "\n",
        "x|y\r\n",
        "1 2 3 4 5 6 7 8 ",
    ]
    rows = samples.make_edge_case_rows(
        [
            *samples.generate_fuzz_texts(fragments, 300),
            "a " * 8,
            "a " * 9,
            "a " * 20_000,
        ]
    )
    result_df = apply_quality_rules(
        samples.make_documents_df(spark, rows, "kept", "N_WORDS")
    )
    samples.assert_each_row(
        result_df, rows, lambda row: tuple(row[c] for c in COUNT_COLUMNS), count
    )


def test_each_violation_is_reported_by_the_matching_rule(spark):
    lines = [f"the w{n}a w{n}b w{n}c" for n in range(10)]
    expected = {
        None: ["too_short"],
        "\n".join(lines[:5]): [],
        "\n".join(lines[:5])[4:]: ["too_short"],
        " ".join(lines[:3] * 2): ["repetitive"],
        "\n".join(line + "x" * 50 for line in lines): ["word_length"],
        " | ".join(lines): ["symbols"],
        "\n".join(lines).replace("w", "WWW"): ["capitals"],
        "\n".join(lines).replace("the", "teh"): ["stop_words"],
        "\nmenu\n".join(lines): ["duplicate_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["ellipsis_lines"],
    }
    result_rows = apply_quality_rules(
        samples.make_documents_df(spark, list(enumerate(expected)))
    ).collect()
    assert {row.text: row.failed_rules for row in result_rows} == expected
    assert all(row.kept == (not row.failed_rules) for row in result_rows)


def test_custom_thresholds_and_empty_input(spark):
    docs_df = samples.make_documents_df(spark, [(1, "a b"), (2, "a b c")])
    result_df = apply_quality_rules(
        docs_df, [QualityRule("long", "n_words", None, None, 2)]
    )
    assert [row.doc_id for row in result_df.filter("kept").collect()] == [1]
    assert apply_quality_rules(samples.make_documents_df(spark, []), []).collect() == []


def test_sample_is_evaluated_in_one_pass_and_matches_labels(spark, sample_dir):
    report_df = jobs.quality_verdicts(spark, sample_dir)
    assert not re.search("Exchange|Python", get_physical_plan(report_df))
    assert_matches_sql(
        report_df.drop("kept", "failed_rules"),
        build_statement("quality_counts"),
        sample_dir,
    )
    labelled_df = report_df.join(jobs.read_table(spark, sample_dir, "labels"), "doc_id")
    agreement_df = labelled_df.filter("n_words >= 20").selectExpr(
        "avg(int(int(kept) = quality))"
    )
    assert agreement_df.first()[0] > 0.98
