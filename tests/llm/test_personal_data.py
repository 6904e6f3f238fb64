"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from gablemart.llm import crf, jobs, personal_data
from gablemart.llm.personal_examples import SCHEMA, generate_synthetic_examples
from gablemart.session import create_report_df
from tests.llm import samples


@pytest.fixture(scope="module")
def tagger(spark):
    return personal_data.fit_tagger(generate_synthetic_examples(spark))


def matched_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_valid_card(match: str) -> bool:
        luhn_digits = "".join(
            str(int(d) << i % 2) for i, d in enumerate(extract_digits(match)[::-1])
        )
        return (
            12 <= len(extract_digits(match)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", "[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_viterbi_and_forward_backward_match_brute_force(monkeypatch):
    monkeypatch.setattr(crf, "_SEQUENCES_AT_ONCE", 3)
    rng = np.random.default_rng(0)
    bounds = [0, 1, 5, 7, 12, 16]
    scores = rng.normal(size=(16, 3))
    transitions = rng.normal(size=(3, 3))
    steps = crf.Sequences([], np.zeros(16, int), np.array(bounds[:-1])).steps()
    best_labels = []
    marginals = np.zeros((16, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in zip(bounds, bounds[1:]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        tokens = np.arange(start, end)
        path_scores = scores[tokens, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        best_labels += paths[path_scores.argmax()].tolist()
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert crf.viterbi(scores, transitions, steps).tolist() == best_labels
    for actual, expected in zip(
        crf.forward_backward(scores, transitions, steps), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_pattern_spans_match_reference_regexes(spark, tagger):
    fragments = [
        *(
            "ann",
            "@",
            "@mail.example",
            ".",
            "_",
            "+",
            "+1",
            "-",
            " ",
            " ",
            "(555)",
            "010",
            "😀é\n",
        ),
        *(
            "192.0.2.1",
            "256",
            "0000255.",
            "4111 1111 1111 1111",
            "4111111111111112",
            "٣",
        ),
    ]
    rows = samples.make_edge_case_rows(
        [*samples.generate_fuzz_texts(fragments, 600, 14), "1" * 4000, "a@b.c " * 3000]
    )
    result_df = personal_data.find_personal_data(
        samples.make_documents_df(spark, rows, "spans"), tagger
    )

    def get_pattern_spans(row: dict) -> list[tuple]:
        return [
            span
            for span in samples.span_tuples(row)
            if span[0] in personal_data.PATTERNS
        ]

    samples.assert_each_row(result_df, rows, get_pattern_spans, matched_spans)


def test_tagger_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out_df = generate_synthetic_examples(spark, 300, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = personal_data.find_personal_data(held_out_df, tagger).collect()
    true_spans, predicted_spans = (
        {
            (n, span.start, span.end)
            for n, row in enumerate(rows)
            for span in row[column]
        }
        for column in ("truth", "spans")
    )
    assert len(true_spans & predicted_spans) > 0.95 * max(
        len(true_spans), len(predicted_spans)
    )


def test_redaction_changes_only_personal_data(spark, tagger):
    expected_redactions = {
        "Ask Dr. Émile Example, or call (555) 010-0199.": "Ask Dr. [NAME], or call [CONTACT].",
        "We met at 12 Sample Street in May": "We met at [ADDRESS] in May",
        "mail ann [at] site [dot] example now": "mail [CONTACT] now",
        "It says 000-12-3456 and <a@mail.example>": "It says [ACCOUNT] and <[EMAIL]>",
        "from 192.0.2.1\nto +1 (555) 010-0199%%%": "from [IP]\nto [PHONE]%%%",
        "use 4111111111111111 4111111111111111 now": "use [ACCOUNT] [ACCOUNT] now",
    }
    clean_texts = [
        "The New Year came on 2021-01-01. Prices rose by 1,250.",
        "A | B!! 4.0",
        "",
        None,
    ]
    clean_texts += ["your parcel 4111111111111112 has left"]
    texts = [*expected_redactions, *clean_texts]
    docs_df = samples.make_documents_df(spark, list(enumerate(texts)), "spans")
    redacted_df = personal_data.redact_personal_data(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.sort("doc_id").collect()] == [
        *expected_redactions.values(),
        *clean_texts,
    ]


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a b", [("name", None, 1), None])]]
)
def test_empty_inputs_and_incomplete_labels(spark, examples):
    empty_tagger = personal_data.fit_tagger(create_report_df(spark, examples, SCHEMA))
    docs_df = samples.make_documents_df(spark, [(1, "Dr. Ann Example")])
    assert personal_data.find_personal_data(docs_df, empty_tagger).first().spans == []
    assert (
        personal_data.find_personal_data(docs_df.limit(0), empty_tagger).collect() == []
    )


def test_sample_scan_flags_only_documents_with_digits(spark, sample_dir):
    texts = samples.load_sample_texts(sample_dir)
    rows = jobs.personal_data_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any("account" in row.spans for row in rows)
    for row in rows:
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in matched_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(map(serialized_spans.count, personal_data.PATTERNS))
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])
