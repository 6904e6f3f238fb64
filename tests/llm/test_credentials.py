"""Tests for credential detection and linking. All keys, passwords and hosts are fake."""

import hashlib
import re

from gablemart.llm import jobs
from gablemart.llm.credentials import CREDENTIAL_RULES, CredentialRule, find_credentials
from tests.llm import samples
from tests.planning import get_physical_plan

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
SECRET_KEY = "madeUp0/" * 5

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def find_strong_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def is_accepted(rule: CredentialRule, match: str) -> bool:
    flags = re.ASCII | re.IGNORECASE * ("(?i)" in rule.accept)
    return bool(re.search(rule.accept.replace("(?i)", ""), match, flags))


def find_all_spans(text: str, max_distance: int) -> list[tuple]:
    boundaries = [
        m.start() for m in re.finditer(r"(?a)\n[ \t\r]*(\n|\[[\w .-]+\])", text)
    ]
    candidates = [
        (
            rule,
            match.start(),
            match.end(),
            sum(offset < match.start() for offset in boundaries),
        )
        for rule in CREDENTIAL_RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if is_accepted(rule, match[0])
    ]

    def is_confirmed(rule: CredentialRule, start: int, end: int, scope: int) -> bool:
        return not rule.needs or any(
            other.role in rule.needs
            and other_scope == scope
            and 0
            <= max(other_start - end, start - other_end)
            <= (max_distance if other.needs else len(text))
            for other, other_start, other_end, other_scope in candidates
        )

    while (confirmed := [c for c in candidates if is_confirmed(*c)]) != candidates:
        candidates = confirmed
    weak_spans = [
        (rule.kind, start, end) for rule, start, end, _ in candidates if rule.needs
    ]
    return sorted(find_strong_spans(text) + weak_spans, key=lambda span: span[1])


def test_spans_match_brute_force_reference(spark):
    fragments = [
        *(
            "token",
            "PassWord",
            "api_key",
            "pwd",
            "user",
            "host",
            "secret",
            "ſecret",
            "=",
            " : ",
        ),
        *(
            '"',
            "abc",
            "longvalue1",
            "0f" * 8,
            ACCESS_ID,
            "AKIA1",
            SECRET_KEY,
            "db://h.example ",
        ),
        *(
            " ",
            " ",
            " ",
            "😀é",
            "\n",
            "\n\n",
            "\n[next]",
            "." * 17 + " ",
            "user=u ",
            "pwd=p ",
        ),
    ]
    rows = samples.make_edge_case_rows(
        [*samples.generate_fuzz_texts(fragments, 400), "user=u pwd=p\n" * 400]
    )
    result = find_credentials(
        samples.make_documents_df(spark, rows, "spans", "start"), reach=20
    )
    samples.assert_each_row(
        result, rows, samples.span_tuples, lambda text: find_all_spans(text, 20)
    )


def test_weak_matches_require_a_nearby_complementary_match(spark):
    expected = {
        "user=ann": [],
        "pwd=abc pass=def": [],
        f"{SECRET_KEY} https://docs.example": [],
        "user=ann\npwd=abc": ["login", "password"],
        "user=ann\n\npwd=abc": [],
        "[one]\nuser=ann\n[two]\npwd=abc": [],
        "user=ann" + " " * 200 + "pwd=abc": ["login", "password"],
        "user=ann" + " " * 201 + "pwd=abc": [],
        f"{ACCESS_ID} {SECRET_KEY} s3://bucket.example": [
            "access",
            "random",
            "endpoint",
        ],
    }
    rows = find_credentials(
        samples.make_documents_df(spark, list(enumerate(expected)))
    ).collect()
    assert {row.text: [span.kind for span in row.spans] for row in rows} == expected


def test_strong_match_confirms_weak_matches_anywhere_in_its_scope(spark):
    key_id = f"aws_access_key_id = {ACCESS_ID}\n"
    key = f"aws_secret_access_key = {SECRET_KEY}\n"
    token = f"aws_session_token = {'x' * 400}\n"
    expected = {
        f"[default]\n{key_id}{token}{key}": [SECRET_KEY],
        f"[default]\n{key}{token * 500}{key_id}": [SECRET_KEY],
        f"[default]\n{key_id}{token}[other]\n{key}": [],
        f"[default]\n{token}{key}": [],
        ACCESS_ID + SECRET_KEY: [],
    }
    rows = find_credentials(
        samples.make_documents_df(spark, list(enumerate(expected)))
    ).collect()
    assert expected == {
        row.text: [
            row.text[start:end] for kind, start, end in row.spans if kind == "random"
        ]
        for row in rows
    }


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(samples.make_documents_df(spark, [])).collect() == []


def test_sample_report_matches_reference_without_python_udfs(spark, sample_dir):
    texts = samples.load_sample_texts(sample_dir)
    report = jobs.secret_scan(spark, sample_dir)
    assert "Python" not in get_physical_plan(report)
    rows = report.collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        serialized = ",".join(
            f"{k}:{a}:{b}" for k, a, b in find_strong_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:4] == tuple(map(serialized.count, ("assign", "access", "hex")))
