"""Tests for URL allow/block rules. All URLs are synthetic."""

import re
import string
from itertools import product

import pytest

from gablemart.llm import jobs, urls
from gablemart.session import create_report_df
from gablemart.statements import build_statement
from tests.comparing import assert_matches_sql
from tests.llm import samples
from tests.planning import get_physical_plan

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "allow"),
    ("A.test", "/x/", "block"),
    ("b.a.test", "/", "allow"),
    ("b.a.test", "/x/y", "block"),
    ("tie.test", "/", "allow"),
    ("tie.test", "/", "block"),
    ("example", None, "block"),
    ("example", None, "block"),
    (None, "/", "block"),
    ("ba.test", "/", None),
]


def judge(url: str) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    rules = [(h.lower(), p or "", verdict) for h, p, verdict in RULES if h and verdict]
    matching_rules = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


@pytest.mark.parametrize("long_list", [False, True])
def test_verdicts_match_brute_force_reference(spark, monkeypatch, setting, long_list):
    if long_list:
        monkeypatch.setattr(urls, "MAX_BROADCAST_PREFIXES", 0)
        monkeypatch.setattr(urls, "MAX_BROADCAST_RULE_BYTES", 0)
        setting("spark.gablemart.maxGroupRows", 20)
    hosts = [
        "test",
        "A.TEST",
        "ba.test",
        "c.b.a.test",
        "tie.test",
        "É.example",
        "test:80",
        ".test",
    ]
    paths = [
        "",
        "/",
        "/x",
        "/x/",
        "/X/",
        "/x/yz",
        "?q=/x/",
        "/x#/",
        "/?u=http://a.test/x/",
    ]
    input_urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    rows = samples.make_edge_case_rows(
        [*input_urls, "a.test/x/", "://" + "a." * 5000 + "test" + "/x" * 5000]
    )
    pages_df = samples.make_documents_df(spark, rows, "host")
    rules_df = create_report_df(spark, RULES, RULE_SCHEMA)
    samples.assert_each_row(
        urls.apply_url_rules(pages_df, rules_df, "doc_id", "text"),
        rows,
        lambda row: (row["host"], row["path"], row["rule"], row["verdict"]),
        judge,
    )


def test_empty_inputs_and_invalid_verdicts(spark):
    def collect_verdicts(pages: list, rules: list) -> list:
        input_dfs = samples.make_documents_df(spark, pages), create_report_df(
            spark, rules, RULE_SCHEMA
        )
        return [
            r.verdict
            for r in urls.apply_url_rules(
                *input_dfs, "doc_id", "text", urls.BLOCK
            ).collect()
        ]

    assert collect_verdicts([], RULES) == []
    assert collect_verdicts([(1, "http://a.test/")], []) == ["block"]
    with pytest.raises(Exception, match="must allow or block"):
        collect_verdicts([], [("test", "/", "deny")])


def test_sample_verdicts_match_sql_without_python_udfs(spark, sample_dir):
    report_df = jobs.url_verdicts(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        report_df
    ) and "html" not in get_physical_plan(report_df)
    assert_matches_sql(report_df, build_statement("url_verdicts"), sample_dir)
