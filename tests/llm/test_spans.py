"""Tests for merging, redacting and removing text spans."""

from pyspark.sql import functions as F

from gablemart.llm import spans
from gablemart.llm.personal_examples import SCHEMA
from gablemart.session import create_report_df


def test_overlapping_nested_and_adjacent_spans(spark):
    input_spans = [("a", 1, 4), ("b", 2, 3), ("c", 3, 5), ("d", 5, 6), ("e", 8, 9)]
    rows = [
        ("😀12345﻿789", input_spans),
        ("plain", []),
        (None, []),
        ("all", [("a", 0, 3)]),
    ]
    text_col = F.col("text")
    spans_col = F.col("spans")
    result_df = create_report_df(spark, rows, SCHEMA).select(
        spans.redacted(text_col, spans_col),
        spans.remove_spans(text_col, spans_col),
        spans.merge_overlapping(spans_col),
        spans.listing(spans.filter_by_kind(spans_col, ["a", "e"])),
    )
    assert list(map(tuple, result_df.collect())) == [
        ("😀[A][D]﻿7[E]9", "😀﻿79", [(1, 5), (5, 6), (8, 9)], "a:1:4,e:8:9"),
        ("plain", "plain", [], ""),
        (None, None, [], ""),
        ("[A]", "", [(0, 3)], "a:0:3"),
    ]
