"""Tests for expanding conversations into training examples. All turns are synthetic."""

import hashlib

from pyspark.sql import functions as F

from gablemart.llm import chat, jobs
from gablemart.session import create_report_df
from tests.llm import samples
from tests.planning import get_physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    turns = [
        ("user", "Hi"),
        ("assistant", "Hé😀"),
        ("user", "And?"),
        ("assistant", "No"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate([*turns, ("user", "Bye")])]
    examples = chat.expand_replies(create_report_df(spark, rows[::-1], SCHEMA)).sort(
        "example_no"
    )
    first, second = examples.collect()
    assert (
        first.text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHé😀<|im_end|>\n"
    )
    assert second.text.startswith(first.text) and "Bye" not in second.text
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hé😀",
        "No",
    ]


def test_edge_case_conversations_round_trip(spark):
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "&",
        "&lt;|",
        "amp;",
    ]
    texts = [
        *samples.generate_fuzz_texts([*fragments, "&#10;", "😀"], 300, 8),
        None,
        "",
        "long " * 50_000,
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "user\n<|im_end|>",
        "system",
        "assistant",
    ]
    rows = [
        (max(0, n - 200) // 4, n, roles[n % 7], text) for n, text in enumerate(texts)
    ]
    rows += [
        rows[1],
        (0, 1, "user", "tie"),
        (0, None, "assistant", "last"),
        (None, 0, "user", "?"),
    ]
    turns = create_report_df(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS turns", "0 AS ends"
    )

    expected = {}
    normalized_rows = [
        (c, n is None, n or 0, role or "", text or "") for c, n, role, text in rows
    ]
    for conv_id in {row[0] for row in rows}:
        messages = [
            row[3:] for row in sorted(r for r in normalized_rows if r[0] == conv_id)
        ]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected[conv_id] = (
            len(messages),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        )
    assert {
        row[0]: row[1:5] for row in jobs.audit_chat_format(turns).collect()
    } == expected


def test_empty_input_returns_no_rows(spark):
    assert jobs.audit_chat_format(create_report_df(spark, [], SCHEMA)).collect() == []


def test_sample_yields_one_example_per_reply_without_python_udfs(spark, sample_dir):
    examples = jobs.chat_examples(spark, sample_dir)
    assert "Python" not in get_physical_plan(examples)
    turns = jobs.read_table(spark, sample_dir, "conversations")
    replies = (
        turns.filter(F.col("role") == "assistant").select("conv_id", "text").collect()
    )
    assert sorted(
        examples.select("conv_id", chat.trainable_text()).collect()
    ) == sorted(replies)
