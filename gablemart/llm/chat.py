"""Convert conversations into one training example per reply, using Spark built-in functions.

A turn is formatted as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Roles and texts are escaped to prevent turn injection, and ``parse_turns`` recovers the originals.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.llm.columns import quoted_col, sanitize_text
from gablemart.operators.joins import union_all

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

EXAMPLES_PER_TASK = 32

# Every special token starts with "<|", and a newline terminates the role.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text)


def unescape(text: Column) -> Column:
    """Restore an escaped role or text to its original value."""
    return _escape(
        text, tuple((escaped, raw) for raw, escaped in reversed(_ROLE_ESCAPES))
    )


def parse_turns(example: Column) -> Column:
    """Parse a formatted example into the ``role`` and ``text`` of each turn."""
    return F.zip_with(
        F.regexp_extract_all(example, F.lit(_TURN_PATTERN), 1),
        F.regexp_extract_all(example, F.lit(_TURN_PATTERN), 2),
        lambda role, text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")
        ),
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by the loss mask of an ``expand_replies`` row."""
    return unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)"))


def _chunk_conversations(conversations: DataFrame) -> list[DataFrame]:
    """Split ``ends`` into chunks of ``EXAMPLES_PER_TASK``, each a row with the turns it needs.

    Single-chunk conversations are not shuffled again. Chunks of longer ones are returned separately
    and repartitioned to avoid skew, since output size is quadratic in conversation length.
    """
    ends = f"slice(ends, skipped + 1, {EXAMPLES_PER_TASK})"
    chunks = conversations.filter("size(ends) > 0").selectExpr(
        "*", f"explode(sequence(0, size(ends) - 1, {EXAMPLES_PER_TASK})) AS skipped"
    )
    chunks = chunks.selectExpr(
        "id",
        "skipped",
        "size(ends) AS n_examples",
        f"{ends} AS ends",
        f"slice(turns, 1, array_max({ends})) AS turns",
    )
    is_long = F.col("n_examples") > EXAMPLES_PER_TASK
    return [
        chunks.filter(~is_long),
        chunks.filter(is_long).repartition("id", "skipped"),
    ]


def _build_examples(chunks: DataFrame, id_column: str) -> DataFrame:
    return (
        chunks.select("*", F.posexplode("ends").alias("place", "end"))
        .withColumn("text", F.expr("concat_ws('', slice(turns, 1, end).written)"))
        .withColumn("loss_end", F.length("text") - len(TURN_END))
        .select(
            F.col("id").alias(id_column),
            F.expr("skipped + place AS example_no"),
            "n_examples",
            "text",
            F.expr("turns[end - 1].is_reply AS has_reply"),
            F.expr("loss_end - turns[end - 1].trained AS loss_start"),
            "loss_end",
        )
    )


def _format_turn(turn: Column, reply_role: str) -> Column:
    """Return a struct of the formatted turn, its reply flag and its trainable character count."""
    role = _escape(turn["role"], _ROLE_ESCAPES)
    text = _escape(turn["text"], _TEXT_ESCAPES)
    is_reply = turn["role"] == reply_role
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n"), text, F.lit(TURN_END)).alias(
            "written"
        ),
        is_reply.alias("is_reply"),
        F.when(is_reply, F.length(text)).otherwise(0).alias("trained"),
    )


def expand_replies(
    turns: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    reply_role: str = "assistant",
    keep_unanswered: bool = False,
    then: Callable[[DataFrame], DataFrame] = lambda examples: examples,
) -> DataFrame:
    """Build one example per reply, with earlier turns as context and loss only on the reply's text.

    Returns the id, a zero-based ``example_no``, the conversation's ``n_examples``, ``text``,
    ``has_reply``, and the loss mask from ``loss_start`` to ``loss_end``. Other columns are not
    read. With ``keep_unanswered``, a conversation that does not end in a reply gets a final
    example with all its turns and an empty mask. ``then`` is applied while examples from
    single-chunk conversations are still partitioned by id, so grouping them by id needs no shuffle.

    Null roles and texts become empty strings, and nothing is truncated. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows become duplicate turns. Rows
    with a null id form one conversation. Empty input yields no examples. Each conversation must
    fit in a single string, as its last example does.
    """
    order = quoted_col(order_column)
    turn = F.struct(
        order.isNull().alias("unnumbered"),
        order.alias("number"),
        sanitize_text(role_column).alias("role"),
        sanitize_text(text_column).alias("text"),
    )
    formatted = F.transform(
        F.sort_array(F.collect_list("turn")), lambda t: _format_turn(t, reply_role)
    )

    def get_example_end(formatted_turn: Column, i: Column) -> Column:
        keep_last_turn = F.lit(keep_unanswered) & (i + 1 == F.size("turns"))
        return F.when(formatted_turn["is_reply"] | keep_last_turn, i + 1)

    conversations = (
        turns.select(quoted_col(id_column).alias("id"), turn.alias("turn"))
        .groupBy("id")
        .agg(formatted.alias("turns"))
        .withColumn("ends", F.array_compact(F.transform("turns", get_example_end)))
    )
    return union_all(
        then(_build_examples(chunks, id_column))
        for chunks in _chunk_conversations(conversations)
    )
