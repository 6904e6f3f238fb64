"""Detect personal data (PII) with regexes, plus a conditional random field for what they miss.

Regexes match email and IP addresses, valid card numbers and international phone numbers. The CRF
tagger adds names, street addresses, other contact details and account numbers. It processes every
line of every text within the scan task, so no shuffle is needed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.llm import batches, spans, word_shapes
from gablemart.llm.columns import quoted_col, let, sanitize_text, with_struct_fields
from gablemart.llm.crf import LinearChainCRF


def _is_ip(text: str) -> bool:
    return all(int(part.lstrip("0")[:4] or 0) <= 255 for part in text.split("."))


def _is_phone(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15


# Regex and match validator for each kind. A match that fails after (*SKIP) would also fail from
# any later start in the same run of characters, so skipping keeps matching linear on long runs.
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", bool),
    "ip": (r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9]++)++", word_shapes.is_card_number),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
TAGGED_KINDS = ("name", "address", "contact", "account")
KINDS = (*PATTERNS, *TAGGED_KINDS)

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

# BIO labels: 0 is outside any span; 2k + 1 begins and 2k + 2 continues a span of tagged kind k.
_LABEL_COUNT = 2 * len(TAGGED_KINDS) + 1

# (text index, start offset, kind index, end offset)
_Finding = tuple[int, int, int, int]


def fit_tagger(examples: DataFrame, max_characters: int = 2_000_000) -> LinearChainCRF:
    """Train the tagger on ``text`` and ``spans`` columns, e.g. from ``generate_synthetic_examples``.

    Each word is labelled with the kind of an overlapping span. Incomplete spans and kinds outside
    ``TAGGED_KINDS`` are ignored. Input larger than ``max_characters`` is sampled by hash to about
    that size, keeping texts whole. Empty input produces a tagger that predicts no spans.
    """
    sanitized = examples.select(sanitize_text("text").alias("text"), "spans")
    total_chars = sanitized.selectExpr("sum(length(text) + 1)").first()[0] or 1
    sample = sanitized.filter(
        F.pmod(F.xxhash64("text"), F.lit(total_chars)) < max_characters
    ).distinct()
    table = sample.toArrow().sort_by("text")

    words = batches.find_words(pa.array(table["text"].to_pylist(), pa.string()))
    word_indices = np.arange(len(words.starts))
    starts, ends = words.spans(word_indices, word_indices)
    labels = np.zeros(len(word_indices), np.intp)
    for text_index, labelled_spans in enumerate(table["spans"].to_pylist()):
        text_words = word_indices[
            words.firsts[text_index] : words.firsts[text_index + 1]
        ]
        for span in labelled_spans or ():
            if span and span["kind"] in TAGGED_KINDS and None not in span.values():
                span_words = text_words[
                    (starts[text_words] < span["end"])
                    & (ends[text_words] > span["start"])
                ]
                labels[span_words] = 2 * TAGGED_KINDS.index(span["kind"]) + 2
                labels[span_words[:1]] -= 1
    return LinearChainCRF(
        word_shapes.build_line_sequences(words, word_shapes.build_shape_table()),
        labels,
        _LABEL_COUNT,
    )


def _find_pattern_spans(texts: pa.Array) -> Iterator[_Finding]:
    """Yield valid regex matches. Every pattern needs a digit or "@", so other texts are skipped."""
    data, offsets = batches.get_byte_buffers(texts)
    candidate_offsets = np.flatnonzero(
        (data >= ord("0")) & (data <= ord("9")) | (data == ord("@"))
    )
    for text_index in np.flatnonzero(
        np.diff(np.searchsorted(candidate_offsets, offsets))
    ).tolist():
        text = texts[text_index].as_py()
        for kind, (pattern, is_valid) in enumerate(PATTERNS.values()):
            for match in regex.finditer(pattern, text):
                if is_valid(match[0]):
                    yield text_index, match.start(), kind, match.end()


def _find_tagger_spans(
    tagger: LinearChainCRF, table: np.ndarray, texts: pa.Array
) -> Iterator[_Finding]:
    """Yield the spans predicted by the tagger, trimmed of surrounding punctuation."""
    words = batches.find_words(texts)
    lines = word_shapes.build_line_sequences(words, table)
    labels = tagger.decode(lines)
    kinds = (labels - 1) // 2
    is_continuation = np.zeros(len(labels) + 1, bool)
    is_continuation[1:-1] = (labels[1:] % 2 == 0) & (kinds[1:] == kinds[:-1])
    is_continuation[lines.starts] = False
    first_indices = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
    last_indices = np.flatnonzero((labels > 0) & ~is_continuation[1:])
    span_bounds = zip(
        first_indices,
        last_indices,
        words.owners(first_indices),
        *words.spans(first_indices, last_indices),
    )
    for first, last, text_index, start, end in span_bounds:
        first_word = words.strings[first].as_py()
        last_word = words.strings[last].as_py()
        start += len(first_word) - len(
            first_word.lstrip(word_shapes.LEADING_PUNCTUATION)
        )
        end -= len(last_word) - len(last_word.rstrip(word_shapes.TRAILING_PUNCTUATION))
        if start < end:
            yield text_index, start, len(PATTERNS) + kinds[first], end


def _find_spans(tagger: LinearChainCRF, table: np.ndarray, texts: pa.Array) -> pa.Array:
    findings, matched_up_to = [], (0, 0)
    for text_index, start, kind, end in sorted(
        [*_find_pattern_spans(texts), *_find_tagger_spans(tagger, table, texts)]
    ):
        if kind < len(PATTERNS):
            matched_up_to = max(matched_up_to, (text_index, end))
        elif (text_index, end) <= matched_up_to:
            continue
        findings.append((text_index, start, kind, end))
    text_indices, starts, kinds, ends = np.array(findings, np.int64).reshape(-1, 4).T
    span_structs = batches.build_struct_array(
        kind=pa.array(KINDS).take(kinds), start=starts, end=ends
    )
    return batches.build_list_array(span_structs, text_indices, len(texts))


def _build_spans_column(tagger: LinearChainCRF, text_column: str) -> Column:
    return batches.map_texts(
        text_column,
        lambda: partial(_find_spans, tagger, word_shapes.build_shape_table()),
        _SPANS_SCHEMA,
    )


def find_personal_data(
    docs: DataFrame, tagger: LinearChainCRF, text_column: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and then by ``KINDS`` order.

    Each pattern's matches are leftmost and non-overlapping; those that fail validation are dropped.
    Tagger spans are added unless a match contains them. Null and empty texts have no spans, texts
    are never truncated, and duplicate rows get the same spans. An existing ``spans`` column is
    replaced, and all other columns pass through. Empty input produces an empty DataFrame.
    """
    return with_struct_fields(
        docs, F.struct(_build_spans_column(tagger, text_column).alias("spans"))
    )


def redact_personal_data(
    docs: DataFrame, tagger: LinearChainCRF, text_column: str = "text"
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    All rows and columns are preserved. Null texts and texts with no detected PII are unchanged.
    """
    redacted_text = let(
        _build_spans_column(tagger, text_column),
        partial(spans.redacted, quoted_col(text_column)),
    )
    return with_struct_fields(docs, F.struct(redacted_text.alias(text_column)))
