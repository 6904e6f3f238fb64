"""Detect benchmark contamination in training texts using one FM-index per corpus shard.

A shard is a batch of complete texts within one task. Its index is built, queried for every
benchmark n-gram and discarded, so the corpus is scanned once and never shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.llm import batches, spans
from gablemart.llm.columns import (
    quoted_col,
    let,
    lower_ascii,
    sanitize_text,
    unique_column_name,
    with_struct_fields,
)
from gablemart.llm.fm_index import SENTINEL, FMIndex
from gablemart.storage.workspace import materialize

SHARD_BYTES = 2 * 2**20

# Size limit for the n-gram text sent to executors at once. Larger benchmarks take multiple passes.
BLOCK_BYTES = 64 * 2**20

_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_WORD_BYTES = batches.build_char_class_table({_WORD_CHARACTER: 1}, 256).astype(bool)

_TEXT_END, _FIRST_WORD, _ABSENT = 1, 2, -1

_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
_MATCHES_SCHEMA = f"struct<n_words: bigint, item_ids: array<string>, word_spans: {_SPANS_SCHEMA}, spans: {_SPANS_SCHEMA}>"


class _EncodedNgrams(NamedTuple):
    """Distinct n-grams encoded as rows of 1-based word IDs, with their source benchmark items."""

    vocabulary: pa.Array
    words: np.ndarray
    items: pa.Array
    item_ids: pa.Array


def _extract_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, window))
        )

    words = F.regexp_extract_all(
        lower_ascii(sanitize_text("text")), F.lit(f"{_WORD_CHARACTER}+"), 0
    )
    ngrams_df = benchmark.select(
        sanitize_text("item_id").alias("item_id"),
        F.explode(let(words, build_ngrams)).alias("phrase"),
    )
    return ngrams_df.filter("phrase <> ''").distinct()


def _encode_ngrams(ngrams: pa.Table, window: int) -> _EncodedNgrams:
    phrases = ngrams["phrase"].combine_chunks().cast(pa.string()).dictionary_encode()
    tokenized = pc.split_pattern(phrases.dictionary, " ")
    words = tokenized.flatten().dictionary_encode()
    lengths = pc.list_value_length(tokenized).to_numpy()
    word_ids = np.full((len(tokenized), window), SENTINEL, np.int32)
    word_ids[np.arange(window) >= window - lengths[:, None]] = (
        words.indices.to_numpy() + 1
    )

    item_ids = ngrams["item_id"].combine_chunks().cast(pa.string())
    sorted_ids = item_ids.unique().sort()
    order = np.argsort(phrases.indices.to_numpy())
    items = pc.index_in(item_ids, sorted_ids).take(order)
    items_by_phrase = batches.build_list_array(
        items, phrases.indices.to_numpy()[order], len(tokenized)
    )
    return _EncodedNgrams(words.dictionary, word_ids, items_by_phrase, sorted_ids)


def _iter_ngram_blocks(benchmark: DataFrame, window: int) -> Iterator[_EncodedNgrams]:
    ngrams_df = materialize(_extract_ngrams(benchmark, window))
    n_bytes = ngrams_df.selectExpr(
        "sum(octet_length(phrase) + octet_length(item_id))"
    ).first()[0]
    n_blocks = math.ceil((n_bytes or 1) / BLOCK_BYTES)
    for block_id in range(n_blocks):
        block_df = ngrams_df.filter(
            F.pmod(F.xxhash64("item_id", "phrase"), n_blocks) == block_id
        )
        yield _encode_ngrams(block_df.toArrow(), window)


def _find_occurrences(
    words: batches.Words, phrases: _EncodedNgrams
) -> tuple[np.ndarray, np.ndarray]:
    """Index one shard and return the phrase ID and starting word index of every match."""
    encoded = words.strings.dictionary_encode()
    text_ends = words.firsts[1:]
    index = FMIndex(
        np.insert(encoded.indices.to_numpy() + _FIRST_WORD, text_ends, _TEXT_END)
    )

    shard_symbols = pc.add(
        pc.index_in(phrases.vocabulary, encoded.dictionary), _FIRST_WORD
    )
    symbol_map = np.append(
        SENTINEL, shard_symbols.fill_null(_ABSENT).to_numpy()
    ).astype(np.int32)
    symbols = symbol_map[phrases.words]
    candidates = np.flatnonzero((symbols != _ABSENT).all(axis=1))
    first_rows, counts = index.search(symbols[candidates])
    positions = index.locate(batches.concat_ranges(first_rows, counts))
    separator_counts = np.searchsorted(text_ends + np.arange(len(text_ends)), positions)
    return np.repeat(candidates, counts), positions - separator_counts


def _search_shard(phrases: _EncodedNgrams, texts: pa.Array) -> pa.Array:
    words = batches.find_words(pc.ascii_lower(texts), _WORD_BYTES)
    phrase_ids, match_starts = _find_occurrences(words, phrases)

    doc_phrase_keys = np.unique(words.owners(match_starts) << 32 | phrase_ids)
    items = phrases.items.take(doc_phrase_keys & 0xFFFFFFFF)
    item_doc_indices = np.repeat(
        doc_phrase_keys >> 32, pc.list_value_length(items).to_numpy()
    )
    doc_item_keys = np.unique(item_doc_indices << 32 | items.flatten().to_numpy())

    starts = np.sort(match_starts)
    ends = np.sort(match_starts + np.count_nonzero(phrases.words[phrase_ids], axis=1))
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    doc_indices = words.owners(starts)

    def group_spans(start: np.ndarray, end: np.ndarray) -> pa.Array:
        return batches.build_list_array(
            batches.build_struct_array(start=start, end=end), doc_indices, len(texts)
        )

    return batches.build_struct_array(
        n_words=np.diff(words.firsts),
        item_ids=batches.build_list_array(
            phrases.item_ids.take(doc_item_keys & 0xFFFFFFFF),
            doc_item_keys >> 32,
            len(texts),
        ),
        word_spans=group_spans(
            starts - words.firsts[doc_indices], ends - words.firsts[doc_indices]
        ),
        spans=group_spans(*words.spans(starts, ends - 1)),
    )


def _merge_matches(a: Column, b: Column) -> Column:
    """Merge one text's matches from two n-gram blocks."""
    return F.struct(
        a["n_words"].alias("n_words"),
        F.sort_array(F.array_union(a["item_ids"], b["item_ids"])).alias("item_ids"),
        *(
            spans.merge_overlapping(F.concat(a[name], b[name])).alias(name)
            for name in ("word_spans", "spans")
        ),
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, text_column: str, window: int
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark matches and return the DataFrame and the column name."""
    if window < 1:
        raise ValueError("window must be at least 1")
    temp_column = unique_column_name(docs)
    for phrases in _iter_ngram_blocks(benchmark, window):
        matches = batches.map_texts(
            text_column,
            partial(partial, _search_shard, phrases),
            _MATCHES_SCHEMA,
            SHARD_BYTES,
        )
        if temp_column in docs.columns:
            docs = materialize(docs)
            matches = let(matches, partial(_merge_matches, F.col(temp_column)))
        docs = with_struct_fields(docs, F.struct(matches.alias(temp_column)))
    return docs, temp_column


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10
) -> DataFrame:
    """Annotate each text with its matches in ``benchmark``, a table of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with only ASCII lowercased.
    Searches for every n-gram of ``window`` words in an item, or the entire item if it is shorter.
    Adds ``n_words``, the sorted matching ``item_ids``, the merged matches as ``word_spans`` and
    character ``spans``, the matched word count ``n_hit``, and the ``contaminated`` flag.

    Null and empty texts in either input have no words, and long texts are not truncated. Items
    with the same ID count as one, and a null ID is treated as an empty string. Duplicate rows get
    identical results. Existing output columns are overwritten. Either input may be empty.
    """
    matches_df, temp_column = _with_matches(docs, benchmark, text_column, window)
    hit_count_sql = (
        "aggregate(word_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    metrics = {"n_hit": F.expr(hit_count_sql), "contaminated": F.size("word_spans") > 0}
    return (
        with_struct_fields(matches_df, F.col(temp_column))
        .drop(temp_column)
        .withColumns(metrics)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window: int = 10,
    keep_rest: bool = False,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input columns.

    With ``keep_rest``, keep all rows and remove only the matching spans from their texts.
    """
    matches_df, temp_column = _with_matches(docs, benchmark, text_column, window)
    matched_spans = F.col(temp_column)["spans"]
    if keep_rest:
        return matches_df.withColumn(
            text_column, spans.remove_spans(quoted_col(text_column), matched_spans)
        ).drop(temp_column)
    return matches_df.filter(F.size(matched_spans) == 0).drop(temp_column)
