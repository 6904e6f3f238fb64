"""Tests for packing documents into token sequences."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from gablemart.llm import jobs, packing
from gablemart.llm.token_ids import tokenize, resolve_tokenizer_path
from tests.llm import samples


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(jobs.PACKING_TOKENIZER)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def group_by_sequence(chunks: list, window: int) -> dict[int, list]:
    """Group chunks by sequence ID, asserting each sequence is contiguous and fits the window."""
    sequences = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        preceding = sequences.setdefault(chunk.sequence_id, [])
        assert chunk.offset == sum(c.length for c in preceding) <= window - chunk.length
        preceding.append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@pytest.mark.parametrize("seed", range(20))
def test_each_window_minimizes_padding_given_remaining_lengths(seed):
    rng = random.Random(seed)
    remaining = Counter({rng.randint(1, 40): rng.randint(1, 4) for _ in range(5)})
    for pattern, repeats in packing.plan_windows(remaining.copy(), 40):
        lengths = sorted(remaining, reverse=True)
        candidates = product(*(range(remaining[length] + 1) for length in lengths))
        totals = {int(np.dot(lengths, counts)) for counts in candidates if counts[0]}
        assert sum(pattern.elements()) == max(total for total in totals if total <= 40)
        consumed = Counter(
            {length: count * repeats for length, count in pattern.items()}
        )
        assert consumed <= remaining
        remaining -= consumed
    assert not remaining


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    fragments = [
        *" \n.,'s1é\t 　",
        " ",
        "  ",
        "\n\n",
        "word",
        "ll",
        "😀",
        "<|endoftext|>",
    ]
    rows = samples.make_edge_case_rows(samples.generate_fuzz_texts(fragments, 2000))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    samples.assert_each_row(
        samples.make_documents_df(spark, rows).withColumn(
            "ids", tokenize("text", resolve_tokenizer_path(name))
        ),
        rows,
        lambda row: unpack_token_ids(row["ids"]),
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    )


def test_token_ids_match_for_all_scripts_and_long_whitespace_runs(
    spark, tokenizer_path
):
    characters = [
        chr(code_point)
        for code_point in range(0x32000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = ["'s".join(characters[offset::50]) for offset in range(50)] + [
        " " * 1_100_000 + "end"
    ]
    docs_df = samples.make_documents_df(spark, list(enumerate(texts)))
    actual = dict(docs_df.select("doc_id", tokenize("text", tokenizer_path)).collect())
    expected = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert all(
        unpack_token_ids(actual[doc_id]) == encoding.ids
        for doc_id, encoding in enumerate(expected)
    )


def test_each_token_is_packed_once_regardless_of_partitioning(
    spark, setting, tokenizer_path
):
    setting("spark.gablemart.maxGroupRows", 7)
    rows = samples.make_edge_case_rows(
        [*(samples.generate_text(n, n % 40) for n in range(150)), *["same"] * 60]
    )
    rows += [(None, "same")] * 40
    docs_df = samples.make_documents_df(spark, rows, "ids", "length", "offset")
    packed_df = packing.pack_documents(docs_df, tokenizer_path, window=48)
    chunks = packed_df.collect()

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 48])
            for start in range(0, len(ids), 48)
        )
    assert (
        Counter(
            (c.doc_id, c.start, c.doc_tokens, (*unpack_token_ids(c.ids),))
            for c in chunks
        )
        == expected
    )
    assert all(
        (4 * c.length, c.ids_crc32) == (len(c.ids), zlib.crc32(c.ids)) for c in chunks
    )

    sequences = group_by_sequence(chunks, 48)
    for row in packing.assemble_sequences(packed_df, window=48, pad_id=9).collect():
        sequence_chunks = sequences.pop(row.sequence_id)
        ids = [
            token for chunk in sequence_chunks for token in unpack_token_ids(chunk.ids)
        ]
        assert unpack_token_ids(row.ids) == ids + [9] * (48 - len(ids)) * (
            len(ids).bit_count() > 1
        )
        assert (row.n_tokens, row.offsets) == (
            len(ids),
            [chunk.offset for chunk in sequence_chunks],
        )
    assert not sequences

    repacked_df = packing.pack_documents(
        docs_df.repartition(3), tokenizer_path, window=48
    )
    assert Counter(repacked_df.collect()) == Counter(chunks)


def test_documents_that_pack_poorly_are_split_instead_of_padded(spark, tokenizer_path):
    rows = [(n, " a b c" * 9 + " d" * (n % 3)) for n in range(90)] + [(90, " e" * 19)]
    packed_df = packing.pack_documents(
        samples.make_documents_df(spark, rows), tokenizer_path, window=48
    )
    chunks = packed_df.sort("start").collect()
    ids_by_doc = {doc_id: [] for doc_id, _ in rows}
    for chunk in chunks:
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        assert (4 * chunk.length, chunk.ids_crc32) == (
            len(chunk.ids),
            zlib.crc32(chunk.ids),
        )
        ids_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in rows
    }
    assert len(group_by_sequence(chunks, 48)) == math.ceil(
        sum(map(len, ids_by_doc.values())) / 48
    )


def test_empty_input(spark, tokenizer_path):
    packed_df = packing.pack_documents(
        samples.make_documents_df(spark, []), tokenizer_path
    )
    assert packing.assemble_sequences(packed_df).collect() == []


def test_sample_padding_is_below_one_percent(spark, sample_dir):
    chunks = jobs.packing_layout(spark, sample_dir).collect()
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(
        {chunk.doc_id: chunk.doc_tokens for chunk in chunks}.values()
    )
    assert total_tokens > 0.99 * 1024 * len(group_by_sequence(chunks, 1024))
