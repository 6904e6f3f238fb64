"""Tests for token counting, validated against two reference unigram tokenizers."""

import math
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from gablemart.llm import batches, jobs
from gablemart.llm.token_counts import Vocabulary, count_tokens, read_vocabulary
from gablemart.llm.token_ids import resolve_tokenizer_path
from tests.llm import samples
from tests.planning import get_physical_plan

# Synthetic scores chosen so that many segmentations with different token counts tie.
TIED_SCORES = dict.fromkeys("▁abc", -1) | {
    "ab": -2,
    "bc": -2,
    "bca": -3,
    "▁▁": -2,
    "éa": -4,
}


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def serialize_unigram_model(scores: dict[str, float], squeezes_spaces: bool) -> bytes:
    """Serialize the pieces and their scores as a SentencePiece model protobuf."""
    unk_piece = encode_proto_field(1, encode_proto_field(1, b"<unk>") + b"\x18\x02")
    pieces = (
        encode_proto_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    )
    normalizer = encode_proto_field(
        3, encode_proto_field(1, b"identity") + bytes([0x20, squeezes_spaces])
    )
    return (
        unk_piece
        + b"".join(encode_proto_field(1, piece) for piece in pieces)
        + normalizer
    )


def make_token_counter(vocabulary: Vocabulary):
    min_score = min(vocabulary.scores.values())
    byte_fallback = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    model = Unigram(
        [("<unk>", min_score), *byte_fallback, *vocabulary.scores.items()], 0, True
    )
    return lambda text: len(model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0


def assert_token_counts(
    spark, vocabulary: Vocabulary, texts: list[str], reference_counter
) -> None:
    rows = samples.make_edge_case_rows(texts)
    result_df = count_tokens(
        samples.make_documents_df(spark, rows, "n_tokens"), vocabulary
    )
    samples.assert_each_row(
        result_df, rows, lambda row: row["n_tokens"], reference_counter
    )


@pytest.mark.parametrize(
    ("more", "squeezes"), [({}, False), ({}, True), ({"c▁a": -3}, False)]
)
def test_ties_and_unknown_characters_match_sentencepiece(
    spark, tmp_path, more, squeezes
):
    path = tmp_path / "tied.model"
    path.write_bytes(serialize_unigram_model(TIED_SCORES | more, squeezes))
    model = SentencePieceProcessor(model_file=str(path))
    texts = samples.generate_fuzz_texts([*"aabbcc  é?▁", "abca"], 1500)
    assert_token_counts(
        spark, read_vocabulary(path), texts, lambda text: len(model.encode(text))
    )


def test_fractional_scores_and_byte_fallback(spark, monkeypatch):
    monkeypatch.setattr(batches, "MEMO_ENTRIES", 10)
    pieces = read_vocabulary(resolve_tokenizer_path(jobs.COUNTING_VOCABULARY)).scores
    scores = {
        piece: -round(1024 * math.log(n + 9)) / 1024 for n, piece in enumerate(pieces)
    }
    vocabulary = Vocabulary(scores)
    texts = samples.generate_fuzz_texts(
        ["the", "re", "in", "tion", " ", "  ", "\n", "🦩", "梦", "É", "1"], 500
    )
    assert_token_counts(spark, vocabulary, texts, make_token_counter(vocabulary))


def test_empty_input(spark):
    assert (
        count_tokens(
            samples.make_documents_df(spark, []), Vocabulary(TIED_SCORES)
        ).collect()
        == []
    )


def test_sample_is_counted_without_shuffle(spark, sample_dir):
    reference_counter = make_token_counter(
        read_vocabulary(resolve_tokenizer_path(jobs.COUNTING_VOCABULARY))
    )
    report_df = jobs.token_counts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(report_df)
    expected = {
        doc_id: reference_counter(text)
        for doc_id, text in samples.load_sample_texts(sample_dir).items()
    }
    assert dict(report_df.collect()) == expected


def test_sample_counts_match_sentencepiece_unigram_and_approximate_bpe(
    spark, sample_dir
):
    path = resolve_tokenizer_path(jobs.COUNTING_VOCABULARY)
    byte_fallback = [
        encode_proto_field(1, encode_proto_field(1, b"<0x%02X>" % byte) + b"\x18\x06")
        for byte in range(256)
    ]
    model_proto = serialize_unigram_model(
        read_vocabulary(path).scores, squeezes_spaces=False
    )
    model_proto += b"".join(byte_fallback) + encode_proto_field(2, b"\x98\x02\x01")
    texts = samples.load_sample_texts(sample_dir)
    unigram_counts, bpe_counts = (
        list(
            map(
                len, SentencePieceProcessor(**model_kwargs).encode(list(texts.values()))
            )
        )
        for model_kwargs in ({"model_proto": model_proto}, {"model_file": path})
    )
    assert dict(jobs.token_counts(spark, sample_dir).collect()) == dict(
        zip(texts, unigram_counts)
    )
    assert sum(unigram_counts) == pytest.approx(sum(bpe_counts), rel=0.02)
