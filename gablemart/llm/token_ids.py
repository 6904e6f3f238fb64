"""Encode text with a ``tokenizers`` file into binary values of little-endian uint32 token ids.

The ids match those produced by ``tokenizers``. Plain byte-level BPE vocabularies are encoded with
``tiktoken``, which produces the same ids in a fraction of the time and memory.
"""

import json
import os
from contextlib import suppress
from functools import cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from tokenizers import Tokenizer

from gablemart.llm import batches

ID_BYTES = 4

# Pre-tokenization regex that byte-level tokenizers use to split text into words.
BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Tokenizer file settings supported only by ``tokenizers``.
_MODEL_EXTRAS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_EXTRAS = ("lstrip", "rstrip", "single_word")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(model.get(setting) for setting in _MODEL_EXTRAS)
        and len(added_tokens) <= 1
        and not any(
            token[setting] for token in added_tokens for setting in _ADDED_TOKEN_EXTRAS
        )
    )


def _to_tiktoken_vocabulary(file_content: str) -> dict | None:
    """Convert the vocabulary to ``tiktoken`` format, or return None if it is incompatible.

    The tokenizer must be a plain byte-level BPE that always merges the lowest id first.
    """
    config = json.loads(file_content)
    if not _is_plain_byte_level(config):
        return None
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = dict(zip(_VISIBLE_BYTES, _VISIBLE_BYTES)) | dict(
        enumerate(remapped_bytes, 0x100)
    )
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in config["model"].pop("merges")
    ]
    tokens = {*map(chr, byte_decoder), *merged_tokens}
    token_to_id = config["model"]["vocab"]
    model = Tokenizer.from_str(file_content).model
    if (
        not tokens <= token_to_id.keys()
        or any(
            token_to_id[prev] >= token_to_id[curr]
            for prev, curr in pairwise(merged_tokens)
        )
        or any(len(model.tokenize(token)) > 1 for token in merged_tokens)
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_to_id[token]
        for token in tokens
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return {"mergeable_ranks": ranks, "special_tokens": special_tokens}


def _build_encoder(file_content: str, vocabulary: dict | None) -> batches.TextFunction:
    fast_encoder = vocabulary and tiktoken.Encoding(
        "from file", pat_str=BYTE_LEVEL_WORD, **vocabulary
    )

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(file_content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_text(text: str) -> np.ndarray:
        if fast_encoder:
            # tiktoken's regex engine fails on a run of a million spaces; fall back to tokenizers.
            with suppress(ValueError):
                return fast_encoder.encode_to_numpy(text, allowed_special="all")
        return np.array(get_tokenizer().encode(text, add_special_tokens=False).ids)

    return lambda texts: pa.array(
        [encode_text(text).astype("<u4").tobytes() for text in texts.to_pylist()],
        pa.binary(),
    )


def tokenize(text_column: str, tokenizer_path: str) -> Column:
    """Encode each text as token ids, without truncating or adding special tokens.

    Null and empty texts produce no ids. The tokenizer file is read on the driver.
    """
    file_content = Path(tokenizer_path).read_text("utf-8")
    encoder_factory = partial(
        _build_encoder, file_content, _to_tiktoken_vocabulary(file_content)
    )
    return batches.map_texts(text_column, encoder_factory, "binary")
