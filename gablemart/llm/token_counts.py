"""Count unigram tokenizer tokens without materializing the token sequence.

An Aho-Corasick automaton finds every occurrence of a vocabulary piece. The Viterbi recurrence
tracks only the best score and its token count, so no backtracking is needed. Scoring follows
SentencePiece (Kudo, "Subword regularization", 2018): ties go to the longest final piece, and an
out-of-vocabulary character scores 10 below the lowest-scoring piece.
"""

from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gablemart.llm import batches
from gablemart.llm.columns import with_struct_fields

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_BATCH_CHARACTERS = 200_000


class Vocabulary(NamedTuple):
    """Vocabulary pieces and scores. Text gets a leading space, and spaces are encoded as ``▁``.

    With ``byte_fallback``, an unknown character counts as one token per byte. Otherwise,
    consecutive unknown characters count as a single token. ``normalizer`` is a serialized
    SentencePiece model used to normalize the text.
    """

    scores: dict[str, float]
    byte_fallback: bool = True
    normalizer: bytes | None = None


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Return whether this is a unigram model, the only type that supports n-best encoding."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def _zipf_scores(num_pieces: int) -> list[float]:
    """Return Zipf log-probabilities by rank, rounded to single precision to match model files."""
    weights = 1 / np.arange(1, num_pieces + 1)
    return np.log(weights / weights.sum()).astype(np.float32).tolist()


def read_vocabulary(path: str) -> Vocabulary:
    """Load the non-special pieces and their scores from a SentencePiece model file.

    BPE models store only piece ranks, so their scores are derived using Zipf's law. Token counts
    are exact for the resulting unigram vocabulary but only approximate the BPE tokenizer.
    """
    model_proto = Path(path).read_bytes()
    model = SentencePieceProcessor(model_proto=model_proto)
    ids = list(range(model.get_piece_size()))
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    is_special = np.any([check(ids) for check in special_checks], axis=0)
    normal_ids = np.flatnonzero(~is_special).tolist()
    scores = (
        model.get_score(normal_ids)
        if _is_unigram(model)
        else _zipf_scores(len(normal_ids))
    )
    probe = " A  ﬁ\tＢ\n"
    is_identity_normalizer = model.normalize(probe) == f" {probe}".replace(
        " ", SPACE_MARKER
    )
    return Vocabulary(
        dict(zip(model.id_to_piece(normal_ids), scores)),
        byte_fallback=any(model.is_byte(ids)),
        normalizer=None if is_identity_normalizer else model_proto,
    )


class _Lattice:
    """Viterbi token counter, vectorized across chunks one character position at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._automaton = ahocorasick.Automaton()
        for piece_id, piece in enumerate(vocabulary.scores):
            self._automaton.add_word(piece.replace(SPACE_MARKER, " "), piece_id)
        self._automaton.make_automaton()
        scores = list(vocabulary.scores.values())
        self._unknown = len(scores)
        self._scores = np.array([*scores, min(scores) - UNKNOWN_PENALTY])
        self._lengths = np.array([*map(len, vocabulary.scores), 1])

    def _matches(self, text: str, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return match end indices and piece ids, sorted by depth, position, then longest first."""
        matches = np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
        ends, piece_ids = matches[::2], matches[1::2]
        is_unknown = np.ones(len(text), bool)
        is_unknown[ends[self._lengths[piece_ids] == 1]] = False
        unknown_ends = np.flatnonzero(is_unknown)
        insert_at = np.searchsorted(ends, unknown_ends, "right")
        ends = np.insert(ends, insert_at, unknown_ends)
        piece_ids = np.insert(piece_ids, insert_at, self._unknown)
        in_chunk = np.flatnonzero(self._lengths[piece_ids] <= depth[ends])
        order = in_chunk[np.argsort(depth[ends[in_chunk]], kind="stable")]
        return ends[order], piece_ids[order]

    def _count_together(self, chunks: list[str], sizes: np.ndarray) -> np.ndarray:
        text = "".join(chunks)
        depth = batches.concat_ranges(np.ones_like(sizes), sizes).astype(
            np.min_scalar_type(sizes.max())
        )
        ends, piece_ids = self._matches(text, depth)
        # Each chunk has its own start node plus one node after each character.
        node_after = np.arange(len(text)) + np.repeat(
            np.arange(1, len(chunks) + 1), sizes
        )
        target = node_after[ends]
        source = target - self._lengths[piece_ids]
        edge_scores = self._scores[piece_ids]
        is_unknown = piece_ids == self._unknown
        edge_tokens = np.ones(len(piece_ids), np.int64)
        if self._byte_fallback:
            edge_tokens[is_unknown] = [
                len(text[i].encode()) for i in ends[is_unknown].tolist()
            ]
        is_mergeable = is_unknown & (not self._byte_fallback)

        num_nodes = len(text) + len(chunks)
        best_scores = np.zeros(num_nodes)
        token_counts = np.zeros(num_nodes, np.int64)
        last_mergeable = np.zeros(num_nodes, bool)
        best_scores[node_after] = -np.inf
        best_edges = np.full(num_nodes, len(piece_ids))
        offsets = batches.sizes_to_offsets(np.bincount(depth[ends])[1:]).tolist()
        for start, end in zip(offsets, offsets[1:]):
            step_nodes = target[start:end]
            candidate_scores = best_scores[source[start:end]] + edge_scores[start:end]
            np.maximum.at(best_scores, step_nodes, candidate_scores)
            tied_edges = start + np.flatnonzero(
                candidate_scores == best_scores[step_nodes]
            )
            np.minimum.at(best_edges, target[tied_edges], tied_edges)
            selected = best_edges[target[tied_edges]]
            is_merged = is_mergeable[selected] & last_mergeable[source[selected]]
            token_counts[target[selected]] = (
                token_counts[source[selected]] + edge_tokens[selected] - is_merged
            )
            last_mergeable[target[selected]] = is_mergeable[selected]
        return token_counts[np.cumsum(sizes + 1) - 1]

    def count(self, chunks: list[str]) -> list[int]:
        sizes = np.fromiter(map(len, chunks), np.int64)
        batch_slices = batches.batch_by_size(
            batches.sizes_to_offsets(sizes), _BATCH_CHARACTERS
        )
        return np.concatenate(
            [self._count_together(chunks[s], sizes[s]) for s in batch_slices]
        ).tolist()


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    return (data[:-1] != ord(" ")) & (data[1:] == ord(" "))


def _build_token_counter(vocabulary: Vocabulary) -> batches.TextFunction:
    count_cached = batches.memoize(_Lattice(vocabulary).count, pa.int64())
    normalizer = vocabulary.normalizer and SentencePieceProcessor(
        model_proto=vocabulary.normalizer
    )
    # If no token spans a word boundary, each distinct word only needs to be counted once.
    can_split_words = SPACE_MARKER in vocabulary.scores and not any(
        SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in vocabulary.scores
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        if normalizer is not None:
            texts = pa.array(map(normalizer.normalize, texts.to_pylist()), pa.string())
        else:
            texts = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        if not can_split_words:
            return count_cached(texts)
        chunks, chunk_offsets = batches.chunk_texts(texts, _is_word_boundary)
        return pa.array(
            np.diff(
                batches.sizes_to_offsets(count_cached(chunks).to_numpy())[chunk_offsets]
            )
        )

    return count_batch


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text's best segmentation, without a shuffle.

    Scores are summed in double precision, and ties go to the longest final piece. Null and empty
    texts have zero tokens, texts are never truncated, and duplicate rows get the same count.
    An existing ``n_tokens`` column is replaced and all other columns are preserved. Empty input
    produces empty output.
    """
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    counts = batches.map_texts(
        text_column, partial(_build_token_counter, vocabulary), "bigint"
    )
    return with_struct_fields(docs, F.struct(counts.alias("n_tokens")))
