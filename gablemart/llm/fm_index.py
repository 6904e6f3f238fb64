"""An FM-index over an integer sequence, with vectorized batch queries.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000). The wavelet
tree is stored level by level, as in Claude and Navarro, "The wavelet matrix" (2012).
"""

import numpy as np

SUFFIX_SAMPLE_INTERVAL = 8

# Terminates the indexed sequence and left-pads search patterns.
SENTINEL = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence that ends in a unique symbol.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each pass.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_len = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_len, size - 1)]
        key_order = np.argsort(keys)
        order[tied], keys = suffixes[key_order], keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[order[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_len *= 2
    return order


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        word_indices = positions >> 6
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class FMIndex:
    """The Burrows-Wheeler transform of positive integers, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, SENTINEL).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(symbols)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        bwt = symbols[suffixes - 1]
        for level in range(int(symbols.max()).bit_length()):
            is_one = bwt & (1 << level) != 0
            self._levels.append(_RankBitVector(is_one))
            bwt = np.concatenate([bwt.compress(~is_one), bwt.compress(is_one)])

    def _step_back(
        self, rows: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping to ``rows`` using ``symbols``, or their BWT symbols by default.

        Levels run from the least to the most significant bit, which stably sorts the symbols:
        the resulting row is the number of smaller symbols plus the symbol's rank.
        """
        for level, bits in enumerate(self._levels):
            is_one = bits.at(rows) if symbols is None else symbols & (1 << level) != 0
            ranks = bits.rank(rows)
            rows = np.where(is_one, bits.zeros + ranks, rows - ranks)
        return rows

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count for each pattern of indexed symbols."""
        bounds = np.tile([[0], [self._size]], len(patterns))
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((bounds[0] < bounds[1]) & (symbols != SENTINEL))
            bounds[:, active] = self._step_back(bounds[:, active], symbols[active])
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix in the original sequence."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            sampled = self._sampled.at(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._step_back(rows[~sampled])
        return positions
