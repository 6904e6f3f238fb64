"""Character language models with interpolated Kneser-Ney smoothing, stored as sorted hash arrays.

The formulas follow Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). Spark estimates the models from all n-grams, and large models are loaded in
blocks. Optional pruning reassigns the probability mass of dropped n-grams to shorter contexts.

An n-gram is a binary value of 32-bit code points in Spark, and an array row of code points within
a task. The last code point is the predicted character.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablemart.operators.joins import union_all
from gablemart.storage.workspace import materialize

# All languages back off to the same uniform distribution so their probabilities are comparable.
ALPHABET_SIZE = 2**16

CODE_POINT_BYTES = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_DISCOUNT_SQL = "count_if(n = 1) / greatest(count_if(n = 1) + 2 * count_if(n = 2), 1)"

# N-grams are ranked by relative frequency, with this many buckets per factor of two.
_RARITY_STEPS = 16


def _add_lower_order_counts(
    counts_df: DataFrame, model_keys: Sequence[str], order: int
) -> DataFrame:
    """Add lower-order n-grams, with ``n`` as the continuation count (distinct predecessors)."""
    levels = [
        counts_df.selectExpr(*model_keys, "gram", "occurrences AS n", "occurrences")
    ]
    for _ in range(1, order):
        suffix = F.expr(f"substring(gram, {CODE_POINT_BYTES + 1})").alias("gram")
        aggregations = F.expr("count(*) AS n"), F.expr(
            "sum(occurrences) AS occurrences"
        )
        levels.append(levels[-1].groupBy(*model_keys, suffix).agg(*aggregations))
    length = F.expr(f"tinyint(length(gram) DIV {CODE_POINT_BYTES})")
    return union_all(levels).withColumn("length", length)


def estimate_probabilities(
    counts_df: DataFrame,
    model_keys: Sequence[str],
    order: int,
    max_ngrams: int | None = None,
) -> DataFrame:
    """Return each ``gram`` with its ``length`` and its discounted probability ``own``.

    ``counts_df`` contains the ``occurrences`` of each ``gram`` of ``order`` characters, grouped by
    ``model_keys``. If ``max_ngrams`` is set, keep at most that many n-grams of each length, ranked
    by relative frequency within their model. Each context group is bounded by the alphabet size.
    """
    ngrams_df = materialize(_add_lower_order_counts(counts_df, model_keys, order))
    level_keys = [*model_keys, "length"]
    level_stats_df = ngrams_df.groupBy(level_keys).agg(
        F.expr(f"least(greatest({_DISCOUNT_SQL}, 0.1D), 0.9D) AS discount"),
        F.expr("sum(occurrences) AS characters"),
    )
    context = F.expr(f"substring(gram, 1, length(gram) - {CODE_POINT_BYTES})")
    probs_df = materialize(
        ngrams_df.withColumn(
            "rivals", F.sum("n").over(Window.partitionBy(*model_keys, context))
        )
        .join(materialize(level_stats_df), level_keys)
        .selectExpr(
            *level_keys,
            "gram",
            "(n - discount) / rivals AS own",
            f"ceil({_RARITY_STEPS} * log2(characters / occurrences)) AS rarity",
        )
    )
    if max_ngrams is None:
        return probs_df.drop("rarity")
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("rarity"))
    buckets_df = (
        probs_df.groupBy("length", "rarity").count().withColumn("so_far", running_total)
    )
    retained_buckets_df = F.broadcast(buckets_df.filter(F.col("so_far") <= max_ngrams))
    return probs_df.join(retained_buckets_df, ["length", "rarity"], "semi").drop(
        "rarity"
    )


def _reversed_context(order: int) -> Column:
    """Return an n-gram's context (all but its last character) in reverse order."""
    size = CODE_POINT_BYTES
    char_exprs = (
        f"substring(gram, {-offset * size}, {size})" for offset in range(2, order + 1)
    )
    return F.concat(*map(F.expr, char_exprs))


class NgramBlock(NamedTuple):
    """A range partition of the n-grams whose reversed context is in ``[low, high)``.

    Their reversed backoff contexts are either in the same range or prefixes of ``low``.
    """

    low: bytes = b""
    high: bytes = b"\xff" * CODE_POINT_BYTES

    def needed(self, probs_df: DataFrame, order: int) -> DataFrame:
        """Select the ``estimate_probabilities`` rows needed to score this block exactly."""
        context = _reversed_context(order)
        in_range = (context >= F.lit(self.low)) & (context < F.lit(self.high))
        return probs_df.filter(in_range | F.startswith(F.lit(self.low), context))

    def holds(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the n-grams that belong to this block."""
        reversed_codes = ngrams[:, -2::-1].copy()
        contexts = reversed_codes.view(
            f"S{reversed_codes.shape[1] * CODE_POINT_BYTES}"
        ).ravel()
        return (contexts >= self.low) & (contexts < self.high)


def split_into_blocks(
    probs_df: DataFrame, order: int, n_blocks: int
) -> list[NgramBlock]:
    """Partition the full n-gram key space into up to ``n_blocks`` disjoint, balanced blocks."""
    if n_blocks <= 1:
        return [NgramBlock()]
    contexts_df = probs_df.select(_reversed_context(order).alias("context"))
    partitioned_df = contexts_df.repartitionByRange(n_blocks, "context").withColumn(
        "part", F.spark_partition_id()
    )
    lower_bounds = partitioned_df.groupBy("part").agg(F.min("context")).collect()
    splits = sorted(bytes(bound) for _, bound in lower_bounds)[1:]
    return [
        NgramBlock(*bounds)
        for bounds in pairwise([NgramBlock().low, *splits, NgramBlock().high])
    ]


def hash_rows(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes += symbols
        hashes *= _HASH_MULTIPLIER
    return hashes


class _NgramLookup(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        query_hashes = hash_rows(ngrams)
        indices = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


def _build_backoff_level(
    ngrams: np.ndarray, probs: np.ndarray
) -> tuple[_NgramLookup, _NgramLookup]:
    """Build lookups for discounted n-gram probabilities and per-context backoff weights."""
    hashes = hash_rows(ngrams)
    order = np.argsort(hashes)
    contexts, context_ids = np.unique(
        hash_rows(ngrams[order, :-1]), return_inverse=True
    )
    backoff_weights = np.maximum(
        1 - np.bincount(context_ids, probs[order]), np.finfo(float).eps
    )
    return _NgramLookup(hashes[order], probs[order]), _NgramLookup(
        contexts, backoff_weights
    )


class CharacterModel:
    """A character n-gram model built from one language's ``estimate_probabilities`` rows."""

    def __init__(self, probs_table: pa.Table):
        unigrams = probs_table.filter(pc.field("length") == 1)["gram"].to_pylist()
        self.alphabet = np.frombuffer(b"".join(unigrams), np.uint32)
        self._levels = {}
        for length in sorted(probs_table["length"].unique().to_pylist()):
            rows = probs_table.filter(pc.field("length") == length)
            ngrams = np.frombuffer(
                b"".join(rows["gram"].to_numpy()), np.uint32
            ).reshape(-1, length)
            self._levels[length] = _build_backoff_level(ngrams, rows["own"].to_numpy())

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        result = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for length, (probs, backoff_weights) in self._levels.items():
            suffixes = ngrams[:, -length:]
            result = (
                probs.get(suffixes, 0.0)
                + backoff_weights.get(suffixes[:, :-1], 1.0) * result
            )
        return result
