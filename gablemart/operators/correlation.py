"""Exact top-k correlation search among the series in each group.

To avoid producing a row per pair, each group is partitioned into blocks. Each pair of blocks (a
tile) is scored in its own task with a few matrix products, emitting only each series' top peers.

For series with the same missing periods, correlation equals the cosine of the angle between the
standardized series. Similar series are assigned to the same block, giving it a narrow bounding
cone. A tile is pruned if its two cones are too far apart to improve on the peers that every series
has in its own block. Series with different missing periods are compared over different periods, so
the bound does not apply and all such pairs are scored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gablemart.operators.joins import lookup_join
from gablemart.operators.ordering import top_per_key
from gablemart.storage.workspace import materialize

SERIES_PER_BLOCK = 1024

# Correlations equal to this many decimal places are tied; the lower key ranks first.
TIE_DECIMALS = 9

# Number of fixed LSH hyperplanes. Series on the same side of all of them are considered similar.
_NUM_HYPERPLANES = 16

# Safety margin for pruning tiles, well above rounding error and the tie tolerance.
_MARGIN = 1e-6


def _compute_moments(series: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the observed-value mask, centred values and their squares, all 0 where missing."""
    observed = np.isfinite(series)
    centred = np.where(
        observed, series - series.mean(axis=1, keepdims=True, where=observed), 0
    )
    return observed.astype(float), centred, centred**2


def _compute_correlations(
    left: np.ndarray, right: np.ndarray, min_periods: int
) -> tuple[np.ndarray, ...]:
    """Return Pearson correlations over common periods (-inf if undefined) and the period counts."""
    has_x, x, x_squared = _compute_moments(left)
    has_y, y, y_squared = (moment.T for moment in _compute_moments(right))
    periods = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = periods * (x_squared @ has_y)
    squares_y = periods * (has_x @ y_squared)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    # Use a tolerance because rounding error can give a constant series nonzero variance.
    has_variance = (scaled_var_x > 1e-12 * squares_x) & (
        scaled_var_y > 1e-12 * squares_y
    )
    covariance = periods * (x @ y) - sum_x * sum_y
    scale = np.sqrt(np.abs(scaled_var_x * scaled_var_y))
    scores = np.full(periods.shape, -np.inf)
    np.divide(
        covariance, scale, out=scores, where=has_variance & (periods >= min_periods)
    )
    return scores, periods


def _select_top_peers(
    keys: np.ndarray,
    peers: np.ndarray,
    scores: np.ndarray,
    periods: np.ndarray,
    count: int,
) -> Iterator[pa.Table]:
    """Yield each key's top ``count`` peers. ``peers`` must be sorted so ties go to the lower key."""
    remaining = np.round(scores, TIE_DECIMALS, np.empty(scores.shape))
    rows = np.arange(len(keys))
    for _ in range(min(count, len(peers))):
        best = remaining.argmax(axis=1)
        top_peers = pa.table(
            {
                "key": keys,
                "peer": peers[best],
                "period_count": periods[rows, best].astype(np.int32),
                "correlation": scores[rows, best].clip(-1, 1),
                "rounded": remaining[rows, best],
            }
        )
        yield top_peers.filter(np.isfinite(remaining[rows, best]))
        remaining[rows, best] = -np.inf


def _to_matrix(series: pa.ListArray) -> np.ndarray:
    return series.flatten().to_numpy(zero_copy_only=False).reshape(len(series), -1)


def _compute_lsh_signatures(series: pa.Array) -> pa.Array:
    """Compute LSH signatures that group series with the same missing periods and similar trends."""
    observed, centred, _ = _compute_moments(_to_matrix(series))
    rng = np.random.default_rng(0)
    bits = np.hstack(
        [
            observed > 0,
            centred @ rng.normal(size=(observed.shape[1], _NUM_HYPERPLANES)) > 0,
        ]
    )
    return pa.array(bits @ rng.integers(2**48, size=bits.shape[1]))


def _assign_blocks(df: DataFrame, group: str, block_series: int) -> DataFrame:
    """Add ``block``. Frequent signatures in large groups get dedicated blocks; the rest share."""
    hashed = materialize(
        df.withColumn("shape", F.arrow_udf(_compute_lsh_signatures, "bigint")("series"))
    )
    is_frequent = f"count >= {block_series} / 4 AND group_size > {block_series}"
    signature_counts = hashed.groupBy(group, "shape").count()
    group_sizes = signature_counts.groupBy(group).agg(
        F.sum("count").alias("group_size")
    )
    pools = signature_counts.join(group_sizes, group).withColumn(
        "pool", F.expr(f"IF({is_frequent}, shape, -1)")
    )
    block_counts = pools.groupBy(group, "pool").agg(
        F.ceil(F.sum("count") / block_series).alias("blocks")
    )
    block_expr = f"xxhash64({group}, pool, pmod(xxhash64(key), blocks)) AS block"
    pooled = lookup_join(
        hashed, pools.join(block_counts, [group, "pool"]), [group, "shape"]
    )
    return materialize(pooled.selectExpr("key", group, "series", block_expr))


def _tiles(blocked: DataFrame, group: str, count: int, min_periods: int) -> DataFrame:
    """Return the block pairs (``low``, ``high``) that may contain a top peer of some series."""
    cone_schema = pa.schema(
        {
            "block": pa.int64(),
            "gaps": pa.binary(),
            "axis": pa.list_(pa.float64()),
            "opening": pa.float64(),
            "to_beat": pa.float64(),
        }
    )

    def compute_bounding_cone(block_id: tuple, block: pa.Table) -> pa.Table:
        values = _to_matrix(block["series"].combine_chunks())
        cone = {"block": block_id[0].as_py()}
        observed, centred, _ = _compute_moments(values)
        if len(values) > count and (observed == observed[0]).all():
            scores, _ = _compute_correlations(values, values, min_periods)
            np.fill_diagonal(scores, -np.inf)
            if (threshold := np.partition(scores, -count)[:, -count].min()) > 0:
                unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
                axis = unit_vectors[(unit_vectors @ unit_vectors.sum(axis=0)).argmax()]
                half_angle = np.arccos((unit_vectors @ axis).min().clip(-1, 1))
                cone |= dict(
                    gaps=observed[0].tobytes(),
                    axis=axis,
                    opening=half_angle,
                    to_beat=threshold,
                )
        return pa.Table.from_pylist([cone], cone_schema)

    block_cones = blocked.groupBy("block").applyInArrow(
        compute_bounding_cone, from_arrow_schema(cone_schema)
    )
    cones = materialize(
        block_cones.join(blocked.select(group, "block").distinct(), "block")
    )
    cosine = "aggregate(zip_with(a.axis, b.axis, (x, y) -> x * y), 0D, (sum, each) -> sum + each)"
    min_angle = f"greatest(acos(greatest(least({cosine}, 1D), -1D)) - a.opening - b.opening, 0D)"
    can_prune = f"a.gaps = b.gaps AND cos({min_angle}) + {_MARGIN}D < least(a.to_beat, b.to_beat)"
    return (
        cones.alias("a")
        .join(cones.alias("b"), group)
        .where(f"a.block <= b.block AND ({can_prune}) IS NOT TRUE")
        .selectExpr("a.block AS low", "b.block AS high")
    )


def find_top_correlated(
    df: DataFrame,
    key: str,
    group: str,
    series: str,
    count: int,
    min_periods: int,
    block_series: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Return the ``count`` most correlated peers of each bigint ``key`` within its ``group``.

    The output has the key, ``rank_no``, ``peer``, ``period_count`` and ``correlation``.
    ``series`` must be an array of the same length in every row, with nulls for missing periods.
    Peers need at least ``min_periods`` periods in common, over which neither series is constant.
    """

    def score_tile(tile_id: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("key")
        keys = tile["key"].to_numpy()
        values = _to_matrix(tile["series"].combine_chunks())
        low_mask, high_mask = (
            tile["block"].to_numpy() == block.as_py() for block in tile_id[1:]
        )
        scores, periods = _compute_correlations(
            values[low_mask], values[high_mask], min_periods
        )
        if tile_id[1] == tile_id[2]:
            np.fill_diagonal(scores, -np.inf)
            return pa.concat_tables(
                _select_top_peers(keys, keys, scores, periods, count)
            )
        forward = _select_top_peers(
            keys[low_mask], keys[high_mask], scores, periods, count
        )
        backward = _select_top_peers(
            keys[high_mask], keys[low_mask], scores.T, periods.T, count
        )
        return pa.concat_tables([*forward, *backward])

    eligible_series = df.selectExpr(
        f"{key} AS key", group, f"{series} AS series"
    ).where(f"{group} IS NOT NULL AND size(array_compact(series)) >= {min_periods}")
    blocked = _assign_blocks(eligible_series, group, block_series)
    tiles = _tiles(blocked, group, count, min_periods)
    tile_blocks = tiles.selectExpr(
        "*", "explode(array_distinct(array(low, high))) AS block"
    )
    best_per_tile = (
        lookup_join(blocked, tile_blocks, ["block"])
        .groupBy(group, "low", "high")
        .applyInArrow(
            score_tile,
            "key bigint, peer bigint, period_count int, correlation double, rounded double",
        )
    )
    return top_per_key(
        best_per_tile, ["key"], [F.desc("rounded"), "peer"], count
    ).selectExpr(f"key AS {key}", "rank_no", "peer", "period_count", "correlation")
