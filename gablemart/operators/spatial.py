"""Low-dimensional neighbor searches, implemented as a short chain of equi-joins.

Points are sorted along a Z-order curve and split into equal-sized blocks. Blocks are grouped into
a hierarchy of bounding boxes, which a search traverses top-down, pruning boxes outside its radius.
A fixed grid would put a whole city into one cell; here every join key has at most ``FAN_OUT``
boxes or two blocks' worth of points, regardless of how the points cluster.

Coordinates should lie mostly between -1 and 1. Points outside that range are found more slowly.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemart.operators.joins import lookup_join, union_all
from gablemart.operators.ordering import top_per_key
from gablemart.storage.workspace import materialize

POINTS_PER_BLOCK = 32
FAN_OUT = 16

# Index levels are broadcast up to this many boxes; larger levels use a shuffle join.
MAX_BROADCAST_BOXES = 100_000

# monotonically_increasing_id stores the row number within a partition in this many low bits.
_ROW_BITS = 33

# Distance along axis {0} from a query point to another point, a box, and the box's farthest corner.
_POINT_DELTA_SQL = "{0} - _other_{0}"
_BOX_MIN_DELTA_SQL = "greatest(_min_{0} - {0}, {0} - _max_{0}, 0D)"
_BOX_MAX_DELTA_SQL = "greatest({0} - _min_{0}, _max_{0} - {0})"


def _distance_sql(delta_template: str, axes: Sequence[str]) -> str:
    squares = " + ".join(f"power({delta_template.format(axis)}, 2)" for axis in axes)
    return f"sqrt({squares})"


def _z_order_sql(axes: Sequence[str]) -> str:
    """Return SQL that interleaves the bits of up to five coordinates into a Z-order value.

    Parsing a binary string in base 2 ** n inserts n - 1 zeros between its bits.
    """
    scale = 2 ** min(63 // len(axes), 30) - 1
    bit_strings = (
        f"bin(bigint((greatest(-1, least(1, {axis})) + 1) / 2 * {scale}))"
        for axis in axes
    )
    return " | ".join(
        f"shiftleft(bigint(conv({bits}, {2 ** len(axes)}, 10)), {shift})"
        for shift, bits in enumerate(bit_strings)
    )


def _index_by_z_order(points: DataFrame, axes: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the materialized points with a zero-based Z-order ``_position``, and their count."""
    indexed = materialize(
        points.withColumn("_curve", F.expr(_z_order_sql(axes[:5])))
        # The hash lets a location with many points span several range partitions.
        .repartitionByRange("_curve", F.xxhash64(*points.columns))
        .sortWithinPartitions("_curve", *axes)
        .select(*points.columns, F.monotonically_increasing_id().alias("_position"))
    )
    partition_id = f"int(shiftright(_position, {_ROW_BITS}))"
    sizes = dict(indexed.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0
    )
    position = f"array({', '.join(map(str, offsets))})[{partition_id}] + _position % {2**_ROW_BITS}"
    return indexed.withColumn("_position", F.expr(position)), sum(sizes.values())


class _SpatialIndex:
    """A hierarchy of bounding boxes over blocks of Z-ordered points.

    Each box has its bounds, the subtotals of ``sum_cols`` and the ID of its ``_parent`` box.
    """

    def __init__(
        self, points: DataFrame, axes: Sequence[str], sum_cols: Sequence[str] = ()
    ):
        self._axes = axes
        indexed, point_count = _index_by_z_order(points, axes)
        self._blocks = max(point_count // POINTS_PER_BLOCK, 1)
        block_sql = (
            f"least(_position div {POINTS_PER_BLOCK}, {self._blocks - 1}) AS _block"
        )
        self.points = indexed.selectExpr("*", block_sql)

        # Number of blocks per box at each level, from the top down.
        self.spans = [1]
        while self.spans[0] * FAN_OUT < self._blocks:
            self.spans.insert(0, self.spans[0] * FAN_OUT)

        agg_specs = [
            (bound, axis, f"_{bound}_{axis}")
            for axis in axes
            for bound in ("min", "max")
        ]
        agg_specs += [("sum", name, name) for name in sum_cols]
        self._boxes = materialize(
            self.points.groupBy("_block")
            .agg(
                *[
                    F.expr(f"{func}({source}) AS {name}")
                    for func, source, name in agg_specs
                ]
            )
            .withColumn("_span", F.explode(F.lit(self.spans)))
            .groupBy("_span", F.expr("_block div _span AS _box"))
            .agg(*[F.expr(f"{func}({name}) AS {name}") for func, _, name in agg_specs])
        )

    def boxes(self, span: int) -> DataFrame:
        """Return the bounding boxes of one level, with a broadcast hint if it is small enough."""
        level = self._boxes.filter(f"_span = {span}")
        level = level.withColumn("_parent", F.expr(f"_box div {FAN_OUT}"))
        return (
            F.broadcast(level) if self._blocks // span < MAX_BROADCAST_BOXES else level
        )

    def at_top(self, queries: DataFrame) -> DataFrame:
        """Set each query point's ``_parent`` to the root of the hierarchy."""
        return queries.withColumn(
            "_parent", F.expr(f"_block div {self.spans[0] * FAN_OUT}")
        )

    def members(self, *columns: str) -> DataFrame:
        """Return the points as join candidates for query points, with their block as ``_parent``."""
        coordinates = [f"{axis} AS _other_{axis}" for axis in self._axes]
        return self.points.selectExpr("_block AS _parent", *coordinates, *columns)


def find_nearest_neighbors(
    points: DataFrame,
    key: str,
    axes: Sequence[str],
    k: int,
    rank_by: Callable[[Column], Column] = lambda distance: distance,
    tie_margin: float = 0.0,
    slack: float = 1.0,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbors as ``rank_no``, ``neighbor`` and ``distance``.

    Neighbors are ordered by ``rank_by`` of their Euclidean distance, then by key. If ``rank_by``
    rounds or truncates, ``tie_margin`` is the largest difference in distance that can become a tie.

    Points with identical coordinates are searched once, and only their lowest keys are candidate
    neighbors. A point's own block gives a search radius guaranteed to contain enough neighbors.

    The search is exact unless ``slack`` is above 1. It then prunes boxes that intersect only the
    outer part of the radius, and a neighbor may be up to ``slack`` times as far as the true one
    (Arya et al., "An optimal algorithm for approximate nearest neighbor searching", 1998).
    """
    if k >= POINTS_PER_BLOCK:
        raise ValueError(
            f"a block has too few points to bound a search for {k} neighbours"
        )
    points = materialize(points.select(key, *axes))
    by_location = top_per_key(points, axes, [key], k + 1).groupBy(*axes)
    index = _SpatialIndex(
        by_location.agg(F.sort_array(F.collect_list(key)).alias("_keys")), axes
    )
    members = index.members("_keys")
    distance = _distance_sql(_POINT_DELTA_SQL, axes)

    nearest_distances = f"slice(sort_array(collect_list({distance})), 1, {k + 1})"
    queries = index.at_top(
        index.points.join(members, F.expr("_block = _parent"))
        .groupBy("_block", *axes)
        .agg(F.expr(f"array_max({nearest_distances}) + {tie_margin}D AS _radius"))
    )
    for span in index.spans:
        query_boxes = queries.join(index.boxes(span), "_parent")
        query_boxes = query_boxes.filter(
            f"{slack}D * {_distance_sql(_BOX_MIN_DELTA_SQL, axes)} <= _radius"
        )
        queries = query_boxes.selectExpr(*axes, "_radius", "_box AS _parent")
    candidates = (
        queries.join(members, "_parent")
        .filter(f"{distance} <= _radius")
        .selectExpr(*axes, f"{distance} AS distance", "explode(_keys) AS neighbor")
    )
    order_by = [rank_by(F.col("distance")), "neighbor"]
    nearest = top_per_key(candidates, axes, order_by, k + 1).drop("rank_no")
    neighbors = lookup_join(points, nearest, axes).filter(f"neighbor <> {key}")
    return top_per_key(neighbors, [key], order_by, k).select(
        key, "rank_no", "neighbor", "distance"
    )


def sum_within_radius(
    points: DataFrame, key: str, axes: Sequence[str], radius: float
) -> DataFrame:
    """For each point, sum the non-key, non-axis columns over the other points within ``radius``.

    A box fully inside the radius contributes its subtotal, which avoids pairwise joins in dense
    clusters: only boundary blocks are expanded into points. Points without neighbors are omitted.
    """
    sum_cols = [name for name in points.columns if name not in (key, *axes)]
    index = _SpatialIndex(points, axes, sum_cols)
    query_cols = [key, "_block", *axes]
    queries = index.at_top(index.points.select(*query_cols))
    subtotals = []
    for span in index.spans:
        query_boxes = queries.join(index.boxes(span), "_parent")
        is_contained = f"{_distance_sql(_BOX_MAX_DELTA_SQL, axes)} <= {radius}D AND _box <> _block div {span}"
        subtotals.append(query_boxes.filter(is_contained).select(key, *sum_cols))
        boundary_boxes = query_boxes.filter(
            f"{_distance_sql(_BOX_MIN_DELTA_SQL, axes)} <= {radius}D AND NOT ({is_contained})"
        )
        queries = boundary_boxes.selectExpr(*query_cols, "_box AS _parent")
    candidates = queries.join(index.members(f"{key} AS _other", *sum_cols), "_parent")
    neighbors = candidates.filter(
        f"{_distance_sql(_POINT_DELTA_SQL, axes)} <= {radius}D AND _other <> {key}"
    )
    sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in sum_cols]
    return (
        union_all([*subtotals, neighbors.select(key, *sum_cols)])
        .groupBy(key)
        .agg(*sum_exprs)
    )
