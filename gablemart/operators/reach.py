"""Aggregation over nodes linked by an intermediate join key, such as ZIPs that share a tract."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemart.operators.joins import lookup_join, union_all
from gablemart.storage.workspace import materialize

# A join key is a hub if its ratio of output pairs to input rows would exceed this factor.
HUB_EXPANSION = 16


class Reachability:
    """The distinct source-target pairs connected through a shared join key.

    ``sources`` has the columns (source, via) and ``targets`` has (target, via), in that order,
    without nulls or duplicates. Regular join keys are expanded into pairs. Hubs are never expanded,
    however many there are: sources (or targets) with the same set of hubs form an equivalence
    class, and each target class gets one subtotal from each source class it shares a hub with.
    Pairs that also share a hub are excluded from the expanded pairs, so the result is exact.
    """

    def __init__(self, sources: DataFrame, targets: DataFrame, reused: bool = False):
        sources = sources.toDF("source", "via")
        targets = targets.toDF("target", "via")
        hubs = materialize(_find_hubs(sources, targets))
        self._has_hubs = not hubs.isEmpty()
        pairs = sources.join(hubs, "via", "anti").join(
            targets.join(hubs, "via", "anti"), "via"
        )
        pairs = pairs.select("source", "target").distinct()
        if self._has_hubs:
            self._source_classes, source_hubs = _build_equivalence_classes(
                sources, hubs, "source"
            )
            self._target_classes, target_hubs = _build_equivalence_classes(
                targets, hubs, "target"
            )
            class_pairs = source_hubs.join(target_hubs, "via").select(
                "source_class", "target_class"
            )
            self._class_pairs = materialize(class_pairs.distinct())
            pairs = (
                pairs.join(self._source_classes, "source", "left")
                .join(self._target_classes, "target", "left")
                .join(self._class_pairs, class_pairs.columns, "anti")
                .select("source", "target")
            )
        self._pairs = materialize(pairs) if reused else pairs

    def gather(self, values: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Sum the measures in ``values`` over each ``target``'s sources, per ``group_cols``.

        ``values`` has one row per ``source`` and group; all other columns are measures. A column
        of ones gives a distinct count.
        """
        sum_cols = [
            name for name in values.columns if name not in ("source", *group_cols)
        ]
        sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
        contributions = values.join(self._pairs, "source")
        if self._has_hubs:
            contributions = union_all(
                [contributions, self._through_hubs(values, group_cols, sum_exprs)]
            )
        return contributions.groupBy("target", *group_cols).agg(*sum_exprs)

    def _through_hubs(
        self, values: DataFrame, group_cols: Sequence[str], sum_exprs: list
    ) -> DataFrame:
        class_totals = (
            values.join(self._source_classes, "source")
            .groupBy("source_class", *group_cols)
            .agg(*sum_exprs)
            .join(self._class_pairs, "source_class")
            .groupBy("target_class", *group_cols)
            .agg(*sum_exprs)
        )
        return lookup_join(self._target_classes, class_totals, ["target_class"])


def _find_hubs(sources: DataFrame, targets: DataFrame) -> DataFrame:
    edges = union_all(
        [sources.selectExpr("via", "1D AS m"), targets.selectExpr("via", "1D AS n")]
    )
    return (
        edges.groupBy("via")
        .agg(F.expr("sum(m) * sum(n) AS pairs"), F.expr("count(*) AS size"))
        .filter(f"pairs > {HUB_EXPANSION} * size")
        .select("via")
    )


def _build_equivalence_classes(
    edges: DataFrame, hubs: DataFrame, side: str
) -> tuple[DataFrame, DataFrame]:
    """Return each node's class, identified by a hash of its sorted hubs, and each class's hubs."""
    hub_edges = edges.join(hubs, "via", "semi")
    digest = F.unhex(F.sha2(F.to_json(F.sort_array(F.collect_list("via"))), 256))
    classes = materialize(hub_edges.groupBy(side).agg(digest.alias(f"{side}_class")))
    return (
        classes,
        hub_edges.join(classes, side).select(f"{side}_class", "via").distinct(),
    )


def propagate_values(members: DataFrame, seeds: DataFrame) -> DataFrame:
    """Impute missing node values by breadth-first search from the nodes with known values.

    ``members`` has the columns (node, group); nodes in the same group are neighbors. ``seeds`` has
    (node, layer, value), and layers are independent. The result has node, layer, ``hops`` and
    value for every reachable node, imputed as the mean of its neighbors one hop closer to a seed.
    Each iteration reads only the last two frontiers, since a neighbor cannot be in an earlier one.
    """
    members = members.toDF("node", "group")
    seeds = seeds.toDF("node", "layer", "value")
    layer_count = seeds.select(F.count_distinct("layer")).scalar()
    complete_nodes = seeds.groupBy("node").count().filter(F.col("count") == layer_count)
    neighbors = Reachability(
        members, materialize(members.join(complete_nodes, "node", "anti")), reused=True
    )
    frontiers = [seeds]
    while True:
        messages = frontiers[-1].selectExpr(
            "node AS source", "layer", "value", "1 AS offers"
        )
        next_frontier = materialize(
            neighbors.gather(messages, ["layer"])
            .selectExpr("target AS node", "layer", "value / offers AS value")
            .join(union_all(frontiers[-2:]), ["node", "layer"], "anti")
        )
        if next_frontier.isEmpty():
            return union_all(
                df.withColumn("hops", F.lit(hops)) for hops, df in enumerate(frontiers)
            )
        frontiers.append(next_frontier)
