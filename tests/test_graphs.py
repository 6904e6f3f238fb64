"""Check connected components, reachability and neighbor imputation against brute force.

Covers chains, hubs and random graphs.
"""

from collections import defaultdict
from random import Random
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from gablemart.operators import components
from gablemart.operators.reach import Reachability
from gablemart.plans.geography.neighbors import neighbor_value_fill
from gablemart.session import create_report_df
from gablemart.statements import build_statement
from tests.building import records, write_tables
from tests.comparing import assert_rows, run_sql


def collect_components(spark, edges: list[tuple[int, int]]) -> set[frozenset]:
    nodes_by_component = defaultdict(list)
    edges_df = create_report_df(spark, edges, "a bigint, b bigint")
    for node, component in components.connected_components(
        edges_df, "a", "b"
    ).collect():
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {node for edge in edges for node in edge}
    )
    return set(map(frozenset, nodes_by_component.values()))


@pytest.mark.parametrize("last_step_links", [0, 1000])
def test_connected_components_of_random_graph(
    spark, as_on_a_cluster, monkeypatch, last_step_links
):
    monkeypatch.setattr(components, "LAST_STEP_LINKS", last_step_links)
    rng = Random(3)
    nodes = [-(2**63), 2**63 - 1, *range(400)]
    edges = [tuple(rng.choices(nodes, k=2)) for _ in range(230)]
    edges += [(nodes[0], nodes[1]), (5000, 5000), *((-1, n) for n in range(1000, 1200))]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    assert collect_components(spark, edges) == set(component_by_node.values())


def test_long_chain_of_random_ids_converges_in_few_iterations(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(components, "LAST_STEP_LINKS", 0)
    calls, contract = [], components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda edges, seed: calls.append(seed) or contract(edges, seed),
    )
    chain = Random(4).sample(range(10**12), 5000)
    assert collect_components(spark, list(zip(chain, chain[1:]))) == {frozenset(chain)}
    assert len(calls) <= 15


def test_reachability_deduplicates_pairs_across_hub_and_non_hub_keys(spark):
    rng = Random(5)

    def generate_edge() -> tuple[int, int]:
        return rng.randrange(200), rng.choice([0, 1, 2, rng.randrange(60)])

    sources, targets = ({generate_edge() for _ in range(500)} for _ in range(2))
    reachability = Reachability(
        *(
            create_report_df(spark, list(s), "node int, via int")
            for s in (sources, targets)
        )
    )
    assert (
        reachability._source_classes.select("source_class").distinct().count()
        == 2**3 - 1
    )

    sources_by_target = defaultdict(set)
    for target, target_key in targets:
        sources_by_target[target] |= {
            source for source, key in sources if key == target_key
        }
    values_df = spark.range(200).selectExpr(
        "int(id) AS source", "1 AS count", "id AS total"
    )
    expected = [
        (target, len(ids), sum(ids)) for target, ids in sources_by_target.items() if ids
    ]
    assert_rows(reachability.gather(values_df), expected)


def test_reachability_does_not_expand_or_collect_hubs(spark, monkeypatch):
    """Each of 200 hubs has 100 members, and shares half of them with the next one."""
    edges_df = spark.range(200 * 100).selectExpr(
        "id DIV 100 * 50 + id % 100 AS node", "id DIV 100"
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            type(edges_df), "collect", lambda _: pytest.fail("rows were collected")
        )
        reachability = Reachability(edges_df, edges_df)
    assert (
        reachability._pairs.count() == 0
        and reachability._class_pairs.count() == 3 * 201 - 2
    )
    counts_df = reachability.gather(
        spark.range(10_050).selectExpr("id AS source", "1 AS count")
    )
    assert_rows(
        counts_df,
        [(node, 150 if 50 <= node < 10_000 else 100) for node in range(10_050)],
    )


def impute_by_brute_force(data_dir: str) -> list[tuple]:
    zips_by_tract = defaultdict(set)
    for row in pq.read_table(f"{data_dir}/tract_zip.parquet").to_pylist():
        zips_by_tract[row["tract"]] |= {row["zip"]} - {None}
    zips = set().union(*zips_by_tract.values())
    zips_by_tract.pop(None, None)
    neighbors = {
        z: set().union(*(m for m in zips_by_tract.values() if z in m)) for z in zips
    }
    yearly_index = run_sql(build_statement("value_index_zip_year"), data_dir)
    index_rows = [tuple(row.values()) for row in yearly_index.to_pylist()]
    expected = []
    for year in {year for _, year, _ in index_rows}:
        frontier = {
            z: value
            for z, row_year, value in index_rows
            if row_year == year and z in zips
        }
        unvisited, hops = set(zips), 0
        while frontier:
            expected += [(z, year, hops, value) for z, value in frontier.items()]
            unvisited, hops = unvisited - set(frontier), hops + 1
            neighbor_values = {
                z: [frontier[n] for n in neighbors[z] if n in frontier]
                for z in unvisited
            }
            frontier = {
                z: fmean(values) for z, values in neighbor_values.items() if values
            }
        expected += [(z, year, None, None) for z in unvisited]
    return expected


def test_imputation_matches_brute_force_on_sample_data(spark, large_sample_dir):
    imputed_df = neighbor_value_fill(spark, large_sample_dir)
    assert_rows(imputed_df, impute_by_brute_force(large_sample_dir))


def test_imputation_propagates_through_hub(spark, awkward_dir, as_on_a_cluster):
    assert_rows(
        neighbor_value_fill(spark, awkward_dir), impute_by_brute_force(awkward_dir)
    )


def test_imputation_propagates_from_both_ends_of_chain(spark, tmp_path):
    chain = [(tract, tract + offset) for tract in range(6) for offset in (0, 1)]
    data_dir = write_tables(
        tmp_path,
        tract_zip=records("tract zip", *chain, (50, 2), (50, 3), (None, 0), (None, 9)),
        home_values=records("regionname d_2020_12_31", (0, 100), (6, 400), (77, 5)),
    )
    assert_rows(
        neighbor_value_fill(spark, data_dir).drop("year"),
        [
            *[(0, 0, 100), (1, 1, 100), (2, 2, 100), (3, 3, 250)],
            *[(4, 2, 400), (5, 1, 400), (6, 0, 400), (9, None, None)],
        ],
    )
