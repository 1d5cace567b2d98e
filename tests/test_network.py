"""Test graph algorithms against single-machine reference implementations."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.comparison import assert_same_rows, connect, collect_rows, sample_dir
from tests.records import trips
from tripmill.network import queries, zones
from tripmill.network.catchments import find_catchments
from tripmill.network.centrality import page_rank
from tripmill.network.communities import detect_communities
from tripmill.network.paths import shortest_paths
from tripmill.schema import DROPOFF
from tripmill.sources.literals import create_literal_df


def make_graph(spark, edges):
    return create_literal_df(
        spark, list(edges), "source bigint, target bigint, weight bigint"
    )


def random_edges(num_nodes, num_edges, seed):
    rng = random.Random(seed)
    return [
        (*pair, rng.randint(1, 4))
        for pair in rng.sample(list(product(range(num_nodes), repeat=2)), num_edges)
    ]


@pytest.mark.parametrize(("damping", "tolerance"), [(0.85, 1e-9), (0.5, 1e-4)])
def test_page_rank_matches_stationary_distribution(spark, damping, tolerance):
    edges = [*random_edges(20, 60, seed=1), (3, 20, 1), (21, 3, 1000)]
    adjacency = np.zeros((22, 22))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (
        damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (1 - damping) / 22
    )
    expected = np.linalg.matrix_power(transition_matrix, 1000)[0]

    scores = dict(collect_rows(page_rank(make_graph(spark, edges), damping, tolerance)))
    assert (
        sum(
            abs(scores[node] - probability) for node, probability in enumerate(expected)
        )
        <= tolerance
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    chain = [(node, node + 1, 1) for node in range(14, 34)]
    edges = [
        edge for edge in random_edges(15, 50, seed=2) if edge[0] != edge[1]
    ] + chain
    costs = {(source, target): (weight, 1) for source, target, weight in edges}
    for via, source, target in product(range(35), repeat=3):
        if source != target and (source, via) in costs and (via, target) in costs:
            candidate_cost = tuple(
                map(sum, zip(costs[source, via], costs[via, target]))
            )
            costs[source, target] = min(
                candidate_cost, costs.get((source, target), (math.inf,))
            )
    assert_same_rows(
        collect_rows(shortest_paths(make_graph(spark, edges))),
        [pair + cost for pair, cost in costs.items()],
    )


def test_sample_travel_times_match_floyd_warshall(spark):
    edges = connect(sample_dir("sf0.001")).sql("""
        SELECT pulocationid, dolocationid, quantile_disc(duration, 0.5)
        FROM (SELECT *, epoch_us(tpep_dropoff_datetime - tpep_pickup_datetime) // 1000000 AS duration FROM yellow_trips)
        WHERE pulocationid <> dolocationid AND duration >= 1
        GROUP BY ALL""").fetchall()
    zone_ids = sorted({zone for edge in edges for zone in edge[:2]})
    # Encode each cost as seconds * 1000 + hop count, so hop count breaks ties.
    cost = np.full((len(zone_ids), len(zone_ids)), np.inf)
    for origin, destination, seconds in edges:
        cost[zone_ids.index(origin), zone_ids.index(destination)] = seconds * 1000 + 1
    for via in range(len(zone_ids)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    np.fill_diagonal(cost, np.inf)
    expected = [
        (zone_ids[i], zone_ids[j], *divmod(int(cost[i, j]), 1000))
        for i, j in np.argwhere(np.isfinite(cost))
    ]
    assert_same_rows(
        collect_rows(queries.fastest_zone_paths(spark, sample_dir("sf0.001"))), expected
    )


def test_edge_weight_is_lower_median_duration_in_whole_seconds(spark):
    dropoff_times = [
        "08:00:00.9",
        "07:00:00",
        "08:00:10.9",
        "08:00:20.9",
        "08:00:30",
        "08:00:40",
    ]
    route_trips = [
        {DROPOFF: f"2024-03-05 {dropoff_time}"} for dropoff_time in dropoff_times
    ]
    other_trips = [
        {DROPOFF: None},
        {"dolocationid": 74},
        {"pulocationid": None},
        {"pulocationid": 75, "dolocationid": 1},
    ]
    paths_df = zones.fastest_zone_paths(trips(spark, route_trips + other_trips))
    assert_same_rows(
        collect_rows(paths_df), [(74, 75, 20, 1), (75, 1, 600, 1), (74, 1, 620, 2)]
    )


def test_catchments_handle_long_chains_and_cycles(spark):
    chain = [(node + 1, node, 5) for node in range(2, 70)] + [(1, 70, 5)]
    cycle = [(100 + node, 100 + (node + 1) % 37, 5) for node in range(37)]
    secondary_edges = [(100, 200, 1), (101, 300, 5)]
    catchments = {
        node: rest
        for node, *rest in collect_rows(
            find_catchments(make_graph(spark, chain + cycle + secondary_edges))
        )
    }
    member_counts = Counter(
        (catchment_id, size) for _, catchment_id, size in catchments.values()
    )
    assert member_counts == {(1, 70): 70, (100, 37): 37, (200, 1): 1, (300, 1): 1}
    assert catchments[2][0] is None and catchments[101][0] == 102


def modularity(edges, labels):
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = sum(
        weight for source, target, weight in edges if labels[source] == labels[target]
    )
    volumes = Counter()
    for *endpoints, weight in edges:
        for node in endpoints:
            volumes[labels[node]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_detects_planted_communities(spark):
    rng = random.Random(3)
    edges = [
        (source, target, rng.randint(1, 9))
        for source, target in product(range(48), repeat=2)
        if rng.random() < (0.6 if source // 12 == target // 12 else 0.03)
    ]
    edges += [(5, 5, 100), (17, 17, 15), (99, 99, 1)]
    planted_labels = {node: node // 12 * 12 for node in range(48)} | {99: 99}
    # Depending on its self-loop weight, a node may yield higher modularity as a singleton community.
    candidates = [
        planted_labels | {5: first, 17: second}
        for first in (0, 5)
        for second in (12, 17)
    ]
    expected = max(candidates, key=lambda candidate: modularity(edges, candidate))
    assert dict(collect_rows(detect_communities(make_graph(spark, edges)))) == expected


def test_most_sample_trips_stay_within_their_district(spark):
    rows = queries.zone_communities(spark, sample_dir("sf0.01")).collect()
    sizes = Counter(row.district_id for row in rows)
    assert len({row.locationid for row in rows}) == len(rows)
    assert 3 <= len(sizes) <= 20 and max(sizes.values()) < len(rows) / 2
    assert sum(row.internal_departures for row in rows) > 0.6 * sum(
        row.departures for row in rows
    )


@pytest.mark.parametrize(
    "analysis",
    [
        zones.zone_flow_rank,
        zones.fastest_zone_paths,
        zones.zone_catchments,
        zones.zone_districts,
    ],
)
def test_trips_with_null_pickup_zone_produce_empty_graph(spark, analysis):
    assert collect_rows(analysis(trips(spark, [{"pulocationid": None}]))) == []
