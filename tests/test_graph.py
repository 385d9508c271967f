"""Check the graph algorithms against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from celltally import duckdb_sql
from celltally.graph import circles, communities, proximity, queries
from celltally.graph.adjacency import adjacency
from celltally.graph.neighbourhoods import neighbourhoods
from tests.support import to_multiset, connect_duckdb, make_df, make_record

EDGE_SCHEMA = {"number": "string", "contact": "string"}


def load_call_counts(tables):
    return Counter(
        connect_duckdb(tables)
        .sql(duckdb_sql.load_statement("celltally.sources", "voice_calls"))
        .fetchall()
    )


def build_adjacency(call_counts):
    neighbours = defaultdict(set)
    for caller, receiver in call_counts:
        if (receiver, caller) in call_counts:
            neighbours[caller].add(receiver)
    return neighbours


def shortest_path_lengths(neighbours, source):
    distances, queue = {source: 0}, [source]
    for number in queue:
        for contact in neighbours.get(number, set()) - distances.keys():
            distances[contact] = distances[number] + 1
            queue.append(contact)
    return distances


def make_bidirectional_edges(spark, pairs):
    return make_df(
        spark, [edge for a, b in pairs for edge in ((a, b), (b, a))], EDGE_SCHEMA
    )


def test_calling_circles_match_connected_components(spark, tables):
    neighbours = build_adjacency(load_call_counts(tables))
    reachable = {
        number: shortest_path_lengths(neighbours, number) for number in neighbours
    }
    expected = [
        (number, min(component), len(component))
        for number, component in reachable.items()
    ]
    assert to_multiset(queries.calling_circles(spark, tables)) == to_multiset(expected)


def test_long_sorted_chain_and_star_each_form_one_component(spark):
    chain_edges = pairwise(f"c{n:04}" for n in range(3000))
    star_edges = [("hub", f"s{n}") for n in range(2000)]
    components_df = circles.connected_components(
        make_bidirectional_edges(spark, [*chain_edges, *star_edges, ("", "😀")])
    )
    assert sorted(
        row["count"] for row in components_df.groupBy("component").count().collect()
    ) == [2, 2001, 3000]


def test_influence_rank_matches_weighted_pagerank(spark, tables):
    call_counts = load_call_counts(tables)
    numbers = {number for pair in call_counts for number in pair}
    outgoing_calls = Counter(caller for caller, _ in call_counts.elements())
    ranks = {number: 1 / len(numbers) for number in numbers}
    for _ in range(20):
        dangling_mass = sum(
            rank for number, rank in ranks.items() if not outgoing_calls[number]
        )
        next_ranks = {
            number: (0.15 + 0.85 * dangling_mass) / len(numbers) for number in numbers
        }
        for (caller, receiver), count in call_counts.items():
            next_ranks[receiver] += (
                0.85 * ranks[caller] * count / outgoing_calls[caller]
            )
        ranks = next_ranks
    assert dict(
        queries.number_influence_rank(spark, tables).collect()
    ) == pytest.approx(ranks, rel=1e-10)


def test_hops_use_nearest_source_with_ties_broken_by_smallest_number(spark, tables):
    neighbours = build_adjacency(load_call_counts(tables))
    sources = (
        connect_duckdb(tables)
        .sql("SELECT phone_number FROM caller_reviews WHERE is_nuisance")
        .fetchall()
    )
    nearest = {}
    for source in {source for (source,) in sources} - {None}:
        for number, hops in shortest_path_lengths(neighbours, source).items():
            nearest[number] = min(nearest.get(number, (hops, source)), (hops, source))
    expected = [
        (number, *hops_and_source) for number, hops_and_source in nearest.items()
    ]
    assert to_multiset(
        queries.hops_from_nuisance_numbers(spark, tables)
    ) == to_multiset(expected)


def test_nearest_source_search_traverses_entire_chain(spark):
    numbers = [f"n{n:03}" for n in range(141)]
    sources_df = make_df(spark, [("n140",), ("n000",), ("n000",)], {"number": "string"})
    nearest_df = proximity.find_nearest_sources(
        make_bidirectional_edges(spark, pairwise(numbers)), sources_df
    )
    assert to_multiset(nearest_df) == to_multiset(
        [
            (number, *min((n, "n000"), (140 - n, "n140")))
            for n, number in enumerate(numbers)
        ]
    )


def test_hub_edges_are_spread_across_partitions_with_one_message_per_edge(spark):
    edges = [("hub", f"n{n}") for n in range(2000)] + [
        (f"n{n}", "hub") for n in range(2000)
    ]
    state_df = make_df(
        spark, [("hub", 1), ("n7", 2)], {"number": "string", "value": "int"}
    )
    with adjacency(make_df(spark, edges, EDGE_SCHEMA), min_edges_per_task=100) as graph:
        assert graph.hubs == ["hub"]
        assert (
            max(
                row["count"]
                for row in graph.edges.groupBy(F.spark_partition_id()).count().collect()
            )
            < 1600
        )
        assert to_multiset(graph.send(state_df)) == to_multiset(
            [(*edge, 1) for edge in edges[:2000]] + [("n7", "hub", 2)]
        )


def test_detects_planted_communities_despite_hub_connected_to_all_nodes(spark):
    rng = random.Random(0)
    planted_communities = [
        [f"f{community_id:02}-{member}" for member in range(6)]
        for community_id in range(20)
    ]
    all_numbers = [number for community in planted_communities for number in community]
    pairs = [
        pair for community in planted_communities for pair in combinations(community, 2)
    ] * 3
    pairs += [("service", number) for number in all_numbers] * 4 + [
        rng.sample(all_numbers, 2) for _ in range(60)
    ]
    invalid_pairs = [("self", "self"), (None, "f00-0"), ("f00-0", None)]
    records_df = make_df(
        spark,
        [
            make_record(caller_prefix=a, receiver_prefix=b)
            for a, b in pairs + invalid_pairs
        ],
    )
    actual = dict(
        communities.detect_communities(records_df)
        .select("phone_number", "community_id")
        .collect()
    )
    del actual["service"]
    assert actual == {
        number: community[0]
        for community in planted_communities
        for number in community
    }


@pytest.mark.parametrize("hubs", [[], [0]])
def test_gather_aggregates_all_neighbours_and_shuffles_only_hub_rows(
    spark, monkeypatch, capsys, hubs
):
    monkeypatch.setattr("celltally.graph.neighbourhoods._MAX_EDGES_PER_PART", 20)
    neighbours = defaultdict(set)
    for a, b in [
        *pairwise(range(1, 40)),
        *((hub, n) for hub in hubs for n in range(1, 40)),
    ]:
        neighbours[a].add(b)
        neighbours[b].add(a)
    edge_rows = [(a, b, 1) for a in neighbours for b in neighbours[a]]
    edges_df = make_df(
        spark, edge_rows, dict.fromkeys(("number", "contact", "calls"), "bigint")
    )
    node_rows = [(n, 100 + n, len(contacts)) for n, contacts in neighbours.items()]
    nodes_df = make_df(
        spark, node_rows, dict.fromkeys(("number", "strength", "contacts"), "bigint")
    )

    def sum_messages(messages_df, keys):
        return messages_df.groupBy(*keys, "strength").agg(F.sum("said")).drop("part")

    with neighbourhoods(nodes_df, edges_df) as graph:
        aggregated_df = graph.gather(
            nodes_df.selectExpr("number", "shiftleft(1L, int(number)) AS said"),
            sum_messages,
        )
        aggregated_df.explain()
        assert graph.hubs == hubs
        assert to_multiset(aggregated_df) == to_multiset(
            [
                (n, 100 + n, sum(1 << sender for sender in contacts | {n}))
                for n, contacts in neighbours.items()
            ]
        )
    # In each branch of the physical plan, the operators down to the first cache scan are those that process the edges.
    branches = re.findall(
        r"(?s)HashAggregate\(keys=\[[^]]*strength.*?InMemoryTableScan",
        capsys.readouterr().out,
    )
    assert [branch.count("Exchange") for branch in branches] == (
        [0, 1] if hubs else [0]
    )


def test_connected_communities_merge_at_second_level(spark):
    pairs_by_group = {
        group_id: [(f"{group_id}-{n}a", f"{group_id}-{n}b") for n in range(3)]
        for group_id in range(10)
    }
    pairs = [pair for group in pairs_by_group.values() for pair in group] * 10
    pairs += [
        (left[0], right[0])
        for group in pairs_by_group.values()
        for left, right in combinations(group, 2)
    ] * 3
    records_df = make_df(
        spark, [make_record(caller_prefix=a, receiver_prefix=b) for a, b in pairs]
    )
    for levels, expected_size in ((1, 2), (2, 6)):
        assert to_multiset(
            communities.detect_communities(records_df, levels).select("community_size")
        ) == {(expected_size,): 60}


@pytest.mark.parametrize("strangers", [0, 3, 20])
def test_star_forms_one_community_regardless_of_disconnected_pairs(spark, strangers):
    pairs = [("parent", f"child {n}") for n in range(5)] + [
        (f"{n}a", f"{n}b") for n in range(strangers)
    ]
    records_df = make_df(
        spark, [make_record(caller_prefix=a, receiver_prefix=b) for a, b in pairs]
    )
    communities_df = communities.detect_communities(records_df)
    assert to_multiset(communities_df.select("community_size")) == to_multiset(
        [(6,)] * 6 + [(2,)] * 2 * strangers
    )
    assert communities_df.first().modularity == pytest.approx(
        1 - 1 / (strangers + 1), abs=1e-5
    )


def test_community_metrics_match_call_counts(spark, tables):
    call_counts = load_call_counts(tables)
    rows = queries.calling_communities(spark, tables).collect()
    community_by_number = {row.phone_number: row.community_id for row in rows}
    total_calls = Counter(number for pair in call_counts.elements() for number in pair)
    internal_calls = Counter(
        number
        for a, b in call_counts.elements()
        if community_by_number[a] == community_by_number[b]
        for number in (a, b)
    )
    members_by_community = defaultdict(list)
    for number, community_id in community_by_number.items():
        members_by_community[community_id].append(number)
    assert len(rows) == len(total_calls)
    for number, community_id, size, num_calls, internal_share, cohesion, _ in rows:
        members = members_by_community[community_id]
        assert (community_id, size, num_calls) == (
            min(members),
            len(members),
            total_calls[number],
        )
        assert internal_share == pytest.approx(
            internal_calls[number] / total_calls[number]
        )
        assert cohesion == pytest.approx(
            sum(map(internal_calls.__getitem__, members))
            / sum(map(total_calls.__getitem__, members))
        )
