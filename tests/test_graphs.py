"""Test graph algorithms against brute-force results and graphs with known structure."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cratebook.graphs.communities import detect_communities
from cratebook.graphs.components import connected_components
from cratebook.graphs.edges import symmetrize_edges
from cratebook.graphs.pagerank import pagerank
from cratebook.operators.network import compute_owner_influence, detect_sales_teams
from cratebook.plans import inputs
from cratebook.plans.sql_views import with_views
from tests.comparison import assert_same_rows, query_rows, rows
from tests.records import frame, order, make_orders_df
from tests.settings import CLUSTER_LIKE_CONF, configured


def solve_exact_pagerank(nodes, weights):
    index = {node: i for i, node in enumerate(nodes)}
    transition = np.zeros((len(index), len(index)))
    for (src, dst), weight in weights.items():
        transition[index[src], index[dst]] = weight
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    teleport = np.full(len(index), 0.15 / len(index))
    return dict(
        zip(index, np.linalg.solve(np.eye(len(index)) - 0.85 * transition.T, teleport))
    )


def read_owner_lists(data_dir):
    sql = with_views("SELECT owners FROM typed_orders WHERE len(owners) > 0")
    return [owners for (owners,) in query_rows(data_dir, sql)]


def test_connected_components_on_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1500, leaf) for leaf in range(1000, 1200)]
    edge_cases = [(2001, 2000), (2000, 2001), (3000, 3000), (None, 5)]
    with configured(spark, CLUSTER_LIKE_CONF):
        result = rows(
            connected_components(
                frame(spark, chain + star + edge_cases, "src int, dst int")
            )
        )
    expected = [(node, 0, 401) for node in range(401)] + [
        (2000, 2000, 2),
        (2001, 2000, 2),
    ]
    assert_same_rows(
        result, expected + [(node, 1000, 201) for node in [*range(1000, 1200), 1500]]
    )


@pytest.mark.parametrize(
    "weights",
    [
        {},
        {(node, node + 1): 1 for node in range(39)},
        {(node, (node + 1) % 13): 1 for node in range(13)}
        | {(node, 0): 5 for node in range(13, 40)},
    ],
    ids=["no edges", "chain", "cycle with a hub"],
)
def test_pagerank_on_slowly_converging_graphs(spark, weights):
    records = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = frame(spark, records, "src int, dst int, weight int")
    ranks_df = pagerank(
        frame(spark, [(node,) for node in range(42)], "node int"), edges_df
    )
    assert dict(rows(ranks_df)) == pytest.approx(
        solve_exact_pagerank(range(42), weights), rel=1e-3
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_influence_matches_pagerank_of_co_owner_to_lead_edges(spark, request, data):
    data_dir = request.getfixturevalue(data)
    owner_lists = read_owner_lists(data_dir)
    weights = Counter(
        (co_owner, owners[0])
        for owners in owner_lists
        for co_owner in set(owners) - {owners[0]}
    )
    expected = solve_exact_pagerank(
        {owner for owners in owner_lists for owner in owners}, weights
    )
    influence = dict(rows(compute_owner_influence(inputs.orders(spark, data_dir))))
    assert influence == pytest.approx(expected, rel=1e-3)
    assert sum(influence.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    "weight", [lambda node: 1, lambda node: node + 1], ids=["even", "rising"]
)
def test_long_chain_converges_to_one_community(spark, weight):
    records = [(node, node + 1, weight(node)) for node in range(40)]
    chain_df = frame(spark, records, "src int, dst int, weight int")
    assert (
        len(
            {label for _, label in rows(detect_communities(symmetrize_edges(chain_df)))}
        )
        == 1
    )


def test_each_node_converges_to_highest_weight_neighbor_label(spark):
    rng = random.Random(0)
    # On a bipartite graph, synchronous updates make labels oscillate indefinitely.
    weights = {
        (rng.randrange(25), rng.randrange(25, 50)): rng.randint(1, 3)
        for _ in range(150)
    }
    records = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = symmetrize_edges(frame(spark, records, "src int, dst int, weight int"))
    labels = dict(rows(detect_communities(edges_df)))
    label_weights = defaultdict(Counter)
    for src, dst, weight in rows(edges_df):
        label_weights[src][labels[dst]] += weight
    assert all(
        label_weights[node][label] == max(label_weights[node].values())
        for node, label in labels.items()
    )


def test_detects_known_teams_despite_cross_team_orders_and_skew(spark):
    rng = random.Random(0)
    team_sizes = {"A": 2, "B": 4, "C": 6, "D": 6, "E": 8}
    teams = [[f"{team}{i}" for i in range(size)] for team, size in team_sizes.items()]
    owner_lists = ["Solo", "Solo, Solo", None, " , "]
    for team in rng.choices(teams, weights=[1, 1, 10, 1, 1], k=2500):
        extra_owners = [rng.choice(rng.choice(teams))] if rng.random() < 0.1 else []
        owner_lists.append(
            ", ".join(
                rng.sample(team, rng.randint(2, min(3, len(team)))) + extra_owners
            )
        )
    orders_df = make_orders_df(
        spark, *[order(salesowners=owners) for owners in owner_lists]
    )

    result = detect_sales_teams(orders_df).collect()
    members = defaultdict(list)
    for row in sorted(result):
        members[row.team].append(row.salesowner)
    assert sorted(members.values()) == [*teams, ["Solo"]]
    assert all(row.team_size == len(members[row.team]) for row in result)
    assert [row.salesowner for row in result if row.in_team_share is None] == ["Solo"]
    assert_same_rows(
        detect_sales_teams(orders_df.repartition(7)), [tuple(row) for row in result]
    )


def test_teams_have_high_modularity_on_sample_data(spark, sample_dir):
    team_by_owner = dict(
        rows(detect_sales_teams(inputs.orders(spark, sample_dir)), "salesowner", "team")
    )
    owner_lists = read_owner_lists(sample_dir)
    assert team_by_owner.keys() == {owner for owners in owner_lists for owner in owners}
    team_pairs = [
        (team_by_owner[a], team_by_owner[b])
        for owners in owner_lists
        for a in set(owners)
        for b in set(owners) - {a}
    ]
    expected_fraction = sum(
        (count / len(team_pairs)) ** 2
        for count in Counter(a for a, _ in team_pairs).values()
    )
    modularity = (
        sum(a == b for a, b in team_pairs) / len(team_pairs) - expected_fraction
    )
    assert modularity > 0.7
