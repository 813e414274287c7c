"""Tests for chain resolution and connected components against Python reference implementations."""

import random

from changeflow.operators.graph import connected_components, resolve_chains
from tests.helpers import assert_rows, create_df

EDGE_SCHEMA = "one bigint, other bigint"


def expected_components(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        if low != high:
            parents[high] = low
    return [(node, find_root(node)) for node in parents]


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    path = rng.sample(range(-100, 100), 200)
    edges = list(zip(path, path[1:]))
    edges += [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    edges += [(9000, 9000), (9001, 9002), (9002, 9001), (9001, 9002)]
    assert_rows(
        connected_components(create_df(spark, EDGE_SCHEMA, edges)),
        expected_components(edges),
    )


def test_empty_graph_has_no_components(spark):
    assert_rows(connected_components(create_df(spark, EDGE_SCHEMA, [])), [])


def test_merging_chains_resolve_to_terminal_nodes(spark):
    successors = {link: link + 1 for link in range(70)} | {
        70: None,
        100: 35,
        101: 100,
        200: None,
    }

    def follow_chain(link):
        hops = 1
        while successors[link] is not None:
            link, hops = successors[link], hops + 1
        return f"at {link}", hops

    links = [(link, successor, f"at {link}") for link, successor in successors.items()]
    resolved_df = resolve_chains(
        create_df(spark, "link bigint, successor bigint, value string", links)
    )
    assert_rows(resolved_df, [(link, *follow_chain(link)) for link in successors])
