"""Tests comparing graph operators with Python reference implementations on long chains, stars and cycles."""

import random
from collections import defaultdict

from mailtrail.operators.graph import connected_components, find_roots
from tests.support import collect_tuples


def test_find_roots_on_long_chain_star_and_cycles(spark):
    parents = {f"chain{n + 1}": f"chain{n}" for n in range(100)}
    parents |= {f"ray{n}": "chain3" for n in range(200)}
    parents |= {f"loop{n}": f"loop{(n + 1) % 4}" for n in range(4)}
    parents |= {"tail": "loop0", "odd0": "odd1", "odd1": "odd2", "odd2": "odd0"}

    expected = []
    for node in parents:
        root, depth = node, 0
        while root in parents and depth <= len(parents):
            root, depth = parents[root], depth + 1
        if root not in parents:
            expected.append((node, root, depth))

    edges_df = spark.createDataFrame(
        list(parents.items()), "node string, parent string"
    )
    assert collect_tuples(find_roots(edges_df)) == sorted(expected, key=repr)


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(0)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(100)]
    edges += [("hub", f"ray{n}") for n in range(200)]
    edges += [tuple(f"n{n}" for n in rng.sample(range(300), 2)) for _ in range(150)]

    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], ("hub", "hub")], "a string, b string"
    )
    actual = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
