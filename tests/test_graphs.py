"""Tests for root finding, hierarchy rollups and connected components against naive graph traversal."""

import random

import pytest

from rosterlake.operators.clusters import cluster_by_shared_values
from rosterlake.operators.hierarchy import find_roots, roll_up
from rosterlake.sources.literals import inline_rows
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = "id bigint, boss bigint, pay bigint"


def make_complex_graph() -> dict[int, int | None]:
    """Build a graph with a long chain, high fan-out, an orphaned chain, and various cycles with subtrees."""
    rng = random.Random(3)
    unused_ids = rng.sample(range(-200, 200), 400)
    parents: dict[int, int | None] = {}

    def add_chain(length: int, parent: int | None) -> list[int]:
        nodes = [unused_ids.pop() for _ in range(length)]
        parents.update(zip(nodes, [parent, *nodes]))
        return nodes

    hub = add_chain(19, None)[3]
    for _ in range(30):
        add_chain(1, hub)
    add_chain(4, 999)
    for length in (1, 2, 6, 11):
        component = add_chain(length, None)
        parents[component[0]] = component[-1]
        for _ in range(3):
            component += add_chain(rng.randint(1, 4), rng.choice(component))
    return parents


GRAPHS = {
    "tangled": make_complex_graph(),
    "one ring": {node: (node + 1) % 13 for node in range(13)},
    "one tree": {0: None, 1: 0, 2: 0, 3: 1},
}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def get_node_pay(node: int) -> int | None:
    return None if node % 5 == 0 else node * 100


@pytest.fixture(params=GRAPHS)
def parents(request):
    return GRAPHS[request.param]


@pytest.fixture
def staff(any_spark, parents):
    return inline_rows(
        any_spark,
        [(n, parent, get_node_pay(n)) for n, parent in parents.items()],
        SCHEMA,
    )


def test_find_roots_matches_naive_traversal(staff, parents):
    expected = []
    for node, parent in parents.items():
        *hops, root = get_ancestor_path(parents, node)
        if parents[root] in parents:
            expected.append((node, parent, None, None, "loop"))
        else:
            status = "rooted" if parents[root] is None else "broken"
            expected.append((node, parent, root, len(hops), status))
    assert collect_sorted_rows(find_roots(staff, "id", "boss")) == sort_rows(expected)


def test_roll_up_matches_naive_traversal(staff, parents):
    depths_by_ancestor: dict[int, dict[int, int]] = {}
    for node in parents:
        for depth, ancestor in enumerate(get_ancestor_path(parents, node)[1:], start=1):
            depths_by_ancestor.setdefault(ancestor, {})[node] = depth
    expected = []
    for parent, descendants in depths_by_ancestor.items():
        depth = list(descendants.values())
        total_pay = sum(get_node_pay(node) or 0 for node in descendants)
        expected.append((parent, depth.count(1), len(depth), max(depth), total_pay))
    assert collect_sorted_rows(roll_up(staff, "id", "boss", "pay")) == sort_rows(
        expected
    )


def test_clustering_by_shared_values_is_transitive(any_spark):
    path = random.Random(5).sample(range(-10, 10), 20)
    clique, singletons = range(100, 130), [200, 201]
    rows = [
        (node, f"step {i + offset}") for i, node in enumerate(path) for offset in (0, 1)
    ]
    rows += [(node, "crowd") for node in clique] * 2 + [
        (node, None) for node in singletons
    ]
    rows += [(None, "crowd"), (None, "step 0")]
    expected = (
        [(n, -10, 20) for n in path]
        + [(n, 100, 30) for n in clique]
        + [(n, n, 1) for n in singletons]
    )
    df = inline_rows(any_spark, rows, "id bigint, value string")
    assert collect_sorted_rows(
        cluster_by_shared_values(df, "id", ["value"])
    ) == sort_rows(expected)
