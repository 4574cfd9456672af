import random
from unittest import mock

import pytest

from almoner.operators import graphs
from tests.support import collect_sorted_tuples


@pytest.fixture
def passes():
    with mock.patch.object(
        graphs, "materialize_with", wraps=graphs.materialize_with
    ) as spy:
        yield spy


def test_follow_pointers_resolves_chains_and_cycles_in_few_passes(frame, passes):
    chain = [(i, i - 1) for i in range(1, 1001)]
    cycle_with_tail = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -4)]
    actual = collect_sorted_tuples(
        graphs.follow_pointers(frame("node INT, next INT", chain + cycle_with_tail))
    )
    assert actual == [(i, None, None) for i in range(-5, 0)] + [
        (i, 0, i) for i in range(1, 1001)
    ]
    assert passes.call_count <= 7


def test_connected_components_match_naive_set_merging(frame):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1100), 100)
    edges = [tuple(rng.choices(range(300), k=2)) for _ in range(170)]
    edges += [
        *zip(path, path[1:]),
        *((2999, leaf) for leaf in range(2000, 2100)),
        (5000, 5000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(graphs.connected_components(frame("a INT, b INT", edges)))
        == expected
    )


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param(lambda node, rng: [node - 1], id="chain"),
        pytest.param(lambda node, rng: [node - 1, max(node - 2, 0)], id="ladder"),
        pytest.param(
            lambda node, rng: rng.choices(range(node), k=node % 3), id="random"
        ),
    ],
)
def test_min_label_propagates_to_all_descendants_in_few_passes(frame, passes, parents):
    rng = random.Random(2)
    rows, min_labels = [(0, None, 10**6)], {0: 10**6}
    for node in range(1, 1000):
        label = 10**6 - node if node % 97 == 0 else None
        parent_ids = parents(node, rng)
        rows += [(node, parent, label) for parent in parent_ids or [None]]
        min_labels[node] = min(
            filter(None, [label, *map(min_labels.get, parent_ids)]), default=None
        )
    graph_df = frame("node INT, parent INT, label INT", rows)
    assert collect_sorted_tuples(graphs.min_ancestor_label(graph_df)) == list(
        min_labels.items()
    )
    assert passes.call_count <= 8


def make_braided_graph(num_nodes, num_paths=5):
    """Return the rows of a deep DAG and the expected minimum label of each node.

    Paths repeatedly branch and merge. Every non-root node also has a low-id root as a parent,
    so pointer jumping skips to that root instead of shortening the paths.
    """
    rng = random.Random(3)
    rows = [(-1, None, None), (0, None, 7)]
    min_labels = {-1: None, 0: 7}
    for node in range(1, num_nodes):
        label = 5 if node == num_nodes // 2 else rng.choice([None, None, 1000 + node])
        parent_ids = [
            -1,
            max(node - num_paths, 0),
            rng.randrange(max(node - num_paths, 0), node),
        ]
        rows += [(node, parent, label) for parent in parent_ids]
        min_labels[node] = min(
            filter(None, [label, *map(min_labels.get, parent_ids)]), default=None
        )
    return rows, min_labels


def test_deep_dag_stays_within_documented_pass_limit(frame, passes):
    rows, min_labels = make_braided_graph(2000)
    graph_df = frame("node INT, parent INT, label INT", rows)
    assert collect_sorted_tuples(graphs.min_ancestor_label(graph_df)) == list(
        min_labels.items()
    )
    assert (
        graphs.CONTRACTING_PASSES
        < passes.call_count
        <= graphs.CONTRACTING_PASSES + 1 + 11
    )


def test_bisection_rejects_parent_that_sorts_after_its_child(frame, monkeypatch):
    monkeypatch.setattr(graphs, "CONTRACTING_PASSES", 0)
    with pytest.raises(ValueError, match="sort before"):
        graphs.min_ancestor_label(
            frame("node INT, parent INT, label INT", [(1, 2, 0), (2, 1, 0)])
        )
