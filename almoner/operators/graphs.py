"""Graph operators for resolving dependencies between rules.

All operators use iterative joins with pointer jumping, so a chain of a million edges takes about
ten iterations. No component is ever collected into a single task, and each iteration is
materialized to the shared directory.
"""

from pyspark.sql import DataFrame

from almoner.operators.frames import materialize, materialize_with, summarize
from almoner.operators.joins import lookup, tiled_join
from almoner.operators.numbering import number_rows

HOPS_PER_PASS = 3
CONTRACTING_PASSES = 8


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each node's root from (node, next) pointers, one per node and without self-loops.

    Returns node, ``root`` (the first node reached that has no outgoing pointer) and ``hops``.
    Both are null for nodes that lie on a cycle or lead into one.
    """
    paths = pointers.selectExpr("node", "next AS root", "1L AS hops", "false AS ended")
    prev_open_count = None
    while True:
        next_hops = paths.selectExpr(
            "node AS root", "struct(root, hops, ended) AS onward"
        )
        open_paths = paths.filter("NOT ended")
        for _ in range(HOPS_PER_PASS):
            open_paths = lookup(open_paths, next_hops, "root").selectExpr(
                "node",
                "coalesce(onward.root, root) AS root",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
        paths, metrics = materialize_with(
            paths.filter("ended").unionByName(open_paths), open="count_if(NOT ended)"
        )
        # Each iteration resolves the open path nearest a root, so no progress means only cycles remain.
        if metrics["open"] in (0, prev_open_count):
            return paths.selectExpr(
                "node", "IF(ended, root, NULL) AS root", "IF(ended, hops, NULL) AS hops"
            )
        prev_open_count = metrics["open"]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given undirected (a, b) edges.

    Returns (node, component) for every linked node except the minimum nodes themselves. Each
    iteration points nodes at their smallest neighbour and contracts the resulting trees, which
    at least halves the number of linked nodes every two iterations.
    """
    components = None
    while True:
        oriented = links.filter("a <> b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        links, metrics = materialize_with(oriented.distinct(), links="count(1)")
        if not metrics["links"]:
            return (links if components is None else components).toDF(
                "node", "component"
            )
        pointers = materialize(summarize(links, ["a AS node"], next="min(b)"))
        roots = follow_pointers(pointers).drop("hops")
        if components is None:
            components = roots.toDF("node", "component")
        else:
            components = materialize(
                _relabel(components, "component", roots).union(roots)
            )
        links = _relabel(_relabel(links, "a", roots), "b", roots)


def min_ancestor_label(graph: DataFrame) -> DataFrame:
    """Return the minimum label over each node of a DAG and all of its ancestors.

    ``graph`` has any number of (node, parent, label) rows per node; parent and label may be
    null. Parents must sort before their children. Returns (node, label).

    Each edge takes its parent's label and skips over that parent if it has at most one parent of
    its own. This contracts chains and trees without adding edges. Where paths repeatedly branch
    and rejoin, one extra shortcut edge per node propagates labels over growing distances, and the
    loop stops as soon as no label decreases. A graph that has not converged after
    CONTRACTING_PASSES falls back to divide and conquer, so a graph of n nodes takes at most
    CONTRACTING_PASSES + 1 + ceil(log2 n) iterations.
    """
    edges = graph.selectExpr(
        "node", "parent", "label", "false AS shortcut", "label AS label_before"
    )
    for _ in range(CONTRACTING_PASSES):
        nodes = summarize(
            edges,
            ["node"],
            label="min(label)",
            forks="count(parent) FILTER (WHERE NOT shortcut) > 1",
            sole_parent="max(parent) FILTER (WHERE NOT shortcut)",
            farthest="min(parent)",
            fell="NOT (min(label) <=> min(label_before) FILTER (WHERE shortcut))",
        )
        parents = nodes.selectExpr("node AS parent", "struct(*) AS above")
        open_edges = edges.filter("parent IS NOT NULL AND NOT shortcut").selectExpr(
            "node", "parent", "label", "shortcut", "label_before", "false AS fell"
        )
        edges = open_edges.union(
            nodes.selectExpr(
                "node", "farthest", "label", "true", "label AS label_before", "fell"
            )
        )
        for _ in range(HOPS_PER_PASS):
            edges = lookup(edges, parents, "parent").selectExpr(
                "node",
                """CASE WHEN shortcut THEN above.farthest WHEN above.forks THEN parent
                    ELSE above.sole_parent END AS parent""",
                "least(label, above.label) AS label",
                "shortcut",
                "label_before",
                "fell",
            )
        edges, metrics = materialize_with(
            edges,
            open="count_if(parent IS NOT NULL AND NOT shortcut)",
            fallen="count_if(fell)",
        )
        if not metrics["open"] or not metrics["fallen"]:
            return summarize(edges, ["node"], label="min(label)")
    labels = summarize(edges, ["node"], label="min(label)")
    return _propagate_labels_by_range(
        labels, edges.filter("parent IS NOT NULL AND NOT shortcut")
    )


def _propagate_labels_by_range(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate minimum labels by divide and conquer over the sort order of the nodes.

    Nodes are grouped into ranges that double in size each iteration, and no edge remains within
    a range. When two ranges merge, a node in the later one inherits the label and edges of each
    parent in the earlier one, and all of those edges point outside both ranges. A node therefore
    never has more edges than there are earlier nodes with a child in its range; for rules, that
    is about one per keyword referenced in the range.
    """
    endpoints = edges.selectExpr("explode(array(node, parent)) AS node").distinct()
    ranks = number_rows(endpoints, ["node"], "place", after=-1).rows
    parent_ranks = ranks.selectExpr("node AS parent", "place AS via")
    edges = lookup(edges.select("node", "parent"), parent_ranks, "parent").drop(
        "parent"
    )
    state = lookup(
        labels.unionByName(edges, allowMissingColumns=True), ranks, "node", "inner"
    )
    while True:
        state, metrics = materialize_with(
            summarize(state, ["place", "via"], label="min(label)"),
            nearest="min(place ^ via)",
            backward="any(via >= place)",
        )
        if metrics["backward"]:
            raise ValueError("every parent must sort before its children")
        if metrics["nearest"] is None:
            resolved = state.join(ranks, "place").select("node", "label")
            return summarize(labels.union(resolved), ["node"], label="min(label)")
        merge_condition = f"(place ^ via) >> {metrics['nearest'].bit_length()} <=> 0"
        children = state.filter(merge_condition).selectExpr(
            "place AS heir", "via AS place"
        )
        inherited = tiled_join(children, state, ["place"]).select(
            "heir", "via", "label"
        )
        state = state.filter(f"NOT ({merge_condition})").union(inherited)


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    select_exprs = [
        f"coalesce(root, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return lookup(df, roots.toDF(column, "root"), column).selectExpr(*select_exprs)
