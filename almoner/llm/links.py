"""Shared helpers for similarity joins: exact deduplication and connected components.

A join first gives each row an ``id``, a ``version`` (a hash that distinguishes rows with the same
id) and a ``digest`` (a content hash; null for rows that cannot match). Each distinct content is a
*node*, identified by its minimum id and its digest. Links are never emitted as individual pairs:
for each linked node, a task emits the number of rows it matched and a root node to attach it to.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from almoner.llm.tasks import Columns
from almoner.operators.frames import materialize, materialize_with, summarize
from almoner.operators.graphs import connected_components
from almoner.operators.joins import join_with_auto_broadcast, lookup

NODE_TYPE = "STRUCT<id: BIGINT, digest: BINARY>"
LINKS_SCHEMA = f"node {NODE_TYPE}, root {NODE_TYPE}, n_links BIGINT"

# Keeps the broadcast under 100 MB for rows with a few fixed-width columns.
MAX_BROADCAST_KEYS = 1_000_000


def deduplicate_nodes(df: DataFrame, *carried: str) -> DataFrame:
    """Deduplicate by digest into one row per ``node``, with its row count in ``copies``.

    ``version`` and the ``carried`` columns come from the first row by id and version.
    """
    grouped_df = summarize(
        df.filter("digest IS NOT NULL"),
        ["digest"],
        copies="count(1)",
        first=f"min(struct({', '.join(['id', 'version', *carried])}))",
    )
    columns = (f"first.{name}" for name in ("version", *carried))
    return grouped_df.selectExpr(
        "struct(first.id AS id, digest) AS node", "copies", *columns
    )


def materialize_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize a narrow table of join keys and add a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the wide table. Above ``MAX_BROADCAST_KEYS`` rows, the join
    shuffles both sides.
    """
    keys, metrics = materialize_with(keys, n="count(1)")
    return broadcast(keys) if metrics["n"] <= MAX_BROADCAST_KEYS else keys


def summarize_links(
    nodes: pa.Array, copies: np.ndarray, a: np.ndarray, b: np.ndarray
) -> Columns:
    """Reduce links between node indices ``a`` and ``b`` to one LINKS_SCHEMA row per linked node."""
    n_nodes = len(nodes)
    n_links = np.bincount(a, copies[b], n_nodes) + np.bincount(b, copies[a], n_nodes)
    id_order = pc.sort_indices(nodes.field("id")).to_numpy()
    rank = np.argsort(id_order)
    root, a, b = np.arange(n_nodes), rank[a], rank[b]
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    linked_idx = np.flatnonzero(n_links)
    root_idx = id_order[root[rank[linked_idx]]]
    return (
        nodes.take(linked_idx),
        nodes.take(root_idx),
        n_links[linked_idx].astype(np.int64),
    )


def with_components(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``leads`` columns, computed from materialized links.

    ``df`` must have ``id``, ``version`` and ``digest``. ``leads`` is true for the first row of
    each component and for exact duplicates of that row.
    """
    components_df = connected_components(links.selectExpr("node AS a", "root AS b"))
    degrees_df = summarize(links, ["node"], n_links="sum(n_links)")
    linked_df = join_with_auto_broadcast(
        join_with_auto_broadcast(nodes, degrees_df, "node"), components_df, "node"
    ).selectExpr(
        "node.digest",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "coalesce(component, node).id AS component_id",
        "IF(component IS NULL, version, NULL) AS leading_version",
    )
    df = lookup(df, materialize(linked_df.filter("n_links > 0")), "digest")
    is_representative_expr = (
        "n_links IS NULL OR (id = component_id AND version <=> leading_version)"
    )
    return df.withColumns(
        {
            "leads": expr(is_representative_expr),
            "n_links": expr("coalesce(n_links, 0)"),
            "component_id": expr("coalesce(component_id, id)"),
        }
    ).drop("leading_version")
