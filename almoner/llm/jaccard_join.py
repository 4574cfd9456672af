"""Exact Jaccard similarity join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). A set can
match a member of a group only if the group's token union contains at least a ``threshold`` fraction
of the set's tokens. This upper bound prunes most groups without comparing their members. Steps:

1. Deduplicate identical sets into a single node.
2. Apply the bound against the coarsest group, the union of all other sets. This prunes most of a
   corpus and needs only a sample of each set's tokens.
3. Partition the remaining sets into size-bounded groups by their minimum hashes, ignoring rare ones
   introduced by edits, so that near duplicates share a key. Store each group with its token union.
4. Explode the unions into the matrix, one row per token and group. With prefix filtering, each set
   probes only its rarest tokens, just enough that any qualifying group must contain one of them.
   Boilerplate shared by a million documents is therefore not probed.
5. For each candidate group, apply the bound per set, and compare the qualifying sets with the
   group's members by matrix multiplication.

A large cluster of near duplicates is split into many groups, so the work per group pair is bounded.
Counting links requires comparing all those pairs. Finding components does not: a large cluster is
first connected along a tree of its groups, and groups already known to be connected are skipped, so
the cost is linear in the cluster size. Shingles are compared as 64-bit hashes.

Throughout this module, ``bar`` is the similarity threshold as an exact fraction, and ``placed``
holds the nodes with their group assignments.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, xxhash64

from almoner.llm.links import (
    LINKS_SCHEMA,
    NODE_TYPE,
    deduplicate_nodes,
    materialize_join_keys,
    summarize_links,
    with_components,
)
from almoner.llm.tasks import (
    Columns,
    flat_map_rows,
    build_list_array,
    clean_text_column,
    with_arrow_columns,
)
from almoner.llm.words import shingle_sets
from almoner.operators.frames import (
    materialize_with_cleanup,
    materialize,
    materialize_with,
    summarize,
)
from almoner.operators.graphs import connected_components
from almoner.operators.joins import (
    join_with_auto_broadcast,
    fits_broadcast,
    lookup,
    tiled_join,
)

SETS_PER_GROUP = 512
TEXT_BYTES_PER_GROUP = 1 << 20
TOKENS_PER_PRODUCT = 4096
# Groups in more candidate pairs than this are replicated and salted to avoid skewing one task.
PARTNERS_PER_COPY = 64
# Up to this many groups per anchor, comparing all pairs is cheaper than connecting them first.
GROUPS_PER_CROWD = 24

# Sets in a group share this many of their lowest non-rare hashes, out of the lowest N_MIN_HASHES.
N_ANCHORS = 3
N_MIN_HASHES = 12

# The initial filter samples enough tokens to prune a set with this fraction of tokens unique to it.
MIN_PRUNING_THRESHOLD = Fraction(2, 3)


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their ``width``-word shingle sets.

    Returns one row per input row with its integer id, ``n_shingles`` and ``component_id``, the
    minimum id in its connected component. The threshold is inclusive. Texts are split on ASCII
    whitespace, A-Z is lowercased, and nothing is truncated. ``count_links`` adds ``n_links``, the
    number of other rows linked directly, at a cost quadratic in the size of a duplicate cluster.

    A text shorter than ``width`` words forms one shingle. Null or blank texts are never linked, nor
    are rows with a null id, which get a null ``component_id``. Duplicate rows link to each other
    like any identical texts. Other columns are ignored, and empty input returns an empty result.
    """
    find_links = _find_all_links if count_links else _find_spanning_links
    components = _judged(
        documents, width, threshold, id_column, text_column, find_links
    )
    count_columns = ["n_links"] if count_links else []
    return components.select(
        col("id").alias(id_column), "n_shingles", "component_id", *count_columns
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each ``jaccard_components`` cluster, with all columns.

    If that row has exact duplicates, only one is kept. Rows without links are always kept.
    """
    components = _judged(
        documents, width, threshold, id_column, text_column, _find_spanning_links
    )
    duplicate_keys = summarize(
        components.filter("n_links > 0"), ["id", "version", "leads"], n="count(1)"
    )
    duplicate_keys, metrics = materialize_with(
        duplicate_keys.filter("n > 1 OR NOT leads"), repeats="any(leads)"
    )

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        keys = materialize_join_keys(keys.selectExpr("struct(id, version) AS key"))
        version = xxhash64(clean_text_column(text_column)).alias("version")
        document_key = struct(documents[id_column].cast("long").alias("id"), version)
        return documents.join(keys, document_key == keys["key"], how)

    unique_rows = join_documents(duplicate_keys, "left_anti")
    if not metrics["repeats"]:
        return unique_rows
    repeated_rows = join_documents(duplicate_keys.filter("leads"), "left_semi").select(
        struct("*").alias("row")
    )
    deduplicated = repeated_rows.groupBy(
        col("row")[id_column], col("row")[text_column]
    ).agg(expr("min_by(row, to_json(row)) AS first"))
    return unique_rows.union(deduplicated.select("first.*"))


def _judged(
    documents: DataFrame,
    width: int,
    threshold: float,
    id_column: str,
    text_column: str,
    find_links: Callable[[DataFrame, DataFrame, int, Fraction], DataFrame],
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    bar = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        clean_text_column(text_column).alias("text"),
    ).withColumn("version", xxhash64("text"))
    schema = (
        "digest BINARY, n_shingles BIGINT, lowest ARRAY<BIGINT>, shown ARRAY<BIGINT>"
    )
    signatures = materialize(
        with_arrow_columns(
            texts, col("text"), schema, partial(_compute_set_signatures, width, bar)
        ).selectExpr(
            "id",
            "version",
            "IF(id IS NOT NULL AND n_shingles > 0, digest, NULL) AS digest",
            "n_shingles",
            "lowest",
            "shown",
            "octet_length(text) AS n_bytes",
        )
    )
    nodes = materialize(
        deduplicate_nodes(signatures, "n_shingles", "lowest", "n_bytes")
    )

    def build_links() -> DataFrame:
        placed = _assign_groups(
            _with_anchors(_prune_unlinkable_nodes(signatures, nodes, bar))
        )
        return find_links(texts, placed, width, bar)

    return with_components(
        signatures, nodes, materialize_with_cleanup(documents.sparkSession, build_links)
    )


def _find_all_links(
    texts: DataFrame, placed: DataFrame, width: int, bar: Fraction
) -> DataFrame:
    """Find all links between the grouped nodes, counting each once."""
    groups = _store_groups(texts, placed, width)
    return _verify_groups(
        groups, _find_candidate_pairs(_build_probes(groups, bar)), bar
    )


def _find_spanning_links(
    texts: DataFrame, placed: DataFrame, width: int, bar: Fraction
) -> DataFrame:
    """Find a subset of links that yields the same connected components as the full set.

    The link counts are not exact and only indicate whether a node has any links.
    """
    if placed.filter(f"parts > {GROUPS_PER_CROWD}").isEmpty():
        return _find_all_links(texts, placed, width, bar)
    find_tree_links = partial(
        _find_links_hierarchically, texts, placed.filter("parts > 1"), width, bar
    )
    tree_links = materialize_with_cleanup(texts.sparkSession, find_tree_links)
    placed = _assign_groups(_with_large_components(placed, tree_links))
    groups = _store_groups(texts, placed, width)
    return tree_links.union(
        _verify_groups(groups, _pairs_across(_build_probes(groups, bar), placed), bar)
    )


def _find_links_hierarchically(
    texts: DataFrame, placed: DataFrame, width: int, bar: Fraction
) -> DataFrame:
    """Compare each anchor's groups along a binary tree. Only root groups probe for other pairs."""
    groups = _store_groups(texts, placed, width)
    parts = materialize(placed.select("group_id", "anchor", "part").distinct())
    tree_edges = parts.filter("part > 0").selectExpr(
        "xxhash64(anchor, part DIV 2)", "group_id"
    )
    root_groups = materialize(
        join_with_auto_broadcast(
            groups, parts.filter("part = 0"), "group_id", "left_semi"
        )
    )
    return _verify_groups(
        groups,
        materialize(
            _find_candidate_pairs(_build_probes(root_groups, bar)).union(tree_edges)
        ),
        bar,
    )


def _with_large_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a cluster id, ``crowd``, to nodes whose component is large enough to fill a group.

    The id is hashed into ``anchor`` so that each such cluster is grouped separately.
    """
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    large_components = summarize(components, ["component"], n="count(1)").filter(
        f"n >= {SETS_PER_GROUP}"
    )
    clusters = materialize(
        large_components.selectExpr("component", "xxhash64(component) AS crowd")
    )
    nodes = join_with_auto_broadcast(nodes, components, "node").withColumn(
        "component", coalesce("component", "node")
    )
    return lookup(nodes, clusters, "component").withColumn(
        "anchor", xxhash64("anchor", "crowd")
    )


def _compute_set_signatures(width: int, bar: Fraction, texts: pa.Array) -> Columns:
    """Return each set's digest, size, minimum hashes and token sample for the initial filter."""
    hash_cutoff = np.int64(
        min(int((1 - bar) / MIN_PRUNING_THRESHOLD * 2**64), 2**64 - 1) - 2**63
    )
    sets = shingle_sets(texts, width)
    sampled_tokens = [tokens[: tokens.searchsorted(hash_cutoff)] for tokens in sets]
    digests = [xxhash.xxh3_128_digest(tokens) for tokens in sets]
    return (
        digests,
        [len(tokens) for tokens in sets],
        [tokens[:N_MIN_HASHES] for tokens in sets],
        sampled_tokens,
    )


def _prune_unlinkable_nodes(
    signatures: DataFrame, nodes: DataFrame, bar: Fraction
) -> DataFrame:
    """Drop nodes that provably have too many unique tokens to reach the threshold.

    Only tokens below a fixed hash cutoff are counted. Every set's sample includes all its tokens
    below the cutoff, so a token found in only one sample is unique to that set.
    """
    # The owner key is the first 40 bits of a set's digest. Sets whose keys collide are never pruned.
    owner_expr = "CAST(conv(hex(substring(digest, 1, 5)), 16, 10) AS BIGINT)"
    sampled_tokens = signatures.selectExpr(
        f"{owner_expr} AS owner", "shown"
    ).selectExpr("owner", "explode_outer(shown) AS token")
    token_owners = summarize(
        sampled_tokens.dropna(), ["token"], owner="min(owner)", last="max(owner)"
    )
    unique_token_counts = summarize(
        token_owners.filter("owner = last"), ["owner"], n_private="count(1)"
    )
    nodes_with_counts = (
        nodes.selectExpr("*", "node.digest")
        .withColumn("owner", expr(owner_expr))
        .join(unique_token_counts, "owner", "left")
        .fillna(0, ["n_private"])
        .withColumn("namesakes", expr("count(1) OVER (PARTITION BY owner)"))
    )
    may_link = (
        f"(n_shingles - n_private) * {bar.denominator} >= n_shingles * {bar.numerator}"
    )
    return materialize(
        nodes_with_counts.filter(f"{may_link} OR namesakes > 1").select(nodes.columns)
    )


def _with_anchors(nodes: DataFrame) -> DataFrame:
    """Add ``anchor``, a blocking key hashed from each node's lowest non-rare tokens.

    In a large cluster even random edits recur, so a shared token can still be rare. A token is
    skipped if its frequency is at most half the lower quartile among the node's minimum hashes.
    Otherwise a cluster would fragment into one small group per edit, and every pair of those groups
    would have to be compared.
    """
    node_columns = ["node", "version", "copies", "n_bytes"]
    node_tokens = nodes.selectExpr(*node_columns, "explode(lowest) AS token")
    shared_token_counts = materialize(
        summarize(node_tokens, ["token"], n="count(1)").filter("n > 1")
    )
    nodes_with_counts = summarize(
        lookup(node_tokens, shared_token_counts, "token").fillna(1, ["n"]),
        node_columns,
        lowest="sort_array(collect_list(struct(token, n)))",
        quartile="sort_array(collect_list(n))[count(1) DIV 4]",
    )
    anchor_tokens_expr = (
        f"slice(filter(lowest, low -> low.n * 2 > quartile).token, 1, {N_ANCHORS})"
    )
    return nodes_with_counts.selectExpr(
        *node_columns, f"xxhash64({anchor_tokens_expr}) AS anchor"
    )


def _assign_groups(nodes: DataFrame) -> DataFrame:
    """Assign one ``group_id`` per anchor, salting oversized anchors into one group per ``part``."""
    nodes = materialize(nodes.drop("parts"))
    n_parts_expr = f"ceil(greatest(count(1) / {SETS_PER_GROUP}, sum(n_bytes) / {TEXT_BYTES_PER_GROUP}))"
    oversized_anchors = materialize(
        summarize(nodes, ["anchor"], parts=n_parts_expr).filter("parts > 1")
    )
    return (
        lookup(nodes, oversized_anchors, "anchor")
        .withColumn("part", expr("pmod(xxhash64(node), coalesce(parts, 1))"))
        .withColumn("group_id", xxhash64("anchor", "part"))
    )


def _store_groups(texts: DataFrame, placed: DataFrame, width: int) -> DataFrame:
    """Materialize one row per group, with its token union and each member's indices into it."""

    def encode_group(row: pa.StructScalar) -> Columns:
        members = row["members"].values
        sets = shingle_sets(members.field("text"), width)
        union, token_indices = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(tokens) for tokens in sets])
        columns = (
            members.field("node"),
            members.field("copies"),
            sizes,
            union,
            token_indices.astype("i4"),
        )
        return [row["group_id"].as_py()], *(
            build_list_array(column, [len(column)]) for column in columns
        )

    member_expr = (
        "named_struct('node', struct(id, digest), 'copies', copies, 'text', text)"
    )
    keys = placed.select("node.id", "version", "node.digest", "copies", "group_id")
    members = texts.join(materialize_join_keys(keys), ["id", "version"])
    schema = (
        f"group_id BIGINT, nodes ARRAY<{NODE_TYPE}>, copies ARRAY<BIGINT>, sizes ARRAY<BIGINT>, "
        "tokens ARRAY<BIGINT>, places ARRAY<INT>"
    )
    members_by_group = summarize(
        members, ["group_id"], members=f"collect_set({member_expr})"
    )
    return materialize(flat_map_rows(members_by_group, schema, encode_group))


def _build_probes(groups: DataFrame, bar: Fraction) -> DataFrame:
    """Return the (token, a) matrix entries that each group ``a`` uses to probe for candidates."""
    matrix = groups.selectExpr("group_id", "posexplode(tokens) AS (place, token)")
    shared_tokens = materialize(
        summarize(matrix, ["token"], n_groups="count(1)").filter("n_groups > 1")
    )
    token_frequencies = summarize(
        lookup(matrix, shared_tokens, "token", "inner"),
        ["group_id"],
        spans="collect_list(struct(place, n_groups))",
    )
    groups_with_frequencies = groups.join(token_frequencies, "group_id")
    return materialize(
        flat_map_rows(
            groups_with_frequencies,
            "token BIGINT, a BIGINT",
            partial(_select_prefix_tokens, bar),
        )
    )


def _find_candidate_pairs(probes: DataFrame) -> DataFrame:
    """Return the distinct group pairs (a, b) that share a probe token."""
    matches = tiled_join(probes, probes.toDF("token", "b"), ["token"])
    return materialize(matches.filter("a < b").select("a", "b").distinct())


def _pairs_across(probes: DataFrame, placed: DataFrame) -> DataFrame:
    """Like ``_find_candidate_pairs``, but without generating pairs within the same cluster.

    A group with no ``crowd`` id counts as its own cluster. In any cross-cluster pair, at least one
    group is outside the token's largest cluster, so one side of the join can exclude that cluster.
    """
    clusters = placed.selectExpr(
        "group_id AS a", "coalesce(crowd, group_id) AS crowd"
    ).distinct()
    probes = materialize(lookup(probes, materialize(clusters), "a"))
    cluster_sizes = summarize(probes, ["token", "crowd"], n="count(1)")
    largest_clusters = materialize(
        summarize(cluster_sizes, ["token"], largest="max(struct(n, crowd)).crowd")
    )
    smaller_cluster_probes = lookup(probes, largest_clusters, "token").filter(
        "crowd <> largest"
    )
    matches = tiled_join(
        smaller_cluster_probes,
        probes.selectExpr("token", "a AS b", "crowd AS other"),
        ["token"],
    )
    ordered_pairs = matches.filter("crowd <> other").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(ordered_pairs.distinct())


def _verify_groups(groups: DataFrame, pairs: DataFrame, bar: Fraction) -> DataFrame:
    """Find the links within each group and between the materialized candidate ``pairs``."""
    intra_group_links = flat_map_rows(
        groups.filter("size(sizes) > 1"),
        LINKS_SCHEMA,
        partial(_find_links_within_group, bar),
    )
    inter_group_links = flat_map_rows(
        _side_by_side(groups, pairs),
        LINKS_SCHEMA,
        partial(_find_links_between_groups, bar),
    )
    return summarize(
        intra_group_links.union(inter_group_links),
        ["node", "root"],
        n_links="sum(n_links)",
    )


def _side_by_side(groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each pair to its group data, returned as ``group_a`` and ``group_b``.

    A pair is only two ids but is expensive to verify, so pairs are spread across many partitions.
    """
    group_structs = groups.selectExpr("group_id", "struct(*) AS whole")
    if fits_broadcast(groups):
        joined = pairs.repartition(
            pairs.sparkSession.sparkContext.defaultParallelism, "a", "b"
        )
        for side in "ab":
            joined = lookup(
                joined, group_structs.toDF(side, f"group_{side}"), side, "inner"
            )
        return joined.select("group_a", "group_b")
    endpoints = pairs.selectExpr("explode(array(a, b)) AS group_id")
    replica_counts = materialize(
        summarize(endpoints, ["group_id"], n=f"ceil(count(1) / {PARTNERS_PER_COPY})")
    )
    replicated_groups = join_with_auto_broadcast(
        group_structs, replica_counts, "group_id", "inner"
    ).selectExpr("group_id", "explode(sequence(0, n - 1)) AS copy", "whole")
    joined = pairs
    for side in "ab":
        joined = lookup(
            joined, replica_counts.toDF(side, "n"), side, "inner", keys_like=pairs
        )
        joined = joined.withColumn(
            f"copy_{side}", expr("pmod(xxhash64(a, b), n)")
        ).drop("n")
    for side in "ab":
        side_groups = replicated_groups.toDF(side, f"copy_{side}", f"group_{side}")
        joined = joined.join(side_groups.hint("merge"), [side, f"copy_{side}"])
    return joined.select("group_a", "group_b")


@dataclass
class _Group:
    nodes: pa.Array
    copies: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Group":
        arrays = (
            row[name].values.to_numpy()
            for name in ("copies", "sizes", "tokens", "places")
        )
        return cls(row["nodes"].values, *arrays)

    def members(self) -> np.ndarray:
        """Return the member index for each entry of ``places``."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def _select_prefix_tokens(bar: Fraction, row: pa.StructScalar) -> Columns:
    """Select the prefix-filter tokens that a group's members use to probe other groups.

    The threshold limits each set in a linked pair to at most k tokens missing from the other. With
    tokens sorted rarest first, their rarest shared token is therefore in each set's first k + 1.
    """
    group = _Group.of(row)
    token_frequencies = row["spans"].values
    n_groups = np.ones(len(group.tokens), np.int64)
    n_groups[token_frequencies.field("place").to_numpy()] = token_frequencies.field(
        "n_groups"
    ).to_numpy()
    rarity_order = np.argsort(n_groups, kind="stable")
    members = group.members()
    ranks = np.sort(members << 32 | np.argsort(rarity_order)[group.places]) & 0xFFFFFFFF
    max_missing = group.sizes * (bar.denominator - bar.numerator) // bar.denominator
    prefix_ends = np.cumsum(group.sizes) - group.sizes + max_missing
    prefix_indices = rarity_order[
        np.unique(ranks[np.arange(len(ranks)) <= prefix_ends[members]])
    ]
    tokens = group.tokens[prefix_indices[n_groups[prefix_indices] > 1]]
    return tokens, np.full(len(tokens), row["group_id"].as_py())


def _find_links_within_group(bar: Fraction, row: pa.StructScalar) -> Columns:
    group = _Group.of(row)
    candidates = _Qualified(group, np.flatnonzero(np.bincount(group.places) > 1), bar)
    a, b = candidates.links_with(candidates)
    return summarize_links(group.nodes, group.copies, a[a < b], b[a < b])


def _find_links_between_groups(bar: Fraction, row: pa.StructScalar) -> Columns:
    group_a = _Group.of(row["group_a"])
    group_b = _Group.of(row["group_b"])
    _, indices_a, indices_b = np.intersect1d(
        group_a.tokens, group_b.tokens, True, return_indices=True
    )
    a, b = _Qualified(group_a, indices_a, bar).links_with(
        _Qualified(group_b, indices_b, bar)
    )
    nodes = pa.concat_arrays([group_a.nodes, group_b.nodes])
    return summarize_links(
        nodes, np.r_[group_a.copies, group_b.copies], a, b + len(group_a.nodes)
    )


class _Qualified:
    """Group members with enough tokens in ``shared_indices`` to possibly reach the threshold."""

    def __init__(self, group: _Group, shared_indices: np.ndarray, bar: Fraction):
        token_to_column = np.full(len(group.tokens), -1)
        token_to_column[shared_indices] = np.arange(len(shared_indices))
        members = group.members()
        columns = token_to_column[group.places]
        max_overlap = np.bincount(members[columns >= 0], minlength=len(group.sizes))
        is_candidate = max_overlap * bar.denominator >= group.sizes * bar.numerator
        entry_mask = is_candidate[members] & (columns >= 0)
        self.bar = bar
        self.n_columns = len(shared_indices)
        self.members = np.flatnonzero(is_candidate)
        self.sizes = group.sizes[is_candidate]
        self.rows = (np.cumsum(is_candidate) - 1)[members[entry_mask]]
        self.columns = columns[entry_mask]

    def links_with(self, other: "_Qualified") -> tuple[np.ndarray, np.ndarray]:
        intersection = np.zeros((len(self.members), len(other.members)), np.int64)
        for start in range(
            0, self.n_columns if intersection.size else 0, TOKENS_PER_PRODUCT
        ):
            intersection += (self._block(start) @ other._block(start).T).astype(
                np.int64
            )
        union = self.sizes[:, None] + other.sizes - intersection
        a, b = np.nonzero(
            intersection * self.bar.denominator >= union * self.bar.numerator
        )
        return self.members[a], other.members[b]

    def _block(self, start: int) -> np.ndarray:
        width = min(TOKENS_PER_PRODUCT, self.n_columns - start)
        in_block = (self.columns >= start) & (self.columns < start + width)
        block = np.zeros((len(self.members), width), np.float32)
        block[self.rows[in_block], self.columns[in_block] - start] = 1
        return block
