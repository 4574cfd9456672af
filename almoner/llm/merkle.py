"""Build a Merkle manifest whose root hash covers every row of a dataset, and audit copies with it.

Each group, such as a language, has its own tree with rows as leaves. The roots of those trees, the
*subroots*, are the leaves of a top-level tree that yields the root. Only digests are shuffled,
never the rows.

No task has to hold a whole tree. Nodes are numbered with a range sort and partitioned into tiles of
bounded size, then the tile roots are tiled again, tier by tier. Proofs propagate top-down: each
tile receives the proof of its root and extends it to its own nodes.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    split,
    struct,
)

from almoner.llm.midstates import Path, Tile
from almoner.llm.tasks import Columns, flat_map_groups
from almoner.operators.frames import materialize, materialize_with, summarize, union_all
from almoner.operators.joins import join_with_auto_broadcast, lookup, mark_present
from almoner.operators.numbering import number_rows
from almoner.sources.folders import scratch_scope
from almoner.sources.store import Store

NODES_PER_TILE = 4096


@dataclass(frozen=True)
class LeafLayout:
    """The ``columns`` hashed into each leaf, and the columns that group and sort the leaves."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    fanout: int = 2

    def __post_init__(self):
        if self.fanout < 2:
            raise ValueError("fanout must be at least 2")

    def leaf(self) -> Column:
        """Return the row digest, encoding nulls as '-' and values as '<byte length>:<value>'."""
        values = (col(name).cast("string") for name in self.columns)
        fields = (concat(octet_length(v).cast("string"), lit(":"), v) for v in values)
        return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)

    def leaves(self, df: DataFrame) -> DataFrame:
        keys = col(self.id_column).cast("long"), col(self.group_column).cast("string")
        return df.select(*keys, self.leaf()).toDF("id", "group", "digest")


@dataclass(frozen=True)
class Manifest:
    """A dataset's ``root`` (None if empty), its tiled leaves, and each tile's subroot and proof."""

    layout: LeafLayout
    root: str | None
    leaves: DataFrame
    tiles: DataFrame

    def proofs(self) -> DataFrame:
        """Return the id, ``leaf``, ``subroot``, ``root`` and ``proof`` of each dataset row."""
        return self._folded(
            self.leaves.withColumn("found", lit(None).cast("string"))
        ).drop("folded_root")

    def proofs_of(self, ids: DataFrame) -> DataFrame:
        """Return ``proofs`` for a single-column DataFrame of ids, rehashing only their tiles.

        Requested ids are deduplicated, and each returns one row per matching leaf. Null and unknown
        ids return no rows.
        """
        id_column = self.layout.id_column
        tile_keys = ["tree", "tile"]
        distinct_ids = materialize(
            ids.toDF("id").select(col("id").cast("long")).distinct()
        )
        matched_leaves = lookup(
            self.leaves.select("id", *tile_keys), distinct_ids, "id", "left_semi"
        )
        tiles = materialize(matched_leaves.select(tile_keys).distinct())
        pruned = replace(
            self,
            leaves=join_with_auto_broadcast(self.leaves, tiles, tile_keys, "left_semi"),
            tiles=join_with_auto_broadcast(self.tiles, tiles, tile_keys, "left_semi"),
        )
        return lookup(
            materialize(pruned.proofs()),
            distinct_ids.toDF(id_column),
            id_column,
            "left_semi",
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Verify a copy of the dataset against each leaf of the manifest.

        Returns ``proofs`` plus ``folded_root``, the root recomputed from the copy's row and the
        original siblings, and ``verified``, whether that equals the root. A leaf is matched to an
        identical row if one exists, otherwise to the changed row with its id (the smallest digest
        if there are several). With no match, ``folded_root`` is null. One matching row verifies all
        of its duplicates.
        """
        copy = materialize(self.layout.leaves(df).select("id", "digest").distinct())
        changed = summarize(self._unlisted(copy), ["id"], changed="min(digest)")
        leaves = mark_present(
            self.leaves, "digest", copy.select("digest").distinct(), "intact"
        )
        leaves = lookup(leaves, materialize(changed), "id", keys_like=self.leaves)
        matched = leaves.selectExpr(
            *self.leaves.columns, "IF(intact, digest, changed) AS found"
        )
        return self._folded(matched).withColumn(
            "verified", expr("folded_root <=> root")
        )

    def additions(self, df: DataFrame) -> DataFrame:
        """Return the id and ``leaf`` of each row whose digest is not in the manifest."""
        added = self._unlisted(materialize(self.layout.leaves(df)))
        return added.select("id", "digest").toDF(self.layout.id_column, "leaf")

    def _unlisted(self, copy: DataFrame) -> DataFrame:
        return lookup(
            copy, self.leaves.select("digest").distinct(), "digest", "left_anti"
        )

    def _folded(self, leaves: DataFrame) -> DataFrame:
        def recompute_roots(nodes: pa.RecordBatch, paths: list[Path]) -> Columns:
            found_digests = _to_digest_list(nodes["found"])
            roots = [
                digest and path.fold(digest)
                for digest, path in zip(found_digests, paths)
            ]
            return nodes["id"], nodes["digest"], roots

        schema = "id BIGINT, leaf STRING, folded_root STRING"
        proofs = _propagate_proofs(
            leaves, self.tiles, self.layout.fanout, schema, recompute_roots
        )
        return proofs.withColumn("root", lit(self.root).cast("string")).select(
            col("id").alias(self.layout.id_column),
            *("leaf", "subroot", "root", "proof", "folded_root"),
        )


def build_manifest(
    df: DataFrame, layout: LeafLayout = LeafLayout(), path: str | None = None
) -> Manifest:
    """Hash every row in full and publish the resulting manifest to a store.

    Within a group, leaves are sorted by integer id (nulls first), then by digest. Duplicate rows
    each get a leaf. Groups are sorted by their UTF-8 bytes, with the null group first. A single
    leaf is its own subroot, and a single subroot is the root. Null and empty values hash
    differently, and columns outside the layout are ignored. An empty table has a null root.
    """
    spark, fanout = df.sparkSession, layout.fanout
    store = Store(spark, path)
    with scratch_scope(spark), store.transaction() as txn:
        # A unique tiebreaker lets the range sort split many identical rows across partitions.
        leaves = layout.leaves(df).withColumn("serial", monotonically_increasing_id())
        leaves = number_rows(
            materialize(leaves), ["group", "id", "digest", "serial"], "n"
        ).rows
        leaves = leaves.withColumn("group", struct("group"))
        trees = materialize(
            summarize(leaves, ["group"], tree="min(n)", size="count(1)")
        )
        indexed_leaves = lookup(leaves, trees, "group").selectExpr(
            "*", "n - tree AS place"
        )
        txn.replace(leaves=_assign_tiles(indexed_leaves, fanout, "id"))
        tiers, subroots = _build_tiers(txn["leaves"], fanout)

        subroots, n_groups = number_rows(subroots, ["tree"], "n")
        top_leaves = subroots.selectExpr(
            "0L AS tree",
            f"{n_groups}L AS size",
            "n - 1 AS place",
            "digest",
            "tree AS below",
        )
        top_tiers, root_df = _build_tiers(
            _assign_tiles(top_leaves, fanout, "below"), fanout
        )
        root = root_df.first()
        top_proofs = _build_tile_proofs(
            top_tiers, _to_top_tile_proofs(root_df, "tree", "''"), fanout
        )
        schema = "below BIGINT, digest STRING"
        group_proofs = _propagate_proofs(
            top_tiers[0],
            top_proofs,
            fanout,
            schema,
            _make_column_selector("below", "digest"),
        )
        txn.replace(
            tiles=_build_tile_proofs(
                tiers, materialize(_to_top_tile_proofs(group_proofs, "below")), fanout
            )
        )
        txn.report("manifest", root=root and root.digest, layout=asdict(layout))
    return read_manifest(spark, store.root)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read the latest manifest published at ``path``."""
    snapshot = Store(spark, path).snapshot()
    metadata = snapshot.marks["manifest"]
    return Manifest(
        LeafLayout(**metadata["layout"]),
        metadata["root"],
        snapshot["leaves"],
        snapshot["tiles"],
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof, so a verifier needs only the trusted root."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(F.replace(step, lit("."), digest), 256)

    return aggregate(array_remove(split(proof, "/"), ""), leaf, hash_parent)


def _assign_tiles(nodes: DataFrame, fanout: int, *kept: str) -> DataFrame:
    """Assign ``tile``, ``n_tiles`` and tile ``height`` from each node's position and tree size."""
    height = 1
    while fanout ** (height + 1) <= NODES_PER_TILE:
        height += 1
    width = fanout**height
    return nodes.selectExpr(
        *("tree", "place", "digest", *kept),
        f"place DIV {width} AS tile",
        f"(size - 1) DIV {width} + 1 AS n_tiles",
        f"IF(size > {width}, {height}, 0) AS height",
    )


def _build_tiers(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Return the tiled nodes of each tier, bottom-up, and the (tree, digest) of each tree root."""

    def compute_tile_root(tile: pa.RecordBatch) -> Columns:
        first = tile[:1]
        return (
            first["tree"],
            first["n_tiles"],
            first["tile"],
            [_build_tile(tile, fanout)[1].top],
        )

    tiers, roots = [], []
    while True:
        tiers.append(nodes)
        schema = "tree BIGINT, size BIGINT, place BIGINT, digest STRING"
        tile_roots = flat_map_groups(nodes, ["tree", "tile"], schema, compute_tile_root)
        tile_roots, metrics = materialize_with(tile_roots, unfinished="any(size > 1)")
        roots.append(tile_roots.filter("size = 1").select("tree", "digest"))
        if not metrics["unfinished"]:
            return tiers, union_all(roots)
        nodes = _assign_tiles(tile_roots.filter("size > 1"), fanout)


def _build_tile_proofs(
    tiers: list[DataFrame], top_tile_proofs: DataFrame, fanout: int
) -> DataFrame:
    """Propagate (tree, tile, subroot, proof) from each tree's top tile down to the lowest tier."""
    proofs = top_tile_proofs
    schema = "tree BIGINT, tile BIGINT"
    for nodes in reversed(tiers[1:]):
        child_proofs = _propagate_proofs(
            nodes, proofs, fanout, schema, _make_column_selector("tree", "place")
        )
        pending_proofs = proofs.join(nodes.filter("place = 0"), "tree", "left_anti")
        proofs = materialize(child_proofs.unionByName(pending_proofs))
    return proofs


def _propagate_proofs(
    nodes: DataFrame,
    proofs: DataFrame,
    fanout: int,
    schema: str,
    make_columns: Callable[[pa.RecordBatch, list[Path]], Columns],
) -> DataFrame:
    """Return the ``make_columns`` output for each node, then its ``subroot`` and ``proof``."""

    def extend_proof(group: pa.RecordBatch) -> Columns:
        (tile_proof,) = group.filter(group["place"].is_null()).to_pylist()
        tile_nodes, paths = group.filter(group["place"].is_valid()), []
        if len(tile_nodes):
            tile_nodes, tile = _build_tile(tile_nodes, fanout)
            paths = tile.paths(Path.of(tile_proof["proof"].encode()))
        subroots = [tile_proof["subroot"]] * len(paths)
        return (
            *make_columns(tile_nodes, paths),
            subroots,
            [path.proof for path in paths],
        )

    combined = nodes.unionByName(proofs, allowMissingColumns=True)
    schema = f"{schema}, subroot STRING, proof STRING"
    return flat_map_groups(combined, ["tree", "tile"], schema, extend_proof)


def _to_top_tile_proofs(
    roots: DataFrame, tree: str, proof_expr: str = "proof"
) -> DataFrame:
    return roots.selectExpr(
        f"{tree} tree", "0L tile", "digest subroot", f"{proof_expr} proof"
    )


def _build_tile(nodes: pa.RecordBatch, fanout: int) -> tuple[pa.RecordBatch, Tile]:
    nodes = nodes.sort_by("place")
    return nodes, Tile(
        _to_digest_list(nodes["digest"]), fanout, nodes["height"][0].as_py()
    )


def _to_digest_list(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def _make_column_selector(
    *names: str,
) -> Callable[[pa.RecordBatch, list[Path]], Columns]:
    return lambda nodes, _: nodes.select(names).columns
