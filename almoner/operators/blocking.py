"""Adaptive blocking: the candidate generation step shared by the similarity joins.

Both sides of a join are split into *blocks* such that every matching pair shares a block. Frequent
values, like the word "foundation", would skew some blocks and make comparisons within them
quadratic. An oversized block is therefore split recursively, by applying the same rule to the
content its members do not yet share. No matches are lost, and each probe is compared with few
entries per block. An oversized block that cannot be split further is handled with a tiled join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from almoner.operators.frames import (
    materialize,
    materialize_with,
    source_bytes,
    summarize,
    union_all,
)
from almoner.operators.joins import (
    fits_broadcast,
    lookup,
    materialize_if_large,
    overlap_lookup,
    tiled_join,
)
from almoner.operators.key_buckets import KeyBuckets, Part
from almoner.operators.key_filter import KeyFilter

ENTRIES_PER_BLOCK = 512
# Multiplier on the size limit for blocks that are split once more within their task.
PARTS_PER_BLOCK = 32
# An index this many times larger than its probes is pruned to their blocks instead of shuffled.
SMALL_PROBE_COUNT = 50

# Takes a DataFrame with a ``block`` column and emits each row once per sub-block.
BlockSplitter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BlockIndex:
    """The indexed side of a similarity join, with a materialized block table per split depth."""

    levels: Sequence[DataFrame]
    columns: Sequence[str]
    has_overfull: Sequence[bool]
    parts: str | None = None
    by_block: Sequence[KeyBuckets] = ()

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        splitter: BlockSplitter,
        can_split: str,
        columns: Sequence[str],
        parts: str | None = None,
    ) -> "BlockIndex":
        """Split entries until blocks are small enough or fail the SQL condition ``can_split``.

        ``columns`` are returned with each candidate. Other columns are used only for splitting.

        A splitter that multiplies rows can also list, in the array column ``parts``, the sub-blocks
        that the next split would assign each row to. The last split then happens after the shuffle,
        so blocks can be much larger and rarely need splitting before it.
        """
        columns = [*columns, parts] if parts else columns
        max_block_size = ENTRIES_PER_BLOCK * (PARTS_PER_BLOCK if parts else 1)
        levels, has_overfull = [], []
        while True:
            blocks = splitter(entries)
            size_flags = summarize(
                blocks,
                ["block"],
                many_cuttable=f"count_if({can_split}) > {max_block_size}",
                many_final=f"count_if(NOT ({can_split})) > {max_block_size}",
            )
            oversized_blocks = materialize_if_large(
                size_flags.filter("many_cuttable OR many_final")
            )
            needs_split = f"many_cuttable IS TRUE AND {can_split}"
            split_columns = (
                name for name in blocks.columns if name not in ("block", *columns)
            )
            level = lookup(blocks, oversized_blocks, "block").selectExpr(
                "block",
                *columns,
                *(
                    f"IF({needs_split}, {name}, NULL) AS {name}"
                    for name in split_columns
                ),
                f"{needs_split} AS crowded",
                f"many_final IS TRUE AND NOT ({can_split}) AS overfull",
            )
            level, metrics = materialize_with(
                level, crowded="any(crowded)", overfull="any(overfull)"
            )
            levels.append(level)
            has_overfull.append(bool(metrics["overfull"]))
            if not metrics["crowded"]:
                return cls(levels, columns, has_overfull, parts)
            entries = level.filter("crowded").drop("crowded", "overfull")

    def bucketed(self) -> "BlockIndex":
        """Return a copy bucketed by block, so a small probe set reads only the buckets it needs."""
        bucketed_levels = [
            KeyBuckets.of(self._searched(level), "block") for level in self.levels
        ]
        return replace(self, by_block=bucketed_levels)

    def candidates(self, probes: DataFrame, splitter: BlockSplitter) -> DataFrame:
        """Join rows that have a ``probe`` text column to the entries in their blocks.

        Each pair is emitted once per block or sub-block that it shares.
        """
        candidate_dfs = []
        for depth, level in enumerate(self.levels, start=1):
            if source_bytes(level) > SMALL_PROBE_COUNT * source_bytes(probes):
                unbucketed = KeyBuckets("block", [Part(self._searched(level))])
                buckets = self.by_block[depth - 1] if self.by_block else unbucketed
                level = buckets.narrowed(splitter(probes).select("block"))
            leaf_entries = level.filter("NOT crowded").select(
                "block", *self.columns, "overfull"
            )
            entries = leaf_entries.filter("NOT overfull").drop("overfull")
            candidate_dfs.append(self._paired(probes, entries, splitter))
            if self.has_overfull[depth - 1]:
                entries = leaf_entries.filter("overfull").drop("overfull")
                skewed_blocks = materialize_if_large(entries.select("block").distinct())
                skewed_probes = materialize(
                    lookup(probes, skewed_blocks, "block", "left_semi", expand=splitter)
                )
                if self.parts:
                    skewed_probes = skewed_probes.drop(self.parts)
                    entries = entries.drop(self.parts)
                candidate_dfs.append(tiled_join(skewed_probes, entries, ["block"]))
            if depth < len(self.levels):
                split_blocks = materialize_if_large(
                    level.filter("crowded").select("block").distinct()
                )
                probes = materialize(
                    lookup(probes, split_blocks, "block", "left_semi", expand=splitter)
                )
        return union_all(candidate_dfs)

    def _paired(
        self, probes: DataFrame, entries: DataFrame, splitter: BlockSplitter
    ) -> DataFrame:
        if not fits_broadcast(entries):
            entries, splitter = _prune_to_shared_blocks(probes, entries, splitter)
        if self.parts:
            return overlap_lookup(probes, entries, "block", self.parts, splitter)
        return lookup(probes, entries, "block", "inner", expand=splitter)

    def _searched(self, level: DataFrame) -> DataFrame:
        """Return the rows needed to probe a level: leaf entries and one row per split block."""
        leaf_entries = level.filter("NOT crowded").select(
            "block", *self.columns, "crowded", "overfull"
        )
        split_blocks = level.filter("crowded").select("block", "crowded").distinct()
        return leaf_entries.unionByName(split_blocks, allowMissingColumns=True)


def _prune_to_shared_blocks(
    probes: DataFrame, entries: DataFrame, splitter: BlockSplitter
) -> tuple[DataFrame, BlockSplitter]:
    """Return entries and a probe splitter that omit nearly all blocks found on only one side."""
    n_entries = entries.count()
    entry_filter = KeyFilter.of(entries.select("block"), n_entries)

    def split_and_filter(df: DataFrame) -> DataFrame:
        return entry_filter.passing(splitter(df), "block")

    probe_filter = KeyFilter.of(split_and_filter(probes).select("block"), n_entries)
    return probe_filter.passing(entries, "block"), split_and_filter
