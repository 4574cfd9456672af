"""An exact join on the Jaccard similarity of character trigrams.

With trigrams sorted rarest first, two similar texts must share a trigram within a short prefix
(the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006). The first shared trigram is the
blocking key. The task that joins a block partitions it by the next shared trigram, and oversized
blocks are split on that trigram before the join.
"""

from pyspark.sql import DataFrame

from almoner.functions.text import ngrams, parity_sketch
from almoner.operators.blocking import BlockIndex
from almoner.operators.frames import (
    run_concurrently,
    materialize,
    repartition_if_small,
    summarize,
)

# Texts that share this many of their rarest trigrams are usually true matches, so splitting their
# block further would multiply rows without pruning candidate pairs.
MAX_BLOCKING_DEPTH = 4
# The result does not depend on trigram order, so approximate counts in fixed hash buckets suffice.
RARITY_BUCKETS = 1 << 14
# Sentinel appended to every trigram list, so two texts still match after their last shared trigram.
_END = -1


def find_similar_texts(
    probes: DataFrame, entries: DataFrame, threshold: float
) -> DataFrame:
    """Return (probe, entry, similarity) at or above the threshold for two one-column DataFrames."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    probes, entries = run_concurrently(
        lambda: materialize(probes.toDF("text").distinct()),
        lambda: materialize(entries.toDF("text").distinct()),
    )
    log_frequencies = _trigram_log_frequencies(entries)

    def build_index() -> BlockIndex:
        renames = {"text": "entry", "size": "entry_size", "sketch": "entry_sketch"}
        profiles = _build_trigram_profiles(
            entries, log_frequencies, threshold
        ).withColumnsRenamed(renames)
        can_split = (
            f"depth < least({MAX_BLOCKING_DEPTH}, ceil(entry_size * {threshold}))"
        )
        return BlockIndex.build(
            profiles,
            _split_by_next_trigram,
            can_split,
            list(renames.values()),
            parts="next",
        )

    index, probe_profiles = run_concurrently(
        build_index, lambda: _build_trigram_profiles(probes, log_frequencies, threshold)
    )
    candidates = index.candidates(
        probe_profiles.withColumnRenamed("text", "probe"), _split_by_next_trigram
    )
    # Upper bound on the fraction of trigrams that differ in a match; the epsilon absorbs rounding.
    max_diff_ratio = (1 - threshold) / (1 + threshold) + 1e-9
    filtered_candidates = candidates.filter(
        f"""greatest(bit_count(sketch ^ entry_sketch), abs(size - entry_size))
            <= (size + entry_size) * {max_diff_ratio}D"""
    )
    pairs = filtered_candidates.selectExpr(
        "probe", "entry", "size + entry_size AS sizes"
    ).distinct()
    overlap_sql = f"size(array_intersect({ngrams('probe', 3)}, {ngrams('entry', 3)}))"
    # Materialize the pairs, or Spark pushes a null check on the intersection down into the join.
    return (
        repartition_if_small(materialize(pairs), "probe")
        .selectExpr("*", f"{overlap_sql} AS shared")
        .filter(f"shared * (1 + {threshold}) >= sizes * {threshold}")
        .selectExpr("probe", "entry", "shared / (sizes - shared) AS similarity")
    )


def _trigram_log_frequencies(texts: DataFrame) -> list[int]:
    """Return the bit length of the trigram count in each hash bucket."""
    trigrams = texts.selectExpr(f"explode({ngrams('text', 3)}) AS gram")
    counts = dict(summarize(trigrams, [_bucket("gram")], n="count(1)").collect())
    return [counts.get(bucket, 0).bit_length() for bucket in range(RARITY_BUCKETS)]


def _bucket(gram: str) -> str:
    return f"pmod(hash({gram}), {RARITY_BUCKETS})"


def _build_trigram_profiles(
    texts: DataFrame, log_frequencies: list[int], threshold: float
) -> DataFrame:
    """Compute each text's trigram count, parity sketch, rarest trigrams and allowed skips."""
    frequency_sql = f"from_json('{log_frequencies}', 'ARRAY<INT>')[{_bucket('gram')}]"
    sort_key_sql = f"shiftleft({frequency_sql}, 25) | shiftrightunsigned(hash(gram), 7)"
    rarest_first_sql = (
        f"sort_array(transform({ngrams('text', 3)}, gram -> {sort_key_sql}))"
    )
    max_skips_sql = f"size(grams) - CAST(ceil(size(grams) * {threshold}) AS INT)"
    tokenized = repartition_if_small(texts, "text").selectExpr(
        "text", f"{rarest_first_sql} AS grams"
    )
    profiles = tokenized.selectExpr(
        "text",
        "size(grams) AS size",
        f"{parity_sketch('grams')} AS sketch",
        f"slice(concat(grams, array({_END})), 1, {max_skips_sql} + {MAX_BLOCKING_DEPTH + 1}) AS rare",
        f"{max_skips_sql} AS skips",
    )
    return (
        materialize(profiles)
        .filter("size > 0")
        .selectExpr("*", "0 AS depth", "0L AS block")
    )


def _split_by_next_trigram(texts: DataFrame) -> DataFrame:
    """Explode each text into one sub-block row per trigram that could be the next shared one."""
    exploded = texts.selectExpr(
        "*", "posexplode(slice(rare, 1, skips + 1)) AS (skipped, gram)"
    )
    return exploded.selectExpr(
        *texts.drop("next", "rare", "skips", "depth", "block").columns,
        "slice(rare, skipped + 2, skips - skipped + 1) AS next",
        "slice(rare, skipped + 2, size(rare)) AS rare",
        "skips - skipped AS skips",
        "depth + 1 AS depth",
        "xxhash64(block, gram) AS block",
    )
