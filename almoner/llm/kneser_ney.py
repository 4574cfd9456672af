"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

    p(w | h) = (count(hw) - D + freed(h) * p(w | h without its first token)) / total(h)

The discount D depends on the order and on whether the count is 1, 2 or more, and ``freed`` is the
total mass discounted from a context. Unigrams back off to a uniform distribution over the
vocabulary plus one unknown token. N-grams are not pruned, so the model grows with the corpus; it is
never collected to the driver or broadcast.

For a small model, every task memory-maps all shards and no shuffle is needed. For a large model,
each block of texts shuffles its distinct keys to the tasks that map the corresponding shards, and
receives the counts in response.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from almoner.llm.hash_arrays import (
    Rows,
    HashRuns,
    pack_rows,
    packet_bounds,
    shard_ranges,
    unpack_rows,
)
from almoner.llm.ngram_counts import (
    PACKETS_SCHEMA,
    UNIGRAM_TABLE,
    Corpus,
    NgramCounts,
    Table,
    Tokens,
    to_shard_packets,
    iter_token_blocks,
)
from almoner.llm.tasks import (
    Columns,
    flat_map_groups,
    flat_map_rows,
    ship_library,
    clean_text_column,
)
from almoner.operators.frames import materialize_with_cleanup, materialize, union_all
from almoner.session import temporarily
from almoner.sources.folders import Folder, scratch_path, scratch_scope

TOKENS_PER_SHARD = 1 << 20
# Models up to this size are memory-mapped in full by every task.
MAPPED_BYTES = 128 << 20
# Clean up each wave's shuffle files before the next wave starts.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Used when an order's counts are too sparse or skewed to estimate discounts.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]

_SCORES_SCHEMA = (
    "id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE"
)
_STAT_COLUMNS = ["bytes", "entries", "uses", "total", "n1", "n2", "n3", "n4"]
_SINGLE_TOKEN_TABLES = UNIGRAM_TABLE, Table(2, of_contexts=True)

# Returns a table's stored counts for the given distinct keys, which must be in ascending order.
_CountLookup = Callable[[Table, np.ndarray], Rows]


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: stored n-gram counts, per-order discounts and unigram totals."""

    counts: NgramCounts
    discounts: list[list[float]]
    n_tokens: int
    n_types: int
    total: int
    freed: float
    n_bytes: int

    def kept(self, n: int, count: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of order ``n``."""
        return count - np.take(
            [0.0, *self.discounts[n - 1]], np.minimum(count, 3).astype(np.intp)
        )

    def scores(self, tokens: Tokens, source: _CountLookup) -> Columns:
        ngrams = tokens.ngrams(self.counts.order)

        def lookup_counts(table: Table) -> list[np.ndarray]:
            runs = HashRuns(_get_lookup_keys(table, tokens, ngrams))
            indices = runs.places()
            if table in _SINGLE_TOKEN_TABLES:
                indices = indices.take(np.roll(tokens.codes, table.n - 1))
            return [counts.take(indices) for counts in source(table, runs.keys).counts]

        raw_count, count = lookup_counts(UNIGRAM_TABLE)
        discounted = self.kept(1, count)
        uniform_prob = 1 / (self.n_types + 1)
        prob = (
            (discounted + self.freed * uniform_prob) / self.total
            if self.total
            else discounted + uniform_prob
        )
        for n in range(2, self.counts.order + 1):
            (total, *successor_counts), (count,) = lookup_counts(
                Table(n, True)
            ), lookup_counts(Table(n))
            backoff_mass = sum(
                map(
                    np.multiply,
                    np.array(self.discounts[n - 1], float),
                    successor_counts,
                )
            )
            np.divide(
                self.kept(n, count) + backoff_mass * prob,
                total,
                out=prob,
                where=total > 0,
            )
        baseline_prob = (raw_count + 0.5) / (self.n_tokens + 0.5 * (self.n_types + 1))
        per_token = (
            (raw_count > 0).astype(np.int64),
            np.log10(baseline_prob),
            np.log10(prob),
        )
        starts = np.cumsum(tokens.lengths) - tokens.lengths
        sums = (np.add.reduceat(values, starts) for values in per_token)
        return tokens.lengths.astype(np.int64), *sums


def fit_ngram_model(
    documents: DataFrame,
    order: int = 3,
    path: str | None = None,
    text_column: str = "text",
) -> NgramModel:
    """Fit a model on all n-grams of the full texts, in a new folder accessible to all executors.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A
    null or blank text contributes only that token, and duplicate rows are all counted. Empty input
    yields an empty vocabulary. Without a ``path``, the model lasts until the application ends.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    ship_library(spark)
    folder = Folder(spark, path or scratch_path(spark, "ngrams"))
    if folder.last_match("model.json"):
        raise FileExistsError(f"{folder.path} already holds a model")
    texts = documents.select(
        lit(None).cast("long"), clean_text_column(text_column)
    ).toDF("id", "text")
    with temporarily(spark, _SHUFFLE_CLEANUP_CONF), scratch_scope(spark):
        corpus = Corpus.of(texts)
        counts = NgramCounts(
            folder.uri, order, (corpus.n_tokens // TOKENS_PER_SHARD).bit_length()
        )
        for name in counts.tables:
            folder.make(name)
        counts.count(corpus)
    model = _estimate_model(spark, counts)
    folder.create("model.json", json.dumps(asdict(model)).encode())
    return model


def read_ngram_model(spark: SparkSession, path: str) -> NgramModel:
    """Load a fitted model from a folder. Raises an error if fitting did not complete."""
    folder = Folder(spark, path)
    metadata = json.loads(folder.read_text("model.json"))
    counts = NgramCounts(**metadata.pop("counts") | {"folder": folder.uri})
    return NgramModel(counts, **metadata)


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each full text, tokenized as in ``fit_ngram_model``.

    Returns one row per input row with its integer id, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``score`` (the log10 probability of the text), per-token ``perplexity``, and
    ``base_score``, a baseline from a unigram model with add-0.5 smoothing.

    A null or blank text is scored on its end-of-text token alone. Rows with null or duplicate ids
    are scored normally, and identical texts get identical scores. A model with an empty vocabulary
    scores every text as 0. Other columns are ignored, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    ship_library(spark)
    texts = documents.select(
        col(id_column).cast("long"), clean_text_column(text_column)
    ).toDF("id", "text")
    if model.n_bytes <= MAPPED_BYTES:
        scored = texts.mapInArrow(partial(_score_map_side, model), _SCORES_SCHEMA)
    else:
        with temporarily(spark, _SHUFFLE_CLEANUP_CONF):
            scored = materialize_with_cleanup(
                spark, partial(_score_by_shuffle, model, texts)
            )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scored.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate discounts for counts 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if not min(n1, n2, n3, n4):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = [
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _estimate_model(spark: SparkSession, counts: NgramCounts) -> NgramModel:
    """Build the model from statistics summed over all shards, which also verifies they all exist."""

    def compute_shard_stats(row: pa.StructScalar) -> Columns:
        shard_stats = []
        for table in counts.tables.values():
            shard = counts.arrays(table).open(row["id"].as_py())
            raw_count, count = shard.counts.astype(np.int64).T[[0, -1]]
            per_key = [count > 0, raw_count, count, *(count == n for n in (1, 2, 3, 4))]
            shard_stats.append([shard.n_bytes, *(per_key @ shard.holders)])
        return list(counts.tables), *np.array(shard_stats).T

    schema = ", ".join(["table STRING", *(f"{name} BIGINT" for name in _STAT_COLUMNS)])
    shards = spark.range(
        1 << counts.shard_bits, numPartitions=1 + (1 << counts.shard_bits >> 6)
    )
    sums = (F.sum(name).alias(name) for name in _STAT_COLUMNS)
    table_stats = (
        flat_map_rows(shards, schema, compute_shard_stats)
        .groupBy("table")
        .agg(*sums)
        .collect()
    )
    stats_by_table = {row.table: row for row in table_stats}
    order_stats = (stats_by_table[Table(n + 1).name] for n in range(counts.order))
    discounts = [
        estimate_discounts(row.n1, row.n2, row.n3, row.n4) for row in order_stats
    ]
    unigrams = stats_by_table[UNIGRAM_TABLE.name]
    backoff_mass = np.dot(
        discounts[0],
        [unigrams.n1, unigrams.n2, unigrams.entries - unigrams.n1 - unigrams.n2],
    )
    n_bytes = sum(row.bytes for row in table_stats)
    return NgramModel(
        counts,
        discounts,
        unigrams.uses,
        unigrams.entries,
        unigrams.total,
        backoff_mass,
        n_bytes,
    )


def _get_lookup_keys(
    table: Table, tokens: Tokens, ngrams: list[np.ndarray]
) -> np.ndarray:
    return tokens.vocabulary if table in _SINGLE_TOKEN_TABLES else table.keys(ngrams)


def _score_map_side(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def lookup_counts(table: Table, keys: np.ndarray) -> Rows:
        shard_ids, bounds = shard_ranges(keys, model.counts.shard_bits)
        shards = map(model.counts.arrays(table).open, shard_ids.tolist())
        keys_by_shard = zip(shards, np.split(keys, bounds[1:-1]))
        return Rows.joined(
            [shard.counts_of(shard_keys) for shard, shard_keys in keys_by_shard]
        )

    names = [column.split()[0] for column in _SCORES_SCHEMA.split(",")]
    for ids, tokens in iter_token_blocks(batches):
        yield pa.record_batch([ids, *model.scores(tokens, lookup_counts)], names)


def _score_by_shuffle(model: NgramModel, texts: DataFrame) -> DataFrame:
    counts = model.counts
    corpus = Corpus.of(texts, "wave")

    def build_requests(block: pa.StructScalar) -> Columns:
        tokens = Tokens.read(block)
        ngrams, requests = tokens.ngrams(counts.order), []
        for table in counts.tables.values():
            keys = np.sort(_get_lookup_keys(table, tokens, ngrams))
            keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
            requests.append(
                to_shard_packets(table, keys, Rows([keys], []), counts.shard_bits)
            )
        packets = pa.concat_batches(requests)
        return *packets.columns, pa.repeat(block["block"], len(packets))

    def serve_requests(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = counts.arrays(counts.tables[key[0].as_py()]).open(key[1].as_py())
        for batch in batches:
            (keys,), _ = unpack_rows(batch["packet"], n_hashes=1)
            responses = pack_rows(shard.counts_of(keys), packet_bounds(batch["packet"]))
            yield batch.drop_columns("copy").set_column(2, "packet", responses)

    def score_block(group: pa.RecordBatch) -> Columns:
        def lookup_counts(table: Table, keys: np.ndarray) -> Rows:
            indices = pc.indices_nonzero(pc.equal(group["table"], table.name))
            sorted_indices = indices.take(pc.sort_indices(group["shard"].take(indices)))
            return unpack_rows(group["packet"].take(sorted_indices), n_hashes=0)

        (block,) = group["stored"].drop_null()
        return block["ids"].values, *model.scores(Tokens.read(block), lookup_counts)

    n_waves = 1 << corpus.wave_bits
    schema = f"{PACKETS_SCHEMA}, block BIGINT"
    wave_scores = []
    # Salt the requests so that a shard with far more lookups than keys is served by several tasks.
    n_replicas = 1 + (
        corpus.n_tokens // (4 * TOKENS_PER_SHARD * n_waves) >> counts.shard_bits
    )
    salt = pmod(F.hash("block"), n_replicas)
    partition_keys = ("table", "shard", "copy")
    for wave in range(n_waves):
        blocks = corpus.blocks.filter(f"wave % {n_waves} = {wave}")
        requests = flat_map_rows(blocks, schema, build_requests).withColumn(
            "copy", salt
        )
        requests = requests.repartition(corpus.tasks_per_wave, *partition_keys)
        responses = requests.groupBy(*partition_keys).applyInArrow(
            serve_requests, schema
        )
        block_structs = blocks.selectExpr("block", "struct(*) AS stored")
        combined = responses.unionByName(block_structs, allowMissingColumns=True)
        wave_scores.append(
            materialize(
                flat_map_groups(combined, ["block"], _SCORES_SCHEMA, score_block)
            )
        )
    return union_all(wave_scores).coalesce(corpus.tasks_per_wave)
