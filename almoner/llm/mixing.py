"""Mixing sources to target weights by repeating and thinning their documents, all in SQL.

Words are summed per source, and each source's target over its size is its repetition rate. A
document is then taken ``floor(rate)`` times, and once more if a hash of its id falls below the
rate's fraction. No text is shuffled unless the sources are too many to broadcast, and the sources
are never collected, so they may be as many as web hosts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from almoner.llm.tasks import temp_column_name
from almoner.operators.frames import materialize, materialize_with, summarize
from almoner.operators.joins import lookup
from almoner.operators.numbering import number_rows

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """How much of each source a mix takes.

    ``weights`` maps sources to weights, with 0 for a source that it does not name. A sequence is
    dealt out instead, again and again, to the sources in code point order with null last. Together
    the sources get ``volume`` times the words of the corpus. None gets over ``max_repeats`` times
    its own; the excess goes to the others by weight.

    The hash is tried with ``draws`` seeds, and each source uses the one that lands nearest its
    target. That matters only for sources of few documents, which a single draw can miss widely.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    draws: int = 16

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.volume) < 0
            or min(self.max_repeats, self.draws) < 1
        ):
            raise ValueError(
                "a recipe needs weights and a volume of 0 or more, repeats and draws"
            )


def mix_sources(
    documents: DataFrame,
    recipe: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix: each row, with its columns unchanged, as many times as ``plan_mix`` takes it."""
    plan = temp_column_name()
    planned = _with_sampling_plan(
        documents, plan, recipe, id_column, word_count(text_column), source_column
    )
    copies = explode(array_repeat(lit(0), col(plan)["copies"]))
    return planned.withColumn(plan, copies).drop(plan)


def plan_mix(
    documents: DataFrame,
    recipe: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    size_column: str | None = None,
) -> DataFrame:
    """Add ``size`` in words, the ``source_size`` and ``target`` of the source, and ``copies``.

    The same rows always get the same copies. Texts are counted whole, and a null or blank one has
    size 0 but is repeated like the rest of its source. A source without any word gets nothing.
    Null is a source of its own. Repeated rows all count, and rows of one source with equal or null
    ids draw alike. Columns of these four names are replaced, and an empty table stays empty.
    Given a ``size_column`` with the words already counted, no text is read.
    """
    plan = temp_column_name()
    size = col(size_column) if size_column else word_count(text_column)
    planned = _with_sampling_plan(
        documents, plan, recipe, id_column, size, source_column
    )
    added = {name: col(plan)[name] for name in ("source_size", "target", "copies")}
    return planned.withColumns({"size": size, **added}).drop(plan)


def word_count(text_column: str) -> Column:
    text = coalesce(col(text_column).cast("string"), lit(""))
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def _with_sampling_plan(
    documents: DataFrame,
    name: str,
    recipe: MixConfig,
    id_column: str,
    size: Column,
    source_column: str,
) -> DataFrame:
    """Add a struct of source_size, target and copies."""
    # As a key that is never null and sorts by code point, null last.
    source = coalesce(concat(lit("0"), col(source_column).cast("string")), lit("1"))
    ticket = xxhash64(lit(recipe.seed), id_column)
    sizes = documents.select(source, ticket, size)
    sizes = materialize(sizes.toDF("source", "ticket", "size"))
    rates = _with_best_draw(
        sizes, materialize(_compute_sampling_rates(sizes, recipe)), recipe.draws
    )
    key = temp_column_name()
    plans = rates.select(col("source").alias(key), struct("*").alias(name))
    keys_like = sizes.select(col("source").alias(key))
    planned = lookup(documents.withColumn(key, source), plans, key, keys_like=keys_like)
    plan = col(name)
    copies = _compute_copies(plan["rate"], ticket, plan["draw"]).alias("copies")
    return planned.drop(key).withColumn(name, plan.withField("copies", copies))


def _compute_copies(rate: Column, ticket: Column, draw: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(ticket, draw), 11) / float(2**53)
    return (floor(rate) + (uniform < rate - floor(rate)).cast("int")).cast("int")


def _compute_sampling_rates(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per source: its size, its target and the rate between them."""
    sources = summarize(sizes, ["source"], source_size="sum(size)")
    sources, seen = materialize_with(
        _with_weights(sources, recipe.weights),
        words="sum(source_size)",
        weight="sum(weight)",
    )
    budget = (seen["words"] or 0) * recipe.volume
    ceiling = col("source_size") * recipe.max_repeats
    level = budget / seen["weight"] if seen["weight"] else 0.0
    n_full = 0
    while True:
        full = col("weight") * level > ceiling
        now_full, given, open_weight = sources.agg(
            count_if(full),
            F.sum(when(full, ceiling)),
            F.sum(when(~full, col("weight"))),
        ).first()
        if now_full <= n_full or not open_weight:
            break
        level = (budget - given) / open_weight
        n_full = now_full
    sources = sources.withColumn("target", least(col("weight") * level, ceiling))
    return sources.selectExpr(
        "source",
        "source_size",
        "target",
        "coalesce(try_divide(target, source_size), 0) AS rate",
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence[float]) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = lit(["1" if name is None else f"0{name}" for name in weights])
        by_key = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        weight = coalesce(try_element_at(by_key, "source"), lit(0.0))
        return sources.withColumn("weight", weight)
    ranked = number_rows(sources, ["source"], "rank", after=-1).rows
    turn = (col("rank") % len(weights)).cast("int")
    return ranked.withColumn("weight", lit([float(weight) for weight in weights])[turn])


def _with_best_draw(sizes: DataFrame, rates: DataFrame, draws: int) -> DataFrame:
    copies = (
        _compute_copies(col("rate"), col("ticket"), lit(draw)) for draw in range(draws)
    )
    misses = [F.abs(F.sum(col("size") * taken) - col("target")) for taken in copies]
    tried = (
        lookup(sizes, rates, "source")
        .groupBy(rates.columns)
        .agg(array(misses).alias("miss"))
    )
    best = expr("CAST(array_position(miss, array_min(miss)) - 1 AS INT)")
    return materialize(tried.withColumn("draw", best).drop("miss"))
