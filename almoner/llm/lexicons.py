"""Match lexicon terms in texts and learn lexicons from labelled texts.

A term is a lowercase word, or a stem such as "idiot*" that matches longer words with that prefix.
Stems generalise to inflections that do not appear in a small sample.
"""

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, length, lit, log

from almoner.llm.tasks import Columns, build_list_array, with_arrow_columns
from almoner.llm.words import (
    HASH_MULTIPLIER,
    Bags,
    TokenizedTexts,
    split_letter_words,
    shingle_sets,
)
from almoner.operators.frames import materialize, materialize_with, summarize
from almoner.operators.joins import mark_present

STEM_LENGTHS = range(3, 10)
# A stem needs support from several words: "scum" alone is no evidence about "sculpture".
MAX_SINGLE_WORD_SHARE = 0.8

# Candidate thresholds: the fraction of occurrences in positive texts, and the log-likelihood ratio.
MIN_PRECISION = 0.75
MIN_EVIDENCE = 7.0

# A positive text with this many matches is covered and no longer counts towards further terms.
HITS_TO_EXPLAIN = 2


def count_terms(words: TokenizedTexts, terms: Sequence[str]) -> Bags:
    """Count term occurrences per text. Each word counts only towards its most specific term."""
    term_array = pa.array(terms, pa.string())
    word_to_term = pc.index_in(words.vocabulary, term_array)
    word_lengths = pc.utf8_length(words.vocabulary)
    stems = pa.array(
        [term[:-1] if term.endswith("*") else None for term in terms], pa.string()
    )
    for stem_length in sorted(
        pc.utf8_length(stems).drop_null().unique().to_pylist(), reverse=True
    ):
        prefix_matches = pc.index_in(
            pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length), stems
        )
        stem_matches = pc.if_else(
            pc.greater(word_lengths, stem_length), prefix_matches, None
        )
        word_to_term = pc.coalesce(word_to_term, stem_matches)
    term_ids = word_to_term.fill_null(-1).to_numpy()[words.codes]
    return Bags.of(words.texts()[term_ids >= 0], term_ids[term_ids >= 0])


def bags_to_lists(bags: Bags, n_texts: int) -> Columns:
    """Convert bags to two list columns: items and their counts."""
    lengths = np.bincount(bags.text, minlength=n_texts)
    return [
        build_list_array(values.astype(np.int32), lengths)
        for values in (bags.item, bags.times)
    ]


def bags_from_lists(items: pa.ChunkedArray, counts: pa.ChunkedArray) -> Bags:
    lengths = pc.list_value_length(items).to_numpy()
    values = (pc.list_flatten(column).to_numpy() for column in (items, counts))
    return Bags(np.repeat(np.arange(len(lengths)), lengths), *values)


def learn_terms(examples: DataFrame) -> list[str]:
    """Learn the terms that predict a positive label, strongest first.

    ``examples`` is a materialized, bounded sample with ``text`` and a ``label`` from 0 to 1.
    Candidates are selected greedily by evidence, and each must match at least two positive texts
    that are not yet covered. This excludes words that merely co-occur with the predictive ones.
    The number of terms depends only on the evidence.
    """
    candidates = _select_candidate_terms(examples)
    if not candidates:
        return []
    # A stem sorts immediately before the terms that it covers.
    sorted_terms = sorted(candidates)

    def count_matches(texts: pa.Array) -> Columns:
        return bags_to_lists(
            count_terms(split_letter_words(texts), sorted_terms), len(texts)
        )

    schema = "terms ARRAY<INT>, times ARRAY<INT>"
    positives = with_arrow_columns(
        examples.filter("label > 0.5"), col("text"), schema, count_matches
    )
    positives = positives.select("terms", "times").toArrow()
    bags = bags_from_lists(*positives.columns)
    term_order = np.argsort(bags.item, kind="stable")
    offsets = bags.item[term_order].searchsorted(np.arange(len(sorted_terms) + 1))
    hit_counts = np.zeros(len(positives))
    is_unassigned = np.ones(len(term_order), bool)
    selected_terms = []
    for term in candidates:
        start = bisect_left(sorted_terms, term)
        end = (
            bisect_left(sorted_terms, term[:-1] + chr(0x10FFFF))
            if term[-1] == "*"
            else start + 1
        )
        entry_idx = term_order[offsets[start] : offsets[end]]
        entry_idx = entry_idx[is_unassigned[entry_idx]]
        if (
            np.count_nonzero(
                hit_counts[np.unique(bags.text[entry_idx])] < HITS_TO_EXPLAIN
            )
            >= 2
        ):
            selected_terms.append(term)
            np.add.at(hit_counts, bags.text[entry_idx], bags.times[entry_idx])
            is_unassigned[entry_idx] = False
    return selected_terms


def _count_word_uses(examples: DataFrame) -> DataFrame:
    """Count each word's independent occurrences (``uses``) and how many are ``positive``.

    A word counts once per text. Near-duplicates would make all their words look predictive, so
    occurrences are deduplicated across texts with the same minimum shingle hash, the same
    thresholded label and the same neighbouring words.
    """

    def compute_min_shingle(texts: pa.Array) -> Columns:
        return [[shingles[:1].sum() for shingles in shingle_sets(texts, 3)]]

    def extract_first_occurrences(texts: pa.Array) -> Columns:
        words = split_letter_words(texts)
        hashes = words.hashes()[words.codes]
        text_ids = words.texts()
        prev_hashes = np.roll(hashes, 1) * (np.diff(text_ids, prepend=-1) == 0)
        next_hashes = np.roll(hashes, -1) * (np.diff(text_ids, append=-1) == 0)
        _, first_idx = np.unique(text_ids << 32 | words.codes, return_index=True)
        lengths = np.bincount(text_ids[first_idx], minlength=len(texts))
        context_hashes = (prev_hashes * HASH_MULTIPLIER + next_hashes).view(np.int64)[
            first_idx
        ]
        tokens = words.vocabulary.take(words.codes[first_idx])
        return build_list_array(tokens, lengths), build_list_array(
            context_hashes, lengths
        )

    texts_df = materialize(
        with_arrow_columns(examples, col("text"), "kin BIGINT", compute_min_shingle)
    )
    duplicate_keys_df = (
        summarize(texts_df, ["kin"], n="count(1)").filter("n > 1").select("kin")
    )
    texts_df = mark_present(texts_df, "kin", materialize(duplicate_keys_df), "has_kin")
    schema = "word ARRAY<STRING>, around ARRAY<BIGINT>"
    occurrences_df = with_arrow_columns(
        texts_df, col("text"), schema, extract_first_occurrences
    )
    occurrences_df = occurrences_df.selectExpr(
        "label", "kin", "has_kin", "inline_outer(arrays_zip(word, around))"
    )
    dedup_key_expr = "IF(has_kin, xxhash64(kin, around, label > 0.5), NULL) AS setting"
    grouped_df = summarize(
        occurrences_df.dropna(),
        ["word", dedup_key_expr],
        label="avg(label)",
        n="count(1)",
    )
    uses_expr = "IF(setting IS NULL, n, 1)"
    return summarize(
        grouped_df,
        ["word"],
        positive=f"sum(label * {uses_expr})",
        uses=f"sum({uses_expr})",
    )


def _select_candidate_terms(examples: DataFrame) -> list[str]:
    pos_rate = "try_divide(sum(positive), sum(uses))"
    words_df, metrics = materialize_with(_count_word_uses(examples), share=pos_rate)
    if not 0 < (metrics["share"] or 0) < 1:
        return []
    stem_exprs = (
        f"IF(length(word) > {n}, left(word, {n}) || '*', NULL)" for n in STEM_LENGTHS
    )
    terms_df = words_df.withColumn(
        "term", expr(f"explode(array(word, {', '.join(stem_exprs)}))")
    ).dropna()
    terms_df = summarize(
        terms_df,
        ["term"],
        share="sum(positive) / sum(uses)",
        commonest="max(uses)",
        uses="sum(uses)",
    ).filter(f"NOT endswith(term, '*') OR commonest <= uses * {MAX_SINGLE_WORD_SHARE}")
    pos_rate = least(col("share"), lit(1 - 1e-9))
    base_rate = metrics["share"]
    kl_divergence = pos_rate * log(pos_rate / base_rate) + (1 - pos_rate) * log(
        (1 - pos_rate) / (1 - base_rate)
    )
    evidence = F.round(col("uses") * kl_divergence, 4)
    candidates_df = terms_df.filter(
        (pos_rate >= max(MIN_PRECISION, base_rate)) & (evidence >= MIN_EVIDENCE)
    )
    ranked_df = candidates_df.orderBy(evidence.desc(), length("term").desc(), "term")
    return [row.term for row in ranked_df.select("term").collect()]
