"""Language identification with support for multilingual documents.

A document is modelled as a mixture: each word comes from one language and is scored by its
character n-grams. Expectation-maximisation estimates the document's mixture proportions.
Languages are then added in descending order of proportion, as long as the log-likelihood gain
exceeds a penalty (after Lui, Lau and Baldwin, 2014). An extra background component, uniform over
all n-grams, absorbs words from unknown languages so that such texts get a low score.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from almoner.llm.tasks import (
    SLICE_BYTES,
    Columns,
    build_list_array,
    ship_library,
    slice_by_bytes,
    clean_text_column,
    with_arrow_columns,
)
from almoner.llm.words import TokenizedTexts, code_points, split_letter_words
from almoner.operators.frames import summarize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
N_BUCKETS = 1 << BUCKET_BITS

# Fraction of a language's probability mass that is spread uniformly over all n-grams.
SMOOTHING = 0.02
# Cap on how much one word can lower a log-likelihood, since every language has names and loanwords.
MAX_COUNT_PER_WORD = 8
EM_STEPS = 8
# Log-likelihood gain required per additional language, on top of half the log of the word count.
PENALTY = 4.0

PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed n-grams, relative to the uniform distribution.

    Storage is sparse (CSR): the entries for bucket b run from ``starts[b]`` to ``starts[b + 1]``
    in ``holders`` (language indices) and ``values``. Each language takes at most 512 KB.
    """

    languages: list[str]
    starts: np.ndarray
    holders: np.ndarray
    values: np.ndarray

    def log_probabilities(self, buckets: np.ndarray) -> np.ndarray:
        """Return a (buckets, components) matrix: one column per language, then the background."""
        log_probs = np.zeros((len(buckets), len(self.languages) + 1), np.float32)
        log_probs[buckets < N_BUCKETS, :-1] = np.log(SMOOTHING)
        sizes = self.starts[buckets + 1] - self.starts[buckets]
        entry_idx = np.repeat(self.starts[buckets + 1] - np.cumsum(sizes), sizes)
        entry_idx += np.arange(len(entry_idx))
        log_probs[np.arange(len(buckets)).repeat(sizes), self.holders[entry_idx]] = (
            self.values[entry_idx]
        )
        return log_probs

    def likelihoods(self, words: TokenizedTexts) -> np.ndarray:
        """Return a (components, distinct words) likelihood matrix, scaled to max 1 per word."""
        buckets, word_starts = _hash_ngrams(words)
        is_used = np.bincount(np.concatenate(buckets)) > 0
        log_probs = self.log_probabilities(np.flatnonzero(is_used))
        bucket_to_row = np.cumsum(is_used) - 1
        position_scores = sum(
            log_probs.take(bucket_to_row.take(bucket_ids), axis=0)
            for bucket_ids in buckets
        )
        # Every character is counted once per n-gram length.
        word_scores = np.add.reduceat(position_scores, word_starts).T / MAX_NGRAM_LENGTH
        return np.exp(
            np.maximum(word_scores - word_scores.max(axis=0), -MAX_COUNT_PER_WORD)
        )


def fit_languages(
    documents: DataFrame, text_column: str = "text", lang_column: str = "lang"
) -> LanguageModel:
    """Fit a model from the n-gram counts of all labelled texts, in any number of languages.

    Texts without letters are ignored. The model size does not depend on the number of texts.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(N_BUCKETS, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in slice_by_bytes(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    counts_by_lang[lang] += _count_ngrams(split_letter_words(texts))
        for lang, counts in counts_by_lang.items():
            used_buckets = np.flatnonzero(counts)
            columns = [
                pa.repeat(lang, len(used_buckets)),
                used_buckets,
                counts[used_buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "n"])

    ship_library(documents.sparkSession)
    labelled_df = documents.select(
        clean_text_column(text_column).alias("text"),
        col(lang_column).cast("string").alias("lang"),
    ).filter("lang IS NOT NULL")
    counts_df = labelled_df.mapInArrow(
        count_partition_ngrams, "lang STRING, bucket BIGINT, n BIGINT"
    )
    counts_df = summarize(counts_df, ["lang", "bucket"], n="sum(n)")
    ratio_expr = f"{(1 - SMOOTHING) * N_BUCKETS}D * entry.n / total + {SMOOTHING}D"
    table = (
        summarize(
            counts_df,
            ["lang"],
            total="sum(n)",
            entries="collect_list((int(bucket) b, n))",
        )
        .selectExpr(
            "lang",
            "entries.b",
            f"transform(entries, entry -> float(ln({ratio_expr}))) value",
        )
        .toArrow()
        .sort_by("lang")
    )
    buckets, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("b", "value")
    )
    lang_indices = pc.list_parent_indices(table["b"]).to_numpy().astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    starts = buckets[order].searchsorted(np.arange(N_BUCKETS + 2))
    return LanguageModel(
        table["lang"].to_pylist(), starts, lang_indices[order], values[order]
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` columns, based only on each row's full text.

    ``languages`` lists the selected languages by descending proportion; words from unknown
    languages are reported as 'und'. ``lang_pred`` is the known language with the largest
    proportion (ties follow model order), and ``score`` is its expected fraction of the words.

    A text that is null or has no letters gets 'und', score 0 and an empty list, as does every
    text if the model has no languages. Duplicate rows get identical results, existing columns
    with these three names are overwritten, and empty input produces empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_arrow_columns(
        documents,
        clean_text_column(text_column),
        PREDICTION_SCHEMA,
        lambda texts: _predict(broadcast_model.value, texts),
        slice_bytes=SLICE_BYTES * 4 // max(len(model.languages), 8),
    )


def filter_known_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose predicted language scores at least ``min_score``, unchanged.

    Texts without letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(clean_text_column(text_column).rlike(r"\p{L}"))
    packed_df = documents.select(
        struct("*").alias("row"), col(text_column).alias("text")
    )
    return (
        identify_languages(packed_df, model)
        .filter(col("score") >= min_score)
        .select("row.*")
    )


def _hash_ngrams(words: TokenizedTexts) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each position for each n-gram length, and the word start offsets.

    Positions index the space-delimited vocabulary. A position where no n-gram of the given length
    starts gets the sentinel bucket N_BUCKETS.
    """
    chars = code_points(" ".join(["", *words.spellings(), " " * MAX_NGRAM_LENGTH]))
    n_positions = len(chars) - MAX_NGRAM_LENGTH - 1
    is_space = chars == ord(" ")
    hashes = np.zeros(n_positions, np.uint32)
    crosses_boundary = np.zeros(n_positions, bool)
    buckets = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ hashes >> 15 ^ chars[offset : offset + n_positions]
        ) * np.uint32(0x9E3779B1)
        if offset > 1:
            crosses_boundary |= is_space[offset - 1 : offset - 1 + n_positions]
        skip_mask = crosses_boundary if offset else is_space[:n_positions]
        buckets.append(np.where(skip_mask, N_BUCKETS, hashes >> (32 - BUCKET_BITS)))
    return buckets, np.flatnonzero(is_space[:n_positions])


def _count_ngrams(words: TokenizedTexts) -> np.ndarray:
    buckets, word_starts = _hash_ngrams(words)
    weights = np.repeat(
        np.bincount(words.codes), np.diff(word_starts, append=len(buckets[0]))
    )
    counts = sum(
        np.bincount(bucket_ids, weights, N_BUCKETS + 1) for bucket_ids in buckets
    )
    return counts[:N_BUCKETS].astype(np.int64)


@dataclass(frozen=True)
class _Mixtures:
    """Mixture models for a batch of texts, with each text's distinct words concatenated.

    Proportion arrays have shape (components, texts).
    """

    likelihoods: np.ndarray
    times: np.ndarray
    lengths: np.ndarray

    def only(self, text_mask: np.ndarray) -> "_Mixtures":
        word_mask = np.repeat(text_mask, self.lengths)
        return _Mixtures(
            self.likelihoods.compress(word_mask, 1),
            self.times[word_mask],
            self.lengths[text_mask],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths, axis=-1)

    def step(self, proportions: np.ndarray) -> np.ndarray:
        """Run one EM step and return each component's expected fraction of each text's words."""
        joint = self._joint(proportions)
        joint *= self.times / joint.sum(axis=0)
        expected_counts = self.per_text(joint)
        return expected_counts / expected_counts.sum(axis=0)

    def fit(
        self, proportions: np.ndarray, n_steps: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the proportions and log-likelihoods. Zero proportions stay zero."""
        proportions = proportions / proportions.sum(axis=0)
        for _ in range(n_steps):
            proportions = self.step(proportions)
        word_log_likelihoods = self.times * np.log(self._joint(proportions).sum(axis=0))
        return proportions, self.per_text(word_log_likelihoods.astype(np.float64))

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(
            proportions.astype(np.float32), self.lengths, axis=1
        )


def _select_components(mixtures: _Mixtures) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's proportions over its best component subset and over all components."""
    n_components = len(mixtures.likelihoods)
    n_texts = len(mixtures.lengths)
    unconstrained, upper_bound = mixtures.fit(
        np.ones((n_components, n_texts)), EM_STEPS
    )
    ranks = np.argsort(np.argsort(-unconstrained, axis=0, kind="stable"), axis=0)
    penalty = PENALTY + np.log(mixtures.per_text(mixtures.times)) / 2
    selected, best_scores = mixtures.fit(ranks == 0, 0)
    for n_extra in range(1, n_components):
        can_improve = upper_bound - n_extra * penalty > best_scores
        if not can_improve.any():
            break
        init_proportions = (unconstrained * (ranks <= n_extra))[:, can_improve]
        proportions, log_likelihood = mixtures.only(can_improve).fit(
            init_proportions, 2
        )
        penalised_scores = log_likelihood - n_extra * penalty[can_improve]
        is_better = penalised_scores > best_scores[can_improve]
        improved_idx = np.flatnonzero(can_improve)[is_better]
        selected[:, improved_idx], best_scores[improved_idx] = (
            proportions[:, is_better],
            penalised_scores[is_better],
        )
    return selected, unconstrained


def _predict(model: LanguageModel, texts: pa.Array) -> Columns:
    words = split_letter_words(
        pc.if_else(pc.match_substring_regex(texts, r"\p{L}"), texts, "")
    )
    n_languages = len(model.languages)
    has_words = words.lengths > 0
    top_lang = np.full(len(texts), n_languages)
    scores = np.zeros(len(texts))
    shares = np.zeros((len(texts), n_languages + 1))
    if n_languages and has_words.any():
        bags = words.bags()
        mixtures = _Mixtures(
            model.likelihoods(words).take(bags.item, axis=1),
            bags.times.astype(np.float32),
            np.bincount(bags.text, minlength=len(texts))[has_words],
        )
        selected, unconstrained = _select_components(mixtures)
        known_shares = np.where(
            selected[:-1].any(axis=0), selected[:-1], unconstrained[:-1]
        )
        # Smooth by half a word per component so that a short, ambiguous text does not score 1.
        expected_shares = mixtures.step(selected + 0.5 / words.lengths[has_words])
        top_lang[has_words], shares[has_words] = known_shares.argmax(axis=0), selected.T
        scores[has_words] = expected_shares[
            top_lang[has_words], np.arange(has_words.sum())
        ]
    lang_names = pa.array([*model.languages, UNDETERMINED])
    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1).round(5)
    detected = pa.StructArray.from_arrays(
        [lang_names.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
    )
    return (
        lang_names.take(top_lang),
        scores.round(5),
        build_list_array(detected, (shares > 0).sum(axis=1)),
    )
