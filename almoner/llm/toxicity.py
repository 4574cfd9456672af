"""Toxicity scoring with weak supervision.

1. Labeling functions are handwritten (lexicons and regex patterns) or learned from the available
   labels (lexicons of words and stems, in any language found in the corpus).
2. They vote on every document, and a label model estimates their accuracies and correlations from
   the counts of each vote pattern.
3. The label model's posteriors provide soft labels for a sample of documents, labeled or not. A
   linear classifier is trained on these, using the labeling functions' terms plus additional terms
   learned from the soft labels.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, struct

from almoner.llm.label_model import LabelModel, fit_label_model
from almoner.llm.lexicons import (
    bags_to_lists,
    count_terms,
    bags_from_lists,
    learn_terms,
)
from almoner.llm.sampling import bounded_sample
from almoner.llm.tasks import (
    Columns,
    build_list_array,
    clean_text_column,
    with_arrow_columns,
)
from almoner.llm.words import Bags, split_letter_words
from almoner.operators.frames import materialize, repartition_if_small, summarize
from almoner.sources.folders import scratch_scope

log = logging.getLogger(__name__)

# Common abusive English terms by category. Each category is one labeling function.
LEXICONS = {
    "insults": "idiot idiot* moron moron* imbecile imbeciles cretin stupid dumb dumbass halfwit",
    "name-calling": "loser losers clown clowns jerk creep freak coward liar fool fools",
    "contempt": "pathetic worthless useless disgusting repulsive vile despicable ugly",
    "dehumanizing": "scum scumbag trash filth vermin subhuman parasites lowlife",
    "obscenity": "fuck fuck* motherf* shit shitty bullshit asshole assholes bitch bitch* bastard",
}

# Regexes for abusive phrases, in RE2 syntax. Each is one labeling function.
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|stupid|suck)",
    "threat": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "masked obscenity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole)",
}

NUM_LEARNED_LABELING_FUNCTIONS = 5
# Minimum ratio of term matches to words for the density labeling function to fire.
DENSE_THRESHOLD = 0.005

# L2 penalties (twice the coefficient on each squared weight). Individual terms are regularized
# more strongly than aggregate features.
TERM_PENALTY, TOTAL_PENALTY = 2.0, 0.2


@dataclass(frozen=True)
class Evidence:
    """Term and regex pattern matches for a batch of texts."""

    hits: Bags
    n_hits: np.ndarray
    density: np.ndarray
    patterns: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, terms: list[str]) -> "Evidence":
        words = split_letter_words(texts)
        hits = count_terms(words, terms)
        n_hits = np.bincount(hits.text, hits.times, len(texts))
        pattern_matches = [
            np.array(pc.match_substring_regex(texts, pattern))
            for pattern in PATTERNS.values()
        ]
        return cls(hits, n_hits, n_hits / np.maximum(words.lengths, 1), pattern_matches)

    def totals(self) -> np.ndarray:
        """Return aggregate features with shape (texts, features). The first is the intercept."""
        count_features = [self.n_hits >= min_hits for min_hits in (0, 1, 2, 3)]
        density_features = [
            np.minimum(self.density / cap, 1)
            for cap in (DENSE_THRESHOLD / 2, DENSE_THRESHOLD * 2)
        ]
        return np.column_stack([*count_features, *density_features, *self.patterns])


@dataclass(frozen=True)
class Voters:
    """The labeling functions, in order: named lexicons, regex patterns and overall term density."""

    lexicons: dict[str, list[str]]

    @classmethod
    def with_learned(cls, learned_terms: list[str]) -> "Voters":
        lexicons = {name: terms.split() for name, terms in LEXICONS.items()}
        new_terms = [term for term in learned_terms if term not in cls(lexicons).terms]
        learned_lexicons = {
            f"learned {n + 1}": new_terms[n::NUM_LEARNED_LABELING_FUNCTIONS]
            for n in range(NUM_LEARNED_LABELING_FUNCTIONS)
        }
        return cls(lexicons | learned_lexicons)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *PATTERNS, "density"]

    @property
    def terms(self) -> list[str]:
        return [term for terms in self.lexicons.values() for term in terms]

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix of toxic votes with shape (texts, labeling functions)."""
        evidence = Evidence.of(texts, self.terms)
        sizes = [len(terms) for terms in self.lexicons.values()]
        lexicon_votes = np.zeros((len(texts), len(sizes)), bool)
        lexicon_votes[
            evidence.hits.text,
            np.repeat(np.arange(len(sizes)), sizes)[evidence.hits.item],
        ] = True
        density_votes = (evidence.n_hits > 1) & (evidence.density >= DENSE_THRESHOLD)
        return np.column_stack([lexicon_votes, *evidence.patterns, density_votes])


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the labeling functions and label model used to train it."""

    voters: Voters
    label_model: LabelModel
    terms: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        evidence = Evidence.of(texts, self.terms)
        term_weights, aggregate_weights = np.split(self.weights, [len(self.terms)])
        term_logits = np.bincount(
            evidence.hits.text, term_weights[evidence.hits.item], len(texts)
        )
        return _sigmoid(
            term_logits + (evidence.totals() * aggregate_weights).sum(axis=1)
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on a corpus and binary labels for any subset of it, possibly empty.

    The lexicons and the classifier are each fitted on a deterministic sample of up to
    ``max_examples`` documents, all of which are used. The label model uses votes on all documents.
    Null labels and labels with a null id are ignored, and conflicting labels resolve to 1.
    """
    texts = documents.select(
        col(id_column).alias("id"), clean_text_column(text_column).alias("text")
    )
    gold_labels = labels.select(id_column, col(label_column).cast("double")).toDF(
        "id", "label"
    )
    with scratch_scope(documents.sparkSession):
        gold_labels = summarize(
            gold_labels.filter("label IN (0, 1)"), ["id"], label="max(label)"
        )
        labeled_ids = _deterministic_sample(
            gold_labels.join(texts.select("id").distinct(), "id"), max_examples
        )
        train_ids = _deterministic_sample(
            texts.select("id").dropna().distinct(), max_examples
        )
        sample_ids = labeled_ids.unionByName(
            train_ids.withColumn("drawn", lit(True)), allowMissingColumns=True
        )
        sample = materialize(
            repartition_if_small(texts.join(broadcast(sample_ids), "id"), "id")
        )
        voters = Voters.with_learned(
            learn_terms(sample.filter("drawn IS NULL").drop("drawn"))
        )
        label_model = _fit_label_model_from_votes(
            texts.join(broadcast(labeled_ids), "id", "left"), voters
        )

        def predict_soft_labels(batch: pa.Array) -> Columns:
            return [label_model.posterior(voters.vote(batch)).round(6)]

        train_df = with_arrow_columns(
            sample.filter("drawn"), col("text"), "label DOUBLE", predict_soft_labels
        )
        train_df = materialize(train_df)
        terms = list(dict.fromkeys(voters.terms + learn_terms(train_df)))
        weights = _fit_classifier(train_df, terms)
    log.info(
        "voter accuracies: %s", dict(zip(voters.names, label_model.accuracies.round(3)))
    )
    return ToxicityModel(voters, label_model, terms, weights)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add or replace a column with the probability that each full text is toxic.

    The score depends only on the text, so duplicate rows get the same score. Null or empty text
    scores the same as any text with no matches. Empty input produces an empty result.
    """
    schema = f"`{output_column}` DOUBLE"
    return with_arrow_columns(
        documents,
        clean_text_column(text_column),
        schema,
        lambda batch: [model.scores(batch)],
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    packed = documents.select(struct("*").alias("row"), col(text_column).alias("text"))
    return (
        score_toxicity(packed, model).filter(col("score") < threshold).select("row.*")
    )


def _deterministic_sample(ids: DataFrame, sample_size: int) -> DataFrame:
    """Materialize a deterministic sample of narrow rows, bounded so that it can be broadcast."""
    return materialize(bounded_sample(ids, sample_size, "id"))


def _fit_label_model_from_votes(texts: DataFrame, voters: Voters) -> LabelModel:
    """Fit the label model, collecting only the counts per vote pattern and label to the driver."""
    bit_masks = 1 << np.arange(len(voters.names))
    votes_df = with_arrow_columns(
        texts,
        col("text"),
        "votes BIGINT",
        lambda batch: [voters.vote(batch) @ bit_masks],
    )
    vote_counts = summarize(votes_df, ["votes", "label"], n="count(1)").toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("label", "ascending")])
    vote_patterns, labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    return fit_label_model(vote_patterns[:, None] & bit_masks > 0, counts, labels)


def _extract_features(terms: list[str], texts: pa.Array) -> Columns:
    evidence = Evidence.of(texts, terms)
    aggregates = evidence.totals()
    term_indices, _ = bags_to_lists(evidence.hits, len(texts))
    return term_indices, build_list_array(
        aggregates.ravel(), list(map(len, aggregates))
    )


def _fit_classifier(examples: DataFrame, terms: list[str]) -> np.ndarray:
    """Fit logistic regression on soft labels with Newton's method.

    Returns the term weights followed by the aggregate feature weights.
    """
    schema = "terms ARRAY<INT>, totals ARRAY<DOUBLE>"
    features = with_arrow_columns(
        examples, col("text"), schema, partial(_extract_features, terms)
    )
    # Most texts have no matches, so aggregate identical feature rows before collecting them.
    features = summarize(
        features, ["terms", "totals"], n="count(1)", toxic="sum(label)"
    ).toArrow()
    empty_row = Evidence.of(pa.array([""]), terms).totals()
    # Append one non-toxic row with no matches so that an empty training set can still be fitted.
    aggregates = np.r_[
        pc.list_flatten(features["totals"]).to_numpy().reshape(-1, empty_row.size),
        empty_row,
    ]
    counts = np.r_[features["n"].to_numpy(), 1]
    label_sums = np.r_[features["toxic"].to_numpy(), 0]
    row_idx, term_idx, _ = bags_from_lists(features["terms"], features["terms"])

    def matvec(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_idx, weights[term_idx], len(aggregates))
            + aggregates @ weights[len(terms) :]
        )

    def rmatvec(values: np.ndarray) -> np.ndarray:
        return np.r_[
            np.bincount(term_idx, values[row_idx], len(terms)), values @ aggregates
        ]

    penalties = np.full(len(terms) + empty_row.size, TOTAL_PENALTY)
    penalties[: len(terms)], penalties[len(terms)] = TERM_PENALTY, 0.01
    weights = np.zeros(len(penalties))
    for _ in range(100):
        probs = _sigmoid(matvec(weights))
        gradient = rmatvec(label_sums - counts * probs) - penalties * weights
        variance = counts * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: rmatvec(variance * matvec(v)) + penalties * v, gradient
        )
        weights += step / max(1, np.abs(matvec(step)).max() / 4)
        if np.abs(step).max() < 1e-8:
            break
    return weights.round(6)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``A @ x = rhs`` for a positive definite ``A`` given only as a matrix-vector product."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(10 * len(rhs)):
        if (squared_norm := residual @ residual) <= 1e-16 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
