"""Suggest organizations for free text with a model trained on the catalog and curated remaps.

Texts are split into character n-grams, hashed into the ``clue`` column. Each n-gram votes for the
organization it co-occurs with most often, weighted by how exclusive that association is. N-grams
from common phrases such as "foundation" or "via payroll" get negligible weight; a distinctive one
gets full weight and still matches despite a typo elsewhere in the text. One vote per n-gram keeps
both training and inference linear in the amount of text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from almoner.functions.text import ngrams
from almoner.operators.frames import materialize, repartition_if_small, summarize
from almoner.operators.joins import lookup
from almoner.organizations.catalog import aliases_of, oldest_by_name

NGRAM_LENGTHS = (5, 8, 13)
# Added to the score's denominator so that a single weak n-gram yields a low score.
SMOOTHING = 1.0


@dataclass(frozen=True)
class Suggester:
    """A trained n-gram voting model, stored as a table of (clue, org_id, weight)."""

    clues: DataFrame

    @classmethod
    def fit(cls, catalog: DataFrame, examples: DataFrame) -> "Suggester":
        """Train on the catalog's aliases and on (text, org_id) examples."""
        # Curated rules resolve a duplicate name to its oldest organization, so use that as label.
        keyed_catalog = catalog.selectExpr(
            "lower(name) AS name_key", "name", "keywords"
        )
        canonical_orgs = lookup(
            keyed_catalog, oldest_by_name(catalog), "name_key"
        ).withColumnRenamed("name_id", "id")
        texts = examples.toDF("text", "org_id").union(
            aliases_of(canonical_orgs).select("alias_text", "org_id")
        )
        ngram_counts = summarize(_with_ngrams(texts), ["clue", "org_id"], n="count(1)")
        ngram_weights = summarize(
            ngram_counts,
            ["clue"],
            org_id="min(struct(-n, org_id)).org_id",
            weight="CAST(pow(max(n) / sum(n), 3) AS DECIMAL(7, 6))",
        )
        return cls(materialize(ngram_weights.filter("weight > 0")))

    def suggest(self, texts: DataFrame) -> DataFrame:
        """Return (text, suggested_id, score) for each distinct text with a known n-gram.

        ``texts`` must have exactly one column.
        """
        texts = materialize(texts.toDF("text").distinct())
        matched_ngrams = lookup(texts, self.clues, "clue", "inner", expand=_with_ngrams)
        votes = summarize(matched_ngrams, ["text", "org_id"], votes="sum(weight)")
        return summarize(
            votes,
            ["text"],
            suggested_id="min(struct(-votes, org_id)).org_id",
            score=f"CAST(max(votes) AS DOUBLE) / (sum(votes) + {SMOOTHING})",
        )


def labelled_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (rule_no, text, label_id): each rule's lowercased target and its organization id."""
    keyed_rules = rules.filter("donation_target <> ''").selectExpr(
        "rule_no", "lower(donation_target) AS text", "lower(remap_to) AS name_key"
    )
    labelled = lookup(keyed_rules, oldest_by_name(catalog), "name_key")
    return materialize(labelled.selectExpr("rule_no", "text", "name_id AS label_id"))


def _with_ngrams(texts: DataFrame) -> DataFrame:
    ngram_exprs = ", ".join(ngrams("padded", length) for length in NGRAM_LENGTHS)
    return (
        repartition_if_small(texts, "text")
        .selectExpr("*", "concat(' ', lower(text), ' ') AS padded")
        .selectExpr(
            *texts.columns, f"explode(concat(array(padded), {ngram_exprs})) AS run"
        )
        .selectExpr(*texts.columns, "xxhash64(run) AS clue")
    )
