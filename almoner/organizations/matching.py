"""Fuzzy matching of targets to aliases, and of texts to each other, by edit distance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from almoner.functions.text import sql_literal
from almoner.operators.edit_distance import EditIndex
from almoner.operators.frames import run_concurrently, materialize, summarize
from almoner.operators.joins import lookup, materialize_if_large, tiled_join
from almoner.operators.key_buckets import KeyBuckets, Part
from almoner.operators.merges import first_per_key
from almoner.organizations.catalog import alias_owners, aliases_of


@dataclass(frozen=True)
class EditBudget:
    """Maximum edit distance for a lowercased text: one edit per length in ``steps`` it exceeds.

    Common words do little to identify an organization, so they are removed, in order and even as
    substrings, before the length is measured. They still count toward the edit distance.
    """

    common_words: Sequence[str] = ("foundation", "fund")
    steps: Sequence[int] = (4, 10)

    @property
    def most(self) -> int:
        return len(self.steps)

    def stripped_length(self, text: str) -> str:
        for word in self.common_words:
            text = f"replace({text}, {sql_literal(word.lower())})"
        return f"length({text})"

    def edits(self, text: str) -> str:
        length = self.stripped_length(text)
        return " + ".join(
            ["0", *(f"CAST({length} > {step} AS INT)" for step in self.steps)]
        )


DEFAULT_BUDGET = EditBudget()


def find_fuzzy_matches(
    targets: DataFrame, index: EditIndex, budget: EditBudget
) -> DataFrame:
    """Return (target_key, alias_text, distance) for indexed texts within a target's edit budget."""
    probes = targets.selectExpr("target_key", budget.edits("target_key"))
    return materialize(
        index.search(probes).toDF("target_key", "alias_text", "distance")
    )


def nearest_organizations(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each target's nearest (target_key, org_id, distance), breaking ties by lowest id."""
    with_org_id = lookup(matches, alias_owners(aliases), "alias_text", "inner")
    candidates = with_org_id.select("target_key", "org_id", "distance")
    return first_per_key(candidates, ["target_key"], ["distance", "org_id"])


class AliasMatcher:
    """A reusable index of a catalog's aliases for matching sets of distinct targets.

    With ``for_batches``, the index is also bucketed so that small batches read only a few buckets.
    """

    def __init__(
        self,
        catalog: DataFrame,
        budget: EditBudget = DEFAULT_BUDGET,
        for_batches: bool = False,
    ):
        self._aliases = aliases_of(catalog)
        self._budget = budget
        self._index = EditIndex.build(self._aliases.select("alias_text"), budget.most)
        self._by_text = KeyBuckets("alias_text", [Part(self._aliases)])
        if for_batches:
            self._index = self._index.bucketed()
            self._by_text = KeyBuckets.of(self._aliases, "alias_text")

    def near_aliases(self, targets: DataFrame) -> DataFrame:
        """Return (target_key, alias_text, distance) for aliases within a target's edit budget."""
        return find_fuzzy_matches(targets, self._index, self._budget)

    def pairs(self, targets: DataFrame) -> DataFrame:
        """Return (target_key, org_id, alias_text, distance) per matched alias and organization."""
        org_matches = tiled_join(
            self._aliases, self.near_aliases(targets), ["alias_text"]
        )
        return org_matches.select("target_key", "org_id", "alias_text", "distance")

    def best(self, targets: DataFrame) -> DataFrame:
        """Return the best (target_key, org_id, distance) for each target that matches an alias."""
        matches = self.near_aliases(targets)
        return nearest_organizations(
            matches, self._by_text.narrowed(matches.select("alias_text"))
        )

    def contested(self, targets: DataFrame) -> DataFrame:
        """Like ``best``, but add the number of candidate organizations as ``contenders``.

        Candidates are counted once per set of matched aliases, which avoids joining every
        misspelling of a widely shared alias to all of its organizations. A target's set contains
        only the distinct texts within two edits of it.
        """
        with_org_id = lookup(
            self.near_aliases(targets), alias_owners(self._aliases), "alias_text"
        )
        best_matches = summarize(
            with_org_id,
            ["target_key"],
            best="min(struct(distance, org_id))",
            near="sort_array(collect_list(alias_text))",
        )
        best_matches = materialize(
            best_matches.selectExpr("*", "md5(to_json(near)) AS near_set")
        )
        alias_sets = best_matches.selectExpr(
            "near_set", "explode(near) AS alias_text"
        ).distinct()
        candidates = tiled_join(self._aliases, alias_sets, ["alias_text"])
        counts = summarize(
            candidates, ["near_set"], contenders="count(DISTINCT org_id)"
        )
        with_counts = lookup(best_matches, counts, "near_set")
        return with_counts.select(
            "target_key", "best.org_id", "best.distance", "contenders"
        )


def prepare_matching(
    targets: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, AliasMatcher]:
    """Materialize the targets and index the catalog concurrently."""
    materialized, matcher = run_concurrently(
        lambda: materialize(targets), lambda: AliasMatcher(catalog)
    )
    return materialized, matcher


def find_mutual_matches(
    texts: DataFrame, budget: EditBudget = DEFAULT_BUDGET
) -> DataFrame:
    """Return (a, b, distance) for distinct texts ``a <= b`` within both of their edit budgets."""
    matches = find_fuzzy_matches(
        texts.toDF("target_key"), EditIndex.build(texts, budget.most), budget
    )
    return matches.toDF("a", "b", "distance").filter(
        f"a <= b AND distance <= {budget.edits('b')}"
    )


def length_band_sizes(
    targets: DataFrame, aliases: DataFrame, budget: EditBudget = DEFAULT_BUDGET
) -> DataFrame:
    """Return each target's edit budget and the number of candidate aliases in its length band.

    Aliases are pre-aggregated by length, so the candidate pairs are never generated.
    """
    length_counts = summarize(
        aliases, ["length(alias_text) AS size"], aliases="count(1)"
    )
    band_sql = f"explode(sequence(size - {budget.most}, size + {budget.most})) AS size"
    bands = summarize(
        length_counts.selectExpr(band_sql, "aliases"), ["size"], aliases="sum(aliases)"
    )
    target_lengths = targets.selectExpr("target_key", "length(target_key) AS size")
    return lookup(target_lengths, materialize_if_large(bands), "size").selectExpr(
        "target_key",
        f"{budget.stripped_length('target_key')} AS stripped_length",
        f"{budget.edits('target_key')} AS budget",
        "coalesce(aliases, 0) AS candidates",
    )
