"""End-to-end organization resolution: curated rules, fuzzy matching, then get-or-create by name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from almoner.functions.keywords import distinct_keywords, split_keywords
from almoner.operators.constraints import find_orphan_keys, require_no_violations
from almoner.operators.edit_distance import EditIndex
from almoner.operators.frames import run_concurrently, materialize, summarize
from almoner.operators.joins import join_with_auto_broadcast, lookup, mark_present
from almoner.organizations.catalog import aliases_of, get_or_create
from almoner.organizations.keyword_rules import merge_keywords
from almoner.organizations.matching import (
    DEFAULT_BUDGET,
    EditBudget,
    find_fuzzy_matches,
    nearest_organizations,
)
from almoner.organizations.remap_rules import remap_targets
from almoner.sources.store import Transaction
from almoner.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TargetResolution:
    """The original live catalog, the staged catalog, the aliases used, and the target map.

    Besides ``org_id`` and ``matched_by``, the target map records match provenance: the deciding
    ``rule_no`` with its ``rule_org_id``, and the edit ``distance`` to the nearest alias.
    """

    live_catalog: DataFrame
    catalog: DataFrame
    aliases: DataFrame
    target_map: DataFrame

    def write(
        self, staging: Transaction | Warehouse, catalog_name: str = "org_catalog"
    ) -> None:
        """Write the tables, and raise if a target is unmapped or a new name is not unique."""
        tables = {catalog_name: self.catalog, "aliases": self.aliases}
        staging.replace(**tables, target_map=self.target_map)
        catalog = staging[catalog_name]
        target_map = staging["target_map"]
        flagged_catalog = mark_present(
            catalog, "id", self.live_catalog.select("id"), "live"
        )
        name_counts = summarize(
            flagged_catalog, ["name"], bearers="count(1)", all_live="bool_and(live)"
        )
        require_no_violations(
            {
                "unmapped target": target_map.filter("org_id IS NULL"),
                "unknown organization": find_orphan_keys(
                    target_map, "org_id", catalog.select("id")
                ),
                "repeated name": name_counts.filter("bearers > 1 AND NOT all_live"),
            }
        )


def resolve_targets(
    targets: DataFrame,
    live_catalog: DataFrame,
    rules: DataFrame,
    budget: EditBudget = DEFAULT_BUDGET,
    protect_curated: bool = False,
    earlier_map: DataFrame | None = None,
    exact_spelling: bool = False,
) -> TargetResolution:
    """Map each target from ``collect_targets`` to an organization, using a catalog snapshot.

    A target maps to the organization of its latest remap rule. If it is ``in_use`` and has a fuzzy
    match, the nearest alias overrides the rule unless ``protect_curated`` is set. Each unmatched
    target gets an organization named after it; unmatched targets are not compared with each other.
    Targets in ``earlier_map`` keep their existing mapping. With ``exact_spelling``, a rule maps a
    target only if it matches the stored spelling; it still creates organizations and adds keywords.
    """
    if earlier_map is not None:
        targets = join_with_auto_broadcast(
            targets, earlier_map.select("target_key"), "target_key", "left_anti"
        )

    def run_fuzzy_search() -> tuple[DataFrame, DataFrame]:
        materialized_targets, index = run_concurrently(
            lambda: materialize(targets),
            lambda: EditIndex.build(
                _possible_aliases(live_catalog, rules), budget.most
            ),
        )
        return materialized_targets, find_fuzzy_matches(
            materialized_targets.filter("in_use"), index, budget
        )

    # The rules run many short jobs and the fuzzy search a few heavy ones, so they overlap well.
    (catalog, remaps, last_id), (targets, fuzzy_matches) = run_concurrently(
        lambda: apply_rules(live_catalog, rules), run_fuzzy_search
    )
    if exact_spelling:
        stored_spellings = targets.select("donation_target")
        remaps = lookup(remaps, stored_spellings, "donation_target", "left_semi")
    latest_remaps = latest_remap_per_target(remaps)
    aliases = aliases_of(catalog)
    nearest = nearest_organizations(fuzzy_matches, aliases)
    use_fuzzy_match = (
        f"distance IS NOT NULL AND (rule_no IS NULL OR NOT {protect_curated})"
    )
    provenance_columns = [
        "target_key",
        "donation_target",
        "donations",
        "rule_no",
        "rule_org_id",
        "distance",
    ]
    matched = join_with_auto_broadcast(
        join_with_auto_broadcast(targets, latest_remaps, "target_key"),
        nearest,
        "target_key",
    ).selectExpr(
        *provenance_columns,
        f"IF({use_fuzzy_match}, org_id, rule_org_id) AS org_id",
        f"""CASE WHEN {use_fuzzy_match} THEN 'fuzzy' WHEN rule_no IS NOT NULL THEN 'rule'
            ELSE 'own_name' END AS matched_by""",
    )
    target_map, new_orgs = get_or_create(matched, catalog, last_id)
    if earlier_map is not None:
        target_map = earlier_map.unionByName(target_map)
    return TargetResolution(
        live_catalog, catalog.unionByName(new_orgs), aliases, target_map
    )


def apply_rules(
    catalog: DataFrame, rules: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Apply keyword then remap rules; return the updated catalog, resolved remaps and last id."""
    merge_result = merge_keywords(catalog, rules)
    remap_result = remap_targets(
        materialize(merge_result.catalog), rules, merge_result.last_id
    )
    return materialize(remap_result.catalog), remap_result.rules, remap_result.last_id


def latest_remap_per_target(remaps: DataFrame) -> DataFrame:
    """Return the latest ``rule_no`` and its ``rule_org_id`` per target_key in resolved remaps."""
    aggregations = {"rule_no": "max(rule_no)", "rule_org_id": "max_by(org_id, rule_no)"}
    return summarize(remaps, ["lower(donation_target) AS target_key"], **aggregations)


def _possible_aliases(catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every string that could be an alias after the rules are applied."""
    keywords_expr = distinct_keywords(
        "array(remap_to, donation_target)", split_keywords("keywords")
    )
    rule_aliases = rules.selectExpr(f"explode({keywords_expr}) AS text").selectExpr(
        "lower(text)"
    )
    return aliases_of(catalog).select("alias_text").union(rule_aliases)
