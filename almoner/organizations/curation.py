"""Curation reports: unmatched targets, likely duplicates and candidate matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from almoner.operators.frames import materialize, summarize
from almoner.operators.graphs import connected_components
from almoner.operators.joins import join_with_auto_broadcast, lookup, tiled_join
from almoner.operators.numbering import number_rows
from almoner.operators.phrase_search import find_phrases
from almoner.operators.trigram_similarity import find_similar_texts
from almoner.organizations.matching import find_mutual_matches, prepare_matching
from almoner.organizations.remap_rules import MAX_KEYWORD_LENGTH
from almoner.organizations.targets import collect_targets


def find_unmatched_targets(targets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the targets that have no alias within their edit budget."""
    targets, matcher = prepare_matching(targets, catalog)
    matched = matcher.near_aliases(targets).select("target_key")
    return join_with_auto_broadcast(targets, matched, "target_key", "left_anti")


def build_worklist(
    donations: DataFrame, catalog: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the targets with no matching alias or remap rule, ranked by donation count."""
    remapped_keys = rules.filter("remap_to <> ''").selectExpr(
        "lower(donation_target) AS target_key"
    )
    donor_counts = summarize(
        donations.filter("target <> ''"),
        ["lower(target) AS target_key"],
        donors="count(DISTINCT contact_id)",
    )
    unmatched = find_unmatched_targets(
        collect_targets(donations).drop("spellings"), catalog
    )
    unresolved = join_with_auto_broadcast(
        unmatched, remapped_keys.distinct(), "target_key", "left_anti"
    )
    priority_order = [desc("donations"), "target_key"]
    return number_rows(
        unresolved.join(donor_counts, "target_key"), priority_order, "priority"
    ).rows


def cluster_spellings(targets: DataFrame) -> DataFrame:
    """Cluster (target_key, donations) rows into connected components of fuzzy matches.

    Each target gets its cluster's most used member as ``cluster_key``, size and donation count.
    """
    targets = materialize(targets)
    components = connected_components(find_mutual_matches(targets.select("target_key")))
    members = join_with_auto_broadcast(
        targets, components.toDF("target_key", "component"), "target_key"
    ).selectExpr(
        "target_key", "donations", "coalesce(component, target_key) AS component"
    )
    clusters = summarize(
        members,
        ["component"],
        cluster_key="min(struct(-donations, target_key)).target_key",
        members="count(1)",
        donations="sum(donations)",
    )
    return lookup(members.drop("donations"), clusters, "component").drop("component")


def find_near_duplicates(catalog: DataFrame) -> DataFrame:
    """Return the organization pairs whose lowercased names are within both edit budgets."""
    org_names = catalog.selectExpr("lower(name) AS text", "struct(id, name) AS org")
    name_pairs = find_mutual_matches(materialize(org_names.select("text").distinct()))
    with_first_org = materialize(
        tiled_join(org_names.toDF("a", "one"), name_pairs, ["a"])
    )
    return (
        tiled_join(with_first_org, org_names.toDF("b", "other"), ["b"])
        .filter("a < b OR one.id < other.id")
        .selectExpr(
            "least(one, other) AS low", "greatest(one, other) AS high", "distance"
        )
        .selectExpr(
            "low.id AS left_id",
            "high.id AS right_id",
            "low.name AS left_name",
            "high.name AS right_name",
            "distance",
        )
    )


def find_shared_aliases(aliases: DataFrame, targets: DataFrame) -> DataFrame:
    """Count organizations and exact-match donations for each alias that organizations share."""
    shared_aliases = summarize(
        aliases.filter("alias_text <> ''"),
        ["alias_text"],
        organizations="count(1)",
        named="count_if(is_name)",
        lowest_id="min(org_id)",
    ).filter("organizations > 1")
    donation_counts = targets.selectExpr("target_key AS alias_text", "donations")
    return shared_aliases.join(donation_counts, "alias_text", "left").fillna(
        {"donations": 0}
    )


def find_mentioned_organizations(targets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (target_key, org_id, starts_at) for names inside targets too long to be keywords."""
    long_targets = targets.select("target_key").filter(
        f"length(target_key) > {MAX_KEYWORD_LENGTH}"
    )
    org_names = catalog.selectExpr("lower(name) AS phrase", "id AS org_id")
    mentions = find_phrases(long_targets, org_names.select("phrase")).filter(
        "text <> phrase"
    )
    matches = tiled_join(materialize(mentions), org_names, ["phrase"])
    return matches.selectExpr("text AS target_key", "org_id", "starts_at")


def find_similar_names(
    targets: DataFrame, catalog: DataFrame, threshold: float
) -> DataFrame:
    """Return (target_key, org_id, similarity) for inexact name matches by trigram similarity."""
    org_names = catalog.selectExpr("lower(name) AS entry", "id AS org_id")
    similar_pairs = find_similar_texts(
        targets.select("target_key"), org_names.select("entry"), threshold
    )
    matches = tiled_join(
        materialize(similar_pairs.filter("probe <> entry")), org_names, ["entry"]
    )
    return matches.selectExpr("probe AS target_key", "org_id", "similarity")
