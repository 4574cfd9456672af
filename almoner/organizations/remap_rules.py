"""Remap rules: curated mappings from a target to an organization.

A rule *looks up* its remap_to by name, then by keyword, and otherwise creates an organization. A
rule that finds a match *appends* its target to that organization's keywords for later lookups.

Instead of applying rules sequentially, the lookups and appends of each keyword are modelled as
ordered events in a dependency graph. Every event depends on the previous one, and an append also
depends on its own rule's lookup. A lookup resolves to the lowest organization among its ancestors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.functions.keywords import distinct_keywords
from almoner.operators.frames import (
    run_concurrently,
    materialize,
    materialize_with,
    summarize,
)
from almoner.operators.graphs import min_ancestor_label
from almoner.operators.joins import join_with_auto_broadcast, lookup, mark_present
from almoner.operators.numbering import number_rows, with_previous
from almoner.organizations.catalog import (
    build_catalog_rows,
    find_organizations,
    last_org_id,
)

# Longer targets tend to be sentences or lists, which would make poor keywords.
MAX_KEYWORD_LENGTH = 19
LEARNED_KEYWORD_SQL = (
    f"IF(length(donation_target) <= {MAX_KEYWORD_LENGTH}, donation_target, NULL)"
)


@dataclass(frozen=True)
class RemapResult:
    """The updated catalog, and the rules with their resolved ``org_id`` and ``found_by``."""

    catalog: DataFrame
    rules: DataFrame
    last_id: int


def lookup_remap_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rules that have a remap_to, with their matches in the current catalog."""
    remap_rules = rules.filter("remap_to <> ''").selectExpr(
        "rule_no", "donation_target", "remap_to", "lower(remap_to) AS name_key"
    )
    return find_organizations(remap_rules, catalog)


def remap_targets(
    catalog: DataFrame, rules: DataFrame, last_id: int | None = None
) -> RemapResult:
    """Resolve remap rules as if sequentially, creating organizations and appending keywords."""
    assigned, last_id = run_concurrently(
        lambda: _assign_rule_orgs(lookup_remap_rules(rules, catalog)),
        lambda: last_org_id(catalog, last_id),
    )
    orgs_to_create = assigned.filter("found_by = 'created'").selectExpr(
        "org", "rule_no", "remap_to AS name"
    )
    new_orgs, last_id = number_rows(orgs_to_create, ["rule_no"], "id", last_id)
    resolved = lookup(assigned, new_orgs.select("org", "id"), "org").selectExpr(
        "rule_no",
        "donation_target",
        "remap_to",
        "coalesce(id, org.number) AS org_id",
        "found_by",
    )
    catalog = catalog.unionByName(build_catalog_rows(new_orgs))
    updated_catalog = append_rule_keywords(
        catalog, resolved.filter("found_by <> 'created'")
    )
    return RemapResult(updated_catalog.drop("hits"), resolved, last_id)


def append_rule_keywords(catalog: DataFrame, matched_rules: DataFrame) -> DataFrame:
    """Append keywords from the rules that matched an ``org_id``, and add their count as ``hits``.

    Each rule adds its remap_to, lowercases the list, and then appends its target unchanged. Only
    the last rule's target keeps its case, so all rules can be applied in a single aggregation.
    """
    matched_rules = matched_rules.selectExpr(
        "org_id AS id", "rule_no", "remap_to", f"{LEARNED_KEYWORD_SQL} AS lesson"
    )
    last_rules = summarize(matched_rules, ["id"], last_rule_no="max(rule_no)")
    additions = summarize(
        lookup(matched_rules, last_rules, "id"),
        ["id"],
        hits="count(1)",
        asked="collect_set(lower(remap_to))",
        lessons="collect_set(IF(rule_no < last_rule_no, lower(lesson), NULL))",
        last_lesson="collect_set(IF(rule_no = last_rule_no, lesson, NULL))",
    )
    lowercased_sql = distinct_keywords(
        "transform(keywords, keyword -> lower(keyword))", "asked", "lessons"
    )
    merged_keywords = expr(
        f"IF(hits IS NULL, keywords, concat({lowercased_sql}, last_lesson))"
    )
    updated_catalog = join_with_auto_broadcast(catalog, additions, "id").withColumn(
        "keywords", merged_keywords
    )
    return updated_catalog.select(*catalog.columns, "hits")


def _provisional_org_key(is_new: bool, number: str) -> str:
    """Build SQL for a provisional key: the live id, or the number of the creating rule.

    The keys sort in the same order as the ids that are assigned later.
    """
    return f"named_struct('is_new', {is_new}, 'number', {number})"


def _assign_rule_orgs(remap_rules: DataFrame) -> DataFrame:
    """Add each rule's ``org`` and ``found_by``."""
    first_rules = summarize(remap_rules, ["name_key"], first_rule_no="min(rule_no)")
    # A repeated lookup always matches, falling back to the organization the first one created.
    known_org_sql = f"""CASE WHEN coalesce(name_id, keyword_id) IS NOT NULL
            THEN {_provisional_org_key(False, "coalesce(name_id, keyword_id)")}
        WHEN rule_no > first_rule_no THEN {_provisional_org_key(True, "first_rule_no")} END"""
    rules = materialize(
        lookup(remap_rules, first_rules, "name_key").selectExpr(
            "*",
            f"lower({LEARNED_KEYWORD_SQL}) AS lesson",
            f"{known_org_sql} AS known",
            "name_id IS NOT NULL AS named",
        )
    )
    # Whether a rule matches does not depend on which organization it matches, so one pass finds the
    # names to create. Later rules match those by name, regardless of appended keywords. If the pass
    # misassigned such a rule and it appended a keyword, run a second pass with those names known.
    resolved, misassigned_count = _resolve_rules(rules)
    if misassigned_count:
        corrected = resolved.withColumn("named", expr("named OR name_is_created"))
        resolved, _ = _resolve_rules(corrected.select(rules.columns))
    return resolved


def _resolve_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Resolve the rules, and count those that propagated a wrong organization to later rules."""
    with_org = _with_lowest_matching_org(rules)
    created_names = with_org.filter("org IS NULL").select("name_key")
    new_org_sql = _provisional_org_key(True, "first_rule_no")
    resolved, metrics = materialize_with(
        mark_present(with_org, "name_key", created_names, "name_is_created").selectExpr(
            *rules.columns,
            "name_is_created",
            f"name_is_created AND org <> {new_org_sql} AS misled",
            f"IF(name_is_created, {new_org_sql}, org) AS org",
            """CASE WHEN org IS NULL THEN 'created' WHEN named OR name_is_created THEN 'name'
                ELSE 'keyword' END AS found_by""",
        ),
        misleading="count_if(misled AND lesson IS NOT NULL)",
    )
    return resolved, metrics["misleading"]


def _with_lowest_matching_org(rules: DataFrame) -> DataFrame:
    """Add ``org``: the ``known`` match, or a lower one via keywords appended by earlier rules."""

    def build_event_sql(is_append: bool) -> str:
        return f"named_struct('rule_no', rule_no, 'teaches', {is_append})"

    lookup_events = rules.filter("NOT named").selectExpr(
        "name_key AS keyword",
        f"{build_event_sql(False)} AS node",
        "known AS label",
        "NULL AS source",
    )
    append_events = rules.filter("lesson IS NOT NULL").selectExpr(
        "lesson",
        build_event_sql(True),
        "known",
        f"IF(named, NULL, {build_event_sql(False)})",
    )
    events = lookup_events.union(append_events)
    keywords_read_after_append = summarize(
        events,
        ["keyword"],
        first_taught="min(IF(node.teaches, node.rule_no, NULL))",
        last_asked="max(IF(node.teaches, NULL, node.rule_no))",
    ).filter("first_taught < last_asked")
    events = lookup(events, keywords_read_after_append, "keyword", "left_semi")
    graph = with_previous(events, "keyword", "node", "previous").selectExpr(
        "node",
        "explode_outer(array_compact(array(previous, source))) AS parent",
        "label",
    )
    lookup_results = (
        min_ancestor_label(graph)
        .filter("NOT node.teaches")
        .selectExpr("node.rule_no", "label")
    )
    return join_with_auto_broadcast(rules, lookup_results, "rule_no").selectExpr(
        *rules.columns, "coalesce(label, known) AS org"
    )
