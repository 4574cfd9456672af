"""Detect email-based identity conflicts that the migration would otherwise resolve silently."""

from pyspark.sql import DataFrame

from almoner.operators.frames import materialize, summarize
from almoner.operators.graphs import connected_components
from almoner.operators.joins import lookup, materialize_if_large


def find_shared_emails(donors: DataFrame) -> DataFrame:
    """Count the distinct last names and birth dates for each email shared by multiple donors."""
    shared_emails = (
        summarize(donors, ["email_key"], n="count(1)").filter("n > 1").drop("n")
    )
    groups = summarize(
        lookup(donors, materialize_if_large(shared_emails), "email_key", "left_semi"),
        ["email_key"],
        donors="count(1)",
        first_id="min(id)",
        last_names="count(DISTINCT nullif(lower(last_name), ''))",
        birth_dates="count(DISTINCT birth_date)",
    )
    return groups.selectExpr("*", "last_names > 1 OR birth_dates > 1 AS conflicting")


def email_claims(addresses: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union confirmed candidates and the address book into (email_key, person_id, rule_no).

    Address book rows have a null ``rule_no``.
    """
    confirmed = candidates.filter(
        "skip IS NOT TRUE AND email IS NOT NULL AND person_id IS NOT NULL"
    )
    candidate_claims = confirmed.selectExpr(
        "lower(email) AS email_key", "person_id", "rule_no"
    )
    return candidate_claims.union(
        addresses.selectExpr("lower(email)", "person_id", "NULL")
    )


def find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return emails claimed for multiple people, with the current owner and first claiming rule."""
    return summarize(
        claims,
        ["email_key"],
        people="count(DISTINCT person_id)",
        owner_id="min(IF(rule_no IS NULL, person_id, NULL))",
        first_rule_no="min(rule_no)",
        first_person_id="min_by(person_id, rule_no)",
    ).filter("people > 1")


def cluster_emails(claims: DataFrame, remaps: DataFrame) -> DataFrame:
    """Return each email with its cluster's minimum email and its counts of emails and people.

    Most emails link to a single person and nothing else, so the graph is contracted first: each
    email is replaced by its lowest person id, if it has one, and only edges between different
    nodes enter the connected components search. The graph then scales with the number of rules
    rather than with the address book.
    """
    claims = claims.filter("email_key <> ''").drop("rule_no")
    remap_pairs = remaps.filter("old_email <> '' AND preferred_email <> ''").selectExpr(
        "lower(old_email) AS old_key", "lower(preferred_email) AS preferred_key"
    )
    all_emails = claims.union(
        remap_pairs.selectExpr("explode(array(old_key, preferred_key))", "NULL")
    )
    owners = summarize(
        all_emails, ["email_key"], lowest="min(person_id)", highest="max(person_id)"
    )
    node_expr = (
        f"coalesce({_person_node('lowest')}, concat('email ', email_key)) AS node"
    )
    email_nodes = materialize(
        owners.selectExpr("email_key", node_expr, "lowest < highest AS contested")
    )

    conflicting_claims = lookup(
        claims,
        materialize_if_large(email_nodes.filter("contested")),
        "email_key",
        "inner",
    )
    email_nodes = email_nodes.drop("contested")
    remap_edges = lookup(remap_pairs, email_nodes.toDF("old_key", "a"), "old_key")
    remap_edges = lookup(
        remap_edges,
        email_nodes.toDF("preferred_key", "b"),
        "preferred_key",
        keys_like=remap_pairs,
    )
    components = connected_components(
        remap_edges.select("a", "b").union(
            conflicting_claims.selectExpr("node", _person_node("person_id"))
        )
    )
    email_components = lookup(email_nodes, components, "node").selectExpr(
        "email_key", "coalesce(component, node) AS component"
    )
    members = email_components.selectExpr("*", "false AS merged_person").union(
        components.selectExpr("NULL", "component", _is_person_node("node"))
    )
    clusters = summarize(
        members,
        ["component"],
        cluster_key="min(email_key)",
        emails="count(email_key)",
        people=f"count_if(merged_person) + CAST({_is_person_node('component')} AS INT)",
    )
    return lookup(email_components, clusters, "component").drop("component")


def _person_node(person_id: str) -> str:
    return f"concat('person ', {person_id})"


def _is_person_node(node: str) -> str:
    return f"startswith({node}, 'person ')"
