"""Email remap rules, which map a donor's old email address to a preferred one.

Rules apply in order, and each sees the addresses inserted by earlier rules. This does not require
iterating over the rules. A new email is inserted by the first rule that references it. That rule
has only one other email, so it depends on at most one earlier rule. The inserting rules therefore
form a forest, in which each root determines the owner of every email in its tree.
"""

from pyspark.sql import DataFrame

from almoner.operators.frames import run_concurrently, materialize, summarize
from almoner.operators.graphs import follow_pointers
from almoner.operators.joins import join_with_auto_broadcast, lookup
from almoner.operators.merges import first_per_key, flag_duplicates
from almoner.operators.numbering import number_rows
from almoner.people.state import (
    Changes,
    PeopleState,
    address_owners,
    email_holders,
    registry_rows,
)

_HAS_BOTH_EMAILS = "old_email IS NOT NULL AND preferred_email IS NOT NULL"


def validate_remaps(
    remaps: DataFrame, donors: DataFrame, exact_spelling: bool = False
) -> DataFrame:
    """Add each rule's donor count (``matches``), lowest donor id (``entity_id``) and ``verdict``.

    The verdict is 'incomplete', 'no_person', 'mapped_twice' or 'ok'. It does not depend on the
    effects of earlier rules, so it can be computed before any are applied. With
    ``exact_spelling``, rule emails are matched to donor emails case-sensitively.
    """

    def key_exprs(sql_function: str) -> list[str]:
        return [
            f"{sql_function}({side}_email) AS {side}_key"
            for side in ("old", "preferred")
        ]

    if exact_spelling:
        donors = donors.selectExpr("id", "email AS email_key")
    rules = remaps.selectExpr("*", *key_exprs("" if exact_spelling else "lower"))
    with_matches = _with_both_emails(rules, email_holders(donors)).selectExpr(
        *remaps.columns,
        *key_exprs("lower"),
        """coalesce(old.holders, 0) + IF(old_key = preferred_key, 0, coalesce(preferred.holders, 0))
            AS matches""",
        "least(old.entity_id, preferred.entity_id) AS entity_id",
    )
    verdict_expr = f"""CASE WHEN NOT ({_HAS_BOTH_EMAILS}) THEN 'incomplete'
        WHEN entity_id IS NULL THEN 'no_person' WHEN repeated THEN 'mapped_twice' ELSE 'ok' END"""
    flagged = flag_duplicates(
        materialize(with_matches), "entity_id", "rule_no", among=_HAS_BOTH_EMAILS
    )
    return flagged.selectExpr(*with_matches.columns, f"{verdict_expr} AS verdict")


def apply_remaps(
    validated_remaps: DataFrame, donors: DataFrame, state: PeopleState
) -> Changes:
    """Apply the rules whose verdict is 'ok'.

    Each rule resolves to the lowest person id that owns either email, or to a newly registered
    person. Both emails are added to the address book if missing, and the preferred one becomes
    primary. People are never merged. Links also include ``rule_no`` and, for new people,
    ``registered_by`` (the rule that registered them).
    """
    rules = validated_remaps.filter("verdict = 'ok'").drop("matches", "verdict")
    rules = materialize(
        _with_both_emails(rules, address_owners(state.addresses)).selectExpr(
            *rules.columns,
            "old.person_id AS old_owner",
            "preferred.person_id AS preferred_owner",
        )
    )
    inserts = materialize(_plan_address_inserts(rules))
    roots = (
        inserts.filter("follows IS NULL")
        .selectExpr("rule_no", "other_owner")
        .distinct()
    )
    registrations = rules.join(
        roots.filter("other_owner IS NULL"), "rule_no", "left_semi"
    )
    pointers = inserts.filter("follows IS NOT NULL").selectExpr(
        "rule_no AS node", "follows AS next"
    )
    (registrations, last_id), rule_roots = run_concurrently(
        lambda: number_rows(
            registrations, ["rule_no"], "person_id", after=state.last_id
        ),
        lambda: follow_pointers(pointers).selectExpr("node AS rule_no", "root"),
    )
    root_owners = registrations.selectExpr(
        "rule_no AS root", "person_id", "rule_no AS registered_by"
    )
    root_owners = root_owners.union(roots.dropna().selectExpr("*", "NULL"))
    with_roots = join_with_auto_broadcast(inserts, rule_roots, "rule_no").selectExpr(
        "email_key", "email", "coalesce(root, rule_no) AS root"
    )
    new_addresses = materialize(lookup(with_roots, root_owners, "root").drop("root"))
    links = materialize(_assign_rule_owners(rules, new_addresses))
    donor_names = donors.selectExpr("id AS entity_id", "first_name", "last_name")
    registrations = registrations.selectExpr(
        "entity_id", "person_id", "preferred_email AS email"
    )
    return Changes(
        links,
        new_addresses.select("email", "person_id"),
        last_id,
        registered=registry_rows(
            join_with_auto_broadcast(donor_names, registrations, "entity_id", "inner")
        ),
        primaries=summarize(
            links, ["person_id AS id"], email="max_by(preferred_email, rule_no)"
        ),
    )


def resolve_remap_chains(remaps: DataFrame) -> DataFrame:
    """Follow the latest remaps and return each old email's final email, hop count and cycle flag."""
    latest_remaps = summarize(
        remaps.filter(_HAS_BOTH_EMAILS),
        ["lower(old_email) AS node"],
        next="max_by(lower(preferred_email), rule_no)",
    )
    self_loops = latest_remaps.filter("node = next").selectExpr("node", "next", "0")
    return (
        follow_pointers(latest_remaps.filter("node <> next"))
        .union(self_loops)
        .selectExpr(
            "node AS email_key",
            "root AS final_email",
            "CAST(hops AS INT) AS hops",
            "root IS NULL AS cyclic",
        )
    )


def _with_both_emails(rules: DataFrame, email_lookup: DataFrame) -> DataFrame:
    """Look up both emails by ``email_key``, adding the rows as ``old`` and ``preferred`` structs."""
    enriched = rules
    for side in ("old", "preferred"):
        side_lookup = email_lookup.selectExpr(
            f"email_key AS {side}_key", f"struct(*) AS {side}"
        )
        enriched = lookup(enriched, side_lookup, f"{side}_key", keys_like=rules)
    return enriched


def _plan_address_inserts(rules: DataFrame) -> DataFrame:
    """For each new email, return the rule that inserts it and the status of that rule's other email.

    The other email already has an owner (``other_owner``), was inserted by an earlier rule
    (``follows``), or is also new.
    """
    rule_emails = rules.selectExpr(
        "rule_no",
        """stack(2, 1, preferred_key, preferred_email, preferred_owner, old_key, old_owner,
                    2, old_key, old_email, old_owner, preferred_key, preferred_owner)
            AS (choice, email_key, email, owner, other_key, other_owner)""",
    )
    first_occurrences = first_per_key(
        rule_emails.filter("owner IS NULL"), ["email_key"], ["rule_no", "choice"]
    )
    other_rules = first_occurrences.selectExpr(
        "email_key AS other_key", "rule_no AS other_rule"
    )
    follows_expr = "IF(other_rule < rule_no, other_rule, NULL) AS follows"
    return lookup(first_occurrences, other_rules, "other_key").selectExpr(
        "email_key", "email", "rule_no", "other_owner", follows_expr
    )


def _assign_rule_owners(rules: DataFrame, new_addresses: DataFrame) -> DataFrame:
    """Assign each rule the lower person id among the final owners of its two emails."""
    owner_exprs = (
        f"struct(coalesce({side}_owner, {side}.person_id) AS id, {side}.registered_by)"
        for side in ("old", "preferred")
    )
    with_owner = _with_both_emails(rules, new_addresses).selectExpr(
        "*", f"least({', '.join(owner_exprs)}) AS person"
    )
    return with_owner.selectExpr(
        "entity_id",
        "person.id AS person_id",
        "person.registered_by <=> rule_no AS new_registration",
        "'remap' AS stage",
        "rule_no",
        "person.registered_by",
        "preferred_email",
    )
