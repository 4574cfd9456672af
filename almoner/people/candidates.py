"""Merge candidates: pairs of a donor and a registry person that curators confirm or reject."""

from pyspark.sql import DataFrame

from almoner.operators.frames import run_concurrently, materialize
from almoner.operators.joins import (
    join_with_auto_broadcast,
    lookup,
    mark_present,
    materialize_if_large,
    tiled_join,
)
from almoner.operators.merges import rows_to_insert, flag_duplicates
from almoner.people.state import Changes, PeopleState, email_holders
from almoner.staging.cleansing import add_name_keys


def classify_candidates(
    candidates: DataFrame, donors: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return (rule_no, email, person_id, entity_id, outcome) for each candidate.

    ``entity_id`` is the lowest donor id with the candidate's email. The outcome is 'skipped',
    'no_donor', 'no_person', 'already_mapped' or 'linked'.
    """
    rules = candidates.selectExpr(
        "rule_no", "email", "person_id", "skip", "lower(email) AS email_key"
    )
    with_donor = lookup(rules, email_holders(donors), "email_key")
    reject_reason_expr = """CASE WHEN skip THEN 'skipped' WHEN entity_id IS NULL THEN 'no_donor'
        WHEN NOT registered THEN 'no_person' END AS obstacle"""
    columns = ["rule_no", "email", "person_id", "entity_id"]
    validated = mark_present(
        with_donor, "person_id", registry.select("id"), "registered", rules
    )
    validated = materialize(validated.selectExpr(*columns, reject_reason_expr))
    return flag_duplicates(
        validated, "entity_id", "rule_no", among="obstacle IS NULL"
    ).selectExpr(
        *columns,
        "coalesce(obstacle, IF(repeated, 'already_mapped', 'linked')) AS outcome",
    )


def confirmed_links(classified: DataFrame) -> DataFrame:
    """Return the linked candidates as crosswalk rows."""
    return classified.filter("outcome = 'linked'").selectExpr(
        "entity_id", "person_id", "false AS new_registration", "'merge' AS stage"
    )


def new_addresses(classified: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return (email, person_id, rule_no) for confirmed emails missing from the address book.

    Candidates that share an email resolve to the same donor, so the linked one is the first.
    """
    confirmed = classified.filter("outcome = 'linked'").select(
        "email", "person_id", "rule_no"
    )
    return rows_to_insert(addresses, confirmed, "lower(email)", ["rule_no"])


def apply_candidates(classified: DataFrame, state: PeopleState) -> Changes:
    """Link confirmed donors who are still unmapped. New emails are added for mapped donors too."""
    links = join_with_auto_broadcast(
        confirmed_links(classified),
        state.person_map.select("entity_id"),
        "entity_id",
        "left_anti",
    )
    added_addresses = materialize(
        new_addresses(classified, state.addresses).drop("rule_no")
    )
    return Changes(links, added_addresses, state.last_id)


def propose_candidates(
    donors: DataFrame, registry: DataFrame, addresses: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Pair each donor whose email is not in the address book with same-named registry people.

    Besides the review sheet's columns, each pair has entity_id, ``same_birth_date`` and a
    ``reviewed`` flag for pairs that curators have already seen.
    """
    known_emails = addresses.selectExpr("lower(email) AS email_key")
    unmatched_donors = add_name_keys(
        lookup(donors, known_emails, "email_key", "left_anti")
    )
    name_keys = ["first_key", "last_key"]
    detail_columns = ["first_name", "last_name", "email", "birth_date"]
    unmatched_donors = materialize(
        unmatched_donors.selectExpr(
            *name_keys, "id AS entity_id", "email_key", *detail_columns
        )
    )
    people = add_name_keys(registry).selectExpr(
        *name_keys,
        *(f"{column} AS person_{column}" for column in ["id", *detail_columns]),
    )
    # Resolve reviews to id pairs first. The pairs are unique, so joining on them avoids skew.
    reviews = candidates.selectExpr("lower(email) AS email_key", "person_id").distinct()
    reviews = lookup(
        reviews, people.select("person_id", *name_keys), "person_id", "inner"
    )
    pairs, reviewed_pairs = run_concurrently(
        lambda: tiled_join(unmatched_donors, people, name_keys),
        lambda: tiled_join(unmatched_donors, reviews, ["email_key", *name_keys]),
    )
    reviewed_pairs = materialize_if_large(
        reviewed_pairs.selectExpr("entity_id", "person_id", "true AS seen")
    )
    return join_with_auto_broadcast(
        pairs, reviewed_pairs, ["entity_id", "person_id"]
    ).selectExpr(
        "entity_id",
        "person_id",
        *(
            f"{prefix}{column}"
            for prefix in ("", "person_")
            for column in detail_columns[:3]
        ),
        "birth_date = person_birth_date AS same_birth_date",
        "seen IS NOT NULL AS reviewed",
    )
