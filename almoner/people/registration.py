"""Match donors to registry people by email and register the unmatched donors."""

from pyspark.sql import DataFrame

from almoner.operators.frames import materialize
from almoner.operators.joins import lookup
from almoner.operators.merges import first_per_key
from almoner.operators.numbering import number_rows
from almoner.people.state import Changes, PeopleState, address_owners, registry_rows


def find_or_register(donors: DataFrame, state: PeopleState) -> Changes:
    """Map each donor to the lowest person id for their email, registering one person per new email.

    The donor with the lowest id is registered, and other donors with that email map to the same
    person. Links also include ``email_key`` and either ``registry_id`` (an existing person) or
    ``registered_by`` (the donor the new person was created from).
    """
    donor_details = donors.select("id", "email_key", "email", "first_name", "last_name")
    with_owners = materialize(
        lookup(donor_details, address_owners(state.addresses), "email_key")
    )
    unmatched = with_owners.filter("person_id IS NULL").drop("person_id")
    registrations, last_id = number_rows(
        first_per_key(unmatched, ["email_key"], ["id"]),
        ["id"],
        "person_id",
        after=state.last_id,
    )
    new_people = registrations.selectExpr(
        "email_key", "person_id AS new_id", "id AS registered_by"
    )
    links = lookup(with_owners, new_people, "email_key").selectExpr(
        "id AS entity_id",
        "coalesce(person_id, new_id) AS person_id",
        "id <=> registered_by AS new_registration",
        "'email' AS stage",
        "email_key",
        "person_id AS registry_id",
        "registered_by",
    )
    return Changes(
        links,
        registrations.select("email", "person_id"),
        last_id,
        registry_rows(registrations),
    )
