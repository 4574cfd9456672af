"""The tables updated by person resolution, and the change set that each step produces."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from almoner.operators.frames import empty_frame, summarize
from almoner.operators.joins import join_with_auto_broadcast, lookup
from almoner.operators.merges import first_per_key, update_from
from almoner.operators.numbering import max_value

CROSSWALK_SCHEMA = (
    "entity_id BIGINT, person_id BIGINT, new_registration BOOLEAN, stage STRING"
)
CROSSWALK_COLUMNS = ["entity_id", "person_id", "new_registration", "stage"]
REGISTRATION_SOURCE = "import"


@dataclass(frozen=True)
class Changes:
    """The change set produced by one resolution step.

    ``links`` has the crosswalk columns plus step-specific columns. ``filed`` holds new address
    book rows, ``registered`` holds new registry rows with ids up to ``last_id``, and ``primaries``
    holds primary email updates as (id, email).
    """

    links: DataFrame
    filed: DataFrame
    last_id: int
    registered: DataFrame | None = None
    primaries: DataFrame | None = None


@dataclass(frozen=True)
class PeopleState:
    """The registry, the address book, the crosswalk, and the highest assigned person id."""

    registry: DataFrame
    addresses: DataFrame
    person_map: DataFrame
    last_id: int

    @classmethod
    def start(
        cls, registry: DataFrame, addresses: DataFrame, last_id: int | None = None
    ) -> "PeopleState":
        """Create the initial state from the live tables, with an empty crosswalk."""
        if last_id is None:
            last_id = max_value(known_person_ids(registry, addresses))
        return cls(
            registry,
            addresses,
            empty_frame(registry.sparkSession, CROSSWALK_SCHEMA),
            last_id,
        )

    def after(self, changes: Changes) -> "PeopleState":
        registry = self.registry
        if changes.registered is not None:
            registry = registry.unionByName(changes.registered)
        if changes.primaries is not None:
            registry = update_from(registry, changes.primaries, "id")
        return PeopleState(
            registry,
            self.addresses.unionByName(changes.filed),
            self.person_map.unionByName(changes.links.select(CROSSWALK_COLUMNS)),
            changes.last_id,
        )

    def unmapped(self, donors: DataFrame) -> DataFrame:
        """Return the donors that have no crosswalk row yet."""
        return join_with_auto_broadcast(
            donors, self.person_map.selectExpr("entity_id AS id"), "id", "left_anti"
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            "registry": self.registry,
            "addresses": self.addresses,
            "person_map": self.person_map,
        }


def known_person_ids(registry: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return all person ids in use, including those of orphaned addresses with no registry row."""
    return registry.select("id").union(addresses.select("person_id"))


def address_owners(addresses: DataFrame) -> DataFrame:
    """Return (email_key, person_id) with the lowest person id for each email, ignoring case."""
    return summarize(
        addresses, ["lower(email) AS email_key"], person_id="min(person_id)"
    )


def email_holders(donors: DataFrame) -> DataFrame:
    """Return (email_key, holders, entity_id): the donor count and lowest donor id per email."""
    return summarize(donors, ["email_key"], holders="count(1)", entity_id="min(id)")


def registry_rows(people: DataFrame) -> DataFrame:
    """Build new registry rows from (person_id, email, first_name, last_name)."""
    return people.selectExpr(
        "person_id AS id",
        "email",
        "first_name",
        "last_name",
        "CAST(NULL AS DATE) AS birth_date",
        f"'{REGISTRATION_SOURCE}' AS source",
    )


def lookup_people_by_email(
    people: DataFrame, addresses: DataFrame, registry: DataFrame
) -> DataFrame:
    """Look up the registry person for each non-null email, with the match type in ``found_by``."""
    registered_addresses = lookup(
        addresses.selectExpr("lower(email) AS email_key", "person_id"),
        registry.selectExpr("id AS person_id", "email AS primary_email"),
        "person_id",
        "inner",
    )
    email_keys = people.filter("email IS NOT NULL").selectExpr(
        "id", "lower(email) AS email_key"
    )
    found_by_expr = """CASE WHEN person_id IS NULL THEN 'none'
        WHEN lower(primary_email) = email_key THEN 'primary' ELSE 'secondary' END"""
    owners = first_per_key(registered_addresses, ["email_key"], ["person_id"])
    return lookup(email_keys, owners, "email_key").selectExpr(
        "id AS entity_id", "person_id", "primary_email", f"{found_by_expr} AS found_by"
    )
