"""End-to-end person resolution: email remaps, then confirmed merges, then email matching."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.operators.constraints import require_no_violations
from almoner.operators.frames import (
    run_concurrently,
    materialize,
    observe_metrics,
    summarize,
)
from almoner.operators.joins import join_with_auto_broadcast, lookup, mark_present
from almoner.operators.merges import find_unmatched_keys, update_from
from almoner.people.candidates import apply_candidates, classify_candidates
from almoner.people.registration import find_or_register
from almoner.people.remaps import apply_remaps, validate_remaps
from almoner.people.state import CROSSWALK_COLUMNS, PeopleState
from almoner.sources.store import Transaction
from almoner.sources.warehouse import Warehouse


@dataclass(frozen=True)
class PeopleResolution:
    """The updated live tables, with each person's final ``primary_email`` in the crosswalk."""

    donor_ids: DataFrame
    state: PeopleState
    unapplied_rules: DataFrame

    def write(self, live: Transaction | Warehouse) -> None:
        """Write the tables, and raise if the crosswalk ids do not exactly match the donor ids."""
        person_map, metrics = observe_metrics(
            self.state.person_map,
            donors="count(1)",
            left_unmapped_by_rules="count_if(stage = 'email')",
            registered="count_if(new_registration)",
        )
        tables = {**self.state.tables(), "person_map": person_map}
        live.replace(**tables, unapplied_rules=self.unapplied_rules)
        require_no_violations(
            {
                "unreconciled donor": find_unreconciled_ids(
                    self.donor_ids, live["person_map"]
                )
            }
        )
        live.report("people", **metrics.get)


def resolve_people(
    donors: DataFrame,
    remaps: DataFrame,
    candidates: DataFrame,
    registry: DataFrame,
    addresses: DataFrame,
    keep_known_birth_dates: bool = False,
    earlier_map: DataFrame | None = None,
    exact_spelling: bool = False,
) -> PeopleResolution:
    """Link every donor to a registry person, and copy the donors' birth dates to the registry.

    Donors in ``earlier_map`` are treated as already mapped and keep their person id, whether or not
    they reappear in ``donors``. ``exact_spelling`` only affects which donor a remap matches.
    """
    donors = materialize(
        donors.select(
            "id", "email_key", "email", "first_name", "last_name", "birth_date"
        )
    )
    state, remaps, candidates = run_concurrently(
        lambda: PeopleState.start(registry, addresses),
        lambda: validate_remaps(remaps, donors, exact_spelling),
        lambda: classify_candidates(candidates, donors, registry),
    )
    if earlier_map is not None:
        state = replace(state, person_map=earlier_map.select(CROSSWALK_COLUMNS))
        remaps = _flag_already_mapped(remaps, earlier_map)
    donor_ids = donors.select("id").union(state.person_map.select("entity_id"))
    remap_changes = apply_remaps(remaps, donors, state)
    state = state.after(remap_changes)
    state = state.after(apply_candidates(candidates, state))
    state = state.after(find_or_register(state.unmapped(donors), state))

    donor_dates = donors.selectExpr("id AS entity_id", "birth_date", "true AS offered")
    links = materialize(
        join_with_auto_broadcast(state.person_map, donor_dates, "entity_id")
    )
    birth_dates = donor_birth_dates(links.filter("offered"))
    primary_emails = remap_changes.primaries
    if earlier_map is not None:
        previous_emails = earlier_map.selectExpr(
            "person_id AS id", "primary_email AS email"
        ).distinct()
        primary_emails = primary_emails.union(
            previous_emails.join(primary_emails, "id", "left_anti")
        )
    final_state = replace(
        state,
        registry=with_birth_dates(state.registry, birth_dates, keep_known_birth_dates),
        person_map=_with_primary_emails(links, state.registry, primary_emails),
    )
    return PeopleResolution(
        donor_ids,
        final_state,
        _unapplied_rules(remaps, candidates, remap_changes.links),
    )


def _flag_already_mapped(remaps: DataFrame, person_map: DataFrame) -> DataFrame:
    """Change the verdict from 'ok' to 'already_mapped' where the donor is in the crosswalk."""
    flagged = mark_present(
        remaps, "entity_id", person_map.select("entity_id"), "mapped"
    )
    verdict_expr = expr("IF(verdict = 'ok' AND mapped, 'already_mapped', verdict)")
    return flagged.withColumn("verdict", verdict_expr).drop("mapped")


def donor_birth_dates(linked_donors: DataFrame) -> DataFrame:
    """Return the donor count and the first non-null birth date, by donor id, per person ``id``."""
    first_non_null_expr = (
        "min_by(birth_date, entity_id) FILTER (WHERE birth_date IS NOT NULL)"
    )
    birth_dates = summarize(
        linked_donors, ["person_id"], birth_date=first_non_null_expr, donors="count(1)"
    )
    return birth_dates.withColumnRenamed("person_id", "id")


def with_birth_dates(
    registry: DataFrame, birth_dates: DataFrame, keep_known: bool = False
) -> DataFrame:
    """Update registry birth dates. Nulls overwrite existing dates unless ``keep_known`` is set."""
    birth_dates = birth_dates.select("id", "birth_date")
    return update_from(
        registry, birth_dates.dropna() if keep_known else birth_dates, "id"
    )


def find_unreconciled_ids(donors: DataFrame, person_map: DataFrame) -> DataFrame:
    """Return the ids that appear in the donors or the crosswalk, but not in both."""
    sides = {
        "donors_only": donors.selectExpr("id AS entity_id"),
        "crosswalk_only": person_map.select("entity_id"),
    }
    return find_unmatched_keys("entity_id", sides)


def _with_primary_emails(
    links: DataFrame, registry: DataFrame, primary_emails: DataFrame
) -> DataFrame:
    """Add lowercased primary emails. A remap sets one even for an owner with no registry row."""
    registry_emails = registry.selectExpr("id AS person_id", "email AS listed")
    preferred_emails = primary_emails.selectExpr(
        "id AS person_id", "email AS preferred"
    )
    with_registry_emails = lookup(links, registry_emails, "person_id")
    return lookup(
        with_registry_emails, preferred_emails, "person_id", keys_like=links
    ).selectExpr(
        *CROSSWALK_COLUMNS, "lower(coalesce(preferred, listed)) AS primary_email"
    )


def _unapplied_rules(
    remaps: DataFrame, candidates: DataFrame, remap_links: DataFrame
) -> DataFrame:
    """Return (sheet, rule_no, reason) for each rule that mapped no donor and was not skipped."""
    candidates = mark_present(
        candidates, "entity_id", remap_links.select("entity_id"), "remapped"
    )
    reason_expr = "IF(outcome = 'linked' AND remapped, 'already_mapped', outcome)"
    return (
        remaps.selectExpr("'remap_emails' AS sheet", "rule_no", "verdict AS reason")
        .union(candidates.selectExpr("'merge_candidates'", "rule_no", reason_expr))
        .filter("reason NOT IN ('ok', 'linked', 'skipped')")
    )
