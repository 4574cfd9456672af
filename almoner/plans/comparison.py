"""Compare the results of default and exact-spelling migrations of the same flat tables."""

from pyspark.sql import DataFrame

from almoner.operators.frames import run_concurrently, materialize
from almoner.operators.joins import join_with_auto_broadcast, lookup, narrowed
from almoner.operators.key_filter import KeyFilter
from almoner.organizations.catalog import with_org_name
from almoner.plans.migration import Migration

_PERSON_DIFFERS = "person_email IS DISTINCT FROM exact_person_email"
_ORG_NAME_DIFFERS = "org_name IS DISTINCT FROM exact_org_name"


def find_diverging_facts(
    donations: DataFrame, default_run: Migration, exact_run: Migration
) -> DataFrame:
    """Return the default run's facts whose person email or organization name differs between runs.

    The two runs' crosswalks are compared first, so only donations that may differ are shuffled.
    """
    person_emails, org_names = run_concurrently(
        lambda: materialize(
            join_with_auto_broadcast(
                _person_emails(default_run),
                _person_emails(exact_run, "exact_"),
                "contact_id",
            )
        ),
        lambda: materialize(
            join_with_auto_broadcast(
                _names(default_run), _names(exact_run, "exact_"), "target_key"
            )
        ),
    )
    enriched = candidate_keys = materialize(
        _candidate_donation_keys(donations, person_emails, org_names)
    )
    for table, key in ((person_emails, "contact_id"), (org_names, "target_key")):
        table = narrowed(table, key, candidate_keys.select(key))
        enriched = lookup(enriched, table, key, "inner", keys_like=candidate_keys)
    mismatches = materialize(
        enriched.filter(f"{_PERSON_DIFFERS} OR {_ORG_NAME_DIFFERS}")
    )
    id_filter = KeyFilter.of(mismatches.select("id"))
    default_facts, exact_facts = (
        join_with_auto_broadcast(
            id_filter.passing(run.live["facts"].select("id"), "id"),
            mismatches,
            "id",
            "inner",
        )
        for run in (default_run, exact_run)
    )
    return default_facts.join(
        exact_facts.selectExpr("id", "true AS found"), "id", "left"
    ).selectExpr(
        *("id", "person_email", "org_name", "exact_person_email", "exact_org_name"),
        "found IS NOT NULL AS loaded",
    )


def find_missed_rules(
    org_rules: DataFrame, default_run: Migration, exact_run: Migration
) -> DataFrame:
    """Return (sheet, rule_no, reason) for remaps that apply by default but not with exact spelling."""
    unapplied = [
        run.live["unapplied_rules"].filter("sheet = 'remap_emails'")
        for run in (exact_run, default_run)
    ]
    stored_targets = exact_run.staging["target_map"].selectExpr(
        "target_key", "donation_target AS stored"
    )
    remaps = org_rules.filter("remap_to <> ''").selectExpr(
        "*", "lower(donation_target) target_key"
    )
    case_mismatches = lookup(remaps, stored_targets, "target_key", "inner").filter(
        "donation_target <> stored"
    )
    return join_with_auto_broadcast(
        *unapplied, ["sheet", "rule_no"], "left_anti"
    ).union(case_mismatches.selectExpr("'org_rules'", "rule_no", "'other_spelling'"))


def _candidate_donation_keys(
    donations: DataFrame, person_emails: DataFrame, org_names: DataFrame
) -> DataFrame:
    """Return keys of donations whose donor or target differs between runs, with some false positives."""
    donation_keys = donations.selectExpr(
        "id", "contact_id", "lower(target) AS target_key"
    )
    donor_filter = KeyFilter.of(
        person_emails.filter(_PERSON_DIFFERS).select("contact_id")
    )
    target_filter = KeyFilter.of(
        org_names.filter(_ORG_NAME_DIFFERS).select("target_key")
    )
    flagged = target_filter.mark(
        donor_filter.mark(donation_keys, "contact_id", "by_donor"),
        "target_key",
        "by_target",
    )
    return flagged.filter("by_donor OR by_target").select(donation_keys.columns)


def _person_emails(run: Migration, prefix: str = "") -> DataFrame:
    emails = run.live["person_map"].select("entity_id", "primary_email")
    return emails.toDF("contact_id", f"{prefix}person_email")


def _names(run: Migration, prefix: str = "") -> DataFrame:
    target_map = run.staging["target_map"].select("target_key", "org_id")
    return with_org_name(
        target_map, run.live["org_catalog"], name=f"{prefix}org_name"
    ).drop("org_id")
