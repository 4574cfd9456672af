"""Find curated rules whose results depend on case-insensitive matching."""

from pyspark.sql import DataFrame

from almoner.operators.frames import materialize, summarize
from almoner.operators.joins import lookup
from almoner.organizations.targets import collect_targets


def find_case_sensitive_org_rules(rules: DataFrame, donations: DataFrame) -> DataFrame:
    """Return remap rules whose target differs in case from its entry in the target map."""
    remap_rules = rules.filter("remap_to <> ''").selectExpr(
        "rule_no", "donation_target AS spelled", "lower(donation_target) AS target_key"
    )
    matched_rules = lookup(
        remap_rules, collect_targets(donations), "target_key", "inner"
    )
    return matched_rules.filter("spelled <> donation_target").selectExpr(
        "rule_no",
        "'misses' AS effect",
        "donation_target AS stored_spelling",
        "CAST(NULL AS BIGINT) AS entity_id",
        "CAST(NULL AS BIGINT) AS exact_entity_id",
        "donations",
    )


def find_case_sensitive_remaps(
    remaps: DataFrame, donors: DataFrame, donations: DataFrame
) -> DataFrame:
    """Return email remaps that would match a different donor, or none, if case-sensitive."""
    min_id_by_email = materialize(summarize(donors, ["email"], exact_id="min(id)"))
    min_id_by_key = summarize(
        min_id_by_email,
        ["lower(email) AS email_key"],
        pick="min(struct(exact_id, email))",
    )
    rule_emails = (
        remaps.dropna(subset=["old_email", "preferred_email"])
        .selectExpr("rule_no", "explode(array(old_email, preferred_email)) AS email")
        .selectExpr("*", "lower(email) AS email_key")
    )
    matches = summarize(
        lookup(
            lookup(rule_emails, min_id_by_email, "email"),
            min_id_by_key,
            "email_key",
            keys_like=rule_emails,
        ),
        ["rule_no"],
        stored_spelling="min(pick).email",
        entity_id="min(pick).exact_id",
        exact_entity_id="min(exact_id)",
    )
    mismatches = materialize(
        matches.filter("entity_id IS DISTINCT FROM exact_entity_id")
    )
    donation_counts = summarize(
        donations, ["contact_id AS entity_id"], donations="count(1)"
    )
    return lookup(mismatches, donation_counts, "entity_id").selectExpr(
        "rule_no",
        "IF(exact_entity_id IS NULL, 'misses', 'other_donor') AS effect",
        "stored_spelling",
        "entity_id",
        "exact_entity_id",
        "coalesce(donations, 0) AS donations",
    )
