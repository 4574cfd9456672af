"""Apply new curator rules to the targets and facts of a completed migration."""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.constraints import find_orphan_keys, require_no_violations
from almoner.operators.frames import materialize, summarize
from almoner.operators.joins import join_with_auto_broadcast, lookup, mark_present
from almoner.operators.merges import find_unmatched_keys, update_from
from almoner.organizations.catalog import aliases_of, with_org_name
from almoner.organizations.resolution import apply_rules, latest_remap_per_target
from almoner.plans.migrated import amending
from almoner.staging.admission import validate_rules

_ORGANIZATION_COLUMNS = "organization_id", "org_name"


def reassign_facts(spark: SparkSession, root: str, rules: DataFrame) -> DataFrame:
    """Apply organization rules to the live catalog, and reassign the targets that they remap.

    Each affected fact takes the new organization of its donation's target and is otherwise
    unchanged. Rules that fail staging validation are written to ``refused_later_rules``, and remaps
    that match no stored target to ``idle_later_rules``. Returns the reassigned facts with the rule
    number and the old and new organizations.
    """
    with amending(spark, root) as tables:
        live, staging = tables.live, tables.stagings[-1]
        facts = live["facts"]
        target_map = tables.read(f"{staging}.target_map")
        validated_rules = materialize(
            validate_rules("org_rules", rules).withColumnRenamed("refusal", "reason")
        )
        catalog, remaps, _ = apply_rules(
            live["org_catalog"], validated_rules.filter("reason IS NULL")
        )
        old_mappings = target_map.selectExpr("target_key", "org_id AS old_org_id")
        matched_remaps = materialize(
            join_with_auto_broadcast(
                latest_remap_per_target(remaps), old_mappings, "target_key", "inner"
            )
        )
        target_updates = matched_remaps.selectExpr(
            "target_key",
            "rule_no",
            "rule_org_id",
            "rule_org_id org_id",
            "'later_rule' matched_by",
        )
        tables.replace(
            {
                "live.org_catalog": catalog,
                f"{staging}.org_catalog": catalog,
                f"{staging}.aliases": aliases_of(catalog),
                f"{staging}.target_map": update_from(
                    target_map, target_updates, "target_key"
                ),
                f"{staging}.refused_later_rules": validated_rules.filter(
                    "reason IS NOT NULL"
                ),
                f"{staging}.idle_later_rules": _find_unused_remaps(
                    remaps, matched_remaps
                ),
            }
        )
        reassigned_targets = materialize(
            _find_reassigned_targets(
                matched_remaps, catalog, tables.read(f"{staging}.target_map")
            )
        )
        donation_targets = tables.staged("donations").selectExpr(
            "id", "lower(target) AS target_key"
        )
        fact_updates = materialize(
            lookup(donation_targets, reassigned_targets, "target_key", "inner")
        )
        live.replace(
            facts=update_from(
                facts, fact_updates.select("id", *_ORGANIZATION_COLUMNS), "id"
            )
        )
        orphan_keys = find_orphan_keys(
            live["facts"], "organization_id", catalog.select("id")
        )
        totals = {"before": _totals(facts), "after": _totals(live["facts"])}
        require_no_violations(
            {
                "unknown organization": orphan_keys,
                "changed totals": find_unmatched_keys("totals", totals),
            }
        )
    return join_with_auto_broadcast(
        facts.drop(*_ORGANIZATION_COLUMNS), fact_updates, "id", "inner"
    )


def _find_reassigned_targets(
    matched_remaps: DataFrame, catalog: DataFrame, target_map: DataFrame
) -> DataFrame:
    """Return targets whose organization changes, flagging old organizations left with no targets."""
    reassigned = matched_remaps.filter("rule_org_id <> old_org_id")
    flagged = mark_present(
        reassigned, "old_org_id", target_map.select("org_id").distinct(), "used"
    )
    with_old_name = with_org_name(flagged, catalog, "old_org_id", "old_org_name")
    return with_org_name(with_old_name, catalog, "rule_org_id").selectExpr(
        *("target_key", "rule_no", "old_org_name", "NOT used AS old_unused"),
        *("rule_org_id AS organization_id", "org_name"),
    )


def _find_unused_remaps(remaps: DataFrame, matched_remaps: DataFrame) -> DataFrame:
    keyed_remaps = remaps.selectExpr("*", "lower(donation_target) AS target_key")
    return lookup(
        keyed_remaps, matched_remaps.select("target_key"), "target_key", "left_anti"
    ).drop("target_key")


def _totals(facts: DataFrame) -> DataFrame:
    totals = summarize(
        facts, ["currency_code"], facts="count(1)", amount="try_sum(amount)"
    )
    return totals.selectExpr("struct(*) AS totals")
