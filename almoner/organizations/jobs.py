"""Jobs that map donation targets to organizations and build reports for curators."""

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.keywords import join_keywords
from almoner.operators.frames import run_concurrently, observe_metrics
from almoner.operators.joins import join_with_auto_broadcast, lookup, mark_present
from almoner.organizations import curation
from almoner.organizations.catalog import (
    aliases_of,
    catalog_changes,
    get_or_create,
    oldest_by_name,
    upsert_catalog,
    with_org_name,
)
from almoner.organizations.keyword_rules import merge_keywords
from almoner.organizations.matching import length_band_sizes, prepare_matching
from almoner.organizations.remap_rules import (
    lookup_remap_rules,
    remap_targets,
    append_rule_keywords,
)
from almoner.organizations.resolution import TargetResolution, resolve_targets
from almoner.organizations.suggestion import Suggester, labelled_rules
from almoner.organizations.targets import (
    collect_targets,
    recurring_targets,
    spelling_losses,
    target_counts,
    collect_targets_with_usage,
)
from almoner.sources.folders import output_folder
from almoner.sources.sheet_files import write_sheet
from almoner.sources.store import Store
from almoner.sources.tables import ParquetTables
from almoner.staging.cleansing import load_staged_donors

HOLDOUT_CONDITION = "rule_no % 5 = 0"
SIMILARITY_THRESHOLD = 0.75


def resolve_organizations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map every target to an organization: by rule, then edit distance, else by its own name.

    The live catalog is not modified. The staged catalog, the aliases and the target map are
    published in one transaction, after validating that every target has an organization.
    """
    resolution = _resolve(ParquetTables(spark, data_dir))
    with Store(spark, out_dir).transaction() as staging:
        resolution.write(staging)
    with_names = with_org_name(staging["target_map"], staging["org_catalog"])
    return mark_present(
        with_names, "org_id", resolution.live_catalog.select("id"), "live"
    ).selectExpr("target_key", "org_id", "org_name", "NOT live AS is_new", "matched_by")


def publish_organizations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve the targets and upsert the staged catalog into a stored copy of the live one.

    New organizations are inserted in full; existing ones only have their keywords updated.
    """
    tables = ParquetTables(spark, data_dir)
    root = output_folder(spark, out_dir)
    live = Store(spark, f"{root}/live")
    resolution, _ = run_concurrently(
        lambda: _resolve(tables), lambda: live.seed(org_catalog=tables["org_catalog"])
    )
    with Store(spark, f"{root}/staging").transaction() as staging:
        resolution.write(staging)
    published = live.publish(
        org_catalog=upsert_catalog(live["org_catalog"], staging["org_catalog"])
    )
    return catalog_changes(resolution.live_catalog, published["org_catalog"])


def overridden_curated_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the targets whose curated mapping is overridden by an edit-distance match."""
    resolution = _resolve(ParquetTables(spark, data_dir))
    overridden = resolution.target_map.filter("org_id <> rule_org_id")
    with_curated_name = with_org_name(
        overridden, resolution.catalog, "rule_org_id", "curated_name"
    )
    return with_org_name(
        with_curated_name, resolution.catalog, "org_id", "matched_name"
    ).select(
        "target_key", "rule_no", "curated_name", "matched_name", "distance", "donations"
    )


def distinct_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed the target map with sorted, unmapped targets, deduplicated case-insensitively."""
    unmapped = _unmapped_targets(ParquetTables(spark, data_dir)).orderBy("target_key")
    return (
        Store(spark, out_dir).publish(target_map=unmapped)["target_map"].drop("org_id")
    )


def build_aliases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every lowercased name and keyword to the alias table, sorted by organization."""
    aliases = aliases_of(ParquetTables(spark, data_dir)["org_catalog"]).orderBy(
        "org_id", "alias_text"
    )
    return Store(spark, out_dir).publish(aliases=aliases)["aliases"]


def target_edit_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target's edit budget and count the candidate aliases of similar length."""
    tables = ParquetTables(spark, data_dir)
    return length_band_sizes(
        _staged_target_counts(tables), aliases_of(tables["org_catalog"])
    )


def fuzzy_target_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every pair of a target and an organization's alias within the target's edit budget."""
    tables = ParquetTables(spark, data_dir)
    targets, matcher = prepare_matching(
        _staged_target_counts(tables), tables["org_catalog"]
    )
    return matcher.pairs(targets)


def best_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the nearest organization for each target and count the candidate organizations."""
    tables = ParquetTables(spark, data_dir)
    targets, matcher = prepare_matching(
        _staged_target_counts(tables), tables["org_catalog"]
    )
    best_matches = join_with_auto_broadcast(
        targets.select("target_key"), matcher.contested(targets), "target_key"
    )
    return best_matches.fillna({"contenders": 0})


def match_recurring_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the targets of recurring donations, which are not migrated, to the catalog."""
    tables = ParquetTables(spark, data_dir)
    recurring = recurring_targets(tables["donor_export"])
    recurring, matcher = prepare_matching(recurring, tables["org_catalog"])
    best_matches = matcher.best(recurring.select("target_key").distinct())
    return lookup(recurring, best_matches, "target_key").select(
        *recurring.columns, "org_id", "distance"
    )


def lookup_rule_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each rule's organization in the live catalog by name, falling back to keywords."""
    tables = ParquetTables(spark, data_dir)
    rule_orgs = lookup_remap_rules(
        tables["org_rules"], tables["org_catalog"]
    ).selectExpr(
        "rule_no",
        "coalesce(name_id, keyword_id) AS org_id",
        """CASE WHEN name_id IS NOT NULL THEN 'name' WHEN keyword_id IS NOT NULL THEN 'keyword'
            ELSE 'none' END AS found_by""",
    )
    with_names = with_org_name(rule_orgs, tables["org_catalog"])
    return with_names.select("rule_no", "org_id", "org_name", "found_by")


def apply_keyword_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the catalog with the curated keyword lists merged in and unknown names created."""
    tables = ParquetTables(spark, data_dir)
    merge_result = merge_keywords(tables["org_catalog"], tables["org_rules"])
    return join_with_auto_broadcast(
        merge_result.catalog, merge_result.reached, "id"
    ).selectExpr(
        "name",
        "IF(created, NULL, id) AS live_id",
        "coalesce(rules, 0) AS rules",
        f"{join_keywords('keywords')} AS keywords",
    )


def apply_remap_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve remap rules in order, using the keywords and organizations added by earlier rules."""
    tables = ParquetTables(spark, data_dir)
    remap_result = remap_targets(tables["org_catalog"], tables["org_rules"])
    with_names = with_org_name(remap_result.rules, remap_result.catalog)
    return mark_present(
        with_names, "org_id", tables["org_catalog"].select("id"), "live"
    ).selectExpr(
        "rule_no",
        "donation_target",
        "org_name",
        "IF(live, org_id, NULL) AS live_id",
        "found_by",
    )


def teach_rule_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organizations' keywords after appending the targets remapped to them by name."""
    tables = ParquetTables(spark, data_dir)
    catalog = tables["org_catalog"]
    rules = tables["org_rules"].selectExpr("*", "lower(remap_to) AS name_key")
    matched_rules = lookup(rules, oldest_by_name(catalog), "name_key", "inner")
    updated_catalog = append_rule_keywords(
        catalog, matched_rules.withColumnRenamed("name_id", "org_id")
    )
    return updated_catalog.filter("hits IS NOT NULL").selectExpr(
        "id AS org_id", "hits", "array_join(sort_array(keywords), ',') AS keywords"
    )


def get_or_create_organizations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match targets to organizations by exact name, appending missing ones to a stored catalog."""
    tables = ParquetTables(spark, data_dir)
    store = Store(spark, out_dir)
    store.seed(org_catalog=tables["org_catalog"])
    with store.transaction() as live:
        targets, new_orgs = get_or_create(
            _unmapped_targets(tables), live["org_catalog"]
        )
        live.append(org_catalog=new_orgs)
    live_id_sql = "IF(created, NULL, org_id) AS live_id"
    return targets.selectExpr(
        "target_key", "donation_target AS org_name", live_id_sql, "org_id"
    )


def unmatched_target_worklist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List targets with no alias or rule match, most used first, and write them as a rule sheet."""
    tables = ParquetTables(spark, data_dir)
    worklist = curation.build_worklist(
        tables["staged_donations"], tables["org_catalog"], tables["org_rules"]
    )
    with Store(spark, out_dir).transaction() as txn:
        write_sheet(
            worklist.orderBy("priority"), "org_rules", txn.files_path("org_rules_sheet")
        )
    return worklist


def ambiguous_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and keywords that organizations share, and how many donations depend on them."""
    tables = ParquetTables(spark, data_dir)
    return curation.find_shared_aliases(
        aliases_of(tables["org_catalog"]), _staged_target_counts(tables)
    )


def exact_spelling_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the donations that would be lost if facts were joined on exact spelling."""
    return spelling_losses(ParquetTables(spark, data_dir)["staged_donations"])


def near_duplicate_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate organizations by the edit distance between their names."""
    return curation.find_near_duplicates(ParquetTables(spark, data_dir)["org_catalog"])


def organizations_in_long_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the organizations named inside targets that are sentences or lists."""
    tables = ParquetTables(spark, data_dir)
    return curation.find_mentioned_organizations(
        _staged_target_counts(tables), tables["org_catalog"]
    )


def cluster_unmatched_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched targets that are spelling variants and need only one organization."""
    tables = ParquetTables(spark, data_dir)
    unmatched = curation.find_unmatched_targets(
        _staged_target_counts(tables), tables["org_catalog"]
    )
    return curation.cluster_spellings(unmatched)


def approx_similar_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest organizations for targets with added, dropped or reordered words."""
    tables = ParquetTables(spark, data_dir)
    return curation.find_similar_names(
        _staged_target_counts(tables), tables["org_catalog"], SIMILARITY_THRESHOLD
    )


def suggest_rule_organizations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest an organization for the target of every rule, training on the labelled rules.

    Every fifth rule is held out of training, and accuracy on that holdout set is reported.
    """
    tables = ParquetTables(spark, data_dir)
    labelled = labelled_rules(tables["org_rules"], tables["org_catalog"])
    rules = labelled.selectExpr(
        "rule_no", f"{HOLDOUT_CONDITION} AS held_out", "label_id", "text"
    )
    training_set = rules.filter("NOT held_out AND label_id IS NOT NULL").select(
        "text", "label_id"
    )
    suggestions = Suggester.fit(tables["org_catalog"], training_set).suggest(
        rules.select("text")
    )
    test_condition = "held_out AND label_id IS NOT NULL"
    rule_suggestions, metrics = observe_metrics(
        lookup(rules, suggestions, "text").drop("text"),
        held_out_rules=f"count_if({test_condition})",
        held_out_accuracy=f"avg(IF({test_condition}, CAST(label_id <=> suggested_id AS INT), NULL))",
    )
    with Store(spark, out_dir).transaction() as txn:
        txn.replace(suggestions=rule_suggestions)
        txn.report("suggestions", **metrics.get)
    return txn["suggestions"]


def _staged_target_counts(tables: ParquetTables) -> DataFrame:
    return target_counts(tables["staged_donations"])


def _unmapped_targets(tables: ParquetTables) -> DataFrame:
    targets = collect_targets(tables["staged_donations"])
    return targets.selectExpr("*", "CAST(NULL AS BIGINT) AS org_id")


def _resolve(tables: ParquetTables) -> TargetResolution:
    targets = collect_targets_with_usage(
        tables["staged_donations"], load_staged_donors(tables)
    )
    return resolve_targets(targets, tables["org_catalog"], tables["org_rules"])
