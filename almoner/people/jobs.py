"""Jobs that link donors to registry people, and reports on the evidence for those links."""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.frames import (
    run_concurrently,
    materialize,
    observe_metrics,
    summarize,
)
from almoner.operators.joins import join_with_auto_broadcast, lookup
from almoner.operators.merges import find_unmatched_keys
from almoner.people import candidates, conflicts, remaps
from almoner.people.linkage import link_unknown_people
from almoner.people.registration import find_or_register
from almoner.people.resolution import (
    donor_birth_dates,
    resolve_people,
    with_birth_dates,
)
from almoner.people.skip_model import SkipModel, area_under_roc
from almoner.people.state import PeopleState, address_owners, lookup_people_by_email
from almoner.sources.sheet_files import write_sheet
from almoner.sources.store import Snapshot, Store
from almoner.sources.tables import ParquetTables
from almoner.staging.cleansing import load_staged_donors

HOLDOUT_CONDITION = "rule_no % 5 = 0"


def migrate_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link every donor to a registry person by remap, confirmed merge or email, in that order.

    Unmatched donors are registered and birth dates are copied. The crosswalk, the updated registry
    and address book, and ``unapplied_rules`` are published atomically, and only if the crosswalk
    covers exactly the set of donors.
    """
    person_map = _publish_people(spark, data_dir, out_dir)["person_map"]
    return person_map.select(
        "entity_id", "stage", "new_registration", "primary_email", "person_id"
    )


def migrated_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the people migration and return the resulting registry with each person's origin."""
    snapshot = _publish_people(spark, data_dir, out_dir)
    source_donor_expr = "max(IF(new_registration, entity_id, NULL))"
    donor_counts = summarize(
        snapshot["person_map"],
        ["person_id AS id"],
        donors="count(1)",
        founder=source_donor_expr,
    )
    address_counts = summarize(
        snapshot["addresses"], ["person_id AS id"], addresses="count(1)"
    )
    return join_with_auto_broadcast(
        join_with_auto_broadcast(snapshot["registry"], donor_counts, "id"),
        address_counts,
        "id",
    ).selectExpr(
        "IF(founder IS NULL, 'registry', 'donor') AS origin",
        "coalesce(founder, id) AS origin_id",
        "lower(email) AS primary_email",
        "first_name",
        "last_name",
        "birth_date",
        "coalesce(addresses, 0) AS address_count",
        "coalesce(donors, 0) AS donor_count",
    )


def check_email_remaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each email remap matches a donor, and that no donor is remapped twice."""
    tables = ParquetTables(spark, data_dir)
    validated = remaps.validate_remaps(
        tables["remap_emails"], load_staged_donors(tables)
    )
    return validated.select("rule_no", "matches", "entity_id", "verdict")


def apply_email_remaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply only the email remaps, in order, and return the person each rule resolves to.

    Publishes the updated registry, address book and crosswalk, plus the rejected rules as
    ``remaps_set_aside``.
    """
    tables = ParquetTables(spark, data_dir)
    donors = load_staged_donors(tables)
    state, validated = run_concurrently(
        lambda: PeopleState.start(tables["registry"], tables["addresses"]),
        lambda: remaps.validate_remaps(tables["remap_emails"], donors),
    )
    changes = remaps.apply_remaps(validated, donors, state)
    rejected = validated.filter("verdict <> 'ok'").drop("old_key", "preferred_key")
    Store(spark, out_dir).publish(
        **state.after(changes).tables(), remaps_set_aside=rejected
    )
    primary_emails = changes.primaries.selectExpr(
        "id AS person_id", "lower(email) AS primary_email"
    )
    return lookup(changes.links, primary_emails, "person_id").selectExpr(
        "rule_no",
        "entity_id",
        "new_registration",
        "IF(registered_by IS NULL, person_id, NULL) AS registry_id",
        "registered_by",
        "primary_email",
    )


def apply_merge_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write confirmed merge candidates to the crosswalk and return every candidate's outcome."""
    classified = _classify_input_candidates(ParquetTables(spark, data_dir))
    Store(spark, out_dir).publish(person_map=candidates.confirmed_links(classified))
    return classified.drop("email")


def file_candidate_addresses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append confirmed candidates' emails to the stored address book, skipping existing emails."""
    tables = ParquetTables(spark, data_dir)
    store = Store(spark, out_dir)
    address_book = tables["addresses"].selectExpr(
        "*", "CAST(NULL AS BIGINT) AS added_by"
    )
    _, classified = run_concurrently(
        lambda: store.seed(addresses=address_book),
        lambda: _classify_input_candidates(tables),
    )
    with store.transaction() as txn:
        txn.append(
            addresses=candidates.new_addresses(classified, txn["addresses"]).toDF(
                *address_book.columns
            )
        )
    return txn["addresses"]


def find_or_register_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each donor to the owner of their email, registering one person per unknown email.

    No rules are applied. Publishes the updated registry, address book and crosswalk.
    """
    tables = ParquetTables(spark, data_dir)
    state = PeopleState.start(tables["registry"], tables["addresses"])
    changes = find_or_register(load_staged_donors(tables), state)
    Store(spark, out_dir).publish(**state.after(changes).tables())
    return changes.links.select(
        "entity_id", "email_key", "registry_id", "new_registration", "person_id"
    )


def copy_birth_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite registry birth dates with those of people linked by email, and return the effect.

    If a person's staged rows have no birth date, an existing one is set to null and reported as
    'erased'.
    """
    tables = ParquetTables(spark, data_dir)
    people = tables["staged_people"].selectExpr(
        "*", "id AS entity_id", "lower(email) AS email_key"
    )
    linked = lookup(people, address_owners(tables["addresses"]), "email_key", "inner")
    birth_dates = materialize(donor_birth_dates(linked))
    snapshot = Store(spark, out_dir).publish(
        registry=with_birth_dates(tables["registry"], birth_dates)
    )
    previous_dates = tables["registry"].selectExpr("id", "birth_date AS before")
    effect_expr = """CASE WHEN donors IS NULL THEN 'untouched' WHEN birth_date <=> before THEN 'same'
        WHEN before IS NULL THEN 'filled' WHEN birth_date IS NULL THEN 'erased'
        ELSE 'replaced' END"""
    return (
        snapshot["registry"]
        .join(previous_dates, "id")
        .join(birth_dates.drop("birth_date"), "id", "left")
        .selectExpr(
            "id",
            "birth_date",
            "coalesce(donors, 0) AS donors",
            f"{effect_expr} AS effect",
        )
    )


def lookup_people_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the registry person for each staged email, keeping unmatched people in the result."""
    tables = ParquetTables(spark, data_dir)
    return lookup_people_by_email(
        tables["staged_people"], tables["addresses"], tables["registry"]
    )


def reconcile_emails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List emails found only among donors or only in the address book, and report the counts."""
    tables = ParquetTables(spark, data_dir)
    sides = {
        "staging_only": load_staged_donors(tables).select("email_key", "id"),
        "registry_only": tables["addresses"].selectExpr(
            "lower(email) email_key", "person_id id"
        ),
    }
    differences, observation = observe_metrics(
        find_unmatched_keys(
            "email_key", sides, occurrences="count(1)", lowest_id="min(id)"
        ),
        **{side: f"count_if(side = '{side}')" for side in sides},
    )
    with Store(spark, out_dir).transaction() as txn:
        txn.replace(email_differences=differences)
        txn.report("email_differences", **observation.get)
    return txn["email_differences"]


def shared_email_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find donors who would be merged because they share an email, and flag conflicting details."""
    return conflicts.find_shared_emails(
        load_staged_donors(ParquetTables(spark, data_dir))
    )


def conflicting_email_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails that the address book and confirmed merges assign to different people."""
    tables = ParquetTables(spark, data_dir)
    claims = conflicts.email_claims(tables["addresses"], tables["merge_candidates"])
    return conflicts.find_conflicting_claims(claims)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster emails connected by the address book and rules to find possible duplicate people."""
    tables = ParquetTables(spark, data_dir)
    claims = conflicts.email_claims(tables["addresses"], tables["merge_candidates"])
    return conflicts.cluster_emails(claims, tables["remap_emails"])


def email_remap_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve chained email remaps to the final preferred address and detect cycles."""
    return remaps.resolve_remap_chains(ParquetTables(spark, data_dir)["remap_emails"])


def propose_merge_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose same-named registry people as merge candidates for donors with an unknown email.

    Unreviewed pairs are written as CSV in the layout of the curators' review sheet.
    """
    tables = ParquetTables(spark, data_dir)
    pairs = candidates.propose_candidates(
        load_staged_donors(tables),
        tables["registry"],
        tables["addresses"],
        tables["merge_candidates"],
    )
    with Store(spark, out_dir).transaction() as txn:
        txn.replace(proposed_pairs=pairs)
        unreviewed = txn["proposed_pairs"].filter("NOT reviewed")
        write_sheet(
            unreviewed, "merge_candidates", txn.files_path("merge_candidates_sheet")
        )
    return txn["proposed_pairs"].select(
        "entity_id", "person_id", "email", "person_email", "same_birth_date", "reviewed"
    )


def predict_merge_skips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score how likely curators are to reject each merge candidate, from names and emails alone.

    Every fifth rule is held out of training, and the ROC AUC on that holdout set is reported.
    """
    labelled = ParquetTables(spark, data_dir)["merge_candidates"].selectExpr(
        "*", f"{HOLDOUT_CONDITION} AS held_out", "skip IS TRUE AS rejected"
    )
    model = SkipModel.fit(labelled.filter("NOT held_out"))
    with Store(spark, out_dir).transaction() as txn:
        txn.replace(
            scores=model.score(labelled).select(
                "rule_no", "held_out", "rejected", "score"
            )
        )
        auc = area_under_roc(txn["scores"].filter("held_out"))
        txn.report(
            "skip_model", held_out_auc=auc, intercept=model.intercept, **model.weights
        )
    return txn["scores"]


def link_people_without_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the most likely registry match for each staged person with an unknown email.

    Match weights for names, birth dates and email parts are learned without labelled pairs, and
    reported. Each link includes its comparison levels and match probability.
    """
    tables = ParquetTables(spark, data_dir)
    links, model = link_unknown_people(
        tables["staged_people"], tables["registry"], tables["addresses"]
    )
    with Store(spark, out_dir).transaction() as txn:
        txn.replace(probable_links=links)
        txn.report("linkage_model", **model.figures())
    return txn["probable_links"]


def _classify_input_candidates(tables: ParquetTables) -> DataFrame:
    donors = load_staged_donors(tables)
    return candidates.classify_candidates(
        tables["merge_candidates"], donors, tables["registry"]
    )


def _publish_people(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Snapshot:
    tables = ParquetTables(spark, data_dir)
    resolution = resolve_people(
        load_staged_donors(tables),
        tables["remap_emails"],
        tables["merge_candidates"],
        tables["registry"],
        tables["addresses"],
    )
    with Store(spark, out_dir).transaction() as txn:
        resolution.write(txn)
    return txn
