"""Jobs that dry-run the fact load and report on donations without running the migration."""

from pyspark.sql import DataFrame, SparkSession

from almoner.donations.checks import summarize_date_shifts, find_duplicate_donations
from almoner.donations.income import compute_giving_per_period, match_income_to_people
from almoner.donations.rehearsal import compute_load_outcomes, dry_run_load
from almoner.export.conversion import to_typed_records
from almoner.export.normalize import extract_table_rows
from almoner.export.schema import DONATIONS_TABLE, PERSON_TABLE, REPORTED_INCOME_TABLE
from almoner.operators.frames import materialize, summarize
from almoner.operators.joins import lookup
from almoner.organizations.catalog import with_org_name
from almoner.organizations.matching import prepare_matching
from almoner.organizations.targets import target_counts
from almoner.sources.store import Store
from almoner.sources.tables import ParquetTables
from almoner.staging.cleansing import classify_people, load_staged_donors

COMPARED_TIME_ZONES = ("America/Los_Angeles", "Europe/London", "Australia/Sydney")


def dry_run_donation_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Dry-run the fact load and return control totals per currency and outcome.

    Loadable rows are written and their count is verified in a transaction that is then rolled
    back, so they are never visible to readers of the store.
    """
    tables = ParquetTables(spark, data_dir)
    people = classify_people(tables["staged_people"], tables["do_not_import"])
    outcomes = compute_load_outcomes(
        tables["staged_donations"], people, tables.codes("currency")
    )
    return dry_run_load(Store(spark, out_dir), outcomes)


def double_entered_donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate donations that do not share a hash and would therefore load twice."""
    tables = ParquetTables(spark, data_dir)
    return find_duplicate_donations(
        tables["staged_donations"], load_staged_donors(tables)
    )


def time_zone_day_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the donations whose date or year changes with the choice of time zone."""
    return summarize_date_shifts(
        ParquetTables(spark, data_dir)["staged_donations"], COMPARED_TIME_ZONES
    )


def donor_organization_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total donations per donor and recipient, matching only by email and edit distance.

    This is the baseline before any curated rules apply. A target with no close alias is treated as
    its own recipient.
    """
    tables = ParquetTables(spark, data_dir)
    catalog = tables["org_catalog"]
    donations = tables["staged_donations"]
    targets, matcher = prepare_matching(target_counts(donations), catalog)
    recipients = with_org_name(matcher.best(targets), catalog).select(
        "target_key", "org_name"
    )
    donors = load_staged_donors(tables).selectExpr(
        "id AS contact_id", "email_key AS donor_email"
    )
    with_target = donations.filter("target <> ''").selectExpr(
        "*", "lower(target) AS target_key"
    )
    with_email = lookup(with_target, donors, "contact_id", "inner")
    return summarize(
        lookup(with_email, recipients, "target_key", keys_like=with_target),
        [
            "donor_email",
            "coalesce(lower(org_name), target_key) AS recipient",
            "currency",
        ],
        donations="count(1)",
        total="sum(amount)",
    )


def backfill_reported_income(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match the export's income reports to existing people and write the matches to ``income``."""
    tables = ParquetTables(spark, data_dir)
    person_table = PERSON_TABLE.only("id", "email")
    records = materialize(
        to_typed_records(tables["donor_export"], [person_table, REPORTED_INCOME_TABLE])
    )
    match_results = match_income_to_people(
        extract_table_rows(records, REPORTED_INCOME_TABLE),
        extract_table_rows(records, person_table),
        tables["addresses"],
    )
    routed = match_results.selectExpr(
        "*", "IF(outcome = 'linked', 'income', 'unlinked_income') AS destination"
    )
    with Store(spark, out_dir).transaction() as txn:
        txn.route(
            routed,
            {"income": match_results.columns, "unlinked_income": match_results.columns},
        )
    return (
        txn["income"]
        .union(txn["unlinked_income"])
        .drop("contact_id", "pledge_percentage")
    )


def income_period_giving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each income report in the export with the donor's donations in the same period."""
    donations_table = DONATIONS_TABLE.only(
        "contact_id", "created_at", "currency", "amount"
    )
    export = ParquetTables(spark, data_dir)["donor_export"]
    records = materialize(
        to_typed_records(export, [donations_table, REPORTED_INCOME_TABLE])
    )
    return compute_giving_per_period(
        extract_table_rows(records, REPORTED_INCOME_TABLE),
        extract_table_rows(records, donations_table),
    )
