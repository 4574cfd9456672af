"""Jobs that load, validate, cleanse and profile the staging tables."""

from pyspark.sql import DataFrame, SparkSession

from almoner.export.conversion import to_typed_records
from almoner.export.normalize import NormalizedExport
from almoner.functions.text import has_edge_space, sql_literal
from almoner.operators import constraints, sketches
from almoner.operators.frames import materialize, summarize, union_all
from almoner.operators.joins import mark_present
from almoner.operators.profile import count_per_table, stacked
from almoner.sources.sheet_files import (
    read_sheet_folder,
    parse_sheet_records,
    table_name_expr,
    write_sheet_folder,
)
from almoner.sources.store import Store
from almoner.sources.tables import SHEET_COLUMNS, ParquetTables
from almoner.staging import cleansing, loads, spelling
from almoner.staging.admission import get_trim_checked_columns
from almoner.staging.sheets import load_sheets

REQUIRED_COLUMNS = {
    "staged_people": ["id", "email"],
    "staged_donations": ["contact_id", "target"],
    "do_not_import": ["email"],
    "merge_candidates": ["skip"],
    "org_rules": ["donation_target"],
    "org_catalog": ["name"],
}
# Each entry is (table, column, ignore_case).
UNIQUE_KEYS = (
    ("staged_donations", "md5_hash", False),
    ("org_rules", "donation_target", False),
    ("org_catalog", "name", False),
    ("org_catalog", "organization_slug", False),
    ("do_not_import", "email", True),
    ("addresses", "email", True),
)
AMOUNT_PERCENTILES = (1, 50, 90, 99)
FREQUENT_TARGET_SHARE = 0.002


def parse_rule_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV rule records into one row per cell, preserving nulls, empty strings and spaces."""
    records = parse_sheet_records(ParquetTables(spark, data_dir)["rule_sheets"])
    cells = records.selectExpr(
        "*", "posexplode(coalesce(cells, array())) AS (at, cell)"
    )
    return cells.selectExpr(
        "position[0] AS record_no", "at + 1 AS field_no", "file_name", "cell"
    )


def load_rule_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    volume_bytes: int | None = None,
) -> DataFrame:
    """Load the curated CSV files into the four rule tables and return record counts per file.

    The records are written to a folder of files, which is then loaded like any downloaded folder.
    Files roll over every ``volume_bytes`` (64 MB by default). Records that fail to load are written
    to ``rejected_rule_records`` with the rejection reason.
    """
    sheets = ParquetTables(spark, data_dir)["rule_sheets"]
    with Store(spark, out_dir).transaction() as staging:
        folder = staging.files_path("sheet_files")
        skipped_records = write_sheet_folder(sheets, folder, volume_bytes)
        loaded = load_sheets(
            read_sheet_folder(spark, folder).unionByName(skipped_records)
        )
        staging.replace(**loaded.rules, rejected_rule_records=loaded.rejected)
    records = loaded.records.selectExpr("file_name", "problem IS NULL AS sound")
    return summarize(
        records.union(sheets.selectExpr("file_name", "NULL")),
        ["file_name"],
        table_name=table_name_expr("file_name"),
        loaded="count_if(sound)",
        rejected="count_if(NOT sound)",
    )


def import_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load people, donations and rules into staging and return row counts per table and outcome.

    Rows that violate a constraint are rejected, then people excluded by cleansing are removed along
    with their donations. All tables are replaced atomically.
    """
    tables = ParquetTables(spark, data_dir)
    with Store(spark, out_dir).transaction() as staging:
        loads.stage_flat_tables(
            staging,
            tables["staged_people"],
            tables["staged_donations"],
            {name: tables[name] for name in SHEET_COLUMNS},
            tables.codes("currency"),
        )
    table_names = ["staged_people", "staged_donations", *SHEET_COLUMNS]
    prefixes = {"refused": "refused_", "removed": "removed_", "staged": ""}
    row_outcomes = union_all(
        staging[prefix + name].selectExpr(
            f"'{name}' AS table_name", f"'{outcome}' AS fate"
        )
        for name in table_names
        for outcome, prefix in prefixes.items()
        if prefix + name in staging
    )
    return count_per_table(
        row_outcomes,
        table_names,
        offered="true",
        **{o: f"fate = '{o}'" for o in prefixes},
    )


def refresh_staging_atomically(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run two all-or-nothing staging refreshes: first with the valid rows, then with all rows.

    A single invalid donation rolls back a load, and readers keep seeing the previous version.
    Staging therefore ends up with the full input if it is all valid, and with the valid subset
    otherwise. Returns each load's input row counts and the row counts visible after it.
    """
    tables = ParquetTables(spark, data_dir)
    store = Store(spark, out_dir)
    people = tables["staged_people"]
    donations = tables["staged_donations"]
    currencies = tables.codes("currency")
    flagged = loads.flag_invalid_donations(donations, people, currencies)
    valid_donations = materialize(flagged.filter("NOT unsound").drop("unsound"))
    donors = people.join(
        valid_donations.selectExpr("contact_id AS id").distinct(), "id", "left_semi"
    )
    reports = []
    for load_no, inputs in enumerate(
        [(donors, valid_donations), (people, donations)], start=1
    ):
        result = loads.refresh_if_valid(store, *inputs, currencies)
        snapshot = store.snapshot()
        for name, input_count, invalid_count in [
            ("staged_people", result.people, 0),
            ("staged_donations", result.donations, result.unsound),
        ]:
            report = snapshot[name].selectExpr(
                f"{load_no} AS load_no",
                f"'{name}' AS table_name",
                f"{input_count}L AS offered",
                f"{invalid_count}L AS unsound",
                f"{result.published} AS published",
                "count(1) AS visible",
            )
            reports.append(report)
    return union_all(reports)


def cleanse_people(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the people eligible for migration to ``kept_people`` and return everyone's outcome."""
    tables = ParquetTables(spark, data_dir)
    classified = cleansing.classify_people(
        tables["staged_people"], tables["do_not_import"]
    )
    valid_people = classified.filter("outcome = 'kept'").drop("email_key", "outcome")
    Store(spark, out_dir).publish(kept_people=valid_people)
    return classified.select("id", "email", "outcome")


def cascade_removals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cascade-delete excluded people, write the normalized export and count rows by outcome."""
    tables = ParquetTables(spark, data_dir)
    normalized = NormalizedExport.store(to_typed_records(tables["donor_export"]))
    cascade = cleansing.CascadeDelete(normalized, tables["do_not_import"])
    Store(spark, out_dir).publish(**cascade.kept_tables())
    return count_per_table(
        cascade.fates(),
        [table.name for table in normalized.tables],
        rows_before="true",
        kept="kept",
        removed="NOT kept",
        orphaned="kept IS NULL",
    )


def removed_people_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each removed person, their donations and any retained people with the same name."""
    tables = ParquetTables(spark, data_dir)
    classified = cleansing.classify_people(
        tables["staged_people"], tables["do_not_import"]
    )
    return cleansing.summarize_removal_impact(classified, tables["staged_donations"])


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each staging column that is required at load time or after cleansing."""
    tables = ParquetTables(spark, data_dir)
    null_counts = {
        name: constraints.count_missing_values(tables[name], columns)
        for name, columns in REQUIRED_COLUMNS.items()
    }
    return stacked(null_counts, "*", "missing = 0 AS passed")


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values in columns that should be unique."""
    tables = ParquetTables(spark, data_dir)
    return union_all(
        _add_table_name(
            name, constraints.find_duplicate_keys(tables[name], column, ignore_case)
        )
        for name, column, ignore_case in UNIQUE_KEYS
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key violations in person ids, currencies and slugs."""
    tables = ParquetTables(spark, data_dir)
    registry_ids = tables["registry"].select("id")
    foreign_keys = [
        ("staged_donations", "contact_id", tables["staged_people"].select("id")),
        ("staged_donations", "currency", tables.codes("currency")),
        ("merge_candidates", "person_id", registry_ids),
        ("merge_candidates", "force_person_id", registry_ids),
        ("addresses", "person_id", registry_ids),
        ("org_catalog", "organization_slug", tables.codes("slug")),
    ]
    return union_all(
        _add_table_name(
            name, constraints.find_orphan_keys(tables[name], column, parent_keys)
        )
        for name, column, parent_keys in foreign_keys
    )


def check_text_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated rule values with leading or trailing spaces, and empty organization names."""
    tables = ParquetTables(spark, data_dir)
    checks = [
        (
            name,
            "edge_space",
            {
                column: has_edge_space(column)
                for column in get_trim_checked_columns(name)
            },
        )
        for name in SHEET_COLUMNS
    ]
    checks.append(("org_catalog", "empty", {"name": "name = ''"}))
    violations = {
        name: constraints.find_invalid_values(tables[name], predicates).selectExpr(
            "*", f"'{check_name}' AS fault"
        )
        for name, check_name, predicates in checks
    }
    return stacked(violations, "column_name", "bad_text", "fault", "occurrences")


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active rules in each rule pass, and how many of them match staged data."""
    tables = ParquetTables(spark, data_dir)
    emails = tables["staged_people"].selectExpr("lower(email)").distinct()
    targets = tables["staged_donations"].selectExpr("lower(target)").distinct()
    has_both_emails = "old_email IS NOT NULL AND preferred_email IS NOT NULL"
    passes = {
        "blocklist": ("do_not_import", "email IS NOT NULL", ["email"], emails),
        "email_remap": (
            "remap_emails",
            has_both_emails,
            ["old_email", "preferred_email"],
            emails,
        ),
        "merge": ("merge_candidates", "skip IS NOT TRUE", ["email"], emails),
        "keyword": ("org_rules", "keywords IS NOT NULL", ["donation_target"], targets),
        "org_remap": ("org_rules", "remap_to <> ''", ["donation_target"], targets),
    }

    def flag_rules(
        table: str, active_expr: str, columns: list[str], staged_keys: DataFrame
    ) -> DataFrame:
        key_exprs = (f"lower({column}) AS {column}" for column in columns)
        rules = tables[table].selectExpr(f"{active_expr} AS active", *key_exprs)
        for column in columns:
            rules = mark_present(rules, column, staged_keys, f"{column}_met")
        return rules.selectExpr(
            "active", f"{' OR '.join(f'{c}_met' for c in columns)} AS met"
        )

    rules = stacked(
        {name: flag_rules(*rule_pass) for name, rule_pass in passes.items()}, "*"
    )
    counts = count_per_table(
        rules, list(passes), row_count="true", active="active", matched="active AND met"
    )
    return counts.withColumnRenamed("table_name", "pass_name")


def case_dependent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rules that would match nothing, or a different donor, under case-sensitive matching.

    Each rule is evaluated independently and reported with the stored spelling and the number of
    affected donations.
    """
    tables = ParquetTables(spark, data_dir)
    donors = cleansing.load_staged_donors(tables)
    donations = tables["staged_donations"]
    affected_rules = {
        "org_rules": spelling.find_case_sensitive_org_rules(
            tables["org_rules"], donations
        ),
        "remap_emails": spelling.find_case_sensitive_remaps(
            tables["remap_emails"], donors, donations
        ),
    }
    return stacked(affected_rules, "*")


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each join key as a cheap way to size a migration."""
    tables = ParquetTables(spark, data_dir)
    join_keys = {
        "staged_people": {"email": "lower(email)"},
        "addresses": {"email": "lower(email)"},
        "staged_donations": {
            "target": "lower(target)",
            "md5_hash": "md5_hash",
            "contact_id": "contact_id",
        },
    }
    return stacked(
        {t: sketches.distinct_estimates(tables[t], k) for t, k in join_keys.items()},
        "*",
    )


def approx_frequent_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find targets that account for at least 0.2% of donations, as their mappings matter most."""
    donations = ParquetTables(spark, data_dir)["staged_donations"]
    targets = donations.filter("target <> ''").selectExpr("lower(target)")
    frequent_targets = sketches.frequent_values(targets, FREQUENT_TARGET_SHARE)
    return frequent_targets.toDF("target_key", "donations_estimate", "all_donations")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per currency to help detect outliers before loading."""
    donations = ParquetTables(spark, data_dir)["staged_donations"]
    estimates = sketches.quantile_estimates(
        donations, "currency", "amount", AMOUNT_PERCENTILES
    )
    return estimates.toDF("currency", "pct", "amounts", "amount_estimate")


def _add_table_name(name: str, violations: DataFrame) -> DataFrame:
    return violations.selectExpr(f"{sql_literal(name)} AS table_name", "*")
