"""Select the people to migrate and cascade-delete the rest along with their dependent rows."""

from pyspark.sql import DataFrame

from almoner.export.normalize import NormalizedExport, row_array_sql
from almoner.export.schema import DEPENDENT_TABLES, PERSON_TABLE
from almoner.functions.text import contains_word, sql_literal
from almoner.operators.frames import materialize, summarize
from almoner.operators.joins import lookup, mark_present
from almoner.sources.tables import ParquetTables

TEST_ACCOUNT_WORD = "test"


def classify_people(
    people: DataFrame, blocklist: DataFrame, test_word: str = TEST_ACCOUNT_WORD
) -> DataFrame:
    """Add ``email_key`` and ``outcome``: 'no_email', 'blocklisted', 'test_like' or 'kept'.

    ``test_word`` is matched as a substring, so real names can be false positives; use
    ``summarize_removal_impact`` to review them.
    """
    blocked_emails = blocklist.selectExpr("lower(email)").distinct()
    keyed_df = people.selectExpr("*", "lower(email) AS email_key")
    outcome_expr = f"""CASE WHEN email IS NULL THEN 'no_email' WHEN blocked THEN 'blocklisted'
        WHEN {contains_word(["first_name", "last_name", "email"], test_word)} THEN 'test_like'
        ELSE 'kept' END"""
    flagged_df = mark_present(keyed_df, "email_key", blocked_emails, "blocked")
    return flagged_df.selectExpr(*keyed_df.columns, f"{outcome_expr} AS outcome")


def filter_valid_donors(people: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return the people to migrate (the *donors*), with their lowercased email as ``email_key``."""
    return classify_people(people, blocklist).filter("outcome = 'kept'").drop("outcome")


def load_staged_donors(tables: ParquetTables) -> DataFrame:
    """Load the valid donors from an input folder's staged people."""
    return filter_valid_donors(tables["staged_people"], tables["do_not_import"])


def add_name_keys(people: DataFrame) -> DataFrame:
    """Add ``first_key`` and ``last_key``, the lowercased names; null where a name is empty."""
    return people.selectExpr(
        "*",
        "nullif(lower(first_name), '') AS first_key",
        "nullif(lower(last_name), '') AS last_key",
    )


def summarize_removal_impact(
    classified_people: DataFrame, donations: DataFrame
) -> DataFrame:
    """Report each removed person's reason, donation stats and kept people with the same name."""
    keyed_df = add_name_keys(classified_people)
    name_keys = ["first_key", "last_key"]
    kept_name_stats = summarize(
        keyed_df.filter("outcome = 'kept'"),
        name_keys,
        namesakes="count(1)",
        namesake_id="min(id)",
    )
    donation_stats = summarize(
        donations,
        ["contact_id AS id"],
        donations="count(1)",
        last_donation_at="max(created_at)",
    )
    return (
        lookup(keyed_df.filter("outcome <> 'kept'"), kept_name_stats, name_keys)
        .join(donation_stats, "id", "left")
        .selectExpr(
            "id AS entity_id",
            "outcome AS reason",
            "coalesce(donations, 0) AS donations",
            "last_donation_at",
            "coalesce(namesakes, 0) AS namesakes",
            "namesake_id",
        )
    )


class CascadeDelete:
    """Remove excluded people from a normalized export, along with all rows that reference them.

    Rows are matched to people by foreign key, regardless of which source record either came from.
    """

    def __init__(self, export: NormalizedExport, blocklist: DataFrame):
        self._export = export
        self._judged = classify_people(export.rows(PERSON_TABLE), blocklist)
        self._parents = materialize(
            summarize(
                self._judged, ["id AS parent_id"], kept="bool_or(outcome = 'kept')"
            )
        )

    def kept_tables(self) -> dict[str, DataFrame]:
        """Return every table, filtered to the kept people and the rows that reference them."""
        tables = self._export.staging_tables()
        tables[PERSON_TABLE.name] = self._judged.filter("outcome = 'kept'").drop(
            "email_key", "outcome"
        )
        kept_ids = self._parents.filter("kept").select("parent_id")
        for table in DEPENDENT_TABLES:
            df = tables[table.name]
            foreign_key = table.person_column
            filtered_df = lookup(
                df, kept_ids.toDF(foreign_key), foreign_key, "left_semi"
            )
            tables[table.name] = filtered_df.selectExpr(*df.columns)
        return tables

    def fates(self) -> DataFrame:
        """Return (table_name, kept) for every row; ``kept`` is null for orphaned rows."""
        parent_ref_exprs = ", ".join(
            f"""transform({row_array_sql(table)}, row ->
                ({sql_literal(table.name)} AS table_name, row.{table.person_column} AS parent_id))"""
            for table in DEPENDENT_TABLES
        )
        dependents = self._export.records.selectExpr(
            f"inline(concat({parent_ref_exprs}))"
        )
        people = self._judged.selectExpr(
            sql_literal(PERSON_TABLE.name), "outcome = 'kept'"
        )
        return (
            lookup(dependents, self._parents, "parent_id")
            .drop("parent_id")
            .union(people)
        )
