"""Row-level staging constraints and their reject reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from almoner.functions.text import has_edge_space
from almoner.operators.frames import materialize
from almoner.operators.joins import KeySample, lookup, mark_present
from almoner.operators.merges import flag_duplicates
from almoner.sources.tables import SHEET_COLUMNS

# A donation's reject reason, regardless of its donor, or null if it is valid.
# Requires the columns added by ``add_donation_quality_flags``.
DONATION_REJECT_REASON_SQL = """CASE WHEN coalesce(target, '') = '' THEN 'no_target'
    WHEN bad_currency THEN 'bad_currency' WHEN repeated_hash THEN 'repeated_hash' END"""


def get_trim_checked_columns(table: str) -> list[str]:
    """Return a rule table's string columns that must not have leading or trailing spaces.

    ``donation_target`` is exempt because it must match exactly what the donor typed.
    """
    columns = SHEET_COLUMNS[table].items()
    return [
        name
        for name, sql_type in columns
        if sql_type == "STRING" and name != "donation_target"
    ]


def add_donation_quality_flags(
    donations: DataFrame,
    currencies: DataFrame,
    key_sample: KeySample | None = None,
    few_reads: bool = False,
) -> DataFrame:
    """Add the ``bad_currency`` and ``repeated_hash`` data quality flags.

    ``bad_currency`` is true for a non-null currency that is not in ``currencies``.
    ``repeated_hash`` is true if a donation with a lower id has the same md5_hash.
    """
    key_sample = key_sample or KeySample(donations.select("md5_hash", "currency"))
    flagged_df = flag_duplicates(
        donations,
        "md5_hash",
        "id",
        "repeated_hash",
        keys_like=key_sample,
        few_reads=few_reads,
    )
    flagged_df = mark_present(
        flagged_df, "currency", currencies, "listed", keys_like=key_sample
    )
    bad_currency_expr = "currency IS NOT NULL AND NOT listed AS bad_currency"
    return flagged_df.selectExpr(*donations.columns, bad_currency_expr, "repeated_hash")


def add_donor_kept_flag(
    donations: DataFrame,
    classified_people: DataFrame,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``donor_kept``: whether cleansing keeps the donor, or null if there is no such donor."""
    donors = classified_people.selectExpr(
        "id AS contact_id", "outcome = 'kept' AS donor_kept"
    )
    return lookup(donations, donors, "contact_id", keys_like=keys_like)


def validate_rules(table: str, rules: DataFrame) -> DataFrame:
    """Add ``refusal`` to a rule table: the row's reject reason, or null if it is valid.

    A null ``skip`` defaults to false, since unmarked merge candidates are not skipped.
    """
    columns = [
        "coalesce(skip, false) AS skip" if c == "skip" else c for c in rules.columns
    ]
    reject_conditions = {
        "edge_space": " OR ".join(map(has_edge_space, get_trim_checked_columns(table)))
    }
    if table == "org_rules":
        rules = flag_duplicates(rules, "donation_target", "rule_no")
        reject_conditions |= {
            "no_target": "donation_target IS NULL",
            "repeated_target": "repeated",
        }
    elif table == "do_not_import":
        keyed_df = rules.selectExpr("*", "lower(email) AS email_key")
        numbered_df = materialize(
            keyed_df.withColumn("row_no", monotonically_increasing_id())
        )
        rules = flag_duplicates(numbered_df, "email_key", "struct(email, row_no)")
        reject_conditions |= {"no_email": "email IS NULL", "repeated_email": "repeated"}
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_conditions.items()
    )
    return rules.selectExpr(*columns, f"CASE {cases} END AS refusal")
