"""Match and analyze income reports, which the migration does not load beyond staging."""

from pyspark.sql import DataFrame

from almoner.functions.time import to_local_date
from almoner.operators.frames import summarize
from almoner.operators.joins import lookup
from almoner.people.state import address_owners


def match_income_to_people(
    income: DataFrame, people: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Match income reports to people by donor email, adding ``person_id`` and ``outcome``.

    If several person rows share a report's contact_id, the one with the lowest record_no is used.
    """
    donors = summarize(
        people, ["id AS contact_id"], email_key="min_by(lower(email), record_no)"
    )
    donor_lookup = lookup(
        donors.selectExpr("*", "true AS known"), address_owners(addresses), "email_key"
    )
    outcome_expr = """CASE WHEN known IS NULL THEN 'no_donor' WHEN person_id IS NULL THEN 'no_person'
        ELSE 'linked' END"""
    joined = lookup(income, donor_lookup, "contact_id")
    return joined.selectExpr(*income.columns, "person_id", f"{outcome_expr} AS outcome")


def compute_giving_per_period(income: DataFrame, donations: DataFrame) -> DataFrame:
    """Total the donor's donations in each report's period and currency, with their share of income.

    A period's total is the running total at its end minus the running total before its start,
    which avoids a range join between reports and donations. Donations are pre-aggregated by day,
    so even the most active donor's window partition has at most one row per calendar day.
    """
    partition_keys = ["contact_id", "currency"]
    period_bounds = income.selectExpr(
        "*",
        """stack(2, true, IF(start_date <= end_date, end_date, NULL),
                    false, IF(start_date <= end_date, date_sub(start_date, 1), NULL))
            AS (closes, day)""",
    )
    dated_donations = donations.selectExpr(
        *partition_keys, f"{to_local_date('created_at')} AS day", "1 AS n", "amount"
    )
    daily_totals = summarize(
        dated_donations.union(
            period_bounds.selectExpr(*partition_keys, "day", "0", "NULL")
        ).dropna(subset=[*partition_keys, "day"]),
        [*partition_keys, "day"],
        n="sum(n)",
        amount="sum(amount)",
        is_bound="bool_or(n = 0)",
    )
    window = "OVER (PARTITION BY contact_id, currency ORDER BY day)"
    running_totals = daily_totals.selectExpr(
        *partition_keys,
        "day",
        "is_bound",
        f"sum(n) {window} AS n",
        f"sum(amount) {window} AS total",
    )
    period_totals = summarize(
        lookup(
            period_bounds, running_totals.filter("is_bound"), [*partition_keys, "day"]
        ),
        ["record_no", "element_no", "contact_id", "amount AS income"],
        donations="coalesce(sum(IF(closes, n, -n)), 0)",
        given="coalesce(sum(IF(closes, total, -total)), 0)",
    )
    percent_expr = (
        "IF(income > 0, 100 * CAST(given AS DOUBLE) / CAST(income AS DOUBLE), NULL)"
    )
    return period_totals.selectExpr("*", f"{percent_expr} AS given_percent")
