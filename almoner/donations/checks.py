"""Data quality checks for donations that pass all constraints but would distort the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from almoner.functions.text import sql_literal
from almoner.functions.time import to_local_date
from almoner.operators.frames import summarize
from almoner.operators.joins import lookup
from almoner.operators.merges import flag_duplicates


def find_duplicate_donations(donations: DataFrame, donors: DataFrame) -> DataFrame:
    """Return the entry count and id range of each duplicated donation that hash dedup misses.

    Entries are duplicates if donor email, timestamp, target, currency and amount are all non-null
    and equal. Matching on email also catches a donor entered under two ids.
    """
    deduplicated = flag_duplicates(donations, "md5_hash", "id").filter("NOT repeated")
    emails = donors.selectExpr("id AS contact_id", "email_key AS donor_email")
    with_email = lookup(
        deduplicated, emails, "contact_id", "inner", keys_like=donations
    )
    return summarize(
        with_email.filter("target <> ''").dropna(
            subset=["created_at", "currency", "amount"]
        ),
        [
            "donor_email",
            "created_at",
            "lower(target) AS target_key",
            "currency",
            "amount",
        ],
        entries="count(1)",
        first_id="min(id)",
        last_id="max(id)",
    ).filter("entries > 1")


def summarize_date_shifts(donations: DataFrame, time_zones: Sequence[str]) -> DataFrame:
    """Count donations whose local and UTC dates differ, per time zone, UTC year and currency."""
    stack_args = ", ".join(
        f"{sql_literal(zone)}, {to_local_date('created_at', zone)}"
        for zone in time_zones
    )
    with_dates = donations.filter("created_at IS NOT NULL").selectExpr(
        "currency",
        "amount",
        f"{to_local_date('created_at')} AS utc_day",
        f"stack({len(time_zones)}, {stack_args}) AS (time_zone, local_day)",
    )
    year_differs = "year(local_day) <> year(utc_day)"
    return summarize(
        with_dates,
        ["time_zone", "year(utc_day) AS utc_year", "currency"],
        donations="count(1)",
        other_day="count_if(local_day <> utc_day)",
        other_year=f"count_if({year_differs})",
        other_year_total=f"sum(IF({year_differs}, amount, NULL))",
    )
