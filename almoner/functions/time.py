"""Date functions whose results do not depend on the session time zone."""

from almoner.functions.text import sql_literal

SECONDS_PER_DAY = 86_400


def to_local_date(timestamp: str, time_zone: str = "UTC") -> str:
    """Return the calendar date of a timestamp in the given time zone."""
    seconds = f"unix_seconds(from_utc_timestamp({timestamp}, {sql_literal(time_zone)}))"
    return f"date_from_unix_date(CAST(floor({seconds} / {SECONDS_PER_DAY}) AS INT))"
