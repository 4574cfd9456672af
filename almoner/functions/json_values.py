"""Convert loosely typed JSON values, stored as variants, to declared types.

A variant distinguishes a missing key (SQL null), JSON null, ``0`` and ``"0"``, which flags and
audits rely on. Every conversion returns null for an invalid value. Spark's casts alone are too
lenient for that: they accept ``'2018'`` as a date and ``'1e5'`` as an amount.
"""

from almoner.functions.json_numbers import NUMBER_SENTINEL
from almoner.functions.text import WHITESPACE, sql_literal, trim_whitespace

INTEGER_PATTERN = "[+-]?[0-9]+"
DECIMAL_PATTERN = "[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
INSTANT_PATTERN = (
    DATE_PATTERN + "[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})?"
)

# Range of Unix timestamps for years 0001 through 9999.
MIN_UNIX_SECONDS = -62_135_596_800
MAX_UNIX_SECONDS = 253_402_300_799


def json_type(value: str) -> str:
    """Classify a value as 'null', 'text', 'number', 'boolean' or 'nested'."""
    string_type = f"IF(startswith(CAST({value} AS STRING), '{NUMBER_SENTINEL}'), 'number', 'text')"
    return f"""CASE substring_index(coalesce(schema_of_variant({value}), 'VOID'), '<', 1)
        WHEN 'VOID' THEN 'null' WHEN 'STRING' THEN {string_type} WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'nested' WHEN 'OBJECT' THEN 'nested' ELSE 'number' END"""


def is_nested(value: str) -> str:
    """Check whether the value is an object or an array."""
    return f"""(try_cast({value} AS ARRAY<VARIANT>) IS NOT NULL
        OR try_cast({value} AS MAP<STRING, VARIANT>) IS NOT NULL)"""


def is_present(value: str) -> str:
    """Check whether the key exists and its value is not JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def is_non_empty(value: str) -> str:
    """Check that the value is not missing, JSON null or an empty string."""
    return f"coalesce(CAST({value} AS STRING) <> '', false)"


def raw_text(value: str) -> str:
    """Return a scalar as a string without cleaning it, or null for a nested value."""
    return f"replace({_scalar_text(value)}, '{NUMBER_SENTINEL}')"


def as_text(value: str) -> str:
    """Convert a scalar to a trimmed string.

    An empty string becomes null, so only whitespace-only input produces an empty string.
    """
    return f"IF({is_present(value)}, {trim_whitespace(_null_if_empty(_scalar_text(value)))}, NULL)"


def as_flag(value: str) -> str:
    """Return false for JSON null, false, 0 or an empty string, null if missing, otherwise true."""
    return f"""(to_json({value}) NOT IN ('null', 'false', '0', '0.0', '-0.0', '""'))"""


def as_bigint(value: str) -> str:
    """Convert an integer or integer string to BIGINT, returning null on overflow."""
    return f"try_cast({_text_if_matches(value, INTEGER_PATTERN)} AS BIGINT)"


def as_int(value: str) -> str:
    """Convert an integer or integer string to INT, returning null on overflow."""
    return f"try_cast({_text_if_matches(value, INTEGER_PATTERN)} AS INT)"


def as_decimal(value: str, scale: int = 9) -> str:
    """Convert a number or plain decimal string to DECIMAL, rounded half up to ``scale`` places."""
    return (
        f"try_cast({_text_if_matches(value, DECIMAL_PATTERN)} AS DECIMAL(38, {scale}))"
    )


def as_date(value: str) -> str:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return f"try_cast({_text_if_matches(value, DATE_PATTERN)} AS DATE)"


def as_instant(value: str) -> str:
    """Parse a valid timestamp, assuming UTC unless it has an offset."""
    with_zone = f"regexp_replace({_text_if_matches(value, INSTANT_PATTERN)}, '^.{{19}}$', '$0Z')"
    return f"try_cast({with_zone} AS TIMESTAMP_LTZ)"


def from_unix_seconds(value: str) -> str:
    """Convert Unix seconds, as a number or numeric string, to a millisecond-precision timestamp."""
    seconds = as_decimal(value, scale=3)
    in_range = f"filter(array({seconds}), s -> s >= {MIN_UNIX_SECONDS} AND s <= {MAX_UNIX_SECONDS})"
    return f"timestamp_seconds(get({in_range}, 0))"


def _text_if_matches(value: str, pattern: str) -> str:
    """Return the value as a trimmed string if it fully matches the pattern, otherwise null."""
    padding = f"[{WHITESPACE}]*+"
    anchored_pattern = sql_literal(rf"\A{padding}({pattern}){padding}\z")
    return _null_if_empty(
        f"regexp_extract(CAST({value} AS STRING), {anchored_pattern}, 1)"
    )


def _scalar_text(value: str) -> str:
    """Cast a scalar to a string, or return null for a nested value.

    The cast formats an exact number as a plain decimal without trailing fractional zeros.
    """
    return f"IF({is_nested(value)}, NULL, CAST({value} AS STRING))"


def _null_if_empty(text: str) -> str:
    """Replace an empty string with null.

    Avoids ``nullif``, which would evaluate the expression twice; variant casts are slow.
    """
    return f"get(array_remove(array({text}), ''), 0)"
