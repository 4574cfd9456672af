"""Preserve the full precision of JSON numbers.

A variant stores a plain decimal of up to 38 digits exactly, but any other number as a double, which
rounds 9007199254740993e0 and overflows 1e400 to infinity. Such numbers are therefore rewritten in
plain decimal notation before the JSON is parsed, by shifting the decimal point.
"""

from almoner.functions.text import sql_literal

MAX_VARIANT_DIGITS = 38
# Prevents a short literal from expanding into an arbitrarily long string.
MAX_EXPONENT = 1000

# A number too long for a variant is encoded as a string with this prefix. The characters are
# whitespace, so every conversion trims them.
NUMBER_SENTINEL = "\N{OGHAM SPACE MARK}\N{MEDIUM MATHEMATICAL SPACE}" * 2

_MAY_BE_INEXACT = sql_literal(
    rf"[:,\[]\s*+-?(?:[0-9.]++[eE]|[0-9.]{{{MAX_VARIANT_DIGITS + 1}}})"
)
# Matches a string, an unquoted token (with any colon that would make it a key), or delimiters.
_TOKEN = sql_literal(
    r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\s:,\[\]{}]++(?:\s*+:)?|[\s:,\[\]{}]++'
)
_NUMBER = sql_literal(r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z")


def with_exact_numbers(json_text: str) -> str:
    """Rewrite JSON so that no number is parsed as a double. Malformed JSON stays malformed.

    A number whose exponent exceeds MAX_EXPONENT in magnitude becomes an empty array, which matches
    no column type and is therefore reported like any other invalid value.
    """
    rewritten_token = f"IF(token RLIKE {_NUMBER}, {_to_plain_decimal('token')}, token)"
    tokens = f"transform(regexp_extract_all({json_text}, {_TOKEN}, 0), token -> {rewritten_token})"
    return f"IF({json_text} RLIKE {_MAY_BE_INEXACT}, array_join({tokens}, ''), {json_text})"


def _to_plain_decimal(number: str) -> str:
    mantissa = f"regexp_extract({number}, '[0-9.]+', 0)"
    digits = f"replace({mantissa}, '.')"
    exponent = f"try_cast(split_part(lower({number}) || 'e0', 'e', 2) AS INT)"
    point_pos = f"(length(substring_index({mantissa}, '.', 1)) + {exponent})"
    padded = f"repeat('0', -{point_pos}) || {digits} || repeat('0', {point_pos} - length({digits}))"
    with_point = f"btrim(overlay({padded} PLACING '.' FROM greatest({point_pos}, 0) + 1 FOR 0), '0')"
    unsigned = f"regexp_replace(trim(TRAILING '.' FROM {with_point}), '^[.]', '0.')"
    signed = f"IF(startswith({number}, '-'), '-', '') || {unsigned}"
    encoded = f"""IF(length(translate(plain, '-.', '')) <= {MAX_VARIANT_DIGITS}, plain,
        '"{NUMBER_SENTINEL}' || plain || '"')"""
    return f"""CASE WHEN trim(BOTH '0' FROM {digits}) = '' THEN '0'
        WHEN {exponent} BETWEEN -{MAX_EXPONENT} AND {MAX_EXPONENT}
        THEN transform(array({signed}), plain -> {encoded})[0] ELSE '[]' END"""
