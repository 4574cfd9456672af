"""Text functions."""

from collections.abc import Iterable

# Unicode White_Space characters, plus the byte order mark.
WHITESPACE = "".join(
    map(
        chr,
        (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))
        + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF),
    )
)


def sql_literal(value: str) -> str:
    """Quote and escape a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literals(values: Iterable[str]) -> str:
    """Format Python strings as a comma-separated list of SQL literals."""
    return ", ".join(sql_literal(value) for value in values)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` strips only U+0020."""
    return f"btrim({text}, {sql_literal(WHITESPACE)})"


def has_edge_space(text: str) -> str:
    """Check whether the text has a leading or trailing space (U+0020)."""
    return f"({text} <> trim({text}))"


def contains_word(texts: Iterable[str], word: str) -> str:
    """Check whether any of the texts contains ``word``, ignoring case. Never returns null."""
    condition = " OR ".join(
        f"contains(lower({text}), {sql_literal(word.lower())})" for text in texts
    )
    return f"coalesce({condition}, false)"


def ngrams(text: str, size: int) -> str:
    """Return the distinct character n-grams of length ``size``; empty if the text is shorter."""
    return f"array_distinct(regexp_extract_all({text}, '(?s)(?=(.{{{size}}})).', 1))"


def parity_sketch(values: str, code: str = "xxhash64") -> str:
    """Build a 64-bit sketch of an array, flipping one bit per value chosen by the hash ``code``.

    Adding or removing a value flips exactly one bit, so the Hamming distance between two sketches
    is a lower bound on the size of their arrays' symmetric difference.
    """
    bit_mask = f"shiftleft(1L, CAST({code}(value) & 63 AS INT))"
    return f"aggregate({values}, 0L, (bits, value) -> bits ^ {bit_mask})"


def email_local_part(email: str) -> str:
    """Return the lowercased part before the first ``@``, or null if it is empty."""
    return f"nullif(lower(substring_index({email}, '@', 1)), '')"


def email_domain(email: str) -> str:
    """Return the lowercased part after the last ``@``, or null if there is no ``@``."""
    return f"IF(contains({email}, '@'), lower(trim(substring_index({email}, '@', -1))), NULL)"
