"""Parse variable-width CSV records into arrays of cells, and cast cells to typed values.

An unquoted empty field is null and a quoted one is an empty string. Nothing is trimmed. Spark's
``from_csv`` requires a fixed field count, which manually maintained spreadsheets do not guarantee.
"""

from almoner.functions.json_values import INTEGER_PATTERN
from almoner.functions.text import sql_literal, sql_literals

# Accepted boolean values, matched case-insensitively.
TRUE_VALUES = ("true", "t", "yes", "y", "on", "1")
FALSE_VALUES = ("false", "f", "no", "n", "off", "0")

_QUOTED = '"((?:[^"]++|"")*+)"'
_NEXT_FIELD = sql_literal(rf'\G((?:{_QUOTED}|(?!"))[^,]*+),')
_QUOTED_FIELD = sql_literal(f"(?s){_QUOTED}(.*)")
_FIELD_IN_LINE = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r]*+'
_COMPLETE_LINE = sql_literal(rf"\A{_FIELD_IN_LINE}(?:[,\r]{_FIELD_IN_LINE})*+\z")
_NEXT_RECORD = sql_literal(rf"\G({_FIELD_IN_LINE}(?:,{_FIELD_IN_LINE})*+)\r")
_NEEDS_QUOTES = sql_literal(r'[",\r\n]|\A[\x00- ]*\z')


def split_record(record: str) -> str:
    """Split a CSV record into an array of cells, or return null if it has an unclosed quote."""
    fields = f"regexp_extract_all(concat({record}, ','), {_NEXT_FIELD}, 1)"
    unescaped = f"""replace(regexp_extract(field, {_QUOTED_FIELD}, 1), '""', '"')"""
    suffix = f"regexp_extract(field, {_QUOTED_FIELD}, 2)"
    cell = f"""CASE left(field, 1)
        WHEN '' THEN NULL WHEN '"' THEN concat({unescaped}, {suffix}) ELSE field END"""
    quoted_split = f"IF(array_join({fields}, ',') = {record}, transform({fields}, field -> {cell}), NULL)"
    simple_split = (
        f"transform(split({record}, ','), field -> IF(field = '', NULL, field))"
    )
    return f"""IF(contains({record}, '"'), {quoted_split}, {simple_split})"""


def has_unclosed_quote(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return f"""(contains({line}, '"') AND NOT {line} RLIKE {_COMPLETE_LINE})"""


def split_on_carriage_returns(text: str) -> str:
    """Split text into records on unquoted carriage returns. Assumes no unclosed quotes."""
    trimmed = rf"trim(TRAILING '\r' FROM {text})"
    records = rf"regexp_extract_all({trimmed} || '\r', {_NEXT_RECORD}, 1)"
    return rf"IF(contains({trimmed}, '\r'), {records}, array({trimmed}))"


def join_record(cells: str) -> str:
    """Serialize cells as a CSV record with minimal quoting. The inverse of ``split_record``."""
    quoted = """concat('"', replace(cell, '"', '""'), '"')"""
    field = f"IF(cell RLIKE {_NEEDS_QUOTES}, {quoted}, cell)"
    return f"array_join(transform({cells}, cell -> {field}), ',', '')"


def cast_cell(cell: str, sql_type: str) -> str:
    """Cast a cell to STRING, BIGINT or BOOLEAN, returning null if it is invalid for that type."""
    if sql_type == "BIGINT":
        anchored_pattern = sql_literal(rf"\A{INTEGER_PATTERN}\z")
        return f"try_cast(regexp_extract({cell}, {anchored_pattern}, 0) AS BIGINT)"
    if sql_type == "BOOLEAN":
        return f"""CASE WHEN lower({cell}) IN ({sql_literals(TRUE_VALUES)}) THEN true
            WHEN lower({cell}) IN ({sql_literals(FALSE_VALUES)}) THEN false END"""
    if sql_type == "STRING":
        return cell
    raise ValueError(f"a sheet cannot hold a column of type {sql_type}")
