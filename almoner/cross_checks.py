"""Independent reference queries, in DuckDB SQL, for validating job output.

Each ``sql/NAME.sql`` next to a package's jobs defines one relation over the input tables. It may
depend on other such relations, declared in a ``-- uses: a, b`` line. The queries favour
readability over scalability and are meant for checking results on small datasets.
"""

import re
from pathlib import Path

from almoner.export.schema import TABLES

DECLARED_KEYS_SQL = (
    "FROM (VALUES\n"
    + ",\n".join(
        f"('{table.array_key or 'record'}', '{field.key}', '{table.name}', '{field.column}', "
        f"'{field.kind.name}', '{field.kind.sql_type}')"
        for table in TABLES
        for field in table.fields
    )
    + "\n) AS declared (found_in, json_key, table_name, column_name, kind, sql_type)\n"
)

_RELATIONS = {"declared_keys": DECLARED_KEYS_SQL} | {
    path.stem: path.read_text(encoding="utf-8")
    for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def exists(name: str) -> bool:
    return name in _RELATIONS


def build_query(name: str) -> str:
    """Build a self-contained query for a relation, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _RELATIONS[relation]
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{sql})" for cte, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
