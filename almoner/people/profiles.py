"""Merge donors' side tables into profiles for the registry people they are mapped to."""

from pyspark.sql import DataFrame

from almoner.export.schema import GROUP_TABLES, Field, Table
from almoner.operators.frames import materialize, summarize, union_all
from almoner.operators.joins import join_with_auto_broadcast, lookup
from almoner.sources.store import Snapshot

_CELL_KEY = ["person_id", "table_name", "column_name"]


class Profiles:
    """Merged person profiles, where each column comes from the lowest donor id with a value.

    Nulls and empty strings count as missing; false does not. ``chosen`` has one row per person,
    table and populated column: the value as a string in ``cell``, its source in ``from_donor``,
    and the number of distinct values in ``variants``.
    """

    def __init__(self, staging: Snapshot, person_map: DataFrame):
        cells = union_all(
            _unpivot_cells(staging[table.name], table) for table in GROUP_TABLES
        )
        crosswalk = person_map.select("entity_id", "person_id")
        self._offered = materialize(
            join_with_auto_broadcast(cells, crosswalk, "entity_id", "inner")
        )
        distinct_values = summarize(
            self._offered, [*_CELL_KEY, "cell"], from_donor="min(entity_id)"
        )
        self.chosen = materialize(
            summarize(
                distinct_values,
                _CELL_KEY,
                cell="min_by(cell, from_donor)",
                from_donor="min(from_donor)",
                variants="count(1)",
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Pivot the chosen values into typed side tables, one row per person with any value."""
        cell_map_expr = "map_from_entries(collect_list(struct(column_name, cell)))"
        cell_maps = materialize(
            summarize(self.chosen, ["table_name", "person_id"], cells=cell_map_expr)
        )
        return {
            table.name: cell_maps.filter(cell_maps.table_name == table.name).selectExpr(
                "person_id",
                *(
                    f"CAST(cells['{field.column}'] AS {field.kind.sql_type}) AS `{field.column}`"
                    for field in _value_fields(table)
                ),
            )
            for table in GROUP_TABLES
        }

    def overruled(self) -> DataFrame:
        """Return the values discarded in conflicts, each with its donor and the ``chosen_cell``."""
        conflicts = self.chosen.filter("variants > 1").selectExpr(
            *_CELL_KEY, "cell AS chosen_cell"
        )
        return lookup(self._offered, conflicts, _CELL_KEY, "inner").filter(
            "cell <> chosen_cell"
        )


def _value_fields(table: Table) -> list[Field]:
    return [field for field in table.fields if field.column != table.person_column]


def _unpivot_cells(df: DataFrame, table: Table) -> DataFrame:
    map_entries = ", ".join(
        f"'{f.column}', string(`{f.column}`)" for f in _value_fields(table)
    )
    unpivot_expr = f"explode(map({map_entries})) AS (column_name, cell)"
    return df.selectExpr(
        "entity_id", f"'{table.name}' AS table_name", unpivot_expr
    ).filter("cell <> ''")
