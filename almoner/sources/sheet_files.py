"""Read and write manually curated CSV sheets, mapped to rule tables by file name.

Both readers return *sheet records*: file_name, table_name, volume and position (which order the
records within a file), cells, csv_text, and ``problem`` (why the record cannot be loaded, or null).
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.csv_fields import join_record, split_record
from almoner.functions.text import sql_literal, sql_literals
from almoner.operators.frames import summarize
from almoner.operators.joins import join_with_auto_broadcast, materialize_if_large
from almoner.sources.csv_records import read_csv_records
from almoner.sources.raw_files import with_volumes, write_lines
from almoner.sources.tables import SHEET_COLUMNS

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_name_expr(file_name: str) -> str:
    """SQL for the rule table of a file such as 'Review 1 - org_rules.csv'; null if it has none."""
    stem_pattern = sql_literal(r"(?s)\A(?:.*? - )?+(.*?)(?:\.csv)?\z")
    stem_expr = f"regexp_extract({file_name}, {stem_pattern}, 1)"
    return f"IF({stem_expr} IN ({sql_literals(SHEET_COLUMNS)}), {stem_expr}, NULL)"


def parse_sheet_records(sheets: DataFrame) -> DataFrame:
    """Parse (record_no, file_name, csv_text) rows, skipping headers and empty records."""
    headers = materialize_if_large(
        summarize(sheets, ["file_name"], record_no="min(record_no)").drop("file_name")
    )
    records = join_with_auto_broadcast(
        sheets.filter("csv_text <> ''"), headers, "record_no", "left_anti"
    )
    return _parse_and_validate_cells(
        records.selectExpr(
            "*", "0 AS volume", "array(record_no) AS position", "true AS closed"
        )
    )


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read sheet records from a folder of CSV files of any size and column count."""
    return _parse_and_validate_cells(read_csv_records(spark, folder))


def write_sheet_folder(
    sheets: DataFrame, folder: str, volume_bytes: int | None = None
) -> DataFrame:
    """Write (record_no, file_name, csv_text) rows as CSV files, repeating the header per volume.

    A record with an unclosed quote would cause later records to be parsed as part of it. Such
    records are excluded from the files and returned as sheet records.
    """
    header_expr = "IF(cells IS NULL OR csv_text = '', array(csv_text), cells)"
    lines = (
        with_volumes(sheets, "csv_text", volume_bytes)
        .selectExpr(
            "*",
            "record_no = first_no AS is_header",
            f"{split_record('csv_text')} AS cells",
        )
        .selectExpr(
            "file_name",
            "record_no",
            f"{join_record(f'IF(is_header, {header_expr}, cells)')} AS line",
            """explode(CASE WHEN is_header THEN sequence(0, volumes - 1)
                WHEN cells IS NOT NULL AND csv_text <> '' THEN array(volume) END) AS volume""",
        )
    )
    write_lines(lines, sheets, folder, kind=table_name_expr("file_name"))
    return parse_sheet_records(sheets).filter(
        """contains(csv_text, '"') AND cells IS NULL"""
    )


def write_sheet(df: DataFrame, table: str, folder: str) -> None:
    """Write CSV with a sheet's schema to a new folder, leaving missing columns blank to fill in."""
    columns = [
        name if name in df.columns else f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in SHEET_COLUMNS[table].items()
    ]
    df.selectExpr(*columns).write.options(**_CSV_OPTIONS).csv(folder)


def _parse_and_validate_cells(records: DataFrame) -> DataFrame:
    """Split each record into cells and validate the field count against its table's schema."""
    field_count_cases = " ".join(
        f"WHEN {sql_literal(name)} THEN {len(cols)}"
        for name, cols in SHEET_COLUMNS.items()
    )
    problem_expr = f"""CASE WHEN table_name IS NULL THEN 'unknown_table'
        WHEN cells IS NULL THEN 'unclosed_quote'
        WHEN size(cells) <> CASE table_name {field_count_cases} END THEN 'wrong_field_count' END"""
    return records.selectExpr(
        "file_name",
        f"{table_name_expr('file_name')} AS table_name",
        "volume",
        "position",
        f"IF(closed, {split_record('csv_text')}, NULL) AS cells",
        "csv_text",
    ).selectExpr("*", f"{problem_expr} AS problem")
