"""Tests for reading and writing the curators' CSV rule sheets. All rules are synthetic."""

import csv
import io
import random

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from almoner.session import temporarily
from almoner.sources import raw_files
from almoner.sources.sheet_files import (
    read_sheet_folder,
    parse_sheet_records,
    write_sheet_folder,
)
from almoner.sources.tables import SCHEMAS
from almoner.staging.jobs import load_rule_sheets
from tests.awkward import EDGE_CASE_FILE_NAMES
from tests.support import collect_sorted_tuples, write_tables

CELL_STRATEGY = st.none() | st.text(alphabet=' a,"\r\n\t#\\é', max_size=4)


def to_csv_record(cells):
    if cells == [None]:
        return ""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_NOTNULL, lineterminator="").writerow(cells)
    return buffer.getvalue()


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(CELL_STRATEGY, min_size=1, max_size=4), min_size=120, max_size=120
    )
)
def test_parsing_and_file_round_trip_preserve_cells(
    spark, frame, tmp_path_factory, monkeypatch, records
):
    monkeypatch.setattr(raw_files, "BYTES_PER_VOLUME", 500)
    column_counts = {"do_not_import.csv": 1, "x - org_rules.csv": 3}
    rows = [(name, cells) for name in column_counts for cells in [["header"], *records]]
    sheets_df = frame(
        SCHEMAS["rule_sheets"],
        [(i, n, to_csv_record(c)) for i, (n, c) in enumerate(rows)],
    )
    expected = [
        (name, cells) for name, cells in rows if cells not in (["header"], [None])
    ]
    parsed_rows = collect_sorted_tuples(
        parse_sheet_records(sheets_df), "position", "file_name", "cells"
    )
    assert [row[1:] for row in parsed_rows] == expected

    folder = str(tmp_path_factory.mktemp("sheets") / "files")
    assert write_sheet_folder(sheets_df, folder).isEmpty()
    columns = ["file_name", "volume", "position", "IF(problem IS NULL, cells, NULL)"]
    actual = [
        (row[0], row[-1])
        for row in collect_sorted_tuples(read_sheet_folder(spark, folder), *columns)
    ]
    assert actual == [
        (name, cells if len(cells) == column_counts[name] else None)
        for name, cells in expected
    ]


def test_parses_long_quoted_field_without_truncation(frame):
    cells = ['say "hi", ' * 50_000, None, "last"]
    sheets_df = frame(
        SCHEMAS["rule_sheets"],
        [(1, "a.csv", "header"), (2, "a.csv", to_csv_record(cells))],
    )
    assert collect_sorted_tuples(parse_sheet_records(sheets_df), "cells") == [(cells,)]


def test_loads_sheets_with_edge_case_file_names(spark, tmp_path):
    file_names = sorted(f"{name} - org_rules.csv" for name in EDGE_CASE_FILE_NAMES)
    rows = [(i, name, "a,b,c") for i, name in enumerate(file_names * 3)]
    summary_df = load_rule_sheets(
        spark, write_tables(tmp_path, rule_sheets=rows), volume_bytes=6
    )
    assert collect_sorted_tuples(summary_df) == [
        (name, "org_rules", 2, 0) for name in file_names
    ]


def read_in_splits(spark, folder, split_bytes):
    """Return (file_name, position, cells, csv_text, problem) tuples in file order."""
    with temporarily(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        records_df = read_sheet_folder(spark, str(folder))
    return collect_sorted_tuples(
        records_df, "file_name", "position", "cells", "csv_text", "problem"
    )


def test_multi_split_read_matches_sequential_parser(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "a",
        "é",
        '5" disk',
        '"',
        '"',
        '""',
        ",",
        ",",
        ',"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
    ]
    file_contents = {
        f"{n}.csv": "".join(rng.choices(tokens, k=1500)) + 'x"x\n' for n in range(3)
    }
    # Add a two-line header and a quoted field whose record-like content spans several splits.
    file_contents["long.csv"] = (
        '"head\ner"\nfirst,"' + 'a,""b"",c\n\n' * 200 + '",end\r\nlast'
    )
    expected = []
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
        _, *records = csv.reader(io.StringIO(text, newline=""))
        expected += [(name, cells) for cells in records if cells]
    actual = read_in_splits(spark, tmp_path, 500)
    assert [
        (name, [cell or "" for cell in cells]) for name, _, cells, *_ in actual
    ] == expected
    assert len({position[0] for name, position, *_ in actual if name == "0.csv"}) > 4


def test_rejects_very_wide_record_without_failing_load(spark, tmp_path):
    rows = [
        (i, "org_rules.csv", text)
        for i, text in enumerate(["h", "," * 30_000, "a,b,c"])
    ]
    summary_df = load_rule_sheets(spark, write_tables(tmp_path, rule_sheets=rows))
    assert collect_sorted_tuples(summary_df) == [("org_rules.csv", "org_rules", 1, 1)]
