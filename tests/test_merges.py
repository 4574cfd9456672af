import pytest

from almoner.operators.constraints import ConstraintViolation, require_no_violations
from almoner.operators.merges import (
    rows_to_insert,
    first_per_key,
    flag_duplicates,
    find_unmatched_keys,
    update_from,
    upsert_columns,
)
from tests.support import collect_sorted_tuples

ITEMS_SCHEMA = "id INT, name STRING, note STRING"


def test_first_per_key_keeps_entire_row_including_nulls(frame):
    df = frame(ITEMS_SCHEMA, [(2, "a", "later"), (1, "a", None), (3, None, "keyless")])
    assert collect_sorted_tuples(first_per_key(df, ["name"], ["id"])) == [
        (None, 3, "keyless"),
        ("a", 1, None),
    ]


def test_flag_duplicates_counts_only_rows_matching_the_condition(frame):
    df = frame(
        ITEMS_SCHEMA,
        [(1, "a", "void"), (2, "a", ""), (3, "a", ""), (4, None, ""), (5, None, "")],
    )
    flagged_df = flag_duplicates(df, "name", "id", among="note <> 'void'")
    assert collect_sorted_tuples(flagged_df.filter("repeated"), "id") == [(3,)]


def test_update_overwrites_with_null_and_does_not_insert(frame):
    target_df = frame(ITEMS_SCHEMA, [(1, "a", "old"), (2, "b", "old")])
    updates_df = frame("id INT, note STRING", [(1, None), (3, "stray")])
    assert collect_sorted_tuples(update_from(target_df, updates_df, "id")) == [
        (1, "a", None),
        (2, "b", "old"),
    ]


def test_insert_skips_existing_keys_and_keeps_first_source_row(frame):
    target_df = frame(ITEMS_SCHEMA, [(9, "A", "existing")])
    source_df = frame(
        ITEMS_SCHEMA, [(1, "a", "clash"), (3, "b", "second"), (2, "B", "first")]
    )
    inserts_df = rows_to_insert(target_df, source_df, "lower(name)", ["id"])
    assert collect_sorted_tuples(inserts_df) == [(2, "B", "first")]
    assert rows_to_insert(
        target_df.union(inserts_df), source_df, "lower(name)", ["id"]
    ).isEmpty()


def test_upsert_updates_only_specified_columns_and_is_idempotent(frame):
    target_df = frame(ITEMS_SCHEMA, [(1, "kept", "old"), (2, "alone", "old")])
    source_df = frame(ITEMS_SCHEMA, [(1, "ignored", None), (3, "new", "new")])
    upserted_df = upsert_columns(target_df, source_df, "id", ["note"])
    assert collect_sorted_tuples(upserted_df) == [
        (1, "kept", None),
        (2, "alone", "old"),
        (3, "new", "new"),
    ]
    assert collect_sorted_tuples(
        upsert_columns(upserted_df, source_df, "id", ["note"])
    ) == collect_sorted_tuples(upserted_df)


def test_failed_reconciliation_reports_unmatched_keys(frame):
    sides = {
        "ours": frame("id INT", [(1,), (2,), (2,)]),
        "theirs": frame("id INT", [(2,), (3,)]),
    }
    unmatched_df = find_unmatched_keys("id", sides)
    assert collect_sorted_tuples(unmatched_df) == [(1, "ours"), (3, "theirs")]
    with pytest.raises(ConstraintViolation, match='unmatched: {"id":1,"side":"ours"}'):
        require_no_violations({"unmatched": unmatched_df})
