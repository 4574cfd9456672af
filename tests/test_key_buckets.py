"""Tests for key lookups in bucketed tables. All addresses are synthetic test data."""

import pytest

from almoner.operators import key_buckets
from almoner.operators.key_buckets import MAX_SPANS, ROWS_PER_PAGE, KeyBuckets
from tests.support import rows_moved, collect_sorted_tuples

# One hot key accounts for a third of the rows, so it spans many pages.
ROWS = [(f"{n if n % 3 else 'Hot'}@X.example", n) for n in range(120_000)] + [
    (None, -1)
]


@pytest.fixture
def book(frame, monkeypatch):
    monkeypatch.setattr(key_buckets, "BYTES_PER_BUCKET", 500_000)
    return KeyBuckets.of(frame("email STRING, person_id INT", ROWS), "lower(email)")


def test_lookup_reads_about_one_page_per_key_when_keys_outnumber_buckets(
    spark, frame, book, tmp_path
):
    person_ids = range(1, 120_000, 7_500)
    keys_df = frame("email STRING", [(f"{n}@x.example",) for n in person_ids])
    with rows_moved(spark, tmp_path / "log") as metrics:
        actual = collect_sorted_tuples(book.narrowed(keys_df), "person_id")
    assert actual == list(zip(person_ids)) and 1 < book.parts[0].n_buckets < len(
        person_ids
    )
    assert metrics["read"] < 1.2 * ROWS_PER_PAGE * len(person_ids)


def test_lookup_returns_all_matching_rows_for_any_batch_size(frame, book):
    for batch_size in (0, 1, MAX_SPANS - 2, 8 * MAX_SPANS):
        keys = {
            "hot@x.example",
            "absent",
            *(f"{n * 31}@x.example" for n in range(batch_size)),
        }
        actual = collect_sorted_tuples(
            book.narrowed(frame("email STRING", zip([None, *keys, *keys])))
        )
        assert len(set(actual)) == len(actual)
        assert set(actual) >= {row for row in ROWS if (row[0] or "").lower() in keys}
    assert book.narrowed(frame("email STRING", [(None,)])).isEmpty()
