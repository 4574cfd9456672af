"""Test jobs that amend or review a completed migration against the row-by-row reference model."""

import shutil
from decimal import Decimal
from operator import itemgetter

import pytest
from almoner.functions.amounts import subtract_exact
from tests import model
from tests.support import assert_same_rows, collect_sorted_tuples

POSITION_KEY = itemgetter("record_no", "element_no")
use_edge_case_dataset = pytest.mark.parametrize("dataset", ["awkward"])


def test_subtract_exact_preserves_nine_decimal_places(frame):
    max_amount = "9" * 29 + "." + "9" * 9
    cases = [
        ("0", "1e-9", "-1e-9"),
        (max_amount, "1e-9", max_amount[:-1] + "8"),
        (max_amount, "-1", None),
    ]
    rows = [tuple(amount and Decimal(amount) for amount in case) for case in cases]
    amounts_df = frame("a DECIMAL(38, 9), b DECIMAL(38, 9)", rows)
    assert_same_rows(
        collect_sorted_tuples(amounts_df, "a", "b", subtract_exact("a", "b")), rows
    )
