"""Check that results are unaffected by task failures and lost shuffle output."""

import random
from itertools import accumulate

from almoner.operators.numbering import number_rows, running_sums
from tests.support import losing_machines, collect_sorted_tuples


def test_row_numbers_and_running_sums_have_no_gaps_or_duplicates(
    spark, frame, large, tmp_path
):
    keys = random.Random(0).sample(range(10**6), 20_000)
    with losing_machines(spark, tmp_path / "losses", every=1):
        numbered_df, last_number = number_rows(
            frame("key BIGINT", zip(keys)), ["key"], "n"
        )
        actual = collect_sorted_tuples(
            running_sums(numbered_df, ["n"], "key", "before")
        )
    keys.sort()
    assert last_number == len(keys)
    assert actual == list(
        zip(keys, range(1, last_number + 1), accumulate(keys, initial=0))
    )
