"""Check that sketch estimates stay within their documented error bounds."""

from decimal import Decimal

from almoner.operators.sketches import frequent_values, quantile_estimates
from tests.model import lower
from tests.support import collect_sorted_tuples


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    [(item, estimate, total)] = collect_sorted_tuples(
        frequent_values(spark.range(200_000).selectExpr(value_expr), 0.01)
    )
    assert (item, total) == ("often", 200_000) and abs(estimate - 2000) <= 250


def test_quantiles_rank_decimals_that_round_to_the_same_double(frame):
    def make_amounts(integer_part):
        return [Decimal(f"{integer_part}.{i:09d}") for i in range(1000)]

    groups = {
        "close": make_amounts(10**12),
        "huge": make_amounts(10**28) + make_amounts(10**28 + 10**11),
    }
    groups["owed"] = sorted(make_amounts(-(10**15)) + make_amounts(5))
    rows = [(name, amount) for name, values in groups.items() for amount in values]
    df = frame("name STRING, amount DECIMAL(38, 9)", rows)
    estimates = collect_sorted_tuples(
        quantile_estimates(df, "name", "amount", [1, 50, 90, 99])
    )
    assert len(estimates) == 12
    for name, pct, size, estimate in estimates:
        assert (
            abs(groups[name].index(estimate) + 1 - size * pct / 100) <= size / 200 + 1
        )
