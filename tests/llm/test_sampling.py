import pytest
from pyspark.sql.functions import xxhash64

from almoner.llm.sampling import bounded_sample
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("size", [0, 30, 100_000])
def test_bounded_sample_returns_rows_with_lowest_hashes(spark, size):
    df = spark.range(size)
    expected_df = df.orderBy(xxhash64("id")).limit(50)
    assert collect_sorted_tuples(bounded_sample(df, 50, "id")) == collect_sorted_tuples(
        expected_df
    )
