"""Deterministic fixed-size sampling, independent of partitioning and row order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from almoner.operators.frames import materialize_with


def bounded_sample(df: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Return up to ``sample_size`` rows, taking those with the lowest key hashes.

    Rows are counted first, so that a hash filter can reduce them to about twice the sample size.
    A top-k alone would send ``sample_size`` rows from every task to the final merge task.
    """
    df, metrics = materialize_with(df, n="count(1)")
    key_hash = xxhash64(*keys)
    expected_rank = (key_hash / float(2**64) + 0.5) * metrics["n"]
    return (
        df.filter(expected_rank <= 2 * sample_size + 100)
        .orderBy(key_hash, *keys)
        .limit(sample_size)
    )
