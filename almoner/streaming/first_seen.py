"""Track the first row per key in keyed streaming state that never expires.

Each micro-batch reads and writes only the state for its own keys.
"""

from pyspark.sql import DataFrame

from almoner.operators.frames import materialize, summarize
from almoner.operators.joins import lookup
from almoner.streaming.state import warn_if_state_on_heap


def track_min_per_key(stream: DataFrame, key: str, value_expr: str) -> DataFrame:
    """Union the stream with the running minimum of the SQL expression ``value_expr`` per key.

    Write the result in update mode and pass each micro-batch to ``join_min_per_key``.
    """
    warn_if_state_on_heap(stream)
    min_per_key = summarize(
        stream.filter(f"{key} IS NOT NULL"), [key], first=f"min({value_expr})"
    )
    return stream.unionByName(min_per_key, allowMissingColumns=True)


def join_min_per_key(batch: DataFrame, key: str) -> DataFrame:
    """Join each micro-batch row to its key's minimum as ``first``, which is null for null keys."""
    batch = materialize(batch)
    min_per_key = batch.filter("first IS NOT NULL").select(key, "first")
    return lookup(batch.filter("first IS NULL").drop("first"), min_per_key, key)
