"""Compare each document with the next to get a baseline for chance fingerprint similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    desc,
    explode,
    from_json,
    get,
    isnull,
    lag,
    lit,
    pmod,
    struct,
    when,
)

from almoner.llm.sampling import bounded_sample
from almoner.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint,
    jaccard_similarity,
    with_signatures,
)
from almoner.llm.tasks import clean_text_column

RANGES_PER_PARTITION = 16
MAX_RANGES = 1_000_000


def compute_similarity_to_next(
    documents: DataFrame, config: SpotSignatureConfig = SpotSignatureConfig()
) -> DataFrame:
    """Return doc_id, text, ``signatures``, ``fingerprint``, the ``next`` row and ``near_next``.

    ``near_next`` is the Jaccard similarity to the next row. Texts are used in full, with null
    treated as empty. Other columns are ignored, and empty input gives empty output.
    """
    texts = documents.select("doc_id", clean_text_column("text").alias("text"))
    signatures = col("signatures")
    return with_next_row(
        with_signatures(texts, config), texts.select("doc_id")
    ).withColumns(
        {
            "fingerprint": fingerprint(signatures),
            "near_next": jaccard_similarity(signatures, col("next.signatures")),
        }
    )


def with_next_row(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``next``, the following row in descending ``doc_id`` order, wrapping around at the end.

    Rows are range-partitioned using a bounded sample of ids as upper bounds. The row at each upper
    bound is replicated into the range above, so each range is a small window partition and texts
    are shuffled only once. A row with a null id is its own ``next``, and ties on id are broken by
    text.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(n_partitions * RANGES_PER_PARTITION, MAX_RANGES)
    sampled_ids = bounded_sample(ids, n_ranges, "doc_id").union(
        ids.agg(F.max("doc_id"))
    )
    upper_bounds = sorted({row.doc_id for row in sampled_ids.dropna().collect()}) or [0]
    bounds_array = from_json(lit(str(upper_bounds)), "ARRAY<BIGINT>")
    strides = lit([1 << bit for bit in reversed(range(len(upper_bounds).bit_length()))])

    def binary_search_step(index, stride):
        return when(
            get(bounds_array, index + stride - 1) < col("doc_id"), index + stride
        ).otherwise(index)

    hash_bucket = pmod(F.hash("text"), lit(len(upper_bounds)))
    range_index = when(isnull("doc_id"), hash_bucket).otherwise(
        aggregate(strides, lit(0), binary_search_step)
    )
    bucketed = df.withColumn("range", range_index)
    is_upper_bound = col("doc_id") == get(bounds_array, col("range"))
    replica_flags = when(is_upper_bound, lit([False, True])).otherwise(lit([False]))
    replicated = bucketed.withColumn("lent", explode(replica_flags)).withColumn(
        "range", (col("range") + col("lent").cast("int")) % len(upper_bounds)
    )
    window = Window.partitionBy("range").orderBy(
        desc("lent"), asc_nulls_last("doc_id"), "text"
    )
    lagged_row = struct(*(lag(name).over(window).alias(name) for name in df.columns))
    next_row = when(isnull("doc_id"), struct(*df.columns)).otherwise(lagged_row)
    return (
        replicated.withColumn("next", next_row).filter("NOT lent").drop("range", "lent")
    )
