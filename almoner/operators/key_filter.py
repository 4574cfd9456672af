"""A Bloom filter that identifies most non-matching rows of a join before they are shuffled.

The filter is stored as a table of *pages* that grows with the number of keys. A key's hash
selects one page, and one bit in each of that page's bitmaps.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from almoner.operators.frames import materialize, summarize

# About ten bits per key, for a false positive rate of roughly 2%.
KEYS_PER_PAGE = 10_000
# Pages are broadcast, so they are capped at 100 MB. Beyond that, the false positive rate rises.
MAX_PAGES = 1 << 13

# The bitmaps of bitmap_construct_agg have 2^15 bits.
_POSITION_BITS = 15
_BITMAPS = ("_bitmap_0", "_bitmap_1", "_bitmap_2")


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter that matches every inserted key, including null, plus a few false positives.

    The ``key`` to probe with is a SQL expression of the same type as the inserted keys.
    """

    pages: DataFrame
    n_pages: int

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int | None = None) -> "KeyFilter":
        """Build a filter from a single column, counting its rows first unless ``n_keys`` is given."""
        n_pages = min(
            1 + (keys.count() if n_keys is None else n_keys) // KEYS_PER_PAGE, MAX_PAGES
        )
        pages = summarize(
            keys.toDF("key").selectExpr("xxhash64(key) AS _hash"),
            [f"{_page_index_sql(n_pages)} AS _page"],
            **{
                bitmap: f"bitmap_construct_agg({_bit_position_sql(bitmap)})"
                for bitmap in _BITMAPS
            },
        )
        return cls(
            materialize(pages.selectExpr("_page", *map(_as_words, _BITMAPS))), n_pages
        )

    def mark(self, df: DataFrame, key: str, flag: str) -> DataFrame:
        """Add a boolean column ``flag`` indicating whether each row's key passes the filter."""
        return (
            df.selectExpr("*", f"xxhash64({key}) AS _hash")
            .join(
                broadcast(self.pages),
                expr(f"{_page_index_sql(self.n_pages)} = _page"),
                "left",
            )
            .selectExpr(
                "*",
                f"coalesce({' AND '.join(map(_is_bit_set_sql, _BITMAPS))}, false) AS {flag}",
            )
            .drop("_hash", "_page", *_BITMAPS)
        )

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        flagged = self.mark(df, key, "_passes")
        return flagged.filter("_passes").drop("_passes"), flagged.filter(
            "NOT _passes"
        ).drop("_passes")

    def passing(self, df: DataFrame, key: str) -> DataFrame:
        return self.split(df, key)[0]


def _page_index_sql(n_pages: int) -> str:
    return f"pmod(_hash >> {len(_BITMAPS) * _POSITION_BITS}, {n_pages})"


def _bit_position_sql(bitmap: str) -> str:
    return f"((_hash >> {_BITMAPS.index(bitmap) * _POSITION_BITS}) & {(1 << _POSITION_BITS) - 1})"


def _as_words(bitmap: str) -> str:
    """Return SQL that converts a bitmap to an array of big-endian 64-bit words.

    Spark reads an array in place, but copies a binary value in full.
    """
    word = f"CAST(conv(hex(substr({bitmap}, at, 8)), 16, -10) AS BIGINT)"
    return f"transform(sequence(1, {(1 << _POSITION_BITS) // 8}, 8), at -> {word}) AS {bitmap}"


def _is_bit_set_sql(bitmap: str) -> str:
    position = _bit_position_sql(bitmap)
    return f"getbit({bitmap}[int({position} >> 6)], int({position} & 63) ^ 56) = 1"
