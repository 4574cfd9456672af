"""Functions for keyword arrays, which may be null or contain nulls."""


def split_keywords(text: str) -> str:
    """Split on commas without trimming or dropping empty items. Empty input gives an empty array."""
    return f"IF({text} = '', array(), split({text}, ','))"


def distinct_keywords(*arrays: str) -> str:
    """Return the arrays' distinct non-null keywords, case-sensitive and sorted by code point."""
    concat_args = ", ".join(f"coalesce({keywords}, array())" for keywords in arrays)
    return f"sort_array(array_distinct(array_compact(concat({concat_args}))))"


def join_keywords(keywords: str) -> str:
    """Join the sorted, distinct keywords with commas. Returns an empty string if there are none."""
    return f"array_join({distinct_keywords(keywords)}, ',')"
