"""Look up a micro-batch's keys in changing stored tables without a full table scan.

A stored table is a list of immutable folders. Each large folder is copied into key buckets once, in
the transaction of the first micro-batch that reads it. Small folders are read directly until the
sink compacts them. The bucketed copies therefore reflect changes to the table from any writer.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from almoner.operators.key_buckets import KeyBuckets, Part
from almoner.sources.folders import unique_name
from almoner.sources.store import Transaction


class StoredLookup:
    """Per-stream lookups by ``key``, a SQL expression evaluated on the output of ``transform``.

    The ``<table>_sorted_by_<name>`` entry in the transaction's ``marks`` maps each of the table's
    folders to its bucketed copy.
    """

    def __init__(
        self,
        name: str,
        key: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._name = name
        self._key = key
        self._derive = transform
        # Opening a copy requires listing its buckets, so cache it for the lifetime of the stream.
        self._opened: dict[str, dict[str, Part]] = {}

    def narrowed(self, txn: Transaction, table: str, wanted: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the keys in the single-column ``wanted``."""
        metadata_key = f"{table}_sorted_by_{self._name}"
        existing_copies = txn.marks.get(metadata_key, {})
        cached_parts = self._opened.get(table, {})
        copies, parts = {}, {}
        for folder in txn.folders(table):
            if folder in existing_copies:
                copies[folder] = existing_copies[folder]
                continue
            copy_dir = f"{txn.folder.name}/{unique_name(metadata_key)}"
            rows = self._derive(txn.rows_in(table, [folder]))
            cached_parts[copy_dir] = Part.write(
                rows, self._key, f"{txn.root}/data/{copy_dir}"
            )
            copies[folder] = [cached_parts[copy_dir].n_buckets, copy_dir]
        small_folders = [
            folder for folder, (n_buckets, _) in copies.items() if n_buckets == 1
        ]
        unbucketed_rows = self._derive(txn.rows_in(table, small_folders))
        for n_buckets, copy_dir in copies.values():
            if n_buckets > 1:
                path = f"{txn.root}/data/{copy_dir}"
                parts[copy_dir] = cached_parts.get(copy_dir) or Part.read(
                    unbucketed_rows, n_buckets, path
                )
        txn.marks[metadata_key], self._opened[table] = copies, parts
        return KeyBuckets(self._key, [Part(unbucketed_rows), *parts.values()]).narrowed(
            wanted
        )
