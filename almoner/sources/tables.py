"""The input tables and their declared schemas."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from almoner.export.schema import PERSON_TABLE
from almoner.sources.folders import fingerprint

# The columns of each manually maintained sheet, in CSV column order.
SHEET_COLUMNS = {
    "do_not_import": {"email": "STRING"},
    "merge_candidates": {
        "first_name": "STRING",
        "last_name": "STRING",
        "email": "STRING",
        "person_first_name": "STRING",
        "person_last_name": "STRING",
        "person_email": "STRING",
        "person_id": "BIGINT",
        "skip": "BOOLEAN",
        "force_person_id": "BIGINT",
    },
    "org_rules": {
        "donation_target": "STRING",
        "remap_to": "STRING",
        "keywords": "STRING",
    },
    "remap_emails": {"old_email": "STRING", "preferred_email": "STRING"},
}


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


SCHEMAS = {
    "donor_export": "record_no BIGINT, file_name STRING, json_text STRING",
    "later_export": "record_no BIGINT, file_name STRING, json_text STRING",
    "rule_sheets": "record_no BIGINT, file_name STRING, csv_text STRING",
    "staged_people": _ddl(
        {field.column: field.kind.sql_type for field in PERSON_TABLE.fields}
    ),
    "staged_donations": (
        "id BIGINT, md5_hash STRING, contact_id BIGINT, created_at TIMESTAMP_LTZ, "
        "target STRING, currency STRING, amount DECIMAL(38, 9)"
    ),
    "do_not_import": _ddl(SHEET_COLUMNS["do_not_import"]),
    "merge_candidates": "rule_no BIGINT, " + _ddl(SHEET_COLUMNS["merge_candidates"]),
    "remap_emails": "rule_no BIGINT, " + _ddl(SHEET_COLUMNS["remap_emails"]),
    "org_rules": "rule_no BIGINT, " + _ddl(SHEET_COLUMNS["org_rules"]),
    "org_catalog": (
        "id BIGINT, name STRING, keywords ARRAY<STRING>, organization_slug STRING, url STRING, "
        "created_at TIMESTAMP_LTZ, updated_at TIMESTAMP_LTZ"
    ),
    "registry": (
        "id BIGINT, email STRING, first_name STRING, last_name STRING, birth_date DATE, "
        "source STRING"
    ),
    "addresses": "email STRING, person_id BIGINT",
    "code_lists": "code STRING, list_name STRING",
}


class InputTables(ABC):
    """Storage-independent interface to the input tables."""

    @abstractmethod
    def __getitem__(self, name: str) -> DataFrame:
        """Return a table with its declared schema."""

    def codes(self, list_name: str) -> DataFrame:
        """Return the distinct allowed ``code`` values of the 'currency' or 'slug' list."""
        codes = self["code_lists"]
        return codes.filter(codes.list_name == list_name).select("code").distinct()


class ParquetTables(InputTables):
    """Input tables loaded lazily from ``NAME.parquet`` files or folders under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read.schema(SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self.data_dir}/{name}.parquet")
        return self._opened[name]

    def fingerprint(self, *names: str) -> str:
        """Fingerprint these tables' files, and raw downloads of the same names, to detect changes."""
        paths = (
            f"{self.data_dir}/{name}{suffix}"
            for name in names
            for suffix in ("", ".parquet")
        )
        return fingerprint(self.spark, paths)
