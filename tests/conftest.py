import os
import shutil
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from almoner.session import build_session
from almoner.sources.store import Snapshot, Store
from tests import handwritten
from tests.awkward import generate_edge_case_tables
from tests.support import (
    as_if_large,
    losing_machines,
    read_tables,
    write_table,
    write_tables,
)

MAX_CONCURRENT_JOBS = 5

# On the edge-case dataset, these jobs use the shuffled, salted and tiled plans used at cluster scale.
# That takes minutes for a full migration, so other jobs only do so when TEST_AS_IF_LARGE is set.
DEFAULT_LARGE_JOBS = """migrate_people import_staging load_rule_sheets read_export_files
    apply_keyword_rules best_fuzzy_match organizations_in_long_targets propose_merge_candidates
    approx_amount_quantiles case_dependent_rules stream_repeated_hashes retire_slugs
    reassign_loaded_facts reconcile_corrected_donations""".split()

# These jobs all migrate the export first, so each starts from a copy of one completed migration.
POST_MIGRATION_JOBS = (
    """run_full_migration migrate_second_export delete_migrated_people retire_slugs
    reassign_loaded_facts reconcile_corrected_donations consolidate_donor_profiles
    apply_donation_corrections""".split()
)


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Some tests simulate executor loss far more often than it occurs on a real cluster.
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("almoner tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(spark, tmp_path_factory):
    """Return input directories by dataset name: realistic, edge-case, empty and handwritten."""
    seed = int(os.environ.get("TEST_SEED", "1"))
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return {
        "sample": Path(os.environ["TEST_DATA_DIR"])
        / os.environ.get("TEST_SCALE", "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
        "handwritten": write_tables(
            tmp_path_factory.mktemp("handwritten"), **handwritten.TABLES
        ),
    }


@dataclass
class JobRun:
    """The input directory, output directory and result of a completed job."""

    spark: SparkSession
    data_dir: Path
    out_dir: Path
    result: pa.Table

    @property
    def rows(self) -> list[dict]:
        return self.result.to_pylist()

    @property
    def inputs(self) -> dict[str, list[dict]]:
        return read_tables(self.data_dir)

    def stored(self, store_name: str = "") -> Snapshot:
        return Store(self.spark, self.out_dir / store_name).snapshot()


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request):
    return request.param


@pytest.fixture
def large(spark):
    with as_if_large(spark):
        yield


@pytest.fixture
def unreliable(spark, tmp_path):
    with losing_machines(spark, tmp_path / "losses"):
        yield


@pytest.fixture
def frame(spark, tmp_path):
    """Return a factory that builds a DataFrame from a DDL schema and rows, file-backed like real inputs."""
    file_counter = count()

    def create_df(schema, rows):
        path = tmp_path / f"frame-{next(file_counter)}.parquet"
        write_table(path, schema, rows)
        return spark.read.schema(schema).parquet(str(path))

    return create_df
