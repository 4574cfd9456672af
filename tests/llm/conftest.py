import os
from pathlib import Path

import pytest

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
)


@pytest.fixture(scope="session")
def sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")


@pytest.fixture
def cluttered(frame):
    """Return a DataFrame factory that adds columns whose names collide with the operators' own."""

    def create_df(schema, rows):
        base_df = frame(schema, rows)
        extra_columns = (
            f"'kept' AS `{name}`"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in base_df.columns
        )
        return base_df.selectExpr("*", *extra_columns)

    return create_df


@pytest.fixture
def odd_documents(cluttered):
    return cluttered(DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS)


@pytest.fixture
def no_documents(frame):
    return frame(DOCUMENTS_SCHEMA, [])
