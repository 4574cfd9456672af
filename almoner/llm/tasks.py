"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches of rows."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.sources.folders import ManagedFolder, shared_folder

# Arrays derived from a slice of text use tens of times as much memory as the slice itself.
SLICE_BYTES = 2 << 20

Columns = Sequence[Any]

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def clean_text_column(column: str) -> Column:
    """Normalize a text column for all operators: null becomes empty, invalid UTF-8 is replaced."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    schema: str,
    func: Callable[[pa.Array], Columns],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``input_col``.

    Only that column is sent to Python workers. Existing columns with the same names are replaced.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slice_by_bytes(batch, slice_bytes):
                yield _to_record_batch(func(values), arrow_schema).to_struct_array()
        pa.default_memory_pool().release_unused()

    result_col = temp_column_name()
    new_columns = {name: col(result_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(result_col, compute_columns(input_col))
        .withColumns(new_columns)
        .drop(result_col)
    )


def flat_map_rows(
    df: DataFrame, schema: str, func: Callable[[pa.StructScalar], Columns]
) -> DataFrame:
    """Map each row, a bounded unit of work, to zero or more rows that ``func`` returns as columns."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for batch in batches:
            for row in batch.to_struct_array():
                output_batch = _to_record_batch(func(row), arrow_schema)
                if output_batch.num_rows:
                    pending.append(output_batch)
                    pending_bytes += output_batch.get_total_buffer_size()
                if pending_bytes >= SLICE_BYTES or len(pending) >= 1000:
                    yield pa.concat_batches(pending)
                    pending, pending_bytes = [], 0
        if pending:
            yield pa.concat_batches(pending)

    return df.mapInArrow(map_batches, schema)


def flat_map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[[pa.RecordBatch], Columns],
) -> DataFrame:
    """Group by ``keys`` and map each group to zero or more rows. The caller must bound group size."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_group(group: pa.Table) -> pa.Table:
        output_columns = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_batches([_to_record_batch(output_columns, arrow_schema)])

    return df.groupBy(*keys).applyInArrow(map_group, schema)


def slice_by_bytes(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a string or list array into slices of about ``slice_bytes``, never splitting a value."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (8 if is_list else 1)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // slice_bytes, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(values)]):
        yield values[start:end]


def build_list_array(values: Any, lengths: Sequence[int]) -> pa.ListArray:
    """Build a list array from flattened values and the length of each list."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def ship_library(spark: SparkSession) -> None:
    """Ship this package to executors, once per application, so it need not be installed on them."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = ManagedFolder(spark, shared_folder(spark), "almoner-code")
        folder.remove_at_exit()
        folder.create(f"{folder.name}.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{folder.name}.zip")
        _shipped_app_ids.add(sc.applicationId)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column if isinstance(column, pa.Array) else pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
