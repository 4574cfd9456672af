"""State store configuration for keyed streaming state that may exceed executor memory."""

import warnings

from pyspark.sql import DataFrame, SparkSession

from almoner.session import clone_session

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore."
_PROVIDER_KEY = _STATE_STORE_PREFIX + "providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_ROCKSDB_CONF = {
    # Checkpoint only the keys changed in each batch instead of a full snapshot.
    _STATE_STORE_PREFIX + "rocksdb.changelogCheckpointing.enabled": "true",
    # Share one fixed-size cache across all state stores on an executor.
    _STATE_STORE_PREFIX + "rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count would add a read to every write.
    _STATE_STORE_PREFIX + "rocksdb.trackTotalNumberOfRows": "false",
}


def create_rocksdb_session(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to keep streaming state on disk in RocksDB.

    Use it to read streams with unbounded state. Existing state store tuning is preserved. A query
    that has already run keeps the state store provider it first used.
    """
    existing_conf = {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith(_STATE_STORE_PREFIX)
    }
    return clone_session(
        spark, {**_ROCKSDB_CONF, **existing_conf, _PROVIDER_KEY: _ROCKSDB_PROVIDER}
    )


def warn_if_state_on_heap(stream_df: DataFrame) -> None:
    """Warn if a stream with unbounded state would keep that state on the JVM heap."""
    if "HDFSBacked" in stream_df.sparkSession.conf.get(_PROVIDER_KEY):
        warnings.warn(
            "all keys will stay on the heap; read the stream in a keyed_state_session"
        )
