"""Build a Spark session tuned for these jobs.

Every function in the library also works with a caller-provided session: these settings affect
performance, never results.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from termgrid import limits

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text is expensive to parse, so even inputs of a few megabytes are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Keep sketches and short lists in hash aggregation; the default falls back to sorting after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A job generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A task holds several off-heap copies of a batch, and default batches of full documents reach 64 MB.
    ARROW_BATCH_BYTES: "2m",
    # Streaming counts never expire, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Active overrides: (session id, setting name) -> (reference count, original value).
_overrides: dict[tuple[int, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName("termgrid").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. If contexts overlap, even across threads, the last to exit restores it."""
    key = id(spark), name
    with _overrides_lock:
        ref_count, original_value = _overrides.get(key) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, value)
        _overrides[key] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop(key)
            if ref_count > 1:
                _overrides[key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for ``row_count`` rows, for partitionings that adaptive execution does not resize."""
    return max(
        min(row_count // limits.ROWS_PER_TASK, get_shuffle_partitions(spark)),
        spark.sparkContext.defaultParallelism,
    )
