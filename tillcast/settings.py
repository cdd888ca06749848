"""Tuning parameters, read from the Spark session so they can be overridden with ``--conf``."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8000
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_overrides: Counter[tuple[str, str]] = Counter()
_active_overrides_lock = threading.Lock()


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with at most this many rows are never split: the extra stages would outweigh the gain.
MIN_TASK_ROWS = Setting("spark.tillcast.minTaskRows", 10_000)

# Keys with more rows than this are split even if they are a small fraction of the table.
MAX_TASK_ROWS = Setting("spark.tillcast.maxTaskRows", 500_000)

# Micro-batch size per core, unless a job sets its own limit: bytes for file-backed topics,
# messages for Kafka.
BATCH_BYTES_PER_CORE = Setting("spark.tillcast.batchBytesPerCore", 32 << 20)
BATCH_MESSAGES_PER_CORE = Setting("spark.tillcast.batchMessagesPerCore", 1_000_000)


def cores(spark: SparkSession) -> int:
    """Return the number of tasks the session can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap whole-stage codegen methods at the JIT compilation size limit.

    The JVM interprets larger methods, which is several times slower. Validating or deriving
    dozens of columns can easily exceed the limit.
    """
    return unless_set(spark, _METHOD_LIMIT_KEY, _MAX_JIT_METHOD_BYTES)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable deletion of each query's shuffle files as soon as it finishes."""
    return unless_set(spark, _SHUFFLE_CLEANUP_KEY, True)


@contextmanager
def unless_set(spark: SparkSession, key: str, value: int | bool) -> Iterator[None]:
    """Temporarily set a Spark config unless the session already has its own value.

    The override is reference-counted across threads and unset when the last context exits.
    """
    override_key = (spark._jsparkSession.sessionUUID(), key)
    with _active_overrides_lock:
        is_managed = (
            override_key in _active_overrides or spark.conf.get(key, None) is None
        )
        if is_managed:
            spark.conf.set(key, value)
            _active_overrides[override_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _active_overrides_lock:
                _active_overrides[override_key] -= 1
                if not _active_overrides[override_key]:
                    del _active_overrides[override_key]
                    spark.conf.unset(key)
