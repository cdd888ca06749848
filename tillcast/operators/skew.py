"""Data skew handling: hot key detection and balanced range partitioning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, xxhash64

from tillcast.operators.sizes import fits_broadcast
from tillcast.settings import MAX_TASK_ROWS, MIN_TASK_ROWS, cores, shuffle_partitions
from tillcast.sources.files import materialize

# Caps the number of range boundaries, the only list this module collects to the driver.
MAX_SHARES = 20_000

# Hot key splits are several times smaller than a task, since some hash to the same partition.
_SPLITS_PER_SHARE = 4

# Sample size per range, enough to estimate its boundaries within a few percent.
_VALUES_PER_RANGE = 500


@dataclass(frozen=True)
class KeySkewStats:
    """Statistics on hot keys, whose row counts exceed the per-task limit.

    ``hot`` contains every hot key, or is None if there are none. Keys are identified by their
    hash ``_key``, so null and composite keys need no special handling.
    """

    keys: tuple[str, ...]
    total_rows: int
    task_rows: int
    hot: DataFrame | None = None
    hot_rows: int = 0
    largest: int = 0

    @property
    def piece_rows(self) -> int:
        """Target number of rows per split of a hot key."""
        return math.ceil(
            max(self.task_rows / _SPLITS_PER_SHARE, self.hot_rows / MAX_SHARES)
        )

    def pieces(self, num_rows: int) -> int:
        return math.ceil(num_rows / self.piece_rows)

    def piece_tasks(self, spark: SparkSession) -> int | None:
        """Return :func:`required_partitions` for the hot key splits, about one per split."""
        return required_partitions(spark, self.hot_rows * _SPLITS_PER_SHARE)

    def split(self, df: DataFrame, spread_by: str) -> tuple[DataFrame, DataFrame]:
        """Split into regular and hot key rows, salting on ``spread_by``, which varies within a key."""
        return self._join(df, spread_by, "left_anti"), self._join(
            df, spread_by, "left_semi"
        )

    def mark(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add a ``_hot`` flag that is true for hot keys and null otherwise."""
        return self._join(df, spread_by, "left")

    def _join(self, df: DataFrame, spread_by: str, how: str) -> DataFrame:
        keyed_df = df.withColumn("_key", xxhash64(*self.keys))
        hot_keys = self.hot.select("_key", lit(True).alias("_hot"))
        if fits_broadcast(hot_keys):
            return keyed_df.join(broadcast(hot_keys), "_key", how).drop("_key")
        num_salts = _SPLITS_PER_SHARE * shuffle_partitions(df.sparkSession)
        salted_df = keyed_df.withColumn("_lane", pmod(F.hash(spread_by), num_salts))
        replicated_keys = hot_keys.withColumn(
            "_lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        return salted_df.join(replicated_keys, ["_key", "_lane"], how).drop(
            "_key", "_lane"
        )


def rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return how many of ``total_rows`` a task can process without becoming a straggler."""
    target_rows = min(math.ceil(total_rows / cores(spark)), MAX_TASK_ROWS.get(spark))
    return max(target_rows, MIN_TASK_ROWS.get(spark))


def required_partitions(spark: SparkSession, total_rows: int) -> int | None:
    """Return the shuffle partition count needed to stay within ``MAX_TASK_ROWS`` per task.

    Returns None if Spark's default partitioning is enough. Spark never exceeds its configured
    shuffle partitions and coalesces them by compressed size, which is a poor proxy for the
    memory needed to sort the rows.
    """
    min_partitions = math.ceil(total_rows / MAX_TASK_ROWS.get(spark))
    parallelism = cores(spark)
    if min_partitions <= min(parallelism, shuffle_partitions(spark)):
        return None
    return math.ceil(min_partitions / parallelism) * parallelism


def repartition_for_size(
    df: DataFrame, keys: Sequence[str], total_rows: int
) -> DataFrame:
    """Repartition by key if a join or aggregation of ``total_rows`` needs more partitions.

    Only one side of a join needs this, as Spark shuffles the other side to match.
    """
    spark = df.sparkSession
    num_partitions = required_partitions(spark, total_rows)
    return (
        df.repartition(max(num_partitions, shuffle_partitions(spark)), *keys)
        if num_partitions
        else df
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> KeySkewStats:
    """Count rows per key, reading only the key columns, and materialize any hot keys.

    The statistics only select the execution path for each key. Both paths give the same result.
    """
    counts = df.groupBy(xxhash64(*keys).alias("_key")).count()
    total_rows, max_key_rows = (
        n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
    )
    task_rows = rows_per_task(df.sparkSession, total_rows)
    if max_key_rows <= task_rows:
        return KeySkewStats(tuple(keys), total_rows, task_rows)
    hot_keys = materialize(counts.filter(col("count") > task_rows))
    (hot_rows,) = hot_keys.agg(F.sum("count")).first()
    return KeySkewStats(
        tuple(keys), total_rows, task_rows, hot_keys, hot_rows, max_key_rows
    )


def compute_range_boundaries(
    df: DataFrame, value: Column, num_ranges: int, total_rows: int = 0
) -> list[float]:
    """Return boundaries for about ``num_ranges`` equal-frequency ranges, even on skewed data.

    Boundaries only affect partitioning, never which rows are processed. If ``total_rows`` is
    given, a bounded sample is used to keep the task that merges the quantile sketches small.
    """
    num_ranges = min(num_ranges, MAX_SHARES)
    if num_ranges < 2:
        return []
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    values = df.select(value.cast("double").alias("value"))
    if total_rows > num_ranges * _VALUES_PER_RANGE:
        values = values.sample(num_ranges * _VALUES_PER_RANGE / total_rows, seed=0)
    return sorted(set(values.approxQuantile("value", probabilities, 0.25 / num_ranges)))


def with_range_id(
    df: DataFrame, output_col: str, value: Column, boundaries: Sequence[float]
) -> DataFrame:
    """Bucketize ``value`` by ``boundaries`` and add the zero-based range index."""
    if not boundaries:
        return df.withColumn(output_col, lit(0))
    input_col = f"{output_col}_value"
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=input_col,
        outputCol=output_col,
    )
    bucketed_df = bucketizer.transform(df.withColumn(input_col, value.cast("double")))
    return bucketed_df.withColumn(output_col, col(output_col).cast("int")).drop(
        input_col
    )
