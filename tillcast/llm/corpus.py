"""Shared helpers for corpus operators: ids, text cleanup, exact deduplication and partitioning."""

import functools
import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    max_by,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)

from tillcast.operators.lookup import lookup
from tillcast.operators.sizes import estimated_bytes
from tillcast.settings import cores, shuffle_partitions, unless_set
from tillcast.sources.files import keeps_only_its_result, materialize

_ARROW_BATCH_BYTES = 2 << 20


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to small Arrow batches, since both the JVM and Python copy them."""
    return unless_set(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES
    )


def staged(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-stage operator to run eagerly and clean up its intermediate results."""
    run_with_cleanup = keeps_only_its_result(operator)

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        with small_arrow_batches(df.sparkSession):
            return run_with_cleanup(df, *args, **kwargs)

    return wrapper


def sanitize_text(text_col: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit(""))).alias(
        text_col
    )


def select_doc_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs_df.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())


def digest(value: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a value, for use in equality comparisons."""
    return unhex(sha2(value, 256)).alias("digest")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), func)[0]


def int_array_literal(values: list[int]) -> Column:
    """Build an integer array literal in one JVM call; ``lit`` makes several calls per value."""
    return expr(f"array({', '.join(map(str, values))})")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content_col`` for each id.

    The duplicate check reads only the id column, so full rows are not shuffled if ids are unique.
    """
    df = df.filter(col(id_col).isNotNull())
    if not df.groupBy(id_col).count().filter("count > 1").count():
        return df
    row_struct = struct("*")
    sort_key = struct(content_col, to_json(row_struct))
    return (
        df.groupBy(id_col)
        .agg(max_by(row_struct, sort_key).alias("row"))
        .select("row.*")
    )


def find_duplicates_by_digest(
    digests_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return each duplicate's id and its ``original``, the smallest id with the same ``digest``."""
    groups_df = digests_df.groupBy("digest").agg(
        F.min(id_col).alias("original"), count("*").alias("n")
    )
    originals_df = materialize(groups_df.filter("n > 1").drop("n"))
    members_df = lookup(
        digests_df.select(id_col, "digest"), originals_df, ["digest"], id_col, "inner"
    )
    return materialize(
        members_df.filter(col(id_col) != col("original")).select(id_col, "original")
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores; return others unchanged."""
    spark = df.sparkSession
    is_small = estimated_bytes(df) < cores(spark) * _get_max_partition_bytes(spark)
    if is_small and 0 < len(df.inputFiles()) < cores(spark) / 2:
        return df.repartition(cores(spark))
    return df


def estimate_num_partitions(spark: SparkSession, total_bytes: int) -> int:
    """Return enough partitions to respect ``maxPartitionBytes``, at least the shuffle default."""
    return max(
        shuffle_partitions(spark),
        math.ceil(total_bytes / _get_max_partition_bytes(spark)),
    )


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
