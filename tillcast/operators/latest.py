"""Deduplication to one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key; nulls are not filled from other rows.

    This is an aggregation, so each task shuffles only one row per key, however many it reads.
    ``count_as`` names an optional column holding the key's row count before deduplication.
    """
    return _select_per_key(df, keys, order_by, F.max, count_as)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key."""
    return _select_per_key(df, keys, order_by, F.min, None)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    count_as: str | None,
) -> DataFrame:
    # Structs compare field by field, so the ordering columns go first.
    row_struct = struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    deduped = df.groupBy(*keys).agg(
        agg_func(row_struct).alias("_row"), count("*").alias("_count")
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    if count_as:
        columns.append(col("_count").alias(count_as))
    return deduped.select(*columns)
