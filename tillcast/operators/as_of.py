"""Point-in-time (as-of) joins: look up a key's state at each query row's timestamp.

Queries and events are unioned into one timeline per key and scanned once, which avoids
joining each query to every event for its key. Timestamps are ``timestamp_ntz``.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillcast.functions.times import (
    timestamp_literal,
    seconds_between,
    is_within_interval,
)
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.operators.skew import (
    KeySkewStats,
    compute_range_boundaries,
    detect_hot_keys,
    with_range_id,
)
from tillcast.sources.files import materialize

AggregateFunction = Callable[[str], Column]


def join_as_of(
    queries: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    time: str,
    question_id: str,
    values: Mapping[str, str],
    tie_breakers: Sequence[str] = (),
    lifetime: timedelta | None = None,
) -> DataFrame:
    """Join each query row to the latest version of its key at or before its timestamp.

    ``values`` maps output column names to columns of ``versions``. Timestamp ties resolve to
    the highest ``tie_breakers``. All values come from the same version, and are null if no
    version matches or the match is older than ``lifetime``.
    """
    struct_fields = dict.fromkeys([time, *tie_breakers, *values.values()])
    events = versions.select(key, time, struct(*struct_fields).alias("_version"))
    joined = accumulate_as_of(
        queries, events, F.max, key=key, time=time, question_id=question_id
    )
    version = col("_version")
    within_ttl = is_within_interval(version[time], col(time), lifetime)
    output_cols = {
        name: when(within_ttl, version[source]) for name, source in values.items()
    }
    return joined.withColumns(output_cols).drop("_version")


def accumulate_as_of(
    queries: DataFrame,
    events: DataFrame,
    agg_func: AggregateFunction,
    *,
    key: str,
    time: str,
    question_id: str,
) -> DataFrame:
    """For each query row, aggregate its key's events up to and including its timestamp.

    ``agg_func`` is applied to every column of ``events`` except ``key`` and ``time``. It must
    be able to merge its own partial aggregates, like ``sum`` and ``max``. Queries with a null
    key, a null timestamp or no matching events get nulls.
    """
    events = events.dropna(subset=[key, time])
    value_cols = [name for name in events.columns if name not in (key, time)]

    def accumulate(query_df: DataFrame, event_df: DataFrame) -> DataFrame:
        return _accumulate_timeline(
            _build_timeline(query_df, event_df), [key], time, value_cols, agg_func
        )

    skew_stats = detect_hot_keys(queries.select(key).union(events.select(key)), [key])
    if skew_stats.hot is None:
        return accumulate(queries, events)

    regular_queries, hot_queries = skew_stats.split(queries, question_id)
    regular_events, hot_events = skew_stats.split(events, time)
    timeline = _build_timeline(hot_queries.select(key, time).dropna(), hot_events)
    hot_results = _accumulate_hot_keys(
        timeline, key, time, value_cols, agg_func, skew_stats
    )
    return accumulate(regular_queries, regular_events).unionByName(
        lookup(
            hot_queries,
            materialize_if_large(hot_results),
            [key, time],
            spread_by=question_id,
        )
    )


def _build_timeline(queries: DataFrame, events: DataFrame) -> DataFrame:
    return queries.withColumn("_asked", lit(True)).unionByName(
        events, allowMissingColumns=True
    )


def _accumulate_timeline(
    timeline: DataFrame,
    partition_cols: list[str],
    time: str,
    value_cols: list[str],
    agg_func: AggregateFunction,
) -> DataFrame:
    # Events have a null _asked flag, so they sort before queries with the same timestamp.
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(time, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    accumulated = timeline.withColumns(
        {name: agg_func(name).over(window) for name in value_cols}
    )
    return accumulated.filter("_asked").drop("_asked")


def _accumulate_hot_keys(
    timeline: DataFrame,
    key: str,
    time: str,
    value_cols: list[str],
    agg_func: AggregateFunction,
    skew_stats: KeySkewStats,
) -> DataFrame:
    """Compute one result per hot key and query timestamp, partitioned by key and period.

    Rows with the same timestamp are pre-aggregated, so ties cannot skew a period. Each period
    is seeded with a null-timestamp row holding the aggregate of all preceding periods.
    """
    epoch_seconds = seconds_between(timestamp_literal("1970-01-01"), col(time))
    agg_exprs = [agg_func(name).alias(name) for name in value_cols]
    by_timestamp = materialize(
        timeline.groupBy(key, time).agg(F.max("_asked").alias("_asked"), *agg_exprs)
    )
    boundaries = compute_range_boundaries(
        by_timestamp,
        epoch_seconds,
        skew_stats.pieces(skew_stats.hot_rows),
        skew_stats.hot_rows,
    )
    by_timestamp = with_range_id(by_timestamp, "_period", epoch_seconds, boundaries)

    prior_periods = (
        Window.partitionBy(key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        by_timestamp.groupBy(key, "_period")
        .agg(*agg_exprs)
        .withColumns({name: agg_func(name).over(prior_periods) for name in value_cols})
    )
    seeded = by_timestamp.unionByName(seed_rows, allowMissingColumns=True)
    return _accumulate_timeline(
        seeded, [key, "_period"], time, value_cols, agg_func
    ).drop("_period")
