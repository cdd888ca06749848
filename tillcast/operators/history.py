"""Per-store history features: date-range window aggregates and row lags in one pass.

Define the features first, then attach them all at once::

    history = StoreHistory()
    features = {
        "quarter_mean": history.mean("sales", trailing_days(90)),
        "previous_sales": history.lag("sales", 1),
    }
    history.attach(reports, features)

Non-skewed stores need one shuffle and one sort, regardless of the number of features. Features
make rows much wider, so the partition count scales with the input to keep partition size fixed.
A store too large for one task is pre-aggregated by day, so its windows process one row per
day, and its lags are computed within slices of its history that overlap by the maximum lag.

Long windows are computed as differences of running sums. Spark recomputes a sliding frame
for every row, which costs 730 times as much for a two-year window.
"""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, unix_date

from tillcast.operators.lookup import lookup
from tillcast.operators.sizes import fits_broadcast
from tillcast.operators.skew import (
    KeySkewStats,
    compute_range_boundaries,
    detect_hot_keys,
    required_partitions,
    with_range_id,
)
from tillcast.sources.files import materialize

# A report's date in days since 1970-01-01; value and feature expressions may use this column.
DAY = "_day"

# Non-null join key for the day; undated reports sort last.
_DAY_KEY_EXPR = f"coalesce({DAY}, {2**31 - 1}) AS _day_key"
_STORE_DAY_KEYS = ["store", "_day_key"]
_STORE_SLICE_KEYS = ["store", "_slice"]

_MAX_SLIDING_FRAME_DAYS = 7
_BLOCKS_PER_SLICE = 8


@dataclass(frozen=True)
class DayRange:
    """Inclusive range of day offsets from a report's date. ``None`` means unbounded."""

    first: int | None
    last: int | None


# The full history. This is the only window that includes, or is defined for, undated reports.
ALL_TIME = DayRange(None, None)
PRIOR_DAYS = DayRange(None, -1)


def trailing_days(num_days: int) -> DayRange:
    """Return the range covering the ``num_days`` days before a report's date."""
    return DayRange(-num_days, -1)


class _TempColumns(dict):
    """Maps expressions to generated column names; identical expressions share one column."""

    def __init__(self, prefix: str):
        super().__init__()
        self._prefix = prefix

    def __missing__(self, definition) -> str:
        return self.setdefault(definition, f"{self._prefix}{len(self)}")

    def add_to(self, df: DataFrame) -> DataFrame:
        columns = [f"{sql} AS {name}" for sql, name in self.items()]
        return df.selectExpr("*", *columns) if columns else df


class StoreHistory:
    """Builds window features for reports with ``id``, ``store`` and ``date`` columns.

    Inputs and results are Spark SQL expressions. Results can be composed into larger
    expressions, but are only valid in the features passed to :meth:`attach`.
    """

    def __init__(self) -> None:
        # Steps in execution order; each may reference columns from earlier steps.
        self._measures = _TempColumns("_measure")
        self._sums = _TempColumns("_sum")
        self._statistics = _TempColumns("_statistic")
        self._terms = _TempColumns("_term")
        self._term_sums = _TempColumns("_term_sum")
        self._results = _TempColumns("_result")
        self._lags = _TempColumns("_lag")

    def sum(self, expr: str, days: DayRange) -> str:
        """Return the windowed sum of non-null values; 0 or null if there are none.

        Exact for integers and decimals. For doubles over a long bounded window, use
        :meth:`fractional_sum`.
        """
        return _window_sum(self._sums, self.measure(expr), days)

    def fractional_sum(self, expr: str, days: DayRange) -> str:
        """Sum doubles without losing precision to large values outside the window."""
        return _sum_whole_and_fraction(expr, lambda part: self.sum(part, days))

    def count(self, expr: str, days: DayRange) -> str:
        """Return the windowed count of non-null values; 0 or null if there are none."""
        return self.sum(f"int(isnotnull({expr}))", days)

    def mean(self, expr: str, days: DayRange) -> str:
        """Return the windowed mean of non-null values; null if there are none."""
        return self._statistics[
            f"try_divide({self.sum(expr, days)}, {self.count(expr, days)})"
        ]

    def measure(self, expr: str) -> str:
        """Return the sum of ``expr`` over the same-day reports that one window row represents."""
        return self._measures[expr]

    def nested_sum(self, expr: str, days: DayRange, fractional: bool = False) -> str:
        """Return the windowed sum of an expression that itself uses sums, counts or means.

        The expression must be linear in :meth:`measure` columns, since a window row may
        represent one report or many.
        """
        if fractional:
            return _sum_whole_and_fraction(
                expr, lambda part: self.nested_sum(part, days)
            )
        return _window_sum(self._term_sums, self._terms[expr], days)

    def result(self, expr: str) -> str:
        """Evaluate an expression over sums, counts and means as soon as they are available.

        Later steps then carry one column instead of all of its inputs.
        """
        return self._terms[expr]

    def nested_result(self, expr: str) -> str:
        """Like :meth:`result`, for an expression that uses nested sums."""
        return self._results[expr]

    def lag(self, expr: str, offset: int) -> str:
        """Return ``expr`` lagged by ``offset`` dated reports, ordered by date and id."""
        return _null_if_undated(self._lags[expr, offset])

    def attach(
        self,
        reports: DataFrame,
        features: Mapping[str, str],
        per_store: DataFrame | None = None,
    ) -> DataFrame:
        """Add the features to every report.

        ``per_store`` must have at most one row per store. It is joined while the reports are
        already partitioned and sorted by store, which avoids another shuffle.
        """
        skew_stats = detect_hot_keys(reports, ["store"])
        columns = reports.columns
        if per_store is not None:
            columns += [name for name in per_store.columns if name != "store"]
        columns += [f"{sql} AS {name}" for name, sql in features.items()]

        num_partitions = required_partitions(
            reports.sparkSession, skew_stats.total_rows - skew_stats.hot_rows
        )
        if skew_stats.hot is None:
            return self._over_whole_stores(
                reports, per_store, num_partitions
            ).selectExpr(*columns)
        regular_df, hot_df = skew_stats.split(reports, "id")
        regular_df = self._over_whole_stores(regular_df, per_store, num_partitions)
        hot_df = self._over_split_stores(
            hot_df, per_store, skew_stats, features.values()
        )
        return regular_df.selectExpr(*columns).unionByName(hot_df.selectExpr(*columns))

    def _over_whole_stores(
        self, df: DataFrame, per_store: DataFrame | None, num_partitions: int | None
    ) -> DataFrame:
        df = _with_day(_repartition_by_keys(df, num_partitions, "store"))
        if num_partitions and per_store is not None:
            # Co-partition both sides, or the join may shuffle the wide rows again.
            per_store = per_store.repartition(num_partitions, "store")
        # Sort before adding the measures to keep the shuffled rows narrow.
        sort_cols = _report_order() if self._lags else _report_order()[:1]
        df = df.sortWithinPartitions("store", *sort_cols)
        df = self._add_lags(self._add_windows(self._measures.add_to(df)), "store")
        return df if per_store is None else df.join(per_store, "store", "left")

    def _over_split_stores(
        self,
        df: DataFrame,
        per_store: DataFrame | None,
        skew_stats: KeySkewStats,
        features: Iterable[str],
    ) -> DataFrame:
        df = _with_day(df).selectExpr("*", _DAY_KEY_EXPR)
        sum_exprs = [
            F.expr(f"sum({sql}) AS {name}") for sql, name in self._measures.items()
        ]
        daily_df = df.groupBy(*_STORE_DAY_KEYS, DAY).agg(
            F.count("*").alias("_reports"), *sum_exprs
        )
        daily_df = self._add_windows(daily_df).drop(DAY, *self._unused_by(features))
        if per_store is not None:
            daily_df = daily_df.join(
                skew_stats.split(per_store, "store")[1], "store", "left"
            )
        daily_df = materialize(daily_df)
        if not self._lags:
            return lookup(df, daily_df, _STORE_DAY_KEYS, spread_by="id")

        max_lag = max(lag for _, lag in self._lags)
        sliced_df = _slice_history(df, daily_df, skew_stats.piece_rows, max_lag)
        num_partitions = skew_stats.piece_tasks(df.sparkSession)
        if fits_broadcast(daily_df):
            # A broadcast join preserves partitioning, so shuffle before it widens the rows.
            sliced_df = lookup(
                _repartition_by_keys(sliced_df, num_partitions, *_STORE_SLICE_KEYS),
                daily_df,
                _STORE_DAY_KEYS,
                spread_by="id",
            )
        else:
            sliced_df = _repartition_by_keys(
                lookup(sliced_df, daily_df, _STORE_DAY_KEYS, spread_by="id"),
                num_partitions,
                *_STORE_SLICE_KEYS,
            )
        return self._add_lags(sliced_df, *_STORE_SLICE_KEYS).filter(
            "_slice = _own_slice"
        )

    def _unused_by(self, features: Iterable[str]) -> list[str]:
        """Return the intermediate columns that neither the features nor the lags reference."""
        combined_sql = " ".join([*features, *(sql for sql, _ in self._lags)])
        referenced = set(re.findall(r"\w+", combined_sql))
        steps = (
            self._measures,
            self._sums,
            self._statistics,
            self._terms,
            self._term_sums,
        )
        return [
            name for step in steps for name in step.values() if name not in referenced
        ]

    def _add_windows(self, df: DataFrame) -> DataFrame:
        for step in (
            self._sums,
            self._statistics,
            self._terms,
            self._term_sums,
            self._results,
        ):
            df = step.add_to(df)
        return df

    def _add_lags(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        if not self._lags:
            return df
        window = Window.partitionBy(*partition_cols).orderBy(*_report_order())
        return df.withColumns(
            {
                name: F.lag(F.expr(sql), lag).over(window)
                for (sql, lag), name in self._lags.items()
            }
        )


def _repartition_by_keys(
    df: DataFrame, num_partitions: int | None, *keys: str
) -> DataFrame:
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def _with_day(reports: DataFrame) -> DataFrame:
    return reports.withColumn(DAY, unix_date("date"))


def _report_order() -> list[Column]:
    # Sort undated reports last to exclude them from dated reports' window frames and lags.
    return [asc_nulls_last(DAY), asc("id")]


def _null_if_undated(sql: str) -> str:
    return f"if({DAY} IS NULL, NULL, {sql})"


def _window_sum(sums: _TempColumns, column: str, days: DayRange) -> str:
    def format_bound(offset: int | None, unbounded_direction: str) -> str:
        if offset is None:
            return f"UNBOUNDED {unbounded_direction}"
        return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"

    def sum_frame(start: int | None, end: int | None) -> str:
        return sums[
            f"sum({column}) OVER (PARTITION BY store ORDER BY {DAY} NULLS LAST "
            f"RANGE BETWEEN {format_bound(start, 'PRECEDING')} AND {format_bound(end, 'FOLLOWING')})"
        ]

    if days == ALL_TIME:
        return sum_frame(None, None)
    if (
        days.first is None
        or days.last is None
        or days.last - days.first < _MAX_SLIDING_FRAME_DAYS
    ):
        return _null_if_undated(sum_frame(days.first, days.last))
    # For an undated report both running sums cover the whole store, so the difference is 0.
    return f"({sum_frame(None, days.last)} - coalesce({sum_frame(None, days.first - 1)}, 0))"


def _sum_whole_and_fraction(expr: str, sum_func: Callable[[str], str]) -> str:
    """Sum integer and fractional parts separately, so subtracting running sums keeps precision.

    The integer parts sum exactly and the fractional parts stay small.
    """
    return f"({sum_func(f'rint({expr})')} + {sum_func(f'({expr}) - rint({expr})')})"


def _slice_history(
    df: DataFrame, daily_df: DataFrame, slice_rows: int, max_lag: int
) -> DataFrame:
    """Split each store's history into slices of about ``slice_rows`` consecutive reports.

    Each report is assigned an ``_own_slice`` and replicated to every later ``_slice`` that
    starts within ``max_lag`` reports of it. Slices consist of whole days, or of id-range blocks
    if a day is too large.
    """
    block_rows = math.ceil(slice_rows / _BLOCKS_PER_SLICE)
    total_rows, max_daily_rows = daily_df.selectExpr(
        "sum(_reports)", "max(_reports)"
    ).first()
    keys, blocks = _STORE_DAY_KEYS, daily_df
    if max_daily_rows > block_rows:
        boundaries = compute_range_boundaries(
            df, col("id"), math.ceil(total_rows / block_rows), total_rows
        )
        df = with_range_id(df, "_block", col("id"), boundaries)
        keys = [*_STORE_DAY_KEYS, "_block"]
        blocks = materialize(df.groupBy(*keys).agg(F.count("*").alias("_reports")))

    running_window = Window.partitionBy("store").orderBy(*keys[1:])
    own_slice = f"(_end - _reports) DIV {slice_rows}"
    overlap_slices = (
        f"sequence(_end DIV {slice_rows}, (_end + {max_lag} - 1) DIV {slice_rows})"
    )
    slice_mapping = blocks.withColumn(
        "_end", F.sum("_reports").over(running_window)
    ).selectExpr(
        *keys,
        f"{own_slice} AS _own_slice",
        f"explode(array_union(array({own_slice}), {overlap_slices})) AS _slice",
    )
    return lookup(df, slice_mapping, keys, spread_by="id", how="inner")
