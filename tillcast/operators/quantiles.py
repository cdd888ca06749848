"""Exact trailing-window medians and percentiles of integer columns, per store.

Non-skewed stores are shuffled once into buckets and processed with vectorized operations.
Hot stores use two passes over pre-aggregated counts instead of raw rows. The first uses
counts per day and coarse value band to locate the band containing each target rank. The
second finds the exact value, processing each band separately. Both passes hold roughly
sqrt(max value) counts per day at most, regardless of the number of reports.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from tillcast.functions.order_statistics import (
    DatedValues,
    encode_store_day_keys,
    get_quantile_rank_bounds,
)
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.operators.skew import detect_hot_keys

# Target number of rows in each bucket of stores passed to applyInPandas.
_BUCKET_ROWS = 12_000


@dataclass(frozen=True)
class Quantile:
    """The quantile at ``level`` of ``column`` over the ``days`` before a date.

    The result is linearly interpolated between the two nearest values. It is returned in
    column ``name``, with the number of values in ``name`` + ``_count``.
    """

    name: str
    column: str
    days: int
    level: float = 0.5


def trailing_quantiles(
    reports: DataFrame, quantiles: Sequence[Quantile], row_id: str | None = None
) -> DataFrame:
    """Compute exact quantiles per store and date, or per dated report if ``row_id`` is given."""
    df = _select_dated_rows(reports, quantiles, row_id)
    skew_stats = detect_hot_keys(df, ["store"])
    regular_df, hot_df = (
        (df, None) if skew_stats.hot is None else skew_stats.split(df, row_id or "day")
    )
    weighted_df = regular_df.withColumn("weight", lit(1))
    result = _quantiles_by_bucket(weighted_df, quantiles, skew_stats.total_rows, row_id)
    if hot_df is not None:
        hot_result = _quantiles_by_value_band(hot_df, quantiles)
        if row_id:
            row_keys = hot_df.select(row_id, "store", "day")
            hot_result = lookup(
                row_keys, materialize_if_large(hot_result), ["store", "day"], row_id
            )
        result = result.unionByName(hot_result)
    return _with_date(result)


def _input_columns(quantiles: Sequence[Quantile]) -> list[str]:
    return list(dict.fromkeys(quantile.column for quantile in quantiles))


def _select_dated_rows(
    reports: DataFrame, quantiles: Sequence[Quantile], row_id: str | None
) -> DataFrame:
    id_columns = [row_id] if row_id else []
    day = unix_date("date").alias("day")
    return reports.where("date IS NOT NULL").select(
        *id_columns, "store", day, *_input_columns(quantiles)
    )


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", date_from_unix_date("day")).drop("day")


def _quantiles_by_bucket(
    df: DataFrame, quantiles: Sequence[Quantile], total_rows: int, row_id: str | None
) -> DataFrame:
    columns = _input_columns(quantiles)
    specs = [astuple(quantile) for quantile in quantiles]
    key_columns = [row_id, "store", "day"] if row_id else ["store", "day"]

    def compute_quantiles(pdf: pd.DataFrame) -> pd.DataFrame:
        keys = encode_store_day_keys(pdf)
        query_keys, first_index, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        values = {
            column: DatedValues(keys, pdf[column], pdf["weight"]) for column in columns
        }
        results = {}
        for name, column, days, level in specs:
            counts = values[column].count(query_keys, days)
            non_empty = counts > 0
            ranks = get_quantile_rank_bounds(counts[non_empty], level)
            low, high = (
                values[column]
                .select(query_keys[non_empty], days, ranks)[0]
                .astype(float)
            )
            results[name], results[f"{name}_count"] = (
                np.full(len(query_keys), np.nan),
                counts,
            )
            results[name][non_empty] = low + (high - low) * (
                level * (counts[non_empty] - 1) - ranks[0]
            )
        if row_id:
            return pdf[key_columns].assign(
                **{name: results[name][inverse] for name in results}
            )
        return pdf[key_columns].iloc[first_index].assign(**results)

    schema = [df.select(*key_columns).schema.toNullable().toDDL()]
    schema += [
        f"{quantile.name} double, {quantile.name}_count bigint"
        for quantile in quantiles
    ]
    bucket_id = pmod(xxhash64("store"), max(math.ceil(total_rows / _BUCKET_ROWS), 1))
    buckets = df.withColumn("bundle", bucket_id).groupBy("bundle")
    return buckets.applyInPandas(compute_quantiles, ", ".join(schema))


def _quantiles_by_value_band(df: DataFrame, quantiles: Sequence[Quantile]) -> DataFrame:
    value_counts = (
        df.unpivot(["store", "day"], _input_columns(quantiles), "series", "value")
        .withColumn("band", expr("bigint(signum(value) * sqrt(abs(double(value))))"))
        .groupBy("store", "series", "band", "day", "value")
        .agg(F.count("*").alias("weight"))
    )
    band_ranks = _locate_bands(value_counts, quantiles)

    def select_by_rank(queries: pd.DataFrame, band: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or not queries["count"].any():
            return queries[["store", "day", "name", "count"]].assign(value=np.nan)
        values = DatedValues(
            band["day"].to_numpy(np.int64), band["value"], band["weight"]
        )
        day, days, rank = (
            queries[name].to_numpy(np.int64) for name in ("day", "days", "rank")
        )
        return queries[["store", "day", "name", "count"]].assign(
            value=values.select(day, days, rank)[0].astype(float)
        )

    bounds = (
        band_ranks.groupBy("store", "series", "band")
        .cogroup(
            value_counts.toDF(*value_counts.columns).groupBy("store", "series", "band")
        )
        .applyInPandas(
            select_by_rank,
            "store string, day int, name string, count bigint, value double",
        )
    )
    aggregations = []
    for quantile in quantiles:
        is_match = col("name") == quantile.name
        low = F.min(when(is_match, col("value")))
        high = F.max(when(is_match, col("value")))
        count = F.max(when(is_match, col("count")))
        fraction = quantile.level * (count - 1) % 1
        aggregations.append((low + (high - low) * fraction).alias(quantile.name))
        aggregations.append(count.alias(f"{quantile.name}_count"))
    return bounds.groupBy("store", "day").agg(*aggregations)


def _locate_bands(value_counts: DataFrame, quantiles: Sequence[Quantile]) -> DataFrame:
    """Find the band and in-band rank of each daily quantile's lower and upper bounds."""
    specs = [astuple(quantile) for quantile in quantiles]

    def find_band_ranks(group_key: tuple, bands: pd.DataFrame) -> pd.DataFrame:
        store, series = group_key
        keys = bands["day"].to_numpy(np.int64)
        values = DatedValues(keys, bands["band"], bands["weight"])
        query_days = np.unique(keys)
        results = []
        for name, column, days, level in specs:
            if column != series:
                continue
            counts = values.count(query_days, days)
            non_empty = counts > 0
            band, rank = np.zeros((2, 2, len(query_days)), np.int64)
            ranks = get_quantile_rank_bounds(counts[non_empty], level)
            band[:, non_empty], rank[:, non_empty] = values.select(
                query_days[non_empty], days, ranks
            )
            queries = pd.DataFrame(
                {"name": name, "days": days, "day": query_days, "count": counts}
            )
            results += [
                queries.assign(band=band[bound], rank=rank[bound]) for bound in (0, 1)
            ]
        results = pd.concat(results).assign(store=store, series=series)
        # Empty windows get a null band, so the second pass returns no value for them.
        return results.assign(
            band=results["band"].astype("Int64").where(results["count"] > 0)
        )

    return (
        value_counts.groupBy("store", "series", "band", "day")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("store", "series")
        .applyInPandas(
            find_band_ranks,
            "store string, series string, band bigint, day int, name string, days int, "
            "count bigint, rank bigint",
        )
    )
