"""Skew-aware joins from a large table to a smaller dimension table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from tillcast.operators.sizes import fits_broadcast
from tillcast.operators.skew import repartition_for_size, detect_hot_keys
from tillcast.sources.files import materialize


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get its actual size if it is estimated too large to broadcast.

    Spark estimates aggregate and join sizes from their inputs, so a small aggregate of a large
    table is overestimated, and joining it back would shuffle that table unnecessarily.
    """
    return df if fits_broadcast(df) else materialize(df)


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``dimension`` without sending all of a hot key's rows to one task.

    A dimension within the broadcast threshold is broadcast. A larger one is shuffled; hot
    keys are then salted by ``spread_by``, a column that varies within a key, and only their
    dimension rows are replicated. Adaptive query execution cannot handle this skew: it does
    not split a join that directly follows an aggregation on the same key, which is how the
    dimensions here are built.

    No salting is needed if the join keys include ``spread_by``. ``how`` can be any join type
    that drops unmatched dimension rows.
    """
    if fits_broadcast(dimension):
        return df.join(broadcast(dimension), list(keys), how)
    if spread_by in keys:
        return df.join(dimension, list(keys), how)
    skew_stats = detect_hot_keys(df, keys)
    if skew_stats.hot is None:
        return df.join(
            repartition_for_size(dimension, keys, skew_stats.total_rows),
            list(keys),
            how,
        )

    num_salts = when(col("_hot"), skew_stats.pieces(skew_stats.largest)).otherwise(1)
    salted_df = skew_stats.mark(df, spread_by).withColumn(
        "_salt", pmod(F.hash(spread_by), num_salts)
    )
    salt_values = explode(sequence(lit(0), num_salts - 1))
    salted_dim = skew_stats.mark(dimension, keys[0]).withColumn("_salt", salt_values)
    salted_dim = repartition_for_size(
        salted_dim.drop("_hot"), [*keys, "_salt"], skew_stats.total_rows
    )
    return salted_df.drop("_hot").join(salted_dim, [*keys, "_salt"], how).drop("_salt")
