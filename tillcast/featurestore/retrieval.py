"""Point-in-time feature retrieval for entity DataFrames."""

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tillcast.featurestore.definitions import FeatureCatalog, FeatureView, OnDemandView
from tillcast.functions.times import timestamp_literal, is_within_interval
from tillcast.operators.as_of import join_as_of
from tillcast.operators.latest import latest_per_key
from tillcast.operators.lookup import lookup

# Entity timestamp column used for point-in-time joins.
ENTITY_TIME = "event_timestamp"

# Joins one view's features to an entity DataFrame, given a mapping of output column to feature.
ViewJoin = Callable[[DataFrame, FeatureView, Mapping[str, str]], DataFrame]


def get_historical_features(
    catalog: FeatureCatalog,
    entity_df: DataFrame,
    feature_refs: str | Sequence[str],
    *,
    row_id: str,
    full_names: bool = False,
) -> DataFrame:
    """Join features as of each entity row's timestamp to prevent data leakage.

    ``feature_refs`` is a service name or a list of ``view:feature`` references. Each entity
    row is returned exactly once. ``row_id`` names a column that uniquely identifies rows
    and is used to distribute skewed keys.
    """

    def join_view(
        df: DataFrame, view: FeatureView, columns: Mapping[str, str]
    ) -> DataFrame:
        feature_df = view.read(df.sparkSession)
        if view.one_row_per_key:
            columns_with_timestamp = {**columns, "_since": view.time_field}
            joined_df = join_by_key(
                df, feature_df, view, columns_with_timestamp, row_id
            )
            within_ttl = is_within_interval(
                col("_since"), col(ENTITY_TIME), view.lifetime
            )
            masked_columns = {name: when(within_ttl, col(name)) for name in columns}
            return joined_df.withColumns(masked_columns).drop("_since")
        return join_as_of(
            df,
            feature_df.withColumn(ENTITY_TIME, col(view.time_field)),
            key=view.key,
            time=ENTITY_TIME,
            question_id=row_id,
            values=columns,
            tie_breakers=view.tie_breakers,
            lifetime=view.lifetime,
        )

    return add_features(catalog, entity_df, feature_refs, join_view, full_names)


def get_features_as_of(
    catalog: FeatureCatalog,
    entity_df: DataFrame,
    feature_refs: str | Sequence[str],
    as_of: datetime | str,
    *,
    row_id: str,
    full_names: bool = False,
) -> DataFrame:
    """Join features as of a single timestamp for batch scoring.

    The time filter is pushed down to the scan, and each view is deduplicated to the
    latest record per key before the join.
    """

    def join_view(
        df: DataFrame, view: FeatureView, columns: Mapping[str, str]
    ) -> DataFrame:
        within_ttl = is_within_interval(
            col(view.time_field), timestamp_literal(as_of), view.lifetime
        )
        required_columns = dict.fromkeys([view.key, *view.ranking, *columns.values()])
        feature_df = (
            view.read(df.sparkSession).filter(within_ttl).select(*required_columns)
        )
        if not view.one_row_per_key:
            feature_df = latest_per_key(feature_df, [view.key], view.ranking)
        return join_by_key(df, feature_df, view, columns, row_id)

    return add_features(catalog, entity_df, feature_refs, join_view, full_names)


def join_by_key(
    df: DataFrame,
    feature_df: DataFrame,
    view: FeatureView,
    columns: Mapping[str, str],
    row_id: str,
) -> DataFrame:
    """Join feature columns on the view's key. ``feature_df`` must have one row per key."""
    feature_columns = (col(feature).alias(name) for name, feature in columns.items())
    return lookup(df, feature_df.select(view.key, *feature_columns), [view.key], row_id)


def add_features(
    catalog: FeatureCatalog,
    entity_df: DataFrame,
    feature_refs: str | Sequence[str],
    join_view: ViewJoin,
    full_names: bool,
) -> DataFrame:
    """Join each stored view once, compute on-demand features, and alias the output columns.

    A column is named ``view__feature`` if ``full_names`` is set or its short name is ambiguous.
    """
    features = catalog.resolve(feature_refs)
    columns_by_view = defaultdict(dict)
    on_demand_columns = {}
    for feature in features:
        view = catalog.view(feature.view)
        dependencies = [feature]
        if isinstance(view, OnDemandView):
            on_demand_columns[feature.full_name] = expr(view.expressions[feature.name])
            dependencies = catalog.resolve(view.inputs)
        for dependency in dependencies:
            columns_by_view[dependency.view][dependency.full_name] = dependency.name

    df = entity_df
    for name, columns in columns_by_view.items():
        df = join_view(df, catalog.stored_view(name), columns)

    name_counts = Counter(
        name.lower() for name in (*entity_df.columns, *(f.name for f in features))
    )
    output_columns = (
        col(f.full_name).alias(
            f.full_name if full_names or name_counts[f.name.lower()] > 1 else f.name
        )
        for f in features
    )
    return df.withColumns(on_demand_columns).select(*entity_df.columns, *output_columns)
