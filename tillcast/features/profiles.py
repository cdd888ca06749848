"""Store master data joined to reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.competition import COMPETITION_INPUTS, competition_columns
from tillcast.operators.latest import latest_per_key
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.schemas import PROFILE_FIELDS, PROFILES, REPORTS, names
from tillcast.sources.tables import read_table

PROFILE_ATTRIBUTES = tuple(name for name in names(PROFILE_FIELDS) if name != "store")


def get_current_profiles(
    profiles: DataFrame, columns: Sequence[str] = PROFILE_ATTRIBUTES
) -> DataFrame:
    """Return the requested columns of each store's most recently loaded profile."""
    profile_versions = profiles.filter("store IS NOT NULL").select(
        "store", "load_id", *columns
    )
    return latest_per_key(profile_versions, ["store"], ["load_id"]).drop("load_id")


def with_profile(
    df: DataFrame, profiles: DataFrame, columns: Sequence[str], spread_by: str = "id"
) -> DataFrame:
    """Left join the current profile's columns to each row; null if the store has no profile."""
    return lookup(
        df,
        materialize_if_large(get_current_profiles(profiles, columns)),
        ["store"],
        spread_by,
    )


def competition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nearest competitor's age and rounded log distance for each report.

    Both come from the store's current profile. Age is measured in days since the first of the
    competitor's opening month and is negative for earlier dates.
    """
    reports = read_table(spark, data_dir, REPORTS)
    features = competition_columns()
    return (
        with_profile(reports, read_table(spark, data_dir, PROFILES), COMPETITION_INPUTS)
        .withColumns(features)
        .select("id", "store", "date", *features)
    )


def record_store_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each report to every version of its store's profile, including outdated ones.

    This shows the fan-out from joining master data that has no unique key. A report with no
    matching profile appears once, with null profile columns.
    """
    reports = read_table(spark, data_dir, REPORTS)
    joined = lookup(
        reports, read_table(spark, data_dir, PROFILES), ["store"], spread_by="id"
    )
    return joined.select(
        "id", "store", "date", "sales", "customers", "load_id", *PROFILE_ATTRIBUTES
    )
