"""Registry of models, final training runs and hyperparameter search trials."""

from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tillcast.sources.files import (
    read_or_create_json,
    exists,
    validate_folder_name,
    read_json_folder,
    write_json,
)
from tillcast.sources.tables import KeyedTable, create_small_dataframe

DEFAULT_EXPERIMENT = "default"

_RUN_SCHEMA = """
    experiment string, model_version string,
    learning_rate double, max_depth int, num_round int, rmspe double
"""
