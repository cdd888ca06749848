"""DataFrame size estimates from Spark's query plan statistics."""

from pyspark.sql import DataFrame


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold
