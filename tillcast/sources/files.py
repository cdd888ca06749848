"""File system helpers for directories, outputs and JSON metadata on shared storage."""

import functools
import json
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillcast.settings import limit_codegen_method_size, eager_shuffle_cleanup

# Every complete or partial Spark output directory contains at least one of these.
_OUTPUT_MARKERS = ("_SUCCESS", "_temporary", "part-*")
_FULL_OVERWRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "partitionOverwriteMode": "static",
}

_temp_file_scope: ContextVar["OwnFiles | None"] = ContextVar(
    "short_lived", default=None
)


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def validate_folder_name(name: str) -> str:
    """Validate a directory name to prevent path traversal when the directory is overwritten."""
    if not name[:1].isalnum() or not all(
        char.isalnum() or char in "._-" for char in name
    ):
        raise ValueError(
            f"{name!r} must start with a letter or digit and hold only those or . _ -"
        )
    return name


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file to ``target``, failing if the target already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _resolve_filesystem(spark, target)[1]
    ):
        raise OSError(f"Could not move {path} to {target}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_json_folder(spark: SparkSession, folder: str) -> list[Any]:
    """Read all JSON files in a directory, sorted by file name."""
    return [
        read_json(spark, path) for path in sorted(glob_paths(spark, f"{folder}/*.json"))
    ]


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a new JSON file atomically, failing if the path already exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not publish {path}")


def read_or_create_json(
    spark: SparkSession, path: str, default_factory: Callable[[], Any]
) -> Any:
    """Read a JSON file, creating it if missing, so its value is stable across restarts."""
    if not exists(spark, path):
        write_json(spark, path, default_factory())
    return read_json(spark, path)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which all executors can access.

    Only a local session may leave it unset, in which case a temporary directory is created
    and deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    fs, hadoop_path = _resolve_filesystem(
        spark, f"file:{tempfile.mkdtemp(prefix='tillcast-')}"
    )
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Enable checkpointing to the shared directory so iterative algorithms can truncate lineage."""
    checkpoint_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)


def work_folder(spark: SparkSession, work_dir: str | None, prefix: str) -> str:
    """Return ``work_dir`` if set, otherwise a unique path under the shared directory."""
    return (
        work_dir or f"{shared_folder(spark)}/tillcast/{prefix}-{uuid.uuid4().hex[:12]}"
    )


def overwrite_output(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_cols: Sequence[str] = (),
    **options,
) -> None:
    """Write a DataFrame to ``path``, overwriting any complete or partial Spark output.

    Raises ``FileExistsError`` if the path is non-empty and is not a Spark output directory.
    """
    spark = df.sparkSession
    fs, hadoop_path = _resolve_filesystem(spark, path)
    is_non_empty = fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0
    if is_non_empty and not any(
        glob_paths(spark, f"{path}/{marker}") for marker in _OUTPUT_MARKERS
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    writer = (
        df.write.format(file_format)
        .options(**options)
        .options(**_FULL_OVERWRITE_OPTIONS)
    )
    with limit_codegen_method_size(spark):
        writer.mode("overwrite").save(path, partitionBy=list(partition_cols) or None)


def overwrite_table(
    df: DataFrame, path: str, partition_cols: Sequence[str] = (), **options
) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    overwrite_output(df, path, "parquet", partition_cols, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that survives executor loss.

    The table is written to a new directory, which is deleted when the enclosing
    :func:`short_lived_tables` block exits, or otherwise when the application exits.
    """
    spark = df.sparkSession
    path = work_folder(spark, None, "temporary")
    if file_tracker := _temp_file_scope.get():
        file_tracker.about_to_create(path)
        return overwrite_table(df, path)
    materialized_df = overwrite_table(df, path)
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized tables on exit, so long streams do not accumulate them."""
    file_tracker = OwnFiles(spark)
    token = _temp_file_scope.set(file_tracker)
    try:
        yield
    finally:
        _temp_file_scope.reset(token)
        file_tracker.remove_all()


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Materialize an operator's result, then delete its intermediate tables and shuffle files.

    The operator's first argument must be a DataFrame. The cleanup bounds scratch space by the
    operator's largest step instead of letting it accumulate across the pipeline.
    """

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **options) -> DataFrame:
        file_tracker = OwnFiles(df.sparkSession)
        operator_context = copy_context()
        operator_context.run(_temp_file_scope.set, file_tracker)
        try:
            with eager_shuffle_cleanup(df.sparkSession):
                return materialize(operator_context.run(operator, df, *args, **options))
        finally:
            file_tracker.remove_all()

    return wrapper


class OwnFiles:
    """Tracks the files and directories a caller creates, so cleanup deletes only those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: list[str] = []

    def about_to_create(self, path: str) -> None:
        """Register a path for cleanup, unless it already exists."""
        if path not in self._paths and not exists(self._spark, path):
            self._paths.append(path)

    def remove_all(self, but: Collection[str] = ()) -> None:
        for path in [path for path in reversed(self._paths) if path not in but]:
            self._paths.remove(path)
            fs, hadoop_path = _resolve_filesystem(self._spark, path)
            fs.delete(hadoop_path, True)
