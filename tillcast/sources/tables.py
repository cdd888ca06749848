"""Parquet tables: inputs with declared schemas, and tables written incrementally in batches."""

import math
from collections.abc import Callable, Sequence
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, month, year
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.operators.latest import latest_per_key
from tillcast.operators.sizes import estimated_bytes, fits_broadcast
from tillcast.operators.skew import repartition_for_size, required_partitions
from tillcast.schemas import Table
from tillcast.sources.files import (
    OwnFiles,
    read_or_create_json,
    exists,
    glob_paths,
    read_json,
    read_json_folder,
    overwrite_table,
    shared_folder,
    write_json,
)

# Batch 0 holds a table's initial load, if any.
INITIAL_BATCH = 0

# Partition column for tables that are partitioned by month.
MONTH = "stored_month"

_SCHEMAS_FOLDER = "_schemas"
_MERGES_FOLDER = "_merges"

# Higher compression levels slow down writes for negligible space savings.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 6,
}


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the data directory using its declared schema.

    Every job starts here, so this also fails fast if the shared directory is not configured.
    Large or skewed tables need it later.
    """
    shared_folder(spark)
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_location(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet table at ``path``. For a batch table, read only committed batches."""
    if exists(spark, f"{path}/{_SCHEMAS_FOLDER}"):
        return BatchTable.open(spark, path).read()
    return spark.read.parquet(path).drop(MONTH)


def month_of(time_col: Column | str) -> Column:
    """Convert a date or timestamp to a yyyyMM integer such as 202501, or 0 if null."""
    return coalesce(year(time_col) * 100 + month(time_col), lit(0))


def month_partition_filter(
    df: DataFrame, start_col: Column | str, end_col: Column | str | None = None
) -> Column:
    """Build a partition pruning predicate for the months covered by ``df``.

    Each row covers the month of ``start_col``, through the month of ``end_col`` if given.
    Only one range per distinct start month is collected, which bounds driver memory use.
    """
    max_end_month = F.max(month_of(start_col if end_col is None else end_col))
    month_ranges = sorted(df.groupBy(month_of(start_col)).agg(max_end_month).collect())
    conditions = [
        f"{MONTH} IN ({', '.join(str(start) for start, _ in month_ranges) or 'NULL'})"
    ]
    last_end = 0
    for start, end in month_ranges:
        if end > max(start, last_end):
            conditions.append(f"{MONTH} BETWEEN {start} AND {end}")
            last_end = end
    return expr(" OR ".join(conditions))


def overwrite_monthly_table(df: DataFrame, path: str, time_col: str) -> DataFrame:
    """Overwrite a Parquet table partitioned by month and read it back."""
    # Disable dictionary encoding for numeric columns: dictionaries are rebuilt for every file,
    # and Zstandard compresses plain-encoded numbers better.
    numeric_cols = (
        name for name, dtype in df.dtypes if dtype in ("int", "bigint", "double")
    )
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in numeric_cols
    }
    with_month_df = df.withColumn(MONTH, month_of(time_col))
    return overwrite_table(
        with_month_df, path, [MONTH], **_COMPRESSION_OPTIONS, **encoding_options
    ).drop(MONTH)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients.

    The rows are passed as an Arrow table to avoid starting Python workers to read them.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class BatchTable:
    """An append-only Parquet table partitioned by batch ID.

    A batch is committed once Spark writes its ``_SUCCESS`` marker and is never rewritten, so
    a job interrupted at any point can safely retry its last batch. Concurrent writers are not
    supported. If ``by_month_of`` is set, each batch is also partitioned by the month of that
    column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        by_month_of: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.by_month_of = by_month_of
        self.keys: list[str] = []
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )

    @staticmethod
    def open(spark: SparkSession, path: str) -> "BatchTable":
        """Open an existing table using its stored schema and keys."""
        metadata = read_json_folder(spark, f"{path}/{_SCHEMAS_FOLDER}")[-1]
        by_month_of = metadata.get("by_month_of")
        if metadata["keys"]:
            return KeyedTable(
                spark, path, metadata["columns"], metadata["keys"], by_month_of
            )
        return BatchTable(spark, path, metadata["columns"], by_month_of)

    def create(self, evolve: bool = False) -> Self:
        """Create the table if it does not exist; fail if its stored definition differs.

        With ``evolve``, record a new schema version instead of failing. Existing batches are
        not rewritten, and their missing columns are read as null.
        """
        metadata = {"columns": self.schema.simpleString(), "keys": self.keys}
        if self.by_month_of:
            metadata["by_month_of"] = self.by_month_of
        schemas_dir = f"{self.path}/{_SCHEMAS_FOLDER}"
        versions = read_json_folder(self.spark, schemas_dir)
        if versions[-1:] != [metadata]:
            if versions and not evolve:
                raise ValueError(
                    f"Table {self.path} was created as {versions[-1]}, not {metadata}"
                )
            write_json(
                self.spark, f"{schemas_dir}/{len(versions) + 1:04}.json", metadata
            )
        return self

    def seed(self, df: DataFrame) -> Self:
        """Create the table and write its initial batch, unless already committed."""
        self.create().append(df, INITIAL_BATCH)
        return self

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/batch=*/_SUCCESS")
        batch_ids = sorted(
            int(marker.rsplit("/", 2)[1].removeprefix("batch=")) for marker in markers
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        return max(self.batches(), default=INITIAL_BATCH) + 1

    def append(self, df: DataFrame, batch: int | None = None) -> int:
        """Write ``df`` as the given or next batch, unless already committed, and return its ID."""
        batch = self.next_batch() if batch is None else batch
        if self.has(batch):
            return batch
        if self.by_month_of:
            overwrite_monthly_table(
                self._conform(df), self._folder(batch), self.by_month_of
            )
        else:
            overwrite_table(
                self._conform(df), self._folder(batch), **_COMPRESSION_OPTIONS
            )
        return batch

    def has(self, batch: int) -> bool:
        return exists(self.spark, f"{self._folder(batch)}/_SUCCESS")

    def append_if_any(self, df: DataFrame, batch: int) -> bool:
        """Like :meth:`append`, but skip empty batches. Return whether ``df`` had any rows."""
        if df.isEmpty():
            return False
        self.append(df, batch)
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding a batch. Later writes are not visible."""
        return self.read_batches(self.batches(before)).drop("batch", MONTH)

    def read_overlapping(self, df: DataFrame, column: str) -> DataFrame:
        """Read the rows whose sequential ``column`` falls within its min/max range in ``df``.

        The range predicate is pushed down to the scan to skip batches outside that range.
        """
        if not self.batches():
            return self.read()
        min_value, max_value = df.agg(F.min(column), F.max(column)).first()
        return self.read().where(col(column).between(lit(min_value), lit(max_value)))

    def read_batch(self, batch: int) -> DataFrame:
        return self.read_batches([batch]).drop("batch", MONTH)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the ``batch`` and any ``MONTH`` column."""
        schema = StructType(list(self.schema.fields)).add("batch", "long")
        if self.by_month_of:
            schema.add(MONTH, "integer")
        if not batch_ids:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def _conform(self, df: DataFrame) -> DataFrame:
        # Selecting first makes a missing column an error; ``to`` alone would fill in nulls.
        return df.selectExpr(*self.schema.names).to(self.schema)


class KeyedTable(BatchTable):
    """A merge-on-read batch table that returns the latest row for each non-null key.

    An upsert writes only the changed rows. Compaction is tiered: every ``MERGE_EVERY``-th batch
    compacts the batches since the previous compaction, every ``MERGE_EVERY``-th compaction
    merges those results, and so on. Read and write amplification therefore grow
    logarithmically with the number of upserts. The initial batch is never rewritten.

    A batch superseded by compaction is never read again. If this instance wrote it, it is also
    deleted, but not until the next compaction, when readers and replays no longer need it.
    """

    MERGE_EVERY = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        by_month_of: str | None = None,
    ):
        """Initialize the table. A key's ``by_month_of`` value must stay in the same month."""
        super().__init__(spark, path, schema, by_month_of)
        self.keys = list(keys)
        self._own = OwnFiles(spark)

    def upsert(self, updates_df: DataFrame, batch: int | None = None) -> int:
        """Insert or replace whole rows. ``updates_df`` must have at most one row per key."""
        batch = self.next_batch() if batch is None else batch
        if self.has(batch):
            return batch
        if batch != INITIAL_BATCH and batch % self.MERGE_EVERY == 0:
            updates_df = self._merged_with_earlier(self._conform(updates_df), batch)
        self._own.about_to_create(self._folder(batch))
        return self.append(updates_df, batch)

    def read(self, before: int | None = None) -> DataFrame:
        live_batches = self._live_batches(before)
        base_df = self._latest(live_batches[:1])
        if len(live_batches) < 2:
            return base_df
        stored_df = self.read_batches(live_batches)
        total_rows = stored_df.count() if _may_be_large(stored_df) else 0
        return self._overlay(base_df, self._latest(live_batches[1:]), total_rows)

    def read_part(
        self, filter_fn: Callable[[DataFrame], DataFrame], before: int | None = None
    ) -> DataFrame:
        """Read the latest row for each key selected by ``filter_fn``.

        The filter may only use ``MONTH`` or columns that upserts never change. It is applied
        before deduplication, so its predicates are pushed down to the scan and only matching
        rows are shuffled.
        """
        return self._latest(self._live_batches(before), filter_fn)

    def _latest(
        self,
        batch_ids: list[int],
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        stored_df = self.read_batches(batch_ids)
        df = filter_fn(stored_df) if filter_fn and batch_ids else stored_df
        if len(batch_ids) > 1:
            if _may_be_large(stored_df):
                df = repartition_for_size(df, self.keys, df.count())
            df = latest_per_key(df, self.keys, ["batch"])
        return df.select(*self.schema.names)

    def _live_batches(self, before: int | None) -> list[int]:
        """Return the committed batch IDs not superseded by compaction, in ascending order."""
        live_batches, compaction_start = [], math.inf
        for batch in reversed(self.batches(before)):
            if batch < compaction_start:
                live_batches.insert(0, batch)
                if exists(self.spark, self._merge_note(batch)):
                    compaction_start = read_json(self.spark, self._merge_note(batch))
        return live_batches

    def _merged_with_earlier(self, updates_df: DataFrame, batch: int) -> DataFrame:
        live_batches, span = self._live_batches(batch), self.MERGE_EVERY
        while batch % (span * self.MERGE_EVERY) == 0:
            span *= self.MERGE_EVERY
        self._own.remove_all(
            but=[*map(self._folder, live_batches), *map(self._merge_note, live_batches)]
        )
        self._own.about_to_create(self._merge_note(batch))
        compaction_start = read_or_create_json(
            self.spark, self._merge_note(batch), lambda: batch - span + 1
        )
        return self._overlay(
            self._latest([n for n in live_batches if n >= compaction_start]), updates_df
        )

    def _merge_note(self, batch: int) -> str:
        return f"{self.path}/{_MERGES_FOLDER}/{batch}.json"

    def _overlay(
        self, base_df: DataFrame, updates_df: DataFrame, total_rows: int = 0
    ) -> DataFrame:
        updated_keys_df = updates_df.select(*self.keys)
        if total_rows and not fits_broadcast(updated_keys_df):
            updated_keys_df = repartition_for_size(
                updated_keys_df, self.keys, total_rows
            )
        return updates_df.unionByName(
            base_df.join(updated_keys_df, self.keys, "left_anti")
        )


def _may_be_large(df: DataFrame) -> bool:
    """Return whether ``df`` may need more partitions, assuming one byte per row.

    Used to avoid running a count on small inputs.
    """
    return required_partitions(df.sparkSession, estimated_bytes(df)) is not None
