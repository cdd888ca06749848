"""File-based feature store with a definition registry and the latest values per key."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from tillcast.featurestore.definitions import (
    Definition,
    FeatureCatalog,
    FeatureView,
    from_document,
    to_document,
)
from tillcast.featurestore.retrieval import add_features, join_by_key
from tillcast.functions.times import as_datetime, timestamp_literal
from tillcast.operators.latest import latest_per_key
from tillcast.sources.files import OwnFiles, read_json_folder, write_json
from tillcast.sources.tables import BatchTable, KeyedTable


class FeatureStore:
    """Persists definitions and latest values under ``root`` for reuse across instances.

    A stored record is only replaced by a newer one, as ordered by the view's ranking columns.
    Writes are therefore idempotent, and an interrupted call can be retried safely.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._own = OwnFiles(spark)
        self._tables: dict[str, KeyedTable] = {}
        self.catalog = self._load_catalog()

    def register(self, *definitions: Definition) -> None:
        for definition in definitions:
            if self.catalog.add(definition):
                path = f"{self._root}/registry/{len(self.catalog):06}-{definition.name}.json"
                self._own.about_to_create(path)
                write_json(self._spark, path, to_document(definition))

    def materialize(self, view_name: str, end_time: datetime | str) -> None:
        """Incrementally materialize the latest values from the last watermark to ``end_time``."""
        view = self.catalog.stored_view(view_name)
        end_time = as_datetime(end_time)
        runs_dir = f"{self._folder(view)}/runs"
        watermarks = read_json_folder(self._spark, runs_dir)
        if watermarks and end_time <= as_datetime(watermarks[-1]):
            return
        event_time = col(view.time_field)
        incremental_df = view.read(self._spark).filter(
            event_time <= timestamp_literal(end_time)
        )
        if watermarks:
            incremental_df = incremental_df.filter(
                event_time > timestamp_literal(watermarks[-1])
            )
        self._advance(view, incremental_df, run=len(watermarks) + 1)
        write_json(
            self._spark,
            f"{runs_dir}/{len(watermarks) + 1:08}.json",
            end_time.isoformat(),
        )

    def push(self, view_name: str, df: DataFrame) -> None:
        """Append deduplicated rows to the view's history and upsert its latest values.

        The view's source must be a batch table. The upsert also considers rows already in
        the history, in case an earlier push failed between the two writes.
        """
        view = self.catalog.stored_view(view_name)
        if not view.tie_breakers:
            raise ValueError(
                f"Feature view {view.name!r} has no column that identifies a push"
            )
        push_id_column = view.tie_breakers[-1]
        history_table = BatchTable.open(self._spark, view.source)
        existing_df = history_table.read_overlapping(df, push_id_column)
        history_table.append(
            df.dropDuplicates([push_id_column]).join(
                existing_df, push_id_column, "left_anti"
            )
        )
        self._advance(view, view.conform(df), run=None)

    def latest(self, view_name: str) -> DataFrame:
        """Return the latest record per key, with the ``run`` that wrote it (null if pushed)."""
        view = self.catalog.stored_view(view_name)
        return self._latest_table(view, view.read(self._spark).schema).read()

    def lookup(
        self,
        entity_df: DataFrame,
        feature_refs: str | Sequence[str],
        *,
        row_id: str,
        full_names: bool = False,
    ) -> DataFrame:
        """Join the latest stored feature values to ``entity_df``, ignoring TTLs."""

        def join_view(
            df: DataFrame, view: FeatureView, columns: Mapping[str, str]
        ) -> DataFrame:
            return join_by_key(df, self.latest(view.name), view, columns, row_id)

        return add_features(
            self.catalog, entity_df, feature_refs, join_view, full_names
        )

    def teardown(self) -> None:
        """Delete the registry entries and latest values created by this instance."""
        self._own.remove_all()
        self.catalog = self._load_catalog()

    def _advance(self, view: FeatureView, df: DataFrame, run: int | None) -> None:
        self._own.about_to_create(self._folder(view))
        table = self._latest_table(view, df.schema).create()
        sort_key = struct(*view.ranking)
        valid_df = df.dropna(subset=[view.key, view.time_field])
        updates_df = (
            latest_per_key(valid_df, [view.key], view.ranking)
            .join(
                table.read().select(view.key, sort_key.alias("_stored")),
                view.key,
                "left",
            )
            .filter(col("_stored").isNull() | (sort_key > col("_stored")))
        )
        table.upsert(updates_df.withColumn("run", lit(run).cast("int")))

    def _latest_table(self, view: FeatureView, columns: StructType) -> KeyedTable:
        """Return the view's table, reusing one instance so it can delete the batches it merged."""
        schema = StructType(list(columns.fields)).add("run", "integer")
        table = KeyedTable(
            self._spark, f"{self._folder(view)}/values", schema, [view.key]
        )
        return self._tables.setdefault(view.name, table)

    def _folder(self, view: FeatureView) -> str:
        return f"{self._root}/latest/{view.name}"

    def _load_catalog(self) -> FeatureCatalog:
        documents = read_json_folder(self._spark, f"{self._root}/registry")
        return FeatureCatalog(map(from_document, documents))
