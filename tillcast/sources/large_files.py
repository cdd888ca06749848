"""Stream a directory in bounded micro-batches, regardless of file size."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast.sources.files import (
    read_or_create_json,
    make_folder,
    overwrite_output,
    size_in_bytes,
)
from tillcast.sources.ledger import FileWriteAheadLog
from tillcast.sources.topics import FolderTopic, batch_bytes


class BoundedReader:
    """Splits large files into segments before streaming, since micro-batches read whole files.

    By default, only files larger than half the batch byte limit are split, and the rest are
    read in place. A file listing does not provide message counts, so every file is split when
    ``batch_messages`` is set. The split threshold is persisted across restarts, so a file is
    never read both directly and as segments.
    """

    def __init__(
        self, topic: FolderTopic, folder: str, batch_messages: int | None = None
    ):
        self._topic = topic
        self._batch_messages = batch_messages
        self._segments = f"{folder}/segments"
        self._ledger = FileWriteAheadLog(topic.spark, f"{folder}/cuts")
        self._half_batch = max(batch_bytes(topic.spark) // 2, 1)
        split_threshold = 0 if batch_messages else self._half_batch
        self._cut_above = read_or_create_json(
            topic.spark, f"{folder}/cut_above.json", lambda: split_threshold
        )

    def stream(self) -> DataFrame:
        """Return the message stream. Call :meth:`cut_new_files` in every micro-batch."""
        make_folder(self._topic.spark, self._segments)
        self.cut_new_files()
        segment_topic = replace(self._topic, path=f"{self._segments}/*")
        if self._batch_messages:
            segments_df = segment_topic.files(
                maxFilesPerTrigger=2 if self._batch_messages > 1 else 1
            )
        else:
            segments_df = segment_topic.files(maxBytesPerTrigger=self._half_batch)
        # A large file is filtered out without being opened, but still triggers the micro-batch
        # that splits it.
        source_df = self._topic.files(maxBytesPerTrigger=self._half_batch)
        return source_df.filter(col("_metadata.file_size") <= self._cut_above).union(
            segments_df
        )

    def cut_new_files(self) -> None:
        spark = self._topic.spark
        if size_in_bytes(spark, self._topic.path) <= self._cut_above:
            return
        path_col = col("_metadata.file_path")
        files_df = spark.read.format("binaryFile").load(self._topic.path)
        large_files_df = files_df.filter(col("length") > self._cut_above)
        for step_id, paths in self._ledger.pending(large_files_df.select(path_col)):
            messages_df = self._topic.read().filter(path_col.isin(paths))
            if self._batch_messages:
                records_per_file = self._batch_messages // 2
            else:
                # Target half the byte limit, since small files use more bytes per message.
                (total_bytes,) = (
                    large_files_df.filter(path_col.isin(paths))
                    .agg(F.sum("length"))
                    .first()
                )
                records_per_file = (
                    messages_df.count() * self._half_batch // (2 * total_bytes)
                )
            segment_dir = f"{self._segments}/{step_id:08}"
            overwrite_output(
                messages_df,
                segment_dir,
                "parquet",
                maxRecordsPerFile=max(records_per_file, 1),
            )
