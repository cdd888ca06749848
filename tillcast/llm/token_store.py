"""Binary storage for a tokenized corpus, with random access to any token.

A store is a directory. Each task writes one ``codes/*.dac`` file for its range of documents: a
series of segments of directly addressable codes, each followed by its document index
(``doc_id`` and token count, two little-endian int64). The Parquet table ``segments`` records
each segment's location. Spark commits that table last, and only the files it lists are read, so
orphan files from failed or retried tasks are ignored.

Tasks open the files through pyarrow, so the store may be on a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillcast.llm.addressable_codes import AddressableCodes, encode_codes
from tillcast.llm.arrays import (
    columns_to_numpy,
    lengths_to_offsets,
    find_run_offsets,
    iter_bounded_slices,
    to_binary,
)
from tillcast.llm.byte_bpe import ByteBpe
from tillcast.llm.corpus import deduplicate_by_id, small_arrow_batches, select_doc_texts
from tillcast.operators.lookup import lookup, materialize_if_large
from tillcast.settings import shuffle_partitions
from tillcast.sources.files import exists, make_folder, qualify_path, overwrite_table

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
_SEGMENT_SCHEMA = (
    "part int, file string, byte_start long, code_bytes long, n_docs long, "
    "start_in_part long, n_tokens long"
)


class TokenStore:
    """The token ids of a corpus, ordered by ascending ``doc_id``, at zero-based positions."""

    def __init__(self, spark: SparkSession, path: str, segment_tokens: int = 1 << 20):
        """A segment holds whole documents: up to ``segment_tokens`` tokens, or one longer document."""
        self._spark = spark
        self._path = qualify_path(spark, path)
        self._segment_tokens = segment_tokens

    def write(self, docs: DataFrame, tokenizer_path: str, eos_id: int = 2) -> None:
        """Tokenize the documents, append ``eos_id`` to each, and write them to the store.

        A null text is treated as empty and stored as the EOS id alone. Rows with a null id are
        dropped, duplicate ids keep the maximum text, and other columns are ignored. A completed
        store is never overwritten; an interrupted write is safe to retry. Texts are never
        truncated, and an empty input produces an empty store.
        """
        if exists(self._spark, f"{self._path}/segments/_SUCCESS"):
            raise FileExistsError(f"{self._path} already holds a token store")
        bpe = ByteBpe(tokenizer_path)
        codes_dir = f"{self._path}/codes"
        segment_tokens = self._segment_tokens
        make_folder(self._spark, codes_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                yield _write_file(
                    codes_dir,
                    bpe.encode(chain([first_batch], batches), eos_id),
                    segment_tokens,
                )

        texts = deduplicate_by_id(select_doc_texts(docs))
        sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        with small_arrow_batches(self._spark):
            overwrite_table(
                sorted_texts.mapInArrow(write_partition, _SEGMENT_SCHEMA),
                f"{self._path}/segments",
            )

    def segments(self) -> DataFrame:
        """Return each segment's location and the global position ``start`` of its first token."""
        segments = self._spark.read.schema(_SEGMENT_SCHEMA).parquet(
            f"{self._path}/segments"
        )
        # The unpartitioned window only sees one row per writer task.
        partition_sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
        with_offsets = segments.join(
            partition_sizes.select("part", partition_offset.alias("before")), "part"
        )
        return with_offsets.withColumn("start", expr("before + start_in_part")).drop(
            "before"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
        codes_dir = f"{self._path}/codes"

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
                codes, documents = open_segment(codes_dir, segment)
                offsets = lengths_to_offsets(documents["n_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": documents["doc_id"],
                        "start": segment["start"] + offsets[:-1],
                        "n_tokens": documents["n_tokens"],
                        "ids": to_binary(codes.all(), offsets),
                    }
                )

        segments = self.segments().repartition(shuffle_partitions(self._spark))
        return segments.mapInArrow(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct ``position`` without decoding other tokens.

        Null and out-of-range positions are dropped.
        """
        codes_dir = f"{self._path}/codes"

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                segment_starts, batch_positions = columns_to_numpy(
                    batch, "start", "position"
                )
                for start, end in pairwise(find_run_offsets(segment_starts)):
                    codes, _ = open_segment(
                        codes_dir, batch.slice(start, 1).to_pylist()[0]
                    )
                    token_ids = codes.at(
                        batch_positions[start:end] - segment_starts[start]
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {"position": batch_positions[start:end], "token_id": token_ids}
                    )

        page_size = self._segment_tokens
        pages = expr(
            f"explode(sequence(start div {page_size}, (start + n_tokens - 1) div {page_size}))"
        )
        segment_pages = materialize_if_large(self.segments().withColumn("page", pages))
        requested = positions.select(col("position").cast("long")).distinct()
        requested = requested.withColumn("page", expr(f"position div {page_size}"))
        candidates = lookup(requested, segment_pages, ["page"], "position", "inner")
        matched = candidates.filter("position >= start AND position < start + n_tokens")
        return matched.sortWithinPartitions("position").mapInArrow(
            read_tokens, "position long, token_id long"
        )


def open_segment(codes_dir: str, segment: dict) -> tuple[AddressableCodes, np.ndarray]:
    """Return a segment's codes and document index, memory-mapped if local, otherwise fetched."""
    file_system, path = _resolve_filesystem(f"{codes_dir}/{segment['file']}")
    is_local = isinstance(file_system, LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        file.seek(segment["byte_start"])
        data = file.read_buffer(
            segment["code_bytes"] + segment["n_docs"] * _DOCUMENT_DTYPE.itemsize
        )
    documents = np.frombuffer(
        data, _DOCUMENT_DTYPE, segment["n_docs"], segment["code_bytes"]
    )
    return AddressableCodes(data), documents


def _write_file(
    codes_dir: str,
    encoded_batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
    segment_tokens: int,
) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06}-{uuid.uuid4().hex[:12]}.dac"
    file_system, path = _resolve_filesystem(f"{codes_dir}/{file_name}")
    segments, tokens_written = [], 0
    with file_system.open_output_stream(path) as file:
        for doc_ids, token_ids, offsets in encoded_batches:
            documents = np.rec.fromarrays(
                [doc_ids.to_numpy(), np.diff(offsets)], _DOCUMENT_DTYPE
            )
            for start, end in iter_bounded_slices(offsets, segment_tokens):
                values = token_ids[offsets[start] : offsets[end]]
                codes = encode_codes(values)
                segments.append(
                    {
                        "part": np.int32(partition_id),
                        "file": file_name,
                        "byte_start": file.tell(),
                        "code_bytes": len(codes),
                        "n_docs": end - start,
                        "start_in_part": tokens_written,
                        "n_tokens": len(values),
                    }
                )
                file.write(codes + documents[start:end].tobytes())
                tokens_written += len(values)
    return pa.RecordBatch.from_pylist(segments)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith("file:"):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
