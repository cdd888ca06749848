"""Pack documents into fixed-size token sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so planning needs only a histogram of lengths, which
has at most ``capacity`` rows regardless of corpus size. Pieces are therefore packed globally
rather than per partition. Spark then ranks the pieces of each length, and a piece's rank
determines its slot in the plan.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    row_number,
    struct,
    try_element_at,
    xxhash64,
)

from tillcast.llm.arrays import lengths_to_offsets, concat_ranges, to_binary
from tillcast.llm.byte_bpe import ByteBpe
from tillcast.llm.corpus import (
    int_array_literal,
    deduplicate_by_id,
    repartition_small_input,
    staged,
    select_doc_texts,
)
from tillcast.sources.files import materialize

# The piece lengths in one sequence, and the number of sequences that use this combination.
Pattern = tuple[Counter[int], int]

# How many of the longest pieces seed a sequence, and whether to reserve short pieces for later.
_FILL_STRATEGIES = ((1, True), (1, False), (2, False))

# Pieces of one length, starting at rank ``first``, go into consecutive sequences starting at
# ``sequence``. Every sequence gets ``each`` pieces, placed contiguously from ``offset``.
_SLOTS_SCHEMA = "length long, seats array<struct<first: long, sequence: long, each: long, offset: long>>"


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, eos_id: int = 2
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian
    uint32). Only a document's first piece can be shorter than ``capacity``. Null text is treated
    as empty and yields one piece containing only ``eos_id``. Rows with a null id are dropped,
    duplicate ids keep the greatest text, and other columns are ignored. Texts are never
    truncated, and empty input produces an empty result.
    """
    bpe = ByteBpe(tokenizer_path)

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in bpe.encode(batches, eos_id):
            full_pieces, remainders = np.divmod(np.diff(offsets) - 1, capacity)
            doc_indices = np.repeat(np.arange(len(doc_ids)), full_pieces + 1)
            piece_indices = concat_ranges(0, full_pieces + 1)
            lengths = np.where(
                piece_indices == 0, remainders[doc_indices] + 1, capacity
            )
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_offsets[:-1] - offsets[doc_indices],
                    "length": lengths,
                    "ids": to_binary(token_ids, piece_offsets),
                }
            )

    texts = repartition_small_input(deduplicate_by_id(select_doc_texts(docs)))
    return texts.mapInArrow(
        chunk, "doc_id long, piece int, start long, length long, ids binary"
    )


@staged
def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` (consecutive from 0) and an ``offset`` in that sequence.

    Requires ``doc_id``, ``piece`` and ``length`` columns, which break all ties. Other columns are
    passed through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Both
    are null for a piece whose length is null or not between 1 and ``capacity``. Duplicate rows
    each get their own slot. Empty input produces an empty result.
    """
    spark = pieces.sparkSession
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    valid_pieces = materialized.filter(col("length").between(1, capacity))
    histogram = dict(valid_pieces.groupBy("length").count().collect())
    rows = materialized.select("length", "doc_id", "piece", struct("*").alias("row"))
    slots = _build_slot_table(spark, plan_sequences(histogram, capacity))
    ranked = _rank_within_length(rows, histogram).join(
        broadcast(slots), "length", "left"
    )

    slot = try_element_at(
        F.filter("seats", lambda run: run.first <= col("rank")), lit(-1)
    )
    assigned = ranked.withColumn("seat", slot).withColumn(
        "turn", expr("rank - seat.first")
    )
    return assigned.select(
        "row.*",
        expr("seat.sequence + turn div seat.each").alias("sequence_id"),
        expr("seat.offset + turn % seat.each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    ordered = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(ordered)
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Build a packing plan, greedily filling each sequence as far as the remaining pieces allow.

    Each sequence is seeded with the longest remaining piece, which is the hardest to place later.
    Exact fills can exhaust the short pieces and leave medium ones that pack poorly; seeding with
    the two longest that fit together prevents that. The best seeding and tie-breaking strategy
    depends on the length distribution, so three are tried and the plan with the fewest sequences
    is returned.
    """
    plans = (
        list(_generate_patterns(histogram, capacity, *strategy))
        for strategy in _FILL_STRATEGIES
    )
    return min(plans, key=lambda patterns: sum(repeats for _, repeats in patterns))


def find_best_fill(
    available: Mapping[int, int], free_space: int, reserve_short: bool
) -> Counter[int]:
    """Return the combination of available lengths with the largest sum that fits ``free_space``.

    Uses subset-sum dynamic programming on a bitset, where bit ``s`` is set if sum ``s`` is
    reachable. Ties are broken by avoiding short lengths if ``reserve_short`` is true, and by
    preferring long ones otherwise.
    """
    sums = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length in sorted(available, reverse=reserve_short):
        for _ in range(min(available[length], free_space // length)):
            steps.append((length, sums))
            sums = (sums | sums << length) & capacity_mask
        if reserve_short and sums >> free_space:
            break
    remaining = sums.bit_length() - 1
    selected = Counter()
    for length, prev_sums in reversed(steps):
        required = not prev_sums >> remaining & 1
        feasible = prev_sums << length >> remaining & 1
        if required if reserve_short else feasible:
            selected[length] += 1
            remaining -= length
    return selected


def _generate_patterns(
    histogram: Mapping[int, int], capacity: int, n_seed_pieces: int, reserve_short: bool
) -> Iterator[Pattern]:
    """Yield packing patterns until all pieces are used.

    A combination remains the best fill until its pieces run out, so it is yielded once with a
    repeat count.
    """
    available = Counter(histogram)
    while available:
        selected, free_space = Counter(), capacity
        for _ in range(n_seed_pieces):
            if longest := max(
                (n for n in available - selected if n <= free_space), default=0
            ):
                selected[longest] += 1
                free_space -= longest
        selected += find_best_fill(available - selected, free_space, reserve_short)
        repeats = min(available[length] // count for length, count in selected.items())
        available -= Counter(
            {length: count * repeats for length, count in selected.items()}
        )
        yield selected, repeats


def _build_slot_table(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Convert the plan to a DataFrame with one row per length, so at most ``capacity`` rows."""
    slots, next_rank, seq_id = {}, Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, count in sorted(lengths.items(), reverse=True):
            run = {
                "first": next_rank[length],
                "sequence": seq_id,
                "each": count,
                "offset": offset,
            }
            slots.setdefault(length, []).append(run)
            next_rank[length] += count * repeats
            offset += count * length
        seq_id += repeats
    table = pa.table({"length": list(slots), "seats": list(slots.values())})
    return spark.createDataFrame(table if slots else [], _SLOTS_SCHEMA)


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among the pieces of the same length.

    The n pieces of each length are salted into about sqrt(n) hash buckets (``lane``). This keeps
    both windows small and makes the ranks depend only on the pieces themselves.
    """
    lengths = range(max(histogram, default=0) + 1)
    bucket_counts = int_array_literal(
        [math.isqrt(histogram.get(length, 0)) + 1 for length in lengths]
    )
    n_buckets = get(bucket_counts, col("length").try_cast("int"))
    salted = df.withColumn("lane", pmod(xxhash64("doc_id", "piece"), n_buckets))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    sizes = salted.groupBy("length", "lane").count()
    offsets = sizes.select(
        "length", "lane", (running_total - col("count")).alias("before")
    )
    row_num = row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    )
    numbered = salted.withColumn("place", row_num - 1).join(
        offsets, ["length", "lane"], "left"
    )
    return numbered.select(
        "length", "row", (col("before") + col("place")).alias("rank")
    )
