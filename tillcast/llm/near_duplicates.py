"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

1. A single scan computes each text's digest and the band keys of its signature. Exact
   duplicates are set aside, and texts that share a band key form a bucket.
2. Every member of a bucket is verified against the bucket's shortest member. This takes linear
   time and already merges most of any large group of near duplicates.
3. If a bucket still contains several clusters, the members outside its largest cluster are
   verified against all other members, so no pair that shares a band is missed. Texts with too
   many unique shingles to reach the threshold are pruned first, which eliminates the large
   buckets caused by shared boilerplate.

Verification runs in tiles of bounded size, and each tile emits only the edges that merge two
clusters. Candidate pairs are never materialized, and a large bucket is split across many tasks.

In the candidate tables (``seats``), ``arena`` identifies a comparison group and ``guest`` marks
its query texts, which are compared with every member of the group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, struct

from tillcast.llm.arrays import (
    rebatch_by_size,
    from_binary,
    columns_to_numpy,
    offsets_to_row_indices,
    find_run_offsets,
    to_binary,
    to_lists,
    rebatch_by_key,
)
from tillcast.llm.components import connected_components
from tillcast.llm.corpus import (
    digest,
    find_duplicates_by_digest,
    deduplicate_by_id,
    repartition_small_input,
    staged,
    select_doc_texts,
)
from tillcast.llm.prob_minhash import Shingles
from tillcast.sources.files import materialize

_BATCH_BYTES = 1 << 19
_ROUNDING_TOLERANCE = 1e-12
_TILE_KEYS = ("arena", "guest_slice", "other_slice")


@dataclass(frozen=True)
class MinHashSettings:
    """Shingling, LSH banding and tiling settings.

    With the default bands, a pair exactly at the threshold is missed 6 times in 100,000. Each side
    of a tile holds about ``tile_texts`` texts, or fewer totaling about ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 6
    tile_texts: int = 256
    tile_shingles: int = 1 << 18


@staged
def near_duplicate_classes(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns ``doc_id``, ``class_id`` (the cluster's smallest id) and ``kept`` (true if they match).

    Two documents share an edge if the probability Jaccard similarity of their shingles reaches the
    threshold, and clusters are the connected components. Texts are lowercased and split on
    whitespace. A text shorter than a shingle matches only texts with the same words; null, empty
    and blank texts form one cluster. Rows with a null id are dropped, duplicate ids keep the
    greatest text, and other columns are ignored. Texts are never truncated, and empty input
    produces an empty result.
    """
    texts = deduplicate_by_id(select_doc_texts(docs))
    sketches = materialize(
        band_keys(
            repartition_small_input(texts).withColumn("digest", digest("text")),
            settings,
        )
    )
    exact_duplicates = find_duplicates_by_digest(sketches)
    members = _get_bucket_members(
        sketches.join(exact_duplicates, "doc_id", "left_anti")
    )
    candidate_texts = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    shingles = materialize(_compute_shingles(candidate_texts, settings))

    clusters = connected_components(
        _verify_candidates(_candidates_by_shortest_text(members), shingles, settings)
    )
    unresolved = materialize(_candidates_by_largest_cluster(members, clusters))
    if unresolved.count():
        candidates = _prune_candidates(unresolved, shingles, settings.threshold)
        edges = _verify_candidates(candidates, shingles, settings)
        clusters = connected_components(clusters.union(edges))

    originals = sketches.select("doc_id").join(exact_duplicates, "doc_id", "left")
    nodes = originals.select("doc_id", coalesce("original", "doc_id").alias("node"))
    cluster_id = coalesce("component", "node")
    return nodes.join(clusters, "node", "left").select(
        "doc_id",
        cluster_id.alias("class_id"),
        (cluster_id == col("doc_id")).alias("kept"),
    )


def band_keys(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Replace ``text`` with its distinct shingle count (``size``) and band keys (``buckets``)."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            shingles = Shingles.of(batch["text"], settings.shingle_words)
            keys = shingles.band_keys(settings.bands, settings.band_size)
            buckets = to_lists(keys.ravel(), np.arange(len(keys) + 1) * settings.bands)
            with_size = batch.drop_columns("text").append_column(
                "size", np.diff(shingles.offsets)
            )
            yield with_size.append_column("buckets", buckets)

    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        compute_sketches, f"{passthrough_ddl}, size long, buckets array<long>"
    )


def _compute_shingles(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            shingles = Shingles.of(batch["text"], settings.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "hashes": to_binary(shingles.hashes, shingles.offsets),
                    "weights": to_binary(shingles.weights, shingles.offsets),
                }
            )

    return texts.mapInArrow(
        shingle_batches, "doc_id long, hashes binary, weights binary"
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets, with the bucket's ``shortest`` id and size ``n``.

    Here and below, aggregates are materialized before being joined back, because adaptive query
    execution only splits a skewed partition in a join of two plain shuffles.
    """
    entries = sketches.select("doc_id", "size", explode("buckets").alias("bucket"))
    shortest = expr("min_by(doc_id, shiftleft(size, 32) + hash(doc_id)) AS shortest")
    buckets = entries.groupBy("bucket").agg(shortest, count("*").alias("n"))
    return materialize(entries.join(materialize(buckets.where("n > 1")), "bucket"))


def _candidates_by_shortest_text(members: DataFrame) -> DataFrame:
    """Group candidates by their bucket's shortest text, which is the group's only query."""
    candidates = members.selectExpr(
        "shortest AS arena",
        "doc_id",
        "size",
        "doc_id AS class_id",
        "doc_id = shortest AS guest",
    )
    return materialize(candidates.distinct())


def _candidates_by_largest_cluster(
    members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Group multi-cluster buckets by their largest cluster; members outside it are the queries."""
    labeled = members.where("n > 2").join(
        clusters.toDF("doc_id", "class_id"), "doc_id", "left"
    )
    labeled = labeled.withColumn("class_id", coalesce("class_id", "doc_id"))
    counts = labeled.groupBy("bucket", "class_id").count()
    largest = F.min(struct(-col("count"), "class_id")).class_id
    buckets = counts.groupBy("bucket").agg(
        largest.alias("arena"), count("*").alias("classes")
    )
    candidates = labeled.join(materialize(buckets.where("classes > 1")), "bucket")
    return candidates.selectExpr(
        "arena", "doc_id", "size", "class_id", "class_id != arena AS guest"
    ).distinct()


def _prune_candidates(
    seats: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Keep the candidates that could match a text from another cluster in their group.

    A text's slack is the weight of its shingles that occur in no other cluster, divided by the
    weight of the rest. Two texts can match only if ``1 + slack_a + slack_b <= 1 / threshold``.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = from_binary(batch["hashes"], np.int64)
            rows = batch.select(["doc_id", "class_id"]).take(
                offsets_to_row_indices(offsets)
            )
            weights = from_binary(batch["weights"], np.int32)[0]
            yield rows.append_column("shingle", hashes).append_column("weight", weights)

    texts = shingles.join(seats.select("doc_id", "class_id").distinct(), "doc_id")
    postings = texts.mapInArrow(
        explode_shingles, "doc_id long, class_id long, shingle long, weight int"
    )
    postings = materialize(postings)
    shingle_flags = postings.groupBy("shingle").agg(
        expr("min(class_id) != max(class_id) AS common")
    )
    flagged = postings.join(
        materialize(shingle_flags.where("common")), "shingle", "left"
    )
    slack = expr("try_divide(sum(weight), sum(if(common, weight, 0))) - 1 AS slack")
    with_slack = materialize(seats.join(flagged.groupBy("doc_id").agg(slack), "doc_id"))

    min_slack = with_slack.groupBy("arena").agg(
        expr("min(slack) AS of_all"), expr("min(if(guest, slack, NULL)) AS of_guests")
    )
    inverse_bound = expr("1 + slack + if(guest, of_all, of_guests)")
    viable = with_slack.join(materialize(min_slack), "arena").where(
        inverse_bound * threshold <= 1 + _ROUNDING_TOLERANCE
    )
    return materialize(viable.select(*seats.columns))


def _verify_candidates(
    seats: DataFrame, shingles: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare each query with its whole group and return enough edges to connect the matches."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, *_TILE_KEYS):
            tiles = (
                batch[a:b]
                for a, b in pairwise(
                    find_run_offsets(*columns_to_numpy(batch, *_TILE_KEYS))
                )
            )
            edges = [
                edge
                for tile in tiles
                for edge in _find_tile_edges(tile, settings.threshold)
            ]
            src, dst = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"one": src, "other": dst})

    tiled = _tiles(seats, settings).join(shingles, "doc_id")
    sorted_tiles = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return sorted_tiles.mapInArrow(verify, "one long, other long")


def _tiles(seats: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Split each group's queries, then its other members, into slices and pair them as tiles.

    Each query slice is paired with itself and every later slice. Within a tile, ``asks`` marks
    the first slice (the query side) and ``answers`` marks the second (the target side).
    """
    load = f"greatest(size / {settings.tile_shingles}, 1 / {settings.tile_texts})"
    slice_counts = seats.groupBy("arena").agg(
        expr(f"ceil(sum(if(guest, {load}, 0)))").alias("guests"),
        expr(f"ceil(sum(if(guest, 0, {load})))").alias("hosts"),
    )
    own_slice = "if(guest, pmod(xxhash64(doc_id), guests), guests + pmod(xxhash64(doc_id), hosts))"
    paired_slice = "explode(sequence(0, guests + if(guest, hosts, 0) - 1))"
    slice_pairs = seats.join(materialize(slice_counts), "arena").selectExpr(
        "*", f"{own_slice} own", f"{paired_slice} met"
    )
    return slice_pairs.selectExpr(
        "arena",
        "least(own, met) AS guest_slice",
        "greatest(own, met) AS other_slice",
        "own <= met AS asks",
        "own >= met AS answers",
        "doc_id",
        "class_id",
    )


def _find_tile_edges(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield one verified edge for each merge of two clusters within the tile.

    If two texts share fractions a and b of their weights, their similarity is at most
    ``1 / (1/a + 1/b - 1)``. This bound is vectorized over all targets and prunes most pairs.
    """
    if len(tile) < 2:
        return
    ids, clusters, is_query, is_target = columns_to_numpy(
        tile, "doc_id", "class_id", "asks", "answers"
    )
    hashes, offsets = from_binary(tile["hashes"], np.uint64)
    shingles = Shingles(hashes, from_binary(tile["weights"], np.int32)[0], offsets)
    codes, unique_hashes = pd.factorize(hashes)
    total_weights = np.add.reduceat(shingles.weights, offsets[:-1])
    for query in np.flatnonzero(is_query):
        is_candidate = is_target & (clusters != clusters[query])
        if not is_candidate.any():
            continue
        query_weights = np.zeros(len(unique_hashes), np.int32)
        query_weights[codes[shingles.row(query)]] = shingles.weights[
            shingles.row(query)
        ]
        shared = query_weights[codes]
        frac_a = np.add.reduceat(shared, offsets[:-1]) / total_weights[query]
        frac_b = (
            np.add.reduceat(shingles.weights * (shared > 0), offsets[:-1])
            / total_weights
        )
        may_match = (
            frac_a * frac_b
            >= threshold * (frac_a + frac_b - frac_a * frac_b) - _ROUNDING_TOLERANCE
        )
        for target in np.flatnonzero(is_candidate & may_match & (frac_a > 0)):
            is_unmerged = clusters[target] != clusters[query]
            if (
                is_unmerged
                and shingles.similarity(query, target)
                >= threshold - _ROUNDING_TOLERANCE
            ):
                clusters = np.where(
                    clusters == clusters[target], clusters[query], clusters
                )
                yield ids[query], ids[target]
