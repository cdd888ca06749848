"""Detect near-duplicate embeddings using one small-world graph index per shard.

1. Exact duplicates are removed, and the remaining vectors are hashed into bounded-size shards.
2. Each shard builds its graph and measures recall against brute force, using probe queries at
   the similarity threshold. The beam width doubles until the target recall is reached.
3. Every vector queries every shard. Each task loads two shards and searches in both directions.
4. Vectors connected by high-similarity graph edges form a cluster (``Shard.patches``). A single
   hit between two clusters triggers double-precision verification of all their vector pairs, so
   dense groups of near-duplicates are fully counted regardless of beam width. Tasks emit link
   counts and a spanning forest rather than individual pairs.

Shards are compared pairwise, so the number of searches is quadratic in the number of shards.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from tillcast.llm.arrays import mix64, find_run_offsets
from tillcast.llm.components import connected_components, find_local_roots
from tillcast.llm.corpus import (
    digest,
    find_duplicates_by_digest,
    deduplicate_by_id,
    staged,
)
from tillcast.llm.small_world import SmallWorld
from tillcast.operators.lookup import lookup
from tillcast.settings import shuffle_partitions
from tillcast.sources.files import materialize

# The graph uses float32, so candidates within this tolerance of the threshold are also verified.
_FLOAT32_TOLERANCE = 1e-4
_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class GraphSettings:
    """Settings for sharding, graph construction and search.

    Each shard holds about ``shard_components`` values, and there are at least ``min_shards``.
    ``recall`` is the target for a single search on ``probes`` worst-case queries. Actual recall
    is much higher: pairs are searched in both directions, and most are closer than the probes.
    """

    threshold: float = 0.95
    recall: float = 0.95
    probes: int = 400
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    shard_components: int = 1 << 22
    min_shards: int = 4


@staged
def embedding_components(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component), ``kept``
    and ``audited_recall`` (the minimum probe recall of any shard against brute force, identical
    on all rows). Empty input gives an empty result.

    Two rows are linked if the search finds the pair and the cosine similarity of their
    ``embedding`` meets the threshold; each link counts for both rows. Identical vectors are always
    linked. Vectors that are null, empty or zero, or that contain a null or non-finite value, are
    never linked, nor are vectors of different dimensions. Rows with a null id are dropped, rows
    that share an id are deduplicated by keeping the greatest vector, and other columns are ignored.
    """
    typed_df = vectors.selectExpr("bigint(vec_id)", "cast(embedding AS array<double>)")
    deduped_df = deduplicate_by_id(typed_df, "vec_id", "embedding")
    valid_df = deduped_df.where(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    digests_df = materialize(
        valid_df.select("vec_id", digest(col("embedding").cast("string")))
    )
    duplicates_df = find_duplicates_by_digest(digests_df, "vec_id")
    duplicate_counts_df = materialize(duplicates_df.groupBy("original").count()).toDF(
        "vec_id", "twins"
    )
    originals_df = valid_df.join(duplicates_df, "vec_id", "left_anti").join(
        duplicate_counts_df, "vec_id", "left"
    )

    shards_df = materialize(
        _build_shards(materialize(originals_df.fillna({"twins": 0})), settings)
    )
    (min_recall,) = shards_df.agg(F.min("recall")).first()
    matches_df = materialize(_search_shards(shards_df, settings))
    components_df = connected_components(matches_df.select("vec_id", "root"))
    link_counts_df = (
        matches_df.select("vec_id", "n_links")
        .union(duplicate_counts_df)
        .groupBy("vec_id")
        .sum("n_links")
    )

    nodes_df = deduped_df.select("vec_id").join(duplicates_df, "vec_id", "left")
    nodes_df = nodes_df.select("vec_id", coalesce("original", "vec_id").alias("node"))
    with_counts_df = nodes_df.join(
        materialize(link_counts_df.toDF("node", "n_links")), "node", "left"
    )
    component_id = coalesce("component", "node")
    return with_counts_df.join(components_df, "node", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
        lit(min_recall).cast("double").alias("audited_recall"),
    )


@dataclass(frozen=True)
class Shard:
    """Distinct unit vectors and their graph index; ``sizes`` is the input row count per vector."""

    ids: np.ndarray
    sizes: np.ndarray
    vectors: np.ndarray
    patches: np.ndarray
    graph: SmallWorld
    beam: int
    recall: float

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        sizes: np.ndarray,
        vectors: np.ndarray,
        settings: GraphSettings,
    ) -> "Shard":
        order = np.argsort(mix64(ids.view(np.uint64)))
        vectors = _normalize_vectors(vectors[order])
        graph = SmallWorld.build(vectors, settings.degree, settings.build_beam)
        cluster_ids = np.arange(len(ids))
        nodes, roots = find_local_roots(*graph.close_edges(settings.threshold))
        cluster_ids[nodes] = roots
        beam_width, recall = _tune_beam_width(graph, cluster_ids, settings)
        return cls(
            ids[order], sizes[order], vectors, cluster_ids, graph, beam_width, recall
        )

    def to_bytes(self) -> bytes:
        fields = (
            self.ids,
            self.sizes,
            self.vectors,
            self.patches,
            self.beam,
            self.recall,
        )
        np.savez(buffer := io.BytesIO(), *fields, *self.graph.layers)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        ids, sizes, vectors, cluster_ids, beam_width, recall, *layers = np.load(
            io.BytesIO(content)
        ).values()
        graph = SmallWorld(vectors.astype(np.float32), layers)
        return cls(
            ids, sizes, vectors, cluster_ids, graph, int(beam_width), float(recall)
        )

    def patches_near(
        self, query_shard: "Shard", threshold: float
    ) -> set[tuple[int, int]]:
        """Return the (query cluster, local cluster) pairs that have at least one search hit."""
        hits = self.graph.search(
            query_shard.vectors, self.beam, threshold - _FLOAT32_TOLERANCE
        )
        return _distinct_pairs(hits, query_shard.patches, self.patches)

    def members(self) -> dict[int, np.ndarray]:
        """Map each cluster id to its node indices."""
        order = np.argsort(self.patches, kind="stable")
        starts = find_run_offsets(self.patches[order])[:-1]
        return dict(zip(order[starts].tolist(), np.split(order, starts[1:])))


def _build_shards(originals_df: DataFrame, settings: GraphSettings) -> DataFrame:
    def build_shard(table: pa.Table) -> pa.Table:
        vectors = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        sizes = table["twins"].to_numpy() + 1
        shard = Shard.build(table["vec_id"].to_numpy(), sizes, vectors, settings)
        shard_key = table.select(["length", "shards", "shard"]).slice(0, 1)
        with_recall = shard_key.append_column("recall", pa.array([shard.recall]))
        return with_recall.append_column("content", pa.array([shard.to_bytes()]))

    # Include the graph degree, since each node's edges use memory regardless of vector dimension.
    estimated_shards = (
        (col("length") + settings.degree) * count("*") / settings.shard_components
    )
    with_length_df = originals_df.withColumn("length", size("embedding"))
    shard_counts_df = with_length_df.groupBy("length").agg(
        greatest(ceil(estimated_shards), lit(settings.min_shards))
    )
    with_counts_df = lookup(
        with_length_df,
        materialize(shard_counts_df.toDF("length", "shards")),
        ["length"],
        "vec_id",
    )
    sharded_df = with_counts_df.withColumn("shard", pmod(xxhash64("vec_id"), "shards"))
    schema = "length int, shards long, shard long, recall double, content binary"
    return _repartition_and_group(sharded_df, "length", "shard").applyInArrow(
        build_shard, schema
    )


def _search_shards(shards_df: DataFrame, settings: GraphSettings) -> DataFrame:
    def search_shard_pair(table: pa.Table) -> pa.Table:
        pair = [Shard.from_bytes(content.as_py()) for content in table["content"]]
        return _find_cross_shard_links(pair[0], pair[-1], settings.threshold)

    exploded_df = shards_df.withColumn(
        "other", expr("explode(sequence(0, shards - 1))")
    )
    existing_shards_df = shards_df.select("length", col("shard").alias("other"))
    pairs_df = exploded_df.join(
        existing_shards_df, ["length", "other"], "left_semi"
    ).selectExpr(
        "length",
        "least(shard, other) AS low",
        "greatest(shard, other) AS high",
        "content",
    )
    schema = "vec_id long, n_links long, root long"
    return _repartition_and_group(pairs_df, "length", "low", "high").applyInArrow(
        search_shard_pair, schema
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so Spark does not coalesce small, CPU-heavy groups."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _tune_beam_width(
    graph: SmallWorld, cluster_ids: np.ndarray, settings: GraphSettings
) -> tuple[int, float]:
    """Double the beam width until recall against brute force meets the target; return both."""
    rng = np.random.default_rng(len(cluster_ids))
    targets = graph.vectors[rng.integers(len(cluster_ids), size=settings.probes)]
    noise = rng.normal(size=targets.shape)
    noise -= targets * np.sum(noise * targets, axis=1, keepdims=True)
    noise /= np.linalg.norm(noise, axis=1, keepdims=True).clip(min=1e-9)
    probes = settings.threshold * targets + np.sqrt(1 - settings.threshold**2) * noise
    probes, min_similarity = (
        probes.astype(np.float32),
        settings.threshold - _FLOAT32_TOLERANCE,
    )
    expected = {
        (probe_index, cluster_id)
        for probe_index, probe in enumerate(probes)
        for cluster_id in np.unique(
            cluster_ids[graph.vectors @ probe >= min_similarity]
        ).tolist()
    }
    beam_width = settings.first_beam
    while True:
        retrieved = _distinct_pairs(
            graph.search(probes, beam_width, min_similarity),
            np.arange(len(probes)),
            cluster_ids,
        )
        recall = 1 - len(expected - retrieved) / max(len(expected), 1)
        if recall >= settings.recall or beam_width >= len(cluster_ids):
            return beam_width, recall
        beam_width *= 2


def _distinct_pairs(
    hits: Iterator[tuple[np.ndarray, np.ndarray]],
    query_labels: np.ndarray,
    node_labels: np.ndarray,
) -> set[tuple[int, int]]:
    pair_keys = set()
    for queries, nodes in hits:
        pair_keys.update(
            pd.unique(query_labels[queries] << 32 | node_labels[nodes]).tolist()
        )
    return {divmod(key, 1 << 32) for key in pair_keys}


def _find_cross_shard_links(left: Shard, right: Shard, threshold: float) -> pa.Table:
    """Return each linked vector's number of links to the other shard and its local root."""
    cluster_pairs = right.patches_near(left, threshold)
    if left is right:
        multi_node_clusters = np.flatnonzero(np.bincount(left.patches) > 1).tolist()
        cluster_pairs = {
            (min(pair), max(pair)) for pair in cluster_pairs if pair[0] != pair[1]
        }
        cluster_pairs |= set(zip(multi_node_clusters, multi_node_clusters))
    else:
        cluster_pairs |= {pair[::-1] for pair in left.patches_near(right, threshold)}

    # Offset the right shard's node indices so that they follow the left shard's.
    ids = np.concatenate([left.ids, right.ids])
    right_offset = len(left.ids)
    link_counts = np.zeros(len(ids), np.int64)
    forest = [(ids[:0], ids[:0])]
    for left_nodes, right_nodes, is_linked in _iter_verified_blocks(
        left, right, cluster_pairs, threshold
    ):
        link_counts[left_nodes] += is_linked @ right.sizes[right_nodes]
        link_counts[right_offset + right_nodes] += left.sizes[left_nodes] @ is_linked
        rows, columns = np.nonzero(is_linked)
        forest.append(
            find_local_roots(left_nodes[rows], right_offset + right_nodes[columns])
        )
    nodes, roots = find_local_roots(*map(np.concatenate, zip(*forest)))
    return pa.table(
        {"vec_id": ids[nodes], "n_links": link_counts[nodes], "root": ids[roots]}
    )


def _iter_verified_blocks(
    left: Shard, right: Shard, cluster_pairs: set[tuple[int, int]], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left nodes, right nodes and their adjacency matrix; each link appears only once."""
    left_members = left.members()
    right_members = right.members()
    for left_cluster, right_cluster in cluster_pairs:
        right_nodes = right_members[right_cluster]
        batch_size = max(1, _PAIRS_PER_BATCH // len(right_nodes))
        for start in range(0, len(left_members[left_cluster]), batch_size):
            left_nodes = left_members[left_cluster][start : start + batch_size]
            is_linked = (
                left.vectors[left_nodes] @ right.vectors[right_nodes].T >= threshold
            )
            if left is right and left_cluster == right_cluster:
                is_linked &= left_nodes[:, None] < right_nodes
            yield left_nodes, right_nodes, is_linked


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, first scaling by a power of two (which is exact) to avoid overflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
