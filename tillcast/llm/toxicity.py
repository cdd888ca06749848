"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Texts are TF-IDF vectors, and neighbours are found by exact cosine similarity search (see
``block_max``). With a full vocabulary the nearest examples would match on language and topic,
since abuse makes up only a few words of a page. The vocabulary is therefore limited to terms
that correlate with the label, plus one out-of-vocabulary (OOV) term for all other words, so
that similarity reflects the density of discriminative terms. Terms are words and, to cover
inflected and compound forms, their prefixes. Document frequencies come from the whole corpus.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    when,
    xxhash64,
)

from tillcast.llm.arrays import (
    rebatch_by_size,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_lists,
)
from tillcast.llm.block_max import BlockMaxIndex, SparseVectors
from tillcast.llm.calibration import Calibration
from tillcast.llm.corpus import (
    deduplicate_by_id,
    repartition_small_input,
    staged,
    select_doc_texts,
)
from tillcast.llm.near_duplicates import MinHashSettings, band_keys
from tillcast.llm.words import Words, split_lowercase_words
from tillcast.sources.files import materialize

_OOV_TERM_ID = 0
_BATCH_BYTES = 4 << 20
_EVIDENCE_TYPE = "array<struct<doc_id: long, cosine: double, toxic: int>>"
_SCORE_SCHEMA = f"doc_id long, score double, evidence {_EVIDENCE_TYPE}"

# Votes are weighted by 1 / (cosine distance + this), so an exact match has a finite weight.
_MIN_DISTANCE = 0.05

# Permissive LSH banding: examples with more than about half their shingles in common share a bucket.
_DEDUP_SETTINGS = MinHashSettings(shingle_words=3, bands=12, band_size=3)


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_examples`` and ``max_terms`` cap the size of the model, which is copied to every task.

    A term is discriminative if it is more than ``least_lift`` times as common under one label.
    """

    neighbours: int = 15
    max_examples: int = 20_000
    max_terms: int = 2_000
    least_lift: float = 5
    stem_lengths: tuple[int, ...] = (4, 6)


@staged
def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return ``doc_id``, the toxicity probability ``score`` and ``evidence`` for every row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); at most ``max_examples`` are sampled for
    training. The evidence lists the neighbours that voted, nearest first. A score depends only on
    the full text; a null text is treated as empty and scores like any text without discriminative
    terms. Null labels and labels of missing documents are ignored, conflicting labels resolve
    to 1, and without any labels all scores are 0. Null and duplicate ids pass through, and other
    columns are ignored. Ties between neighbours are broken by sampling order. An empty input
    produces an empty result.
    """
    texts = select_doc_texts(docs)
    examples = _sample_examples(texts, labels, settings.max_examples)
    vocabulary = _select_discriminative_terms(examples, settings)
    term_counts = materialize(
        _count_terms(repartition_small_input(texts), vocabulary, settings.stem_lengths)
    )
    doc_freq_by_term = dict(
        term_counts.select(explode("terms")).groupBy("col").count().collect()
    )
    doc_freqs = np.array(
        [doc_freq_by_term.get(term, 0) for term in range(len(vocabulary) + 1)]
    )
    idf = 1 + np.log((1 + doc_freqs[_OOV_TERM_ID]) / (1 + doc_freqs))

    train_table = (
        _count_terms(examples, vocabulary, settings.stem_lengths)
        .toArrow()
        .sort_by("turn")
    )
    if not len(train_table):
        return term_counts.selectExpr(
            "doc_id", "0D score", f"cast(array() AS {_EVIDENCE_TYPE}) evidence"
        )
    classifier = _KnnClassifier(
        train_table.combine_chunks().to_batches()[0], idf, settings.neighbours
    )
    return term_counts.mapInArrow(
        lambda batches: map(classifier.judge, batches), _SCORE_SCHEMA
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, which would count as independent votes."""
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic") == 1).alias("toxic")
    )
    matched_labels = doc_labels.join(texts, "doc_id", "left_semi").withColumn(
        "turn", xxhash64("doc_id")
    )
    sampled_labels = matched_labels.orderBy("turn").limit(max_examples)
    sample = repartition_small_input(
        deduplicate_by_id(materialize(texts.join(broadcast(sampled_labels), "doc_id")))
    )

    buckets = band_keys(sample.drop("doc_id"), _DEDUP_SETTINGS).select(
        "turn", "toxic", explode("buckets")
    )
    first_in_bucket = F.min("turn").over(Window.partitionBy("col", "toxic"))
    duplicates = (
        buckets.withColumn("first", first_in_bucket)
        .filter("turn > first")
        .select("turn")
        .distinct()
    )
    return sample.join(broadcast(materialize(duplicates)), "turn", "left_anti")


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> list[str]:
    """Select the terms with a high, statistically significant lift under either label.

    Significance uses a likelihood-ratio test whose threshold grows with the number of terms tested.
    """

    def count_docs_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            words = Words.of(*split_lowercase_words(batch["text"]))
            terms = _extract_terms(words.distinct, settings.stem_lengths)
            rows, codes, _ = _count_terms_per_row(
                *words.spell_out(terms.codes, terms.offsets)
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            codes_by_label = (codes[is_toxic], codes[~is_toxic])
            counts = (
                np.bincount(label_codes, minlength=len(terms.distinct))
                for label_codes in codes_by_label
            )
            yield pa.record_batch([terms.distinct, *counts], ["term", "toxic", "clean"])

    def entropy(toxic: Column, clean: Column) -> Column:
        parts = [n * log(greatest(n, lit(1))) for n in (toxic + clean, toxic, clean)]
        return parts[0] - parts[1] - parts[2]

    class_counts = dict(examples.groupBy("toxic").count().collect())
    total_toxic, total_clean = (
        lit(class_counts.get(label, 0)) for label in (True, False)
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    conditional_entropy = entropy(toxic, clean) + entropy(
        total_toxic - toxic, total_clean - clean
    )
    statistic = 2 * (entropy(total_toxic, total_clean) - conditional_entropy)
    doc_counts = examples.mapInArrow(
        count_docs_by_label, "term string, toxic long, clean long"
    )
    rates = (toxic * total_clean, clean * total_toxic)
    has_high_lift = greatest(*rates) > settings.least_lift * least(*rates)
    term_stats = materialize(
        doc_counts.groupBy("term").agg(
            when(has_high_lift, statistic).alias("statistic")
        )
    )
    significant_terms = term_stats.filter(
        col("statistic") > math.log(max(term_stats.count(), 2))
    )
    top_terms = significant_terms.orderBy(desc("statistic"), "term").limit(
        settings.max_terms
    )
    return [row.term for row in top_terms.collect()]


def _count_terms(
    texts: DataFrame, vocabulary: list[str], stem_lengths: tuple[int, ...]
) -> DataFrame:
    """Replace ``text`` with its ``terms`` (one-based vocabulary ids) and their ``counts``.

    Term 0 counts the out-of-vocabulary words plus one, so it is present in every text.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", _BATCH_BYTES):
            words = Words.of(*split_lowercase_words(batch["text"]))
            terms = _extract_terms(words.distinct, stem_lengths)
            vocab_ids = pc.index_in(
                terms.distinct, pa.array(vocabulary, pa.string())
            ).fill_null(-1)
            vocab_ids = vocab_ids.to_numpy()[terms.codes] + 1
            word_offsets = lengths_to_offsets(vocab_ids > 0)[terms.offsets]
            rows, term_ids, counts = _count_terms_per_row(
                *words.spell_out(vocab_ids[vocab_ids > 0], word_offsets)
            )

            starts = np.searchsorted(rows, np.arange(len(batch) + 1))
            term_ids = np.insert(term_ids, starts[:-1], _OOV_TERM_ID)
            counts = np.insert(
                counts, starts[:-1], 1 + words.add_up(np.diff(word_offsets) == 0)
            )
            offsets = starts + np.arange(len(starts))
            with_terms = batch.drop_columns("text").append_column(
                "terms", to_lists(term_ids, offsets)
            )
            yield with_terms.append_column("counts", to_lists(counts, offsets))

    passthrough_schema = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        count_partition_terms,
        f"{passthrough_schema}, terms array<long>, counts array<long>",
    )


def _extract_terms(words: pa.Array, stem_lengths: tuple[int, ...]) -> Words:
    """Extract each word's terms: its alphanumeric tokens and the prefixes of the longer ones."""
    split = pc.split_pattern_regex(words, r"[^\pL\pM\pN]+")
    tokens = split.flatten()
    word_indices = pc.list_parent_indices(split).to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    terms = [tokens.filter(lengths > 0)]
    term_word_indices = [word_indices[lengths > 0]]
    for length in stem_lengths:
        stems = pc.utf8_slice_codeunits(tokens.filter(lengths >= length), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
        term_word_indices.append(word_indices[lengths >= length])
    word_indices = np.concatenate(term_word_indices)
    sorted_terms = pa.concat_arrays(terms).take(np.argsort(word_indices, kind="stable"))
    return Words.of(
        sorted_terms,
        lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
    )


def _count_terms_per_row(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, term and count of each distinct (row, term) pair, in ascending order."""
    keys, counts = np.unique(
        offsets_to_row_indices(offsets) << 32 | terms, return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


class _KnnClassifier:
    """A k-NN classifier over indexed examples, calibrated on leave-one-out votes."""

    def __init__(self, examples: pa.RecordBatch, idf: np.ndarray, neighbours: int):
        self._idf, self._neighbours = idf, neighbours
        vectors = self._vectors(examples)
        indexed_rows = _select_index_rows(vectors, neighbours + 1)
        labels = examples["toxic"].to_numpy(zero_copy_only=False)
        self._doc_ids = examples["doc_id"].to_numpy()[indexed_rows]
        self._labels = labels[indexed_rows]
        self._index = BlockMaxIndex(vectors.take(indexed_rows), len(idf))

        rows, cosines = self._index.nearest(vectors, neighbours + 1)
        is_self_match = indexed_rows[rows] == np.arange(len(vectors))[:, None]
        neighbour_indices = np.argsort(is_self_match, axis=1, kind="stable")[
            :, :neighbours
        ]
        log_odds = self._votes(
            *(np.take_along_axis(a, neighbour_indices, axis=1) for a in (rows, cosines))
        )
        self._calibration = Calibration.fit(log_odds, labels, np.ones(len(log_odds)))

    def judge(self, term_counts: pa.RecordBatch) -> pa.RecordBatch:
        rows, cosines = self._index.nearest(
            self._vectors(term_counts), self._neighbours
        )
        is_match = rows >= 0
        evidence = pa.StructArray.from_arrays(
            [
                self._doc_ids[rows[is_match]],
                cosines[is_match],
                self._labels[rows[is_match]].astype("i4"),
            ],
            ["doc_id", "cosine", "toxic"],
        )
        return pa.record_batch(
            {
                "doc_id": term_counts["doc_id"],
                "score": self._calibration.probability(self._votes(rows, cosines)),
                "evidence": to_lists(
                    evidence, lengths_to_offsets(is_match.sum(axis=1))
                ),
            }
        )

    def _vectors(self, term_counts: pa.RecordBatch) -> SparseVectors:
        terms, offsets = from_lists(term_counts["terms"])
        weights = (1 + np.log(from_lists(term_counts["counts"])[0])) * self._idf[terms]
        norms = np.sqrt(np.add.reduceat(weights**2, offsets[:-1]))
        return SparseVectors(
            terms, weights / np.repeat(norms, np.diff(offsets)), offsets
        )

    def _votes(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the log odds of the weighted toxic vote, smoothed by half a vote per class."""
        weights = (rows >= 0) / (1 - cosines + _MIN_DISTANCE)
        toxic_share = (weights * self._labels[rows]).sum(axis=1) / weights.sum(
            axis=1
        ).clip(min=1e-9)
        smoothing = 0.5 / self._neighbours
        return np.log((toxic_share + smoothing) / (1 - toxic_share + smoothing))


def _select_index_rows(vectors: SparseVectors, max_copies: int) -> np.ndarray:
    """Select the rows to index, grouped by their highest-weighted term.

    Only the first ``max_copies`` identical vectors are kept, as a search for that many
    neighbours can never return the rest.
    """
    copy_counts, selected = Counter(), []
    for row, (start, end) in enumerate(zip(vectors.offsets, vectors.offsets[1:])):
        terms = vectors.terms[start:end]
        weights = vectors.weights[start:end]
        vector_key = terms.tobytes() + weights.tobytes()
        copy_counts[vector_key] += 1
        if copy_counts[vector_key] <= max_copies:
            selected.append((terms[weights.argmax()], len(terms), row))
    return np.array([row for *_, row in sorted(selected)])
