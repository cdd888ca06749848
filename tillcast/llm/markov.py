"""Two variable-order Markov models over URL bytes, with Witten-Bell smoothing.

``P(symbol | context) = discounted + escape * P(symbol | shorter context)``. The discounted
probability is the n-gram's count, and the escape probability is the number of distinct symbols
seen in the context, each divided by the context's total count plus its distinct symbol count.

Both are stored in one probability table that grows with the corpus and is never pruned. Each task
caches the most frequent contexts, which resolve most characters without a shuffle. The n-grams of
the remaining characters are deduplicated and joined to the table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_divide,
    when,
)

from tillcast.llm.arrays import (
    rebatch_by_size,
    from_binary,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from tillcast.operators.lookup import lookup
from tillcast.sources.files import materialize

# An n-gram is packed into one integer, nine bits per symbol, with the predicted symbol in the
# lowest bits. Symbols are escape (0), byte values plus one, end of URL, and start padding.
_SYMBOL_BITS = 9
_ALPHABET_SIZE = 1 << _SYMBOL_BITS
_END, _BEFORE = 257, 258
_MAX_CONTEXT_LENGTH = 6
_MODELS = ("blocked", "allowed")
_BATCH_BYTES = 4 << 20


def count_ngrams(examples: DataFrame, context_length: int) -> DataFrame:
    """Count occurrences (``n``) of each ``gram`` in ``url``, by ``blocked`` and ``held_out``."""
    if not 0 <= context_length <= _MAX_CONTEXT_LENGTH:
        raise ValueError(f"The context has at most {_MAX_CONTEXT_LENGTH} characters")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "url", _BATCH_BYTES):
            blocked, held_out = columns_to_numpy(batch, "blocked", "held_out")
            for group_key in set(zip(blocked, held_out)):
                urls = batch["url"].filter(
                    (blocked == group_key[0]) & (held_out == group_key[1])
                )
                full_grams, _ = _extract_full_ngrams(urls, context_length)
                all_grams = np.concatenate(
                    [full_grams & mask for mask in _context_masks(context_length)]
                )
                grams, counts = np.unique(all_grams, return_counts=True)
                flags = [np.full(len(grams), flag) for flag in group_key]
                yield pa.record_batch(
                    [*flags, grams, counts], ["blocked", "held_out", "gram", "n"]
                )

    partial_counts = examples.mapInArrow(
        count, "blocked boolean, held_out boolean, gram long, n long"
    )
    return partial_counts.groupBy("blocked", "held_out", "gram").agg(
        F.sum("n").alias("n")
    )


class MarkovClassifier:
    """Markov models of blocked and allowed URLs. Tasks cache at most ``cached_entries`` entries."""

    def __init__(self, counts: DataFrame, context_length: int, cached_entries: int):
        self._entries = materialize(_smooth_counts(counts))
        self._cache = _Cache.of(self._entries, context_length, cached_entries)
        self._learned = counts.select("blocked").distinct().count() == len(_MODELS)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``url`` with ``likelihood_ratio``; positive values favor the blocked model."""
        passthrough, cache = df.drop("url"), self._cache
        if not self._learned:
            return passthrough.withColumn("likelihood_ratio", lit(0.0))
        schema = f"{passthrough.schema.toDDL()}, steps long, log_odds double, unsettled array<long>"
        partial_scores = df.mapInArrow(
            lambda batches: map(
                cache.begin, rebatch_by_size(batches, "url", _BATCH_BYTES)
            ),
            schema,
        )
        scores = partial_scores if cache.complete else self._settle(partial_scores)
        return scores.select(
            *passthrough.columns, expr("log_odds / steps AS likelihood_ratio")
        )

    def _settle(self, partial_scores: DataFrame) -> DataFrame:
        """Add the log odds of the cache misses in ``unsettled`` to ``log_odds``.

        The rows are materialized so that their generated ids stay stable.
        """
        indexed = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        misses = indexed.select("row", explode("unsettled").alias("gram"))
        gram_scores = materialize(self._log_odds(misses.select("gram").distinct()))
        sums = (
            lookup(misses, gram_scores, ["gram"], "row", "inner")
            .groupBy("row")
            .sum("log_odds")
        )
        joined = indexed.join(sums.toDF("row", "rest"), "row", "left")
        return joined.withColumn("log_odds", expr("log_odds + coalesce(rest, 0)"))

    def _log_odds(self, grams: DataFrame) -> DataFrame:
        """Compute each n-gram's log odds, resuming interpolation after its longest cached context.

        Sorting by key puts the escape and discounted probabilities in the order they are applied.
        """
        cache = self._cache
        schema = "gram long, blocked double, allowed double, keys array<long>"
        lookups = materialize(
            grams.mapInArrow(lambda batches: map(cache.ask, batches), schema)
        )
        matches = lookups.select("gram", explode("keys").alias("key")).join(
            self._entries, "key"
        )
        chain = array_sort(collect_list(struct("key", *_MODELS))).alias("chain")
        with_chain = lookups.join(matches.groupBy("gram").agg(chain), "gram", "left")

        def interpolate(model: str) -> Column:
            def apply_entry(acc: Column, entry: Column) -> Column:
                value = entry[model]
                return when(_is_escape(entry.key), acc * value).otherwise(acc + value)

            return coalesce(aggregate("chain", model, apply_entry), model)

        odds = interpolate("blocked") / interpolate("allowed")
        return with_chain.select("gram", log(odds).alias("log_odds"))


@dataclass(frozen=True)
class _Cache:
    """All entries for the most frequent contexts, so a cached context's suffixes are cached too."""

    keys: pd.Index
    values: np.ndarray
    context: int
    complete: bool

    @classmethod
    def of(cls, entries: DataFrame, context_length: int, max_entries: int) -> "_Cache":
        tiers = sorted(entries.groupBy("tier").count().collect(), reverse=True)
        running_totals = accumulate(count for _, count in tiers)
        excluded = [
            tier
            for (tier, _), total in zip(tiers, running_totals)
            if total > max_entries
        ]
        cached = (
            entries.where(col("tier") > max(excluded, default=-1))
            .drop("tier")
            .toArrow()
        )
        # The last row holds the discounted probability (zero) of an unseen n-gram.
        values = np.column_stack(
            [np.append(cached[model].to_numpy(), 0) for model in _MODELS]
        )
        return cls(
            pd.Index(cached["key"].to_numpy()), values, context_length, not excluded
        )

    def begin(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """For each ``url``, sum the log odds of the cache hits and list the cache misses."""
        grams, offsets = _extract_full_ngrams(batch["url"], self.context)
        probs, orders = self._interpolate(grams)
        is_resolved = self.complete | (orders > self.context)
        log_odds = np.add.reduceat(
            np.log(probs[:, 0] / probs[:, 1]) * is_resolved, offsets[:-1]
        )
        misses = to_lists(
            grams[~is_resolved], lengths_to_offsets(~is_resolved)[offsets]
        )
        result = batch.drop_columns("url").append_column("steps", np.diff(offsets))
        return result.append_column("log_odds", log_odds).append_column(
            "unsettled", misses
        )

    def ask(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the partial probabilities of each ``gram`` and the ``keys`` left to look up."""
        (grams,) = columns_to_numpy(batch, "gram")
        probs, orders = self._interpolate(grams)
        n_missing = self.context + 1 - orders
        gram_keys = (
            np.repeat(grams, n_missing)
            & _context_masks(self.context)[concat_ranges(orders, n_missing)]
        )
        keys = np.column_stack([_escape_keys(gram_keys), gram_keys]).ravel()
        columns = [
            grams,
            *probs.T.copy(),
            to_lists(keys, lengths_to_offsets(2 * n_missing)),
        ]
        return pa.record_batch(columns, ["gram", *_MODELS, "keys"])

    def _interpolate(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return both models' probabilities from the cache, and the number of contexts used."""
        probs = np.full((len(grams), len(_MODELS)), 1 / _END)
        orders = np.zeros(len(grams), np.int64)
        active = np.arange(len(grams))
        for mask in _context_masks(self.context):
            escape_idx = self.keys.get_indexer(_escape_keys(grams[active] & mask))
            active = active[escape_idx >= 0]
            escape_idx = escape_idx[escape_idx >= 0]
            gram_idx = self.keys.get_indexer(grams[active] & mask)
            probs[active] = (
                self.values[gram_idx] + self.values[escape_idx] * probs[active]
            )
            orders[active] += 1
        return probs, orders


def _smooth_counts(counts: DataFrame) -> DataFrame:
    """Compute both models' discounted or escape probability for each ``key``.

    ``tier`` buckets the frequency of the key's context on a log scale.
    """
    grams = counts.groupBy(col("gram").alias("key")).agg(
        expr("sum(if(blocked, n, 0)) AS blocked"),
        expr("sum(if(blocked, 0, n)) AS allowed"),
    )
    escapes = grams.groupBy(_escape_keys(col("key"))).agg(
        *(count_if(col(model) > 0) for model in _MODELS)
    )
    # A context has at most one row per symbol, so this window has no hot keys.
    window = Window.partitionBy(shiftright("key", _SYMBOL_BITS))
    is_escape = _is_escape(col("key"))
    context_count = F.sum(when(~is_escape, col("blocked") + col("allowed"))).over(
        window
    )

    def normalize(model: str) -> Column:
        prob = try_divide(model, F.sum(model).over(window))
        return coalesce(prob, is_escape.cast("double")).alias(model)

    tier = floor(4 * log2(context_count)).alias("tier")
    return grams.union(escapes).select("key", *map(normalize, _MODELS), tier)


def _extract_full_ngrams(
    urls: pa.Array, context_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-context n-gram for each byte and end marker, and the per-URL offsets."""
    data, offsets = from_binary(urls)
    lengths = np.diff(offsets)
    starts = lengths_to_offsets(context_length + lengths + 1)[:-1] + context_length
    symbols = np.full(len(data) + len(urls) * (context_length + 1), _BEFORE)
    symbols[concat_ranges(starts, lengths)] = data.astype(np.int64) + 1
    symbols[starts + lengths] = _END
    positions = concat_ranges(starts, lengths + 1)
    grams = sum(
        symbols[positions - order] << order * _SYMBOL_BITS
        for order in range(context_length + 1)
    )
    return grams, lengths_to_offsets(lengths + 1)


def _context_masks(context_length: int) -> np.ndarray:
    """Return bitmasks that truncate an n-gram to 0, 1, ... ``context_length`` preceding symbols."""
    return np.array(
        [_ALPHABET_SIZE ** (order + 1) - 1 for order in range(context_length + 1)],
        np.int64,
    )


def _escape_keys(grams: np.ndarray | Column) -> np.ndarray | Column:
    return grams - grams % _ALPHABET_SIZE


def _is_escape(key: Column) -> Column:
    return key % _ALPHABET_SIZE == 0
