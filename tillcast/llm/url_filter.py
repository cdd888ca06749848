"""Rule-based URL filtering, with a classifier as the fallback when no rule matches.

The URLs that the rules allow and those that they block each train a character-level
variable-order Markov model (see ``markov``). A URL's score is its per-character log-likelihood
ratio under the two models, calibrated into a probability on held-out URLs.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    tanh,
    translate,
    when,
    xxhash64,
)

from tillcast.llm.calibration import Calibration
from tillcast.llm.corpus import sanitize_text
from tillcast.llm.markov import MarkovClassifier, count_ngrams
from tillcast.sources.files import materialize, short_lived_tables

_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, line: str) -> "UrlRule":
        """Parse a rule such as ``block example.org/ads/``."""
        verdict, _, pattern = line.strip().partition(" ")
        if verdict not in ("allow", "block") or not pattern.strip():
            raise ValueError(
                f"{line!r} is not 'allow' or 'block' and a host with a path"
            )
        host, slash, path = pattern.strip().partition("/")
        return cls(verdict, host.lower(), slash + path)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    context_length: int = 5,
    cached_entries: int = 400_000,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify every row, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    Also returns ``likelihood_ratio`` and ``block_probability``; the latter sets the verdict when
    no rule matches. The models condition on up to ``context_length`` preceding characters and keep
    every n-gram of every rule-matched URL. At most ``cached_entries`` are copied to tasks and the
    rest are joined, so that limit does not affect scores. Unless the rules allow some URLs and
    block others, nothing is learned and unmatched URLs are allowed. A null URL is treated as
    empty. Null and duplicate ids pass through, and other columns are ignored. URLs are never
    truncated, and an empty input produces an empty result.
    """
    with_rules = apply_rules(
        pages.select(col("page_id").cast("long"), sanitize_text("url")), rules
    )
    examples = with_rules.filter("verdict IS NOT NULL").select(
        "url",
        (col("verdict") == "block").alias("blocked"),
        (pmod(xxhash64("url"), lit(_HOLDOUT_MODULUS)) == 0).alias("held_out"),
    )
    ngram_counts = materialize(count_ngrams(examples, context_length))
    with short_lived_tables(pages.sparkSession):
        train_split_model = MarkovClassifier(
            ngram_counts.filter("NOT held_out"), context_length, cached_entries
        )
        calibration = _calibrate(train_split_model.score(examples.filter("held_out")))

    model = MarkovClassifier(ngram_counts, context_length, cached_entries)
    log_odds = calibration.slope * col("likelihood_ratio") + calibration.intercept
    scored = model.score(with_rules).withColumn(
        "block_probability", (1 + tanh(log_odds / 2)) / 2
    )
    predicted_verdict = when(
        col("block_probability") > block_threshold, "block"
    ).otherwise("allow")
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and is ASCII-lowercased; without ``://`` the host and
    path are empty. Between rules of equal length, a block rule takes precedence.
    """
    url, url_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host = regexp_extract(url, url_pattern, 1)
    parsed = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": regexp_extract(url, url_pattern, 2),
        }
    )
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda r: (len(r.host + r.path), r.verdict), reverse=True
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _calibrate(held_out: DataFrame) -> Calibration:
    """Fit a calibration to a histogram of likelihood ratios, whose range is bounded by smoothing.

    If the holdout set lacks either class, fall back to classifying by the sign of the ratio.
    """
    rounded_ratio = F.round("likelihood_ratio", 2).alias("ratio")
    histogram = sorted(held_out.groupBy(rounded_ratio, "blocked").count().collect())
    if len({row.blocked for row in histogram}) < 2:
        return Calibration(slope=1.0, intercept=0.0)
    return Calibration.fit(*map(np.array, zip(*histogram)))
