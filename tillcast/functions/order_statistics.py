"""Order statistics over trailing windows, computed locally within a Spark task."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_store_day_keys(pdf: pd.DataFrame) -> np.ndarray:
    """Encode (store, day) pairs as int64 keys, offset so that no window spans two stores."""
    return (pd.factorize(pdf["store"])[0].astype(np.int64) << 34) + pdf[
        "day"
    ].to_numpy()


def get_quantile_rank_bounds(counts: np.ndarray, quantile: float) -> np.ndarray:
    """Return the zero-based lower and upper ranks bounding a quantile, as a two-row array."""
    position = quantile * (counts - 1)
    return np.stack([np.floor(position), np.ceil(position)]).astype(np.int64)


class DatedValues:
    """Frequency-weighted values sorted by day key. Nulls are excluded."""

    def __init__(self, keys: np.ndarray, values: pd.Series, weights: pd.Series):
        non_null_indices = np.flatnonzero(values.notna())
        order = non_null_indices[np.argsort(keys[non_null_indices], kind="stable")]
        self._keys = keys[order]
        self._weights = weights.to_numpy(np.int64)[order]
        self._distinct, self._codes = np.unique(
            values.to_numpy()[order], return_inverse=True
        )

    def count(self, keys: np.ndarray, window_days: np.ndarray | int) -> np.ndarray:
        """Return the weighted count of values in ``[key - window_days, key)`` for each key."""
        starts, stops = self._window(keys, window_days)
        cumulative_weights = _prefix_sums(self._weights)
        return cumulative_weights[stops] - cumulative_weights[starts]

    def select(
        self, keys: np.ndarray, window_days: np.ndarray | int, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the value at each rank in its window, and the rank's offset among tied values.

        Uses a wavelet matrix (Claude and Navarro, 2012), vectorized across all windows. Each
        step processes one bit of the value codes, so the cost is independent of window length.
        """
        starts, stops = self._window(keys, window_days)
        codes, weights = self._codes, self._weights
        result_codes = np.zeros_like(ranks)
        for bit in reversed(range(max(len(self._distinct) - 1, 0).bit_length())):
            is_zero = (codes >> bit) & 1 == 0
            zero_counts = _prefix_sums(is_zero)
            zero_weights = _prefix_sums(weights * is_zero)
            window_zero_weight = zero_weights[stops] - zero_weights[starts]
            result_bit = ranks >= window_zero_weight
            ranks = ranks - result_bit * window_zero_weight
            result_codes = result_codes * 2 + result_bit
            # Stable-partition by bit, zeros first, and remap window bounds to the selected side.
            index_map = np.concatenate(
                [
                    zero_counts,
                    zero_counts[-1] + np.arange(len(zero_counts)) - zero_counts,
                ]
            )
            offset = result_bit * len(zero_counts)
            starts = index_map[starts + offset]
            stops = index_map[stops + offset]
            order = np.concatenate([np.flatnonzero(is_zero), np.flatnonzero(~is_zero)])
            codes, weights = codes[order], weights[order]
        return self._distinct[result_codes], ranks

    def _window(self, keys, window_days):
        return np.searchsorted(self._keys, keys - window_days), np.searchsorted(
            self._keys, keys
        )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
