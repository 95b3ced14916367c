"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for vectors with real weights."""

import numpy as np

from slateworks.llm.words import extend_hashes

_FEATURES_PER_CHUNK = 128


class WeightedMinHash:
    """MinHash whose per-sample collision probability is the weighted Jaccard similarity of two vectors."""

    def __init__(self, bands: int, rows: int, seed: int = 0) -> None:
        self.bands, self.rows = bands, rows
        self._multipliers = (
            np.random.default_rng(seed).integers(
                0, 1 << 32, (5, bands * rows, 1), np.uint32
            )
            | 1
        )

    def samples(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the signature: for each sample, a hash of the selected feature and its quantized log weight.

        The names ``r``, ``c``, ``beta``, ``t`` and ``log_a`` follow the notation in Ioffe (2010).
        """
        sample_idx = np.arange(self.bands * self.rows)
        min_log_a = np.full(len(sample_idx), np.inf, np.float32)
        signature = np.zeros(len(sample_idx), np.uint64)
        for start in range(0, len(features), _FEATURES_PER_CHUNK):
            chunk = slice(start, start + _FEATURES_PER_CHUNK)
            uniform = self._uniforms(features[chunk])
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(np.log(weights[chunk]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            min_idx = log_a.argmin(axis=1)
            hashes = extend_hashes(
                features[chunk][min_idx],
                t[sample_idx, min_idx].astype(np.int64).view(np.uint64),
            )
            signature = np.where(
                log_a[sample_idx, min_idx] < min_log_a, hashes, signature
            )
            min_log_a = np.minimum(log_a[sample_idx, min_idx], min_log_a)
        return signature

    def buckets(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band.

        Vectors with similarity s share at least one key with probability 1 - (1 - s^rows)^bands.
        """
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in self.samples(features, weights).reshape(self.rows, self.bands):
            keys = extend_hashes(keys, row)
        return keys.view(np.int64)

    def _uniforms(self, features: np.ndarray) -> np.ndarray:
        """Generate five uniform values in (0, 1) per (sample, feature) pair, deterministic for that pair."""
        mixed = self._multipliers * features.astype(np.uint32) >> np.uint32(
            8
        ) | np.uint32(1)
        return mixed.view(np.int32).astype(np.float32) * np.float32(2.0**-24)
