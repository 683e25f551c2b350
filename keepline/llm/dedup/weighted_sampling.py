"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for vectors of real-valued weights.

Two vectors draw the same sample with a probability equal to their weighted Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from keepline.llm.support.words import mix64

_DRAWS = 5
_SHINGLE_BATCH_SIZE = 128


class Vector(NamedTuple):
    """Sparse vector of shared ``shingles`` (ascending) and their ``weights``; ``total`` includes unshared weight."""

    node: bytes
    shingles: np.ndarray
    weights: np.ndarray
    total: float

    def similarity(self, other: "Vector") -> float:
        """Return the weighted Jaccard similarity: the sum of element-wise minima over the sum of maxima."""
        indices = other.shingles[:-1].searchsorted(self.shingles)
        intersection = np.minimum(self.weights, other.weights[indices]) @ (
            other.shingles[indices] == self.shingles
        )
        return intersection / (self.total + other.total - intersection)

    def samples(self, num_samples: int) -> np.ndarray:
        """Draw consistent samples, assigning all unshared weight to one placeholder unique to this vector."""
        placeholder = np.frombuffer(self.node, np.int64, 1)
        unshared = max(self.total - self.weights.sum(), 1e-30)
        return consistent_samples(
            np.append(self.shingles, placeholder),
            np.append(self.weights, unshared),
            num_samples,
        )


def extract_vectors(batch: pa.RecordBatch) -> list[Vector]:
    """Convert a record batch to vectors without copying its list columns."""
    list_columns = (
        [entry.values.to_numpy() for entry in batch[name]]
        for name in ("shingles", "weights")
    )
    return list(
        map(
            Vector, batch["node"].to_pylist(), *list_columns, batch["total"].to_pylist()
        )
    )


def consistent_samples(
    elements: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw independent samples, each a hash of the selected element and its quantized weight.

    All random numbers are derived by hashing the element, so they are the same in every vector.
    """
    elements = elements.view(np.uint64)
    seeds = mix64(np.arange(1, (_DRAWS * num_samples + 1) // 2 + 1, dtype=np.uint64))
    log_weights = np.log(weights).astype(np.float32)[:, None]
    min_keys = np.full(num_samples, np.inf)
    samples = np.zeros(num_samples, np.uint64)
    columns = np.arange(num_samples)
    for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
        chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
        bits = (
            mix64(elements[chunk, None] ^ seeds).view(np.uint32)[
                :, : _DRAWS * num_samples
            ]
            >> 9
        )
        uniform = np.split(
            (bits.view(np.int32).astype(np.float32) + 0.5) * 2.0**-23, _DRAWS, axis=1
        )
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        shift = uniform[4]
        levels = np.floor(log_weights[chunk] / step + shift)
        keys = np.log(scale) - step * (levels - shift + 1)

        min_idx = keys.argmin(axis=0)
        candidates = mix64(
            elements[chunk][min_idx]
            + levels[min_idx, columns].astype(np.int64).view(np.uint64)
        )
        samples = np.where(keys[min_idx, columns] < min_keys, candidates, samples)
        min_keys = np.minimum(min_keys, keys[min_idx, columns])
    return samples


def band_keys(samples: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band. Two vectors share a hash when all samples in that band match."""
    positional_hashes = mix64(
        samples + mix64(np.arange(1, len(samples) + 1, dtype=np.uint64))
    )
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)
