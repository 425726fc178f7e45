"""MinHash LSH banding for paragraphs, with exact Jaccard similarity to verify candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from starmart.llm.words import RollingHash, mix_bits, split_words

MATRIX_CELLS = 2**22
EPSILON = 1e-9


@dataclass(frozen=True)
class Banding:
    """An LSH scheme with ``bands`` keys per paragraph, each combining ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, max_hashes: int = 64) -> Banding:
        """Return the banding with the most rows per band that achieves ``recall`` at ``similarity``."""
        for rows in range(max_hashes, 0, -1):
            miss_probability = 1 - similarity**rows
            for bands in range(1, max_hashes // rows + 1):
                if 1 - miss_probability**bands >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}."
        )

    def recall_at(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def keys(
        self, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute one row of band keys per range of shingle hashes. Ranges must be non-empty."""
        keys = np.zeros((len(starts), self.bands), np.uint64)
        if len(starts):
            shingles = np.append(mix_bits(shingles), np.uint64(0))
            bounds = np.stack([starts, ends], axis=1).ravel()
            for band, multipliers in enumerate(self._multipliers):
                min_hashes = np.minimum.reduceat(
                    multipliers * shingles, bounds, axis=1
                )[:, ::2]
                keys[:, band] = min_hashes.sum(axis=0)
        return keys.view(np.int64)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Odd multipliers, each defining a different permutation of the 64-bit hash space."""
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        return (mix_bits(seeds) | 1).reshape(self.bands, self.rows, 1)


def are_similar(
    texts: Sequence[str], shingle_words: int, similarity: float
) -> np.ndarray:
    """Return a boolean matrix of text pairs with shingle Jaccard similarity >= ``similarity``."""
    shingle_sets = [
        np.unique(RollingHash(split_words(text.lower())).sliding(shingle_words))
        for text in texts
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, col_indices, doc_counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_counts[col_indices] > 1
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    col_indices = (np.cumsum(doc_counts > 1) - 1)[col_indices[is_shared]]

    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    n_cols = col_indices.max(initial=-1) + 1
    chunk_size = max(MATRIX_CELLS // len(shingle_sets), 1)
    for start in range(0, n_cols, chunk_size):
        in_chunk = (col_indices >= start) & (col_indices < start + chunk_size)
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_size, n_cols - start)), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes + EPSILON >= similarity * (
        sizes[:, None] + sizes - intersection_sizes
    )
