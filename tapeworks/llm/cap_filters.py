"""Spherical-cap locality-sensitive filters built from a random product code.

A vector passes a filter if its cosine similarity with the filter's direction exceeds a threshold,
so similar vectors tend to pass the same filters (Becker, Ducas, Gama and Laarhoven, "New directions
in nearest neighbor searching with applications to lattice sieving", 2016). There are too many
filters to test exhaustively. However, each direction concatenates one codeword per block of
coordinates, so its similarity is a sum of per-block scores, and the matching filters can be
enumerated in time proportional to their number.
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

_MAX_CODEWORDS = 512
_FILTERS_PASSED_PER_CODE = 8

# Target number of collisions with unrelated vectors, per vector, across all of its filters.
_RANDOM_COLLISIONS = 1

_TRIAL_PAIRS = 1024


@dataclass(frozen=True)
class CapFilters:
    """Filters from ``codes`` independent product codes, with ``codewords ** blocks`` per code."""

    codes: int
    blocks: int
    codewords: int
    seed: int = 0

    @classmethod
    def for_search(
        cls,
        num_vectors: int,
        dimensions: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> "CapFilters":
        """Choose the code size for ``num_vectors`` and the number of codes needed for ``recall``.

        Each code is randomly rotated, so a pair's collision probability depends only on its cosine
        similarity. The probability is estimated from random pairs exactly at the threshold and
        holds for any data distribution.
        """
        left, right = _sample_pairs_at_cosine(threshold, max(dimensions, 2), seed)
        num_codes = 1
        # Code count and code size depend on each other, but weakly enough to converge quickly.
        for _ in range(3):
            code_size = (
                max(num_vectors, 1)
                * num_codes
                * _FILTERS_PASSED_PER_CODE**2
                / _RANDOM_COLLISIONS
            )
            num_blocks = max(math.ceil(math.log(code_size, _MAX_CODEWORDS)), 2)
            single_code = cls(
                1, num_blocks, math.ceil(code_size ** (1 / num_blocks)), seed
            )
            collisions = (
                single_code.decode(left)[:, :, None]
                == single_code.decode(right)[:, None, :]
            )
            num_hits = np.clip(collisions.any(axis=(1, 2)).sum(), 1, _TRIAL_PAIRS - 1)
            miss_rate = 1 - num_hits / _TRIAL_PAIRS
            num_codes = math.ceil(math.log(1 - recall, miss_rate))
        return replace(single_code, codes=num_codes)

    @property
    def passed(self) -> int:
        """The number of filters that each vector passes."""
        return self.codes * _FILTERS_PASSED_PER_CODE

    def decode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ids of the filters that each row of ``unit_vectors`` passes.

        A product code covers the sphere unevenly, so a global threshold would leave some vectors
        with no filters. Each vector instead passes a fixed number of its highest-scoring filters.
        Vectors of different dimensionality never share a filter id.
        """
        return np.hstack(
            [self._decode(unit_vectors, code) for code in range(self.codes)]
        )

    def _decode(self, unit_vectors: np.ndarray, code: int) -> np.ndarray:
        """Find the top filters of one code using beam search over its blocks.

        The i-th best partial sum combined with the j-th best codeword is dominated by i * j - 1
        other candidates, so it is evaluated only if i * j is within the beam width.
        """
        sums = np.zeros((len(unit_vectors), 1))
        filter_ids = np.full(
            (len(unit_vectors), 1), unit_vectors.shape[1] * self.codes + code, np.int64
        )
        for codebook in _build_codebooks(self, unit_vectors.shape[1])[code]:
            scores, codewords = _top_k(
                unit_vectors @ codebook, _FILTERS_PASSED_PER_CODE
            )
            ranks = np.arange(1, sums.shape[1] + 1), np.arange(1, scores.shape[1] + 1)
            beam_idx, codeword_idx = np.nonzero(
                np.outer(*ranks) <= _FILTERS_PASSED_PER_CODE
            )
            sums, top_idx = _top_k(
                sums[:, beam_idx] + scores[:, codeword_idx], _FILTERS_PASSED_PER_CODE
            )
            candidate_ids = (
                filter_ids[:, beam_idx] * self.codewords + codewords[:, codeword_idx]
            )
            filter_ids = np.take_along_axis(candidate_ids, top_idx, 1)
        return filter_ids


@lru_cache(maxsize=2)
def _build_codebooks(filters: CapFilters, dimensions: int) -> list[list[np.ndarray]]:
    """Build codebooks indexed by code and block, with one codeword per column.

    A random rotation per code spreads vectors evenly across the blocks.
    """
    rng = np.random.default_rng([filters.seed, dimensions])
    # Pad low-dimensional vectors, since blocks with few coordinates have too few directions.
    padded_dim = max(dimensions, 8 * filters.blocks)

    def sample_codebook(axes: np.ndarray) -> np.ndarray:
        codewords = rng.standard_normal((axes.shape[1], filters.codewords))
        return axes @ (codewords / np.linalg.norm(codewords, axis=0))

    def sample_product_code() -> list[np.ndarray]:
        rotation = np.linalg.qr(rng.standard_normal((padded_dim, padded_dim)))[0][
            :dimensions
        ]
        return [
            sample_codebook(axes)
            for axes in np.array_split(rotation, filters.blocks, axis=1)
        ]

    return [sample_product_code() for _ in range(filters.codes)]


def _sample_pairs_at_cosine(
    cosine: float, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    samples = np.random.default_rng(seed).standard_normal((_TRIAL_PAIRS, dimensions, 2))
    base, orthogonal = np.moveaxis(np.linalg.qr(samples)[0], 2, 0)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` scores per row in descending order, and their column indices."""
    k = min(k, scores.shape[1])
    indices = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    order = np.argsort(-np.take_along_axis(scores, indices, 1), axis=1)
    indices = np.take_along_axis(indices, order, 1)
    return np.take_along_axis(scores, indices, 1), indices
