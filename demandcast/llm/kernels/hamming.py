"""Learned binary codes for vectors, and multi-index hashing for Hamming search over one shard of codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from demandcast.llm.kernels.arrays import lengths_to_offsets, ranges

SUBSTRING_BITS = 12
_SUBSTRING_CARDINALITY = 1 << SUBSTRING_BITS
_ROTATION_ITERATIONS = 20


def pigeonhole_radii(radius: int, num_parts: int) -> list[int]:
    """Return per-part radii such that any code within ``radius`` matches in some part. -1 means skip that part."""
    base_radius, remainder = divmod(radius, num_parts)
    return [
        base_radius if part <= remainder else base_radius - 1
        for part in range(num_parts)
    ]


def rescale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rescaled vectors and their norms. Power-of-two scaling keeps squares in range and cosines exact."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors, norms = rescale_vectors(vectors)
    return vectors / norms[:, None]


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes a vector as its sign bits after normalization, centring and rotation, split into substrings."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_substrings: int, seed: int) -> BinaryQuantizer:
        """Fit by iterative quantization (Gong and Lazebnik, 2011): rotate the PCA axes to minimize quantization error.

        Codes with more bits than the vectors have dimensions use several rotations, each randomly initialized.
        """
        bits = num_substrings * SUBSTRING_BITS
        rng = np.random.default_rng(seed)
        unit_vectors = _normalize_vectors(sample)
        centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
        centred = unit_vectors - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :bits]
        projected = centred @ components
        num_components = components.shape[1]
        rotations = []
        for _ in range(-(-bits // num_components)):
            rotation = np.linalg.qr(
                rng.standard_normal((num_components, num_components))
            ).Q
            for _ in range(_ROTATION_ITERATIONS):
                u, _, vh = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
                rotation = u @ vh
            rotations.append(rotation)
        return cls(centre, components @ np.hstack(rotations)[:, :bits])

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    @property
    def dimension(self) -> int:
        return self.projection.shape[0]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of substring values."""
        signs = (_normalize_vectors(vectors) - self.centre) @ self.projection > 0
        substrings = signs.reshape(
            len(vectors), self.bits // SUBSTRING_BITS, SUBSTRING_BITS
        )
        return (substrings @ (1 << np.arange(SUBSTRING_BITS))).astype(np.int16)


class MultiIndex:
    """An index with one hash table per substring, mapping each substring value to the codes that contain it."""

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes, self._radius = codes, radius
        num_tables = codes.shape[1]
        buckets = (codes + np.arange(num_tables) * _SUBSTRING_CARDINALITY).ravel()
        self._rows = np.argsort(buckets, kind="stable") // num_tables
        self._sizes = np.bincount(
            buckets, minlength=num_tables * _SUBSTRING_CARDINALITY
        )
        self._starts = lengths_to_offsets(self._sizes)
        hamming_weights = np.bitwise_count(np.arange(_SUBSTRING_CARDINALITY)).astype(
            int
        )
        self._tables, self._flips = np.nonzero(
            hamming_weights <= np.array(pigeonhole_radii(radius, num_tables))[:, None]
        )

    def within_radius(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and Hamming distances of all codes within the search radius of ``code``."""
        is_candidate = np.full(
            len(self._codes), self._radius >= len(code) * SUBSTRING_BITS
        )
        if not is_candidate.all():
            buckets = self._tables * _SUBSTRING_CARDINALITY + (
                code[self._tables] ^ self._flips
            )
            is_candidate[
                self._rows[ranges(self._starts[buckets], self._sizes[buckets])]
            ] = True
        rows = np.flatnonzero(is_candidate)
        distances = np.bitwise_count((self._codes[rows] ^ code).view(np.uint16)).sum(
            axis=1, dtype=np.int32
        )
        is_match = distances <= self._radius
        return rows[is_match], distances[is_match]
