"""Inverted lists with product-quantised residuals (IVF-PQ; Jégou, Douze and Schmid, 2011)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lodgemart.llm.vectors import sum_lookup_tables, l2_normalise

SUBSPACE_WIDTH = 8
CODEWORDS = 256
CALIBRATION_PAIRS = 4096
_ROWS_PER_CODEWORD = 32
_KMEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class ProductQuantiser:
    """IVF-PQ quantiser with inverted-list ``centres`` and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> ProductQuantiser:
        """Fit the list centres and codebooks with k-means on randomly ordered unit vectors."""
        centres = _k_means(sample, num_lists)
        subsample = sample[: CODEWORDS * _ROWS_PER_CODEWORD]
        residuals = _split_subspaces(
            subsample - centres[_assign_nearest_centres(subsample, centres)]
        )
        return cls(
            centres, np.stack([_k_means(subspace, CODEWORDS) for subspace in residuals])
        )

    def nearest_lists(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each vector's nearest lists by ascending distance, its assigned list first."""
        batches = _iter_distance_batches(vectors, self.centres)
        return np.vstack(
            [
                np.argsort(batch, axis=1)[:, :num_probes].astype(np.int32)
                for batch in batches
            ]
        )

    def sufficient_probes(
        self, held_out: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate how many lists to probe to reach ``recall`` for pairs at similarity ``cosine``.

        ``held_out`` must exclude the training vectors, which lie closer to the centres and need
        fewer probes. Calibration pairs are built by rotating each vector towards another until its
        similarity to the original equals ``cosine``. Small samples reuse each vector with several
        others. A pair is retrieved if either vector probes the other's list, and more similar pairs
        have higher recall. A sample cannot guarantee perfect recall, so a ``recall`` of 1 probes
        all lists.
        """
        if recall == 1 or len(held_out) < 2:
            return len(self.centres)
        pass_index, row_index = np.divmod(np.arange(CALIBRATION_PAIRS), len(held_out))
        vectors = held_out[row_index]
        targets = held_out[row_index - 1 - pass_index % (len(held_out) - 1)]
        orthogonal = l2_normalise(
            targets - vectors * (targets * vectors).sum(axis=1, keepdims=True)
        )
        rotated = cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal
        original_lists, rotated_lists = (
            self.nearest_lists(side, len(self.centres)) for side in (vectors, rotated)
        )
        first_match_ranks = (
            (original_lists == rotated_lists[:, :1])
            | (rotated_lists == original_lists[:, :1])
        ).argmax(axis=1)
        return 1 + int(np.quantile(first_match_ranks, recall, method="higher"))

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's code (one byte per subspace) and its L2 reconstruction error."""
        residuals = _split_subspaces(vectors - self.centres[list_ids])
        codes = np.stack(
            [_assign_nearest_centres(*pair) for pair in zip(residuals, self.codebooks)]
        )
        reconstructed = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            ((residuals - reconstructed) ** 2).sum(axis=(0, 2))
        )

    def squared_distances(
        self, codes: np.ndarray, list_id: int, queries: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from a list's codes to unquantised queries.

        Each distance takes one table lookup per subspace.
        """
        residuals = _split_subspaces(queries - self.centres[list_id])
        tables = (-2 * self.codebooks) @ residuals.transpose(0, 2, 1)
        tables += (self.codebooks**2).sum(axis=2, keepdims=True)
        return sum_lookup_tables(tables, codes) + (residuals**2).sum(axis=(0, 2))


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into zero-padded subvectors, indexed by (subspace, vector, component)."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH)])
    subvectors = padded.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)
    return np.ascontiguousarray(subvectors, np.float32)


def _iter_distance_batches(
    points: np.ndarray, centres: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a score matrix that ranks the centres by distance for each bounded batch of points."""
    half_squared_norms = (centres**2).sum(axis=1) / 2
    for start in range(0, len(points), _ROWS_PER_BATCH):
        yield half_squared_norms - points[start : start + _ROWS_PER_BATCH].astype(
            np.float32
        ) @ centres.T


def _assign_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [batch.argmin(axis=1) for batch in _iter_distance_batches(points, centres)]
    )


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = points[:num_clusters].astype(np.float32)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _assign_nearest_centres(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.stack(
            [np.bincount(labels, coords, len(centres)) for coords in points.T], axis=1
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
