"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, 2006).

Similar sets have similar sizes, so the Hamming distance between them is bounded. Sizes are divided
into bands. For each band, the element domain is split into groups of three partitions, with enough
groups that two similar sets must differ by at most one element in some group. They then agree on
two of that group's partitions, so a set gets one signature per pair of partitions in each group.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tickertide.llm.words import mix64

_PARTITIONS = 3
_SUBSETS = np.array(list(combinations(range(_PARTITIONS), _PARTITIONS - 1)))
# Using more groups than the minimum lets each set skip its most frequent signatures.
_SURPLUS = 1.25


@dataclass(frozen=True)
class PartEnum:
    """The signature scheme for sets with a Jaccard similarity of at least ``percent`` per cent."""

    percent: int

    def is_similar(
        self, overlap: np.ndarray, size: np.ndarray | int, other_size: np.ndarray | int
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def bands(self, size: int) -> set[int]:
        """Return the one or two bands, identified by upper bound, that cover similar sets of at least ``size``."""
        return {self._band_of(size), self._band_of(self._largest_partner(size))}

    def signatures(self, elements: np.ndarray, band: int) -> np.ndarray:
        """Compute the signatures in ``band`` for a set of uniformly distributed 64-bit elements."""
        partition_hashes = np.zeros(self._groups(band) * _PARTITIONS, np.uint64)
        np.add.at(
            partition_hashes,
            (elements >> 32) * len(partition_hashes) >> 32,
            mix64(elements),
        )
        subset_hashes = (
            partition_hashes.reshape(-1, _PARTITIONS)[:, _SUBSETS].sum(axis=2).ravel()
        )
        return subset_hashes + mix64(
            np.arange(len(subset_hashes), dtype=np.uint64) + (band << 32)
        )

    def shared_signatures(self, size: int, band: int) -> int:
        """Return the minimum number of signatures that a set shares with any similar set in ``band``.

        A group with one differing element still has one shared signature; with two it may have none.
        """
        max_other_size = min(self._largest_partner(size), band)
        return 2 * self._groups(band) - self._greatest_distance(size + max_other_size)

    def _groups(self, band: int) -> int:
        return int(_SURPLUS * self._greatest_distance(2 * band) / 2) + 2

    def _greatest_distance(self, combined_size: int) -> int:
        return combined_size * (100 - self.percent) // (100 + self.percent)

    def _largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def _band_of(self, size: int) -> int:
        band = 1
        while band < size:
            band = self._largest_partner(self._largest_partner(band + 1))
        return band
