"""Binary fuse filter (Graf and Lemire, 2022): a static membership filter for 64-bit keys, at about 18 bits per key.

Each key maps to three cells in adjacent segments of an array. Cells are assigned so that the XOR of those
three equals the key's fingerprint. There are no false negatives, and the false positive rate is 1 in 65,536.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from syncline.llm.batches import mix64

_MAX_SEGMENT_BITS = 18
_TRIES_PER_SIZE = 4


@dataclass(frozen=True)
class BinaryFuseFilter:
    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "BinaryFuseFilter":
        """Build a filter from the distinct ``keys``. It is sized by the paper's formulas and grows if seeds fail."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), _MAX_SEGMENT_BITS)
        n_segments = max(
            math.ceil(
                size * max(1.125, 0.875 + 0.25 * math.log(1e6, size)) / segment_length
            ),
            3,
        )
        for seed in count():
            candidate = cls(
                seed,
                segment_length,
                np.zeros(
                    (n_segments + seed // _TRIES_PER_SIZE) * segment_length, "<u2"
                ),
            )
            cell_indices, fingerprints = candidate._locate(keys)
            layers = _peel(cell_indices, len(candidate.cells))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                for peeled, singleton_cells in reversed(layers):
                    candidate.cells[singleton_cells] = fingerprints[
                        peeled
                    ] ^ candidate._sum(cell_indices[:, peeled])
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._locate(keys)
        return self._sum(cell_indices) == fingerprints

    def _sum(self, cell_indices: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=0)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys' cell indices, with shape (3, n_keys), and their fingerprints."""
        segment_length = self.segment_length
        hashes = mix64(mix64(keys.astype(np.uint64)) + self.seed)
        first = (hashes >> 32) * (len(self.cells) - 2 * segment_length) >> 32
        second = (first + segment_length) ^ (
            (hashes >> _MAX_SEGMENT_BITS) & (segment_length - 1)
        )
        third = (first + 2 * segment_length) ^ (hashes & (segment_length - 1))
        return np.stack([first, second, third]).astype(np.int64), mix64(hashes).astype(
            np.uint16
        )


def _peel(
    cell_indices: np.ndarray, n_cells: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively remove keys that map to a cell of degree one. Return (key indices, cell indices) per layer."""
    degrees = np.zeros(n_cells, np.int64)
    key_index_sums = np.zeros(n_cells, np.int64)

    def update_cells(key_indices: np.ndarray, sign: int) -> np.ndarray:
        updated_cells = cell_indices[:, key_indices].ravel()
        np.add.at(degrees, updated_cells, sign)
        np.add.at(key_index_sums, updated_cells, sign * np.tile(key_indices, 3))
        return updated_cells

    layers, updated_cells = [], update_cells(np.arange(cell_indices.shape[1]), 1)
    while len(singleton_cells := updated_cells[degrees[updated_cells] == 1]):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_cells], return_index=True
        )
        layers.append((key_indices, singleton_cells[first_indices]))
        updated_cells = update_cells(key_indices, -1)
    return layers
