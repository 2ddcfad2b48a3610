"""Exact maximum inner product search with one candidate list per anchor cluster (MAXIMUS; Abuzaid et al., 2019).

If every anchor in a cluster is within angle ``spread`` of the centroid, and a candidate is at angle ``a``
from the centroid, then the angle between it and any anchor is at least ``a - spread``. Its score is therefore
at most ``|anchor| * |candidate| * cos(a - spread)``. Sorting candidates by the last two factors gives one list
for the whole cluster, and an anchor's scan can stop once the bound falls below its minimum qualifying score.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
_NO_ID = np.iinfo(np.int64).max

_STRIDE = 512
_CLUSTER_ROUNDS = 5
_ROWS_PER_PRODUCT = 4_096
# Safety margin, well above the rounding error of an angle or a cosine.
_TOLERANCE = 1e-6


class LabelledVectors(NamedTuple):
    """Integer-valued vectors, in a dtype that keeps their products exact, with their ids and encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Cluster(NamedTuple):
    members: np.ndarray
    centre: np.ndarray
    spread: float


def cluster_by_angle(vectors: np.ndarray, cluster_size: int) -> list[Cluster]:
    """Group vectors into clusters of about ``cluster_size`` with spherical k-means.

    Cluster quality affects search time but not correctness.
    """
    directions = _normalize_vectors(vectors)
    centroids = directions[::cluster_size]
    chunks = np.array_split(directions, math.ceil(len(directions) / _ROWS_PER_PRODUCT))
    for _ in range(_CLUSTER_ROUNDS):
        assignments = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, directions)
        centroids = _normalize_vectors(sums)
    # A zero-norm anchor always scores zero, so the bound holds for any spread.
    angles = np.where(
        directions.any(axis=1),
        _angles((directions * centroids[assignments]).sum(axis=1)),
        0,
    )
    members = {
        cluster_id: np.flatnonzero(assignments == cluster_id)
        for cluster_id in np.unique(assignments)
    }
    return [
        Cluster(rows, centroids[cluster_id], angles[rows].max())
        for cluster_id, rows in members.items()
    ]


@dataclass
class TopKResults:
    """Running top-k ``scores`` and ``ids``, indexed by anchor, band and rank. ``scored`` counts the scored pairs."""

    scores: np.ndarray
    ids: np.ndarray
    scored: int = 0

    def offer(
        self,
        anchors: np.ndarray,
        bands: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge candidates into the top-k for each anchor and band, breaking ties by smallest id."""
        n_bands, depth = self.scores.shape[1:]
        top_scores = self.scores.reshape(-1, depth)
        top_ids = self.ids.reshape(-1, depth)
        updated_slots = np.unique(slots := anchors * n_bands + bands)
        slots = np.append(slots, np.repeat(updated_slots, depth))
        scores = np.append(scores, top_scores[updated_slots])
        ids = np.append(ids, top_ids[updated_slots])
        order = np.lexsort((ids, ~scores, slots))
        top_indices = order[
            np.searchsorted(slots[order], updated_slots)[:, None] + np.arange(depth)
        ]
        top_scores[updated_slots], top_ids[updated_slots] = (
            scores[top_indices],
            ids[top_indices],
        )


@dataclass(frozen=True)
class TopKSearch:
    """Search for the top ``depth`` candidates per anchor and band, with scores in ``[low, high]``.

    If ``same_label`` is set, candidates must have the anchor's label and a different id. Otherwise they
    must have a different label.
    """

    anchors: LabelledVectors
    clusters: list[Cluster]
    low: np.ndarray
    high: np.ndarray
    depth: int
    same_label: bool

    def run(self, blocks: Iterable[LabelledVectors]) -> TopKResults:
        """Search the blocks in order, using results from earlier blocks to prune the scans of later ones."""
        shape = *self.low.shape, self.depth
        top_k = TopKResults(np.full(shape, NO_SCORE), np.full(shape, _NO_ID))
        for block in blocks:
            norms = np.linalg.norm(block.vectors, axis=1)
            directions = _normalize_vectors(block.vectors)
            for members, centroid, spread in self.clusters:
                min_angles = np.maximum(
                    _angles(directions @ centroid) - spread - _TOLERANCE, 0
                )
                bounds = norms * (np.cos(min_angles) + _TOLERANCE)
                order = np.argsort(-bounds)
                if self.same_label:
                    order = order[
                        np.isin(block.labels[order], self.anchors.labels[members])
                    ]
                self._walk(members, block, order, bounds[order], top_k)
        return top_k

    def _walk(
        self,
        active: np.ndarray,
        block: LabelledVectors,
        order: np.ndarray,
        bounds: np.ndarray,
        top_k: TopKResults,
    ) -> None:
        norms = np.linalg.norm(self.anchors.vectors[active], axis=1)
        for start in range(0, len(order), _STRIDE):
            low = np.maximum(self.low[active], top_k.scores[active, :, -1])
            high = self.high[active]
            min_scores = np.where(low <= high, low, _NO_ID).min(axis=1)
            can_improve = min_scores <= norms * bounds[start]
            if not can_improve.any():
                return
            active = active[can_improve]
            norms = norms[can_improve]
            min_scores = min_scores[can_improve]
            low, high = low[can_improve], high[can_improve]

            ids, labels, vectors = (
                column[order[start : start + _STRIDE]] for column in block
            )
            scores = self.anchors.vectors[active] @ vectors.T
            eligible = (self.anchors.labels[active, None] == labels) == self.same_label
            if self.same_label:
                eligible &= self.anchors.ids[active, None] != ids
            anchor, row = np.nonzero(
                eligible
                & (scores >= min_scores[:, None])
                & (scores <= high.max(axis=1)[:, None])
            )

            score = scores[anchor, row, None].astype(np.int64)
            candidate_id = ids[row, None]
            kth_score = top_k.scores[active[anchor], :, -1]
            kth_id = top_k.ids[active[anchor], :, -1]
            is_better = (score > kth_score) | (candidate_id < kth_id)
            hit, band = np.nonzero(
                (low[anchor] <= score) & (score <= high[anchor]) & is_better
            )
            top_k.offer(active[anchor[hit]], band, score[hit, 0], candidate_id[hit, 0])
            top_k.scored += scores.size


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
