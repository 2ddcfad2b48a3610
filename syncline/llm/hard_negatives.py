"""Hard negative mining for contrastive training: find rows with another label that score close to a positive.

Anchors are processed in blocks of bounded size. Each block is clustered and sent to the tasks, which search
their own partitions using ``shared_lists``, first for positives and then for negatives. Candidate rows are
never shuffled; only each task's top-k results per anchor are.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from syncline.llm.shared_lists import (
    NO_SCORE,
    LabelledVectors,
    TopKSearch,
    cluster_by_angle,
)
from syncline.llm.vectors import as_matrix, is_finite, quantise
from syncline.operators.joins import union_all
from syncline.sources.tables import read_folders
from syncline.workspace import stage, stage_with_counts, staged_result

_TRIPLE_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
_BATCHES_PER_LIST = 4


@staged_result
def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    cluster_size: int = 32,
    block_values: int = 4_000_000,
) -> DataFrame:
    """Mine (anchor, positive, negative) triples from ``rows`` with ``vec_id``, ``embedding`` and ``label``.

    A row's score is its exact inner product with the anchor after all components are multiplied by ``scale``
    and rounded down. Rows are ranked by descending score, with ties broken by lowest id. An anchor's positives
    are the top ``positives`` rows with the same label and a different id. Each positive is paired with the top
    ``negatives`` rows that have another label and score within the ``percent`` range of the positive's score,
    so a positive that scores below zero gets no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id`` and the two scores. Each anchor
    block holds about ``block_values`` components; neither that nor ``cluster_size`` affects the result.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Shorter vectors
    are zero-padded. Duplicate rows count as one anchor but as separate candidates. Empty input produces an
    empty result, and other columns are ignored. Raises ``ValueError`` if scoring could overflow a long.
    """
    if min(positives, negatives) < 1 or not 0 <= percent[0] < percent[1] <= 100:
        raise ValueError(
            "ask for at least one positive and one negative, within a rising range of 0 to 100 percent"
        )
    valid_rows = rows.filter(
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_finite(col("embedding"))
    )
    vector = quantise(col("embedding"), scale).alias("vector")
    id_and_label = col("vec_id").cast("bigint"), col("label").cast("string")
    quantised = valid_rows.select(*id_and_label, vector, is_anchor.alias("asks"))
    stats = (
        F.max(size("vector")),
        F.min(array_min("vector")),
        F.max(array_max("vector")),
    )
    staged, _, width, min_value, max_value = stage_with_counts(
        quantised, *(coalesce(stat, lit(0)) for stat in stats)
    )
    score_bound = width * max(-min_value, max_value) ** 2
    if 100 * score_bound >= 2**63:
        raise ValueError(
            "these vectors are too large for exact scores; choose a smaller scale"
        )

    candidates = staged.drop("asks")
    dtype = np.float64 if score_bound < 2**53 else np.int64
    anchors, n_anchors = stage_with_counts(staged.filter("asks").distinct())
    n_blocks = math.ceil(n_anchors * max(width, 1) / block_values)
    triples = []
    for block_idx in range(n_blocks):
        block = anchors.filter(
            pmod(xxhash64(*candidates.columns), lit(n_blocks)) == block_idx
        ).toArrow()
        if block.num_rows:
            miner = _HardNegativeMiner(
                block.sort_by("vec_id"), width, dtype, cluster_size
            )
            triples.append(
                stage(miner.triples(candidates, positives, negatives, percent))
            )
    return union_all(read_folders(rows.sparkSession, [], _TRIPLE_SCHEMA), *triples)


class _HardNegativeMiner:
    """Mines triples for one anchor block, reusing its clusters for the positive and negative searches."""

    def __init__(self, anchors: pa.Table, width: int, dtype: type, cluster_size: int):
        self._labels = anchors["label"].unique()
        self._width = width
        self._dtype = dtype
        self._anchors = self._as_rows(anchors)
        self._clusters = cluster_by_angle(self._anchors.vectors, cluster_size)

    def triples(
        self,
        candidates: DataFrame,
        positives: int,
        negatives: int,
        percent: tuple[int, int],
    ) -> DataFrame:
        shape = len(self._anchors.ids), positives
        min_scores = np.full((shape[0], 1), NO_SCORE + 1)
        top_positives = self._ranked(
            candidates,
            TopKSearch(
                self._anchors, self._clusters, min_scores, -min_scores, positives, True
            ),
        )
        top_positives = top_positives.toArrow()

        # Missing positives default to a score below zero, which makes their score band empty.
        ids = np.zeros(shape, np.int64)
        scores = np.full(shape, -100, np.int64)
        indices = (
            top_positives["anchor_no"].to_numpy(),
            top_positives["rank"].to_numpy() - 1,
        )
        ids[indices], scores[indices] = (
            top_positives["id"].to_numpy(),
            top_positives["score"].to_numpy(),
        )
        low = -(-percent[0] * scores // 100)
        high = percent[1] * scores // 100

        search = TopKSearch(self._anchors, self._clusters, low, high, negatives, False)
        anchor_ids = np.broadcast_to(self._anchors.ids[:, None], shape)
        ranked = self._ranked(
            candidates,
            search,
            anchor_id=anchor_ids,
            positive_id=ids,
            positive_score=scores,
        )
        return ranked.withColumnsRenamed(
            {"id": "negative_id", "score": "negative_score"}
        ).drop("anchor_no", "band")

    def _ranked(
        self, candidates: DataFrame, search: TopKSearch, **band_columns: np.ndarray
    ) -> DataFrame:
        """Merge each partition's top-k results into the global top-k per anchor and band, adding ``rank``."""
        names = "anchor_no", "band", "id", "score", *band_columns

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = iter(lambda: list(islice(batches, _BATCHES_PER_LIST)), [])
            top_k = search.run(
                self._as_rows(pa.Table.from_batches(chunk)) for chunk in chunks
            )
            anchor, band, _ = valid_indices = np.nonzero(top_k.scores > NO_SCORE)
            columns = (
                anchor,
                band,
                top_k.ids[valid_indices],
                top_k.scores[valid_indices],
            )
            yield pa.record_batch(
                [*columns, *(values[anchor, band] for values in band_columns.values())],
                names=names,
            )

        rank = row_number().over(
            Window.partitionBy("anchor_no", "band").orderBy(desc("score"), "id")
        )
        partition_top_k = candidates.mapInArrow(
            search_partition, ", ".join(f"{name} bigint" for name in names)
        )
        return partition_top_k.withColumn("rank", rank).filter(
            col("rank") <= search.depth
        )

    def _as_rows(self, table: pa.Table) -> LabelledVectors:
        """Convert to ``LabelledVectors``, encoding each label as its index in the anchor labels, or -1 if absent."""
        labels = pc.index_in(table["label"], self._labels).fill_null(-1).to_numpy()
        vectors = as_matrix(table["vector"].combine_chunks(), self._width, self._dtype)
        return LabelledVectors(table["vec_id"].to_numpy(), labels, vectors)
