"""Near-duplicate detection with SimHash, using exact, tiled Hamming distance comparisons.

A *tile* is a bounded array of distinct fingerprints with the same population count (popcount). Two tiles
are compared with one XOR and one bit count in NumPy. Tiles whose popcounts differ by more than the
Hamming radius cannot contain a match and are never paired.

That alone would still be quadratic, so tiles are built within *shards* of bounded size, assigned so that
any two fingerprints within the radius share a shard. Neither step introduces false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    to_json,
    when,
    xxhash64,
)

from syncline.llm.columns import pack_columns, unpack_columns
from syncline.llm.joins import (
    DOC_KEY,
    doc_sort_key,
    join_findings,
    hint_lookup_join,
    salt,
    stage_salted,
    text_hash,
)
from syncline.operators.graphs import connected_components
from syncline.workspace import stage, staged_result

_SEED = 42
_MIN_SHARD_BITS = 3
_MAX_PENDING_EDGES = 500_000
_CELL_KEY = ["shard", "population"]


@staged_result
def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1_024,
    shard_size: int = 16_384,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per document: ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the smallest id
    in its group), ``group_size`` and ``is_first``. Tile and shard sizes do not affect the result.

    Null and blank texts have fingerprint zero and are matched like any other. Texts are never truncated.
    Null ids sort last, and ties on id are broken by text hash. Duplicate rows each get the same result.
    Empty input produces empty output. Other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id",
        text_hash(),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    fingerprints = stage_salted(fingerprints)
    distinct_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(doc_sort_key()).alias("first"),
            count("*").alias("group_size"),
            collect_set("salt").alias("salts"),
        )
    )
    edges = find_near_duplicate_edges(
        distinct_fingerprints.select("fingerprint"), max_distance, tile_size, shard_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = distinct_fingerprints.join(components, "fingerprint", "left").withColumns(
        {
            "component": coalesce("component", "fingerprint"),
            "share": salt(docs, "fingerprint"),
        }
    )
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"),
        F.sum("group_size").alias("group_size"),
        explode(collect_set("share")).alias("share"),
    )
    group_lookup = (
        members.select("fingerprint", "salts", "component", "share")
        .join(groups, ["component", "share"])
        .select("fingerprint", "first", "group_size", explode("salts").alias("salt"))
    )
    return fingerprints.join(group_lookup, ["fingerprint", "salt"]).select(
        *DOC_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "group_size",
        (col("first") == doc_sort_key()).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    If several rows share that id and text, keep the one whose other columns sort first as JSON.
    """
    duplicates = near_duplicate_groups(docs, **settings).filter(col("group_size") > 1)
    key_counts = duplicates.groupBy(*DOC_KEY, "is_first").count()
    duplicate_keys = stage(key_counts.filter(~col("is_first") | (col("count") > 1)))
    unique_docs = join_findings(
        docs, hint_lookup_join(duplicate_keys.select(*DOC_KEY)), "left_anti"
    )
    tied_keys = duplicate_keys.filter("is_first").select(*DOC_KEY)
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = join_findings(
        pack_columns(docs), hint_lookup_join(tied_keys), "left_semi"
    )
    deduped = tied_docs.groupBy("doc_id", "text").agg(
        min_by("others", to_json("others")).alias("others")
    )
    return unique_docs.union(unpack_columns(deduped, docs))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to zero.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        hashes = (_simhash(value.as_py() or b"", shingle_words) for value in texts)
        return pa.array(np.fromiter(hashes, np.uint64, len(texts)).view(np.int64))

    return simhash(text.cast("binary"))


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int, shard_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``max_distance`` bits.

    Each task reduces its matching pairs to star graphs, so a dense group's edge count is linear in its size.
    """
    masks = shard_masks(distinct_fingerprints.count() / shard_size, max_distance)
    value = col("fingerprint")
    masked = distinct_fingerprints.select(
        value, explode(lit(masks).cast("array<bigint>")).alias("mask")
    )
    shard = xxhash64("mask", value.bitwiseAND(col("mask")))
    sharded = masked.select(
        value, shard.alias("shard"), bit_count(value).alias("population")
    )
    cells = sharded.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    multi_tile_cells = hint_lookup_join(stage(cells.filter(col("n_tiles") > 1)))
    n_tiles = coalesce("n_tiles", lit(1))
    tiles = (
        sharded.join(multi_tile_cells, _CELL_KEY, "left")
        .groupBy(*_CELL_KEY, pmod(xxhash64(value), n_tiles).alias("tile"))
        .agg(collect_list(value).alias("right"))
    )

    # Pair each tile with the tiles whose popcount is equal or up to ``max_distance`` higher.
    first_tile = when(col("gap") == 0, col("own_tile")).otherwise(0)
    probes = (
        tiles.select(
            "shard",
            col("tile").alias("own_tile"),
            col("right").alias("left"),
            posexplode(sequence("population", col("population") + max_distance)).alias(
                "gap", "population"
            ),
        )
        .join(multi_tile_cells, _CELL_KEY, "left")
        .withColumn("tile", explode(sequence(first_tile, n_tiles - 1)))
    )
    tile_pairs = probes.join(tiles, [*_CELL_KEY, "tile"]).select("left", "right")
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, max_distance), "a bigint, b bigint"
    )


def shard_masks(n_shards: float, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two values within ``max_distance`` bits match under at least one.

    The bits are split into blocks, of which at most ``max_distance`` can differ. Each mask covers one
    combination of ``n_blocks - max_distance`` blocks and selects enough bits for ``n_shards`` shards.
    """
    bits = max(_MIN_SHARD_BITS, math.ceil(math.log2(max(n_shards, 1))))
    for n_blocks in range(max_distance + 1, 65):
        width, n_equal = 64 // n_blocks, n_blocks - max_distance
        if n_equal * width >= bits and math.comb(n_blocks, n_equal) < 1 << bits:
            low_bits = (1 << math.ceil(bits / n_equal)) - 1
            masks = [
                sum(low_bits << block * width for block in blocks)
                for blocks in combinations(range(n_blocks), n_equal)
            ]
            return np.array(masks, np.uint64).view(np.int64).tolist()
    # For a radius this large, a single shard is cheapest.
    return [0]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2), "little")


def _compare_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, n_pending = [], 0
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy() for tile in pair)
            is_match = (
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            rows, columns = np.divmod(np.flatnonzero(is_match), len(right))
            edges = np.stack([left[rows], right[columns]])
            pending.append(edges[:, edges[0] != edges[1]])
            n_pending += 1 + pending[-1].shape[1]
            if n_pending > _MAX_PENDING_EDGES:
                yield _to_star_edges(np.hstack(pending))
                pending, n_pending = [], 0
    if pending:
        yield _to_star_edges(np.hstack(pending))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each node in the 2 x N ``edges`` array directly to the smallest node in its connected component."""
    nodes = np.unique(edges)
    endpoints = np.searchsorted(nodes, edges)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[root[is_leaf]]})
