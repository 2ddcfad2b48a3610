"""Substring deduplication: a count-min sketch finds candidate windows, and only those are counted exactly.

Documents are hash-partitioned into logical partitions (``part``) of bounded size. The sketch width scales
with the corpus, so it does not fit on one machine; ``counters`` aggregates it by range.

1. Each partition builds a local sketch of its windows.
2. The sketches are summed counter by counter, and each partition is told which of its counters reach two.
3. A window is a candidate if its counter reaches two in every sketch row. The sketch never
   underestimates, so there are no false negatives.
4. The candidates are recounted in the same way but exactly, keyed by a digest of their words.
5. Each partition removes the confirmed duplicate windows from its texts.

A partition sends each counter once, so a passage shared by most of the corpus does not cause skew.
The texts are shuffled once, and all three passes over them reuse that shuffle.
"""

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from syncline.llm.batches import (
    Words,
    split_binary,
    flatten_bytes,
    hash_strings,
    lengths_to_offsets,
    mix64,
)
from syncline.llm.columns import pack_columns, unpack_columns, word_count
from syncline.llm.counters import (
    MESSAGE_SCHEMA,
    Butterfly,
    Counters,
    encode_context,
    is_count_at_least_two,
    decode_context,
)
from syncline.llm.joins import DOC_KEY, join_findings, hint_lookup_join, text_hash
from syncline.operators.joins import union_all
from syncline.workspace import stage

_ROLLING_BASE = 0x9E3779B97F4A7C15
_ROW_BYTES = 64
_TYPICAL_WORD_BYTES = 6
_LEADING_SPACE = r"\A[\x20\x09-\x0D]*"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 35,
    part_bytes: int = 6 << 20,
    sketch_depth: int = 2,
    counters_per_window: float = 12.0,
    fan_out: int = 8_192,
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, within or across documents.

    All occurrences are removed, and duplicates are detected on the original input. A word is removed with
    its trailing whitespace; the rest of ``text`` is unchanged. Adds ``n_words`` and ``n_removed``.
    Candidate windows are grouped by a 128-bit BLAKE2 digest of their words.

    ``part_bytes`` is the amount of text a task processes at a time; it needs about 25 times that in memory.
    A task sends at most ``fan_out`` messages. Each of the sketch's ``sketch_depth`` rows has about
    ``counters_per_window`` counters for each window of the corpus. None of these affects the result.

    Null texts stay null, and texts shorter than a window are unchanged. Texts are never split, whatever
    their length. Every row is a document regardless of its id, so duplicate rows count as repeats.
    Empty input gives empty output. Other columns pass through unless they share an output column's name.
    """
    rows = pack_columns(docs)
    row_size = coalesce(octet_length("text"), lit(0)).cast("bigint") + _ROW_BYTES
    doc_stats = stage(
        rows.groupBy("doc_id", text_hash()).agg(
            F.max(row_size).alias("size"), F.count("*").alias("copies")
        )
    )
    is_duplicate = col("copies") > 1
    total_bytes, n_duplicates = doc_stats.agg(
        F.sum("size"), count_if(is_duplicate)
    ).first()
    n_parts = math.ceil((total_bytes or 1) / part_bytes)
    sketch_width = math.ceil(
        (total_bytes or 1) / _TYPICAL_WORD_BYTES * counters_per_window
    )
    steps = _Steps(window_words, n_parts, sketch_depth, sketch_width, fan_out)
    deduped = (
        _dedup_with_representatives(rows, doc_stats.filter(is_duplicate), steps)
        if n_duplicates
        else _dedup_by_partition(rows, steps)
    )
    return unpack_columns(deduped, docs, "n_words", "n_removed")


def _dedup_with_representatives(
    rows: DataFrame, duplicate_keys: DataFrame, steps: "_Steps"
) -> DataFrame:
    """Deduplicate passages using one representative for each group of rows with the same id and text.

    Such rows would all hash to one partition and skew it. The representative is only needed to find
    matches in other documents, since every window of a duplicate row is already known to be repeated.
    """
    duplicate_keys = hint_lookup_join(duplicate_keys.select(*DOC_KEY))
    duplicate_rows, unique_rows = (
        join_findings(rows, duplicate_keys, how) for how in ("left_semi", "left_anti")
    )
    representatives = duplicate_rows.dropDuplicates(["doc_id", "text"]).withColumn(
        "is_stand_in", lit(True)
    )
    deduped = (
        _dedup_by_partition(union_all(unique_rows, representatives), steps)
        .filter(col("is_stand_in").isNull())
        .drop("is_stand_in")
    )

    has_window = col("n_words") >= steps.window_words
    column_updates = {
        "text": when(has_window, regexp_extract("text", _LEADING_SPACE, 0)).otherwise(
            col("text")
        ),
        "n_removed": when(has_window, col("n_words")).otherwise(0),
    }
    return deduped.unionByName(
        duplicate_rows.withColumn("n_words", word_count(col("text"))).withColumns(
            column_updates
        )
    )


def _dedup_by_partition(rows: DataFrame, steps: "_Steps") -> DataFrame:
    part_id = pmod(xxhash64("doc_id", "text"), lit(steps.n_parts)).cast("int")
    parts = rows.withColumn("part", part_id).groupBy("part")
    schema = StructType(
        [*rows.schema, *StructType.fromDDL("n_words bigint, n_removed bigint")]
    )

    # Wrap the method: Spark inspects the function signature and would count ``self`` as an argument.
    def build_sketch(part: pa.Table) -> pa.Table:
        return steps.sketch(part)

    estimates = steps.sketch_routes.add_up(
        parts.applyInArrow(build_sketch, MESSAGE_SCHEMA)
    ).groupBy("receiver")
    candidates = parts.cogroup(estimates).applyInArrow(
        lambda part, messages: steps.count_suspects(part, messages), MESSAGE_SCHEMA
    )
    exact_counts = steps.digest_routes.add_up(candidates).groupBy("receiver")
    return parts.cogroup(exact_counts).applyInArrow(
        lambda part, messages: steps.cut(part, messages), schema
    )


@dataclass(frozen=True)
class _Steps:
    window_words: int
    n_parts: int
    depth: int
    width: int
    fan_out: int

    @property
    def sketch_routes(self) -> Butterfly:
        return Butterfly.joining(
            self.n_parts, self.fan_out, self.depth * self.width - 1
        )

    @property
    def digest_routes(self) -> Butterfly:
        return Butterfly.joining(self.n_parts, self.fan_out)

    def sketch(self, part: pa.Table) -> pa.Table:
        hashes = self._windows(Words.of(_in_order(part)["text"].combine_chunks()))[1]
        return self.sketch_routes.send(
            part["part"][0].as_py(), Counters.add_up(self._cells(hashes))[0]
        )

    def count_suspects(self, part: pa.Table, estimates: pa.Table) -> pa.Table:
        words = Words.of(_in_order(part)["text"].combine_chunks())
        part_id = part["part"][0].as_py()
        starts, hashes = self._windows(words)
        counter_idx = Counters.add_up(self._cells(hashes))[1].reshape(
            self.depth, len(starts)
        )
        candidates = starts[is_count_at_least_two(estimates)[counter_idx].all(axis=0)]
        counters, counter_idx = Counters.add_up(self._digests(words, candidates))
        return pa.concat_tables(
            [
                self.digest_routes.send(part_id, counters),
                encode_context(part_id, np.stack([candidates, counter_idx])),
            ]
        )

    def cut(self, part: pa.Table, exact_counts: pa.Table) -> pa.Table:
        part = _in_order(part).drop_columns("part")
        texts = part["text"].combine_chunks()
        candidates, counter_idx = decode_context(exact_counts).astype(np.intp)
        words = Words.of(texts)
        starts = candidates[is_count_at_least_two(exact_counts)[counter_idx]]
        start_counts, end_counts = (
            np.bincount(idx, minlength=len(words) + 1)
            for idx in (starts, starts + self.window_words)
        )
        remove_mask = np.cumsum(start_counts - end_counts)[:-1] > 0
        deduped_texts = pc.if_else(
            texts.is_valid(), _remove_words(words, remove_mask).view(pa.string()), None
        )
        return (
            part.set_column(part.schema.get_field_index("text"), "text", deduped_texts)
            .append_column("n_words", pa.array(np.diff(words.word_offsets)))
            .append_column(
                "n_removed",
                pa.array(np.diff(lengths_to_offsets(remove_mask)[words.word_offsets])),
            )
        )

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and rolling hash of each window."""
        starts = np.flatnonzero(
            np.arange(len(words)) + self.window_words
            <= words.per_word(words.word_offsets[1:])
        )
        prefix_sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            hash_strings(words.values()) * _powers(_ROLLING_BASE, len(words)),
            out=prefix_sums[1:],
        )
        inverse_powers = _powers(pow(_ROLLING_BASE, -1, 1 << 64), len(words))[starts]
        return starts, mix64(
            (prefix_sums[starts + self.window_words] - prefix_sums[starts])
            * inverse_powers
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Return the flat sketch indices of the windows' counters, in row-major order."""
        rows = [
            mix64(hashes + row) % self.width + row * self.width
            for row in range(self.depth)
        ]
        return np.concatenate(rows)[None]

    def _digests(self, words: Words, starts: np.ndarray) -> np.ndarray:
        joined_words, offsets = flatten_bytes(
            pc.binary_join_element_wise(words.values(), b"", b" ")
        )
        text = memoryview(joined_words)
        digests = bytearray()
        for start, end in zip(
            offsets[starts].data, offsets[starts + self.window_words].data
        ):
            digests += hashlib.blake2b(text[start:end], digest_size=16).digest()
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def _in_order(part: pa.Table) -> pa.Table:
    """Sort a partition by text so that word indices are deterministic across passes and retries."""
    return part.sort_by("text")


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _remove_words(words: Words, remove_mask: np.ndarray) -> pa.Array:
    """Return the texts with the masked words and their trailing whitespace removed."""
    ends = np.minimum(
        np.append(words.starts[1:], len(words.data)),
        words.per_word(words.byte_offsets[1:]),
    )
    bounds = np.concatenate(
        [
            [0],
            np.column_stack([words.starts, ends])[remove_mask].ravel(),
            [len(words.data)],
        ]
    )
    keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
    bytes_removed_before = lengths_to_offsets((ends - words.starts) * remove_mask)[
        words.word_offsets
    ]
    return split_binary(
        words.data[keep_mask], words.byte_offsets - bytes_removed_before
    )
