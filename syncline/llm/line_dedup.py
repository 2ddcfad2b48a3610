"""Removing repeated runs of lines, found by content-defined chunking. It uses built-in functions only.

A rolling hash runs over the hashes of a text's lines, and a chunk ends wherever that hash is lower than
at the lines around it. A boundary thus depends on a few neighbouring lines and not on their position,
so a block that documents share is cut alike wherever it stands. Where no hash is lowest, as among equal
lines, a chunk ends at a fixed length.

Chunks are first counted by hash. Only those whose hash recurs are fetched again and compared by their bytes.
The ends of a shared block fall into chunks with other lines, so short *flanks*, which slide outwards from
the recurring chunks, are compared along with them.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from syncline.llm.columns import (
    WORD_PATTERN,
    pack_columns,
    let,
    unpack_columns,
    inclusive_range,
)
from syncline.llm.joins import (
    DOC_KEY,
    doc_sort_key,
    join_findings,
    hint_lookup_join,
    stage_salted,
    text_hash,
)
from syncline.workspace import stage, staged_result

_SPANS_TYPE = "array<struct<first_line:int,end_line:int>>"
# The longest chunk, and the reach of the flanks, as a multiple of the least number of lines.
_MAX_CHUNK_FACTOR = 4


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    rolling_lines: int = 2,
    min_lines: int = 2,
    keep_first: bool = True
) -> DataFrame:
    """Remove from ``text`` every chunk of lines that stands, byte for byte, somewhere else in the corpus.

    Lines end at ``\\n``. The rolling hash covers ``rolling_lines``. Chunks average ``2 * min_lines - 1``
    lines and flanks have ``min_lines + 1``; both count only if ``min_lines`` of them have a word. With
    ``keep_first``, each stays at its first place in the document with the least id. Adds ``n_lines``,
    ``n_removed_lines`` and ``removed_chunks``, the input's line ranges from zero with exclusive ends.

    A null text stays null and has no lines; an empty or one-line text stays whole. Texts of any length
    are read whole. Null ids sort last, and equal ids by the hash of their text. Rows equal in id and text
    are one document, and each gets its result. An empty table gives an empty one. Other columns are
    passed on, unless named like a result.
    """
    removals = _find_duplicate_spans(
        docs.select("doc_id", "text"), rolling_lines, min_lines, keep_first
    )
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    lines = split("text", "\n")
    rows = join_findings(
        pack_columns(docs), hint_lookup_join(removals, size("spans")), "left"
    ).select(
        "others",
        when(col("spans").isNull(), col("text"))
        .otherwise(_remove_spans(lines, spans))
        .alias("text"),
        coalesce(array_size(lines), lit(0)).cast("bigint").alias("n_lines"),
        aggregate(
            spans, lit(0).cast("bigint"), lambda n, span: n + _span_length(span)
        ).alias("n_removed_lines"),
        spans.alias("removed_chunks"),
    )
    return unpack_columns(rows, docs, "n_lines", "n_removed_lines", "removed_chunks")


def chunk_spans(lines: Column, rolling_lines: int = 2, min_lines: int = 2) -> Column:
    """Cut an array of lines into ``(first_line, end_line)`` chunks, each of ``min_lines`` or more if it can."""
    neighbours = [step for step in range(1 - min_lines, min_lines) if step]

    def cuts(rolling: Column) -> Column:
        def is_lowest(end: Column) -> Column:
            return reduce(
                operator.and_,
                (rolling[end - 1] < rolling[end - 1 + by] for by in neighbours),
                lit(True),
            )

        return F.filter(
            inclusive_range(min_lines, size(rolling) - min_lines), is_lowest
        )

    def between(ends: Column) -> Column:
        return arrays_zip(array_prepend(ends, 0), array_append(ends, size(lines))).cast(
            _SPANS_TYPE
        )

    def shortened(span: Column) -> Column:
        longest = _MAX_CHUNK_FACTOR * min_lines
        end = span["end_line"]
        starts = sequence(span["first_line"], end - 1, lit(longest))
        return transform(
            starts, lambda start: _make_span(start, least(start + longest, end))
        )

    rolling = let(
        transform(lines, lambda line: xxhash64(line)),
        lambda hashes: _rolling_hash(hashes, rolling_lines),
    )
    return flatten(transform(let(let(rolling, cuts), between), shortened))


def _rolling_hash(hashes: Column, rolling_lines: int) -> Column:
    """A cyclic polynomial hash of each line and the lines before it."""

    def rotated(at: Column, back: int) -> Column:
        value = coalesce(get(hashes, at - back), lit(0))
        return shiftleft(value, back).bitwiseOR(shiftrightunsigned(value, 64 - back))

    def rolled(own: Column, at: Column) -> Column:
        return reduce(
            lambda value, back: value.bitwiseXOR(rotated(at, back)),
            range(1, rolling_lines),
            own,
        )

    return transform(hashes, rolled)


@staged_result
def _find_duplicate_spans(
    texts: DataFrame, rolling_lines: int, min_lines: int, keep_first: bool
) -> DataFrame:
    """The ``spans`` to remove from each document that has any."""

    def worded(lines: Column, spans: Column) -> Column:
        def is_long_enough(span: Column) -> Column:
            return (
                size(
                    F.filter(
                        _slice_lines(lines, span), lambda line: line.rlike(WORD_PATTERN)
                    )
                )
                >= min_lines
            )

        return F.filter(spans, is_long_enough)

    def hashed_chunks(lines: Column) -> Column:
        spans = worded(lines, chunk_spans(lines, rolling_lines, min_lines))
        return transform(
            spans,
            lambda span: _make_chunk(span, _chunk_hash(_slice_lines(lines, span))),
        )

    def spelled_chunks(lines: Column) -> Column:
        spans = concat(
            "spans", worded(lines, _boundary_windows(lines, col("spans"), min_lines))
        )
        return transform(
            spans,
            lambda span: _make_chunk(span, _chunk_bytes(_slice_lines(lines, span))),
        )

    hashed = stage_salted(
        texts.select("doc_id", text_hash(), "text").select(
            *DOC_KEY, _explode_lines(hashed_chunks)
        )
    )
    suspects = hint_lookup_join(
        stage(_spans_by_document(_filter_duplicate_chunks(hashed))), size("spans")
    )
    fetched = join_findings(texts, suspects, "inner").select(
        "doc_id", text_hash(), "text", "spans"
    )
    repeated = _filter_duplicate_chunks(
        stage_salted(fetched.select(*DOC_KEY, _explode_lines(spelled_chunks)))
    )
    removals = _spans_by_document(
        repeated.filter(~col("is_first")) if keep_first else repeated
    )
    return removals.withColumn("spans", let(col("spans"), _merge_overlapping_spans))


def _boundary_windows(lines: Column, chunks: Column, min_lines: int) -> Column:
    """The runs of ``min_lines + 1`` lines that have a line outside these chunks, but within reach of one."""
    reach = _MAX_CHUNK_FACTOR * min_lines
    last_start = size(lines) - min_lines - 1

    def starts_over(first: Column, end: Column) -> Column:
        return inclusive_range(
            greatest(first - min_lines, lit(0)),
            when(first < end, least(end - 1, last_start)),
        )

    def starts_in(gap: Column, gap_no: Column) -> Column:
        first, end = gap["first_line"], gap["end_line"]
        after_chunk = starts_over(first, when(gap_no > 0, least(first + reach, end)))
        before_chunk = starts_over(
            greatest(end - reach, first), when(gap_no < size(chunks), end)
        )
        return array_union(after_chunk, before_chunk)

    starts = flatten(transform(_gaps(lines, chunks), starts_in))
    return transform(starts, lambda start: _make_span(start, start + min_lines + 1))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Join the overlapping ones among sorted spans, whose ends never fall."""

    def overlaps_next(place: Column) -> Column:
        return (
            get(spans, place)["end_line"] > get(spans, place + 1)["first_line"]
        ).eqNullSafe(True)

    firsts = F.filter(spans["first_line"], lambda _, place: ~overlaps_next(place - 1))
    return arrays_zip(
        firsts, F.filter(spans["end_line"], lambda _, place: ~overlaps_next(place))
    ).cast(_SPANS_TYPE)


def _filter_duplicate_chunks(salted: DataFrame) -> DataFrame:
    """The chunks whose ``content`` stands in more than one place, marked ``is_first`` in the earliest."""
    place = doc_sort_key("span")
    groups = (
        salted.groupBy("content")
        .agg(
            F.min(place).alias("first"),
            F.max(place).alias("last"),
            collect_set("salt").alias("salts"),
        )
        .filter(col("first") != col("last"))
        .select("content", "first", explode("salts").alias("salt"))
    )
    is_first = (place == col("first")).alias("is_first")
    return salted.join(groups, ["content", "salt"]).select(*DOC_KEY, "span", is_first)


def _spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(*DOC_KEY).agg(sort_array(collect_set("span")).alias("spans"))


def _explode_lines(chunks_of: Callable[[Column], Column]) -> Column:
    return inline(let(split("text", "\n"), chunks_of))


def _make_span(first: Column, end: Column) -> Column:
    return struct(first.alias("first_line"), end.alias("end_line"))


def _make_chunk(span: Column, content: Column) -> Column:
    return struct(span.alias("span"), content.alias("content"))


def _chunk_hash(lines: Column) -> Column:
    return xxhash64(lines)


def _chunk_bytes(lines: Column) -> Column:
    return array_join(lines, "\n").cast("binary")


def _span_length(span: Column) -> Column:
    return span["end_line"] - span["first_line"]


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["first_line"] + 1, _span_length(span))


def _gaps(lines: Column, spans: Column) -> Column:
    """What lies before, between and after sorted spans, empty or not."""
    gaps = arrays_zip(
        array_prepend(spans["end_line"], 0),
        array_append(spans["first_line"], size(lines)),
    )
    return gaps.cast(_SPANS_TYPE)


def _remove_spans(all_lines: Column, spans: Column) -> Column:
    def kept(lines: Column) -> Column:
        return flatten(
            transform(_gaps(lines, spans), lambda gap: _slice_lines(lines, gap))
        )

    return array_join(let(all_lines, kept), "\n")
