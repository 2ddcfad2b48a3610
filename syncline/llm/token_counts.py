"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately would change the tokens at their boundaries, so the counts would not add up
to what a model sees. Instead, each token's character span is interval-joined to the section spans.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    struct,
    substring_index,
    when,
    zip_with,
)

from syncline.llm.batches import lengths_to_offsets, run_offsets, slice_by_bytes
from syncline.llm.columns import sanitized_text, unique_column_name
from syncline.llm.tokenization import SpanEncoder, Vocabulary

ALLOCATION_RULES = ("most_overlap", "first", "last")

_SECTIONS_TYPE = "array<struct<name:string,start:bigint,end:bigint>>"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: Vocabulary,
    rule: str = "most_overlap",
) -> DataFrame:
    """Add ``n_tokens``, ``n_unassigned`` and ``sections``, with ``n_tokens`` and ``n_crossing`` per section.

    ``sections`` is an array of ``(name, start, end)`` with zero-based, end-exclusive code point offsets. Each
    token is assigned to exactly one overlapping section, or is unassigned if there is none. ``rule`` selects
    the section with the ``most_overlap`` in characters, the one that starts ``first``, or the one that
    starts ``last``; ties go to the one listed first. ``n_crossing`` is the number of a section's
    tokens that cross its boundaries.

    Null texts and null section arrays are treated as empty. A section is clipped to the text, and is empty if
    either bound is null. Sections may overlap or be unsorted. Texts are never truncated. Rows are processed
    independently, so ids and duplicate rows do not matter. Empty input gives empty output. Other
    columns pass through unless they share an output column's name.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {ALLOCATION_RULES}, not {rule!r}")

    @arrow_udf(
        "n_tokens bigint, counts array<struct<n_tokens:bigint,n_crossing:bigint>>"
    )
    def count_tokens_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encode = vocabulary.span_encoder()
        for texts, spans in batches:
            yield pa.concat_arrays(
                [
                    _count_section_tokens(texts[rows], spans[rows], encode, rule)
                    for rows in slice_by_bytes(texts)
                ]
            )

    def with_counts(section: Column, counts: Column) -> Column:
        section_fields = (
            section[name].alias(name) for name in ("name", "start", "end")
        )
        return struct(
            *section_fields,
            *(counts[name].alias(name) for name in ("n_tokens", "n_crossing")),
        )

    input_sections = coalesce(sections.cast(_SECTIONS_TYPE), array())
    temp_col = unique_column_name(docs, "attributed")
    total = col(temp_col)["n_tokens"]
    counts = col(temp_col)["counts"]
    output_columns = {
        "n_tokens": total,
        "n_unassigned": aggregate(counts, total, lambda acc, x: acc - x["n_tokens"]),
        "sections": zip_with(input_sections, counts, with_counts),
    }
    counted_docs = docs.withColumn(
        temp_col,
        count_tokens_udf.asNondeterministic()(sanitized_text(), input_sections),
    )
    return counted_docs.withColumns(output_columns).drop(temp_col)


def join_fields(
    fields: Mapping[str, Column], separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Concatenate named fields, treating nulls as empty, and return the text and one section per field."""
    values = {name: coalesce(value, lit("")) for name, value in fields.items()}
    sections, start = [], lit(0)
    for name, value in values.items():
        sections.append(_make_section(name, start, start + length(value)))
        start = start + length(value) + len(separator)
    return concat_ws(separator, *values.values()), array(*sections)


def prose_sections(text: Column) -> Column:
    """Return sections for a text's first sentence, body and last line (where footers appear)."""
    text = coalesce(text, lit(""))
    lead_end = length(regexp_extract(text, r"(?s)\A.*?(?:[.!?]\s|\n|\z)", 0))
    body_end = length(text) - when(
        text.contains("\n"), length(substring_index(text, "\n", -1))
    ).otherwise(0)
    return array(
        _make_section("lead", lit(0), lead_end),
        _make_section("body", lead_end, body_end),
        _make_section("last_line", body_end, length(text)),
    )


def _make_section(name: str, start: Column, end: Column) -> Column:
    return struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _count_section_tokens(
    texts: pa.Array, sections: pa.Array, encode: SpanEncoder, rule: str
) -> pa.Array:
    """Count tokens per text and section, using batch-wide offsets so that one interval join covers all texts."""
    lengths = pc.utf8_length(texts).to_numpy()
    text_offsets = lengths_to_offsets(lengths)[:-1]
    spans = [encode(text) for text in texts.to_pylist()]
    n_tokens = np.array([len(starts) for starts, _ in spans], np.int64)
    token_bounds = [
        np.concatenate(bounds) + np.repeat(text_offsets, n_tokens)
        for bounds in zip(*spans)
    ]

    n_sections = pc.list_value_length(sections).to_numpy()
    section_bounds = [
        np.clip(
            pc.struct_field(sections.flatten(), name).fill_null(fill_value),
            0,
            np.repeat(lengths, n_sections),
        )
        + np.repeat(text_offsets, n_sections)
        for name, fill_value in (("start", np.iinfo(np.int32).max), ("end", 0))
    ]
    counts = pa.StructArray.from_arrays(
        _allocate_tokens(*token_bounds, *section_bounds, rule),
        ["n_tokens", "n_crossing"],
    )
    counts_per_text = pa.ListArray.from_arrays(
        lengths_to_offsets(n_sections).astype(np.int32), counts
    )
    return pa.StructArray.from_arrays(
        [n_tokens, counts_per_text], ["n_tokens", "counts"]
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> list[np.ndarray]:
    """Return the number of tokens assigned to each section, and how many of them cross its boundaries."""
    first_token = np.searchsorted(token_ends, starts, "right")
    end_token = np.searchsorted(token_starts, ends, "left")
    n_overlapping = np.where(ends > starts, end_token - first_token, 0)
    section_idx = np.repeat(np.arange(len(starts)), n_overlapping)
    token_idx = np.arange(len(section_idx)) + np.repeat(
        first_token - lengths_to_offsets(n_overlapping)[:-1], n_overlapping
    )
    chars_outside = np.maximum(
        starts[section_idx] - token_starts[token_idx], 0
    ) + np.maximum(token_ends[token_idx] - ends[section_idx], 0)

    is_assigned = np.bincount(token_idx)[token_idx] == 1
    ambiguous = np.flatnonzero(~is_assigned)
    candidate_starts = starts[section_idx[ambiguous]]
    sort_key = {
        "most_overlap": chars_outside[ambiguous],
        "first": candidate_starts,
        "last": -candidate_starts,
    }[rule]
    ranked = ambiguous[np.lexsort((sort_key, token_idx[ambiguous]))]
    is_assigned[ranked[run_offsets(token_idx[ranked])[:-1]]] = True
    return [
        np.bincount(section_idx[mask], minlength=len(starts))
        for mask in (is_assigned, is_assigned & (chars_outside > 0))
    ]
