"""Mixing sources to target weights by upsampling or downsampling their documents."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from syncline.llm.columns import unique_column_name, inclusive_range, word_count
from syncline.llm.joins import hint_lookup_join, salt
from syncline.operators.timelines import Timeline, running_count
from syncline.workspace import stage, staged_result

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Assign weights by source name, defaulting to ``others``. A None key matches the null source."""
    if min([others, *weights.values()]) < 0:
        raise ValueError("weights cannot be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(others))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        sort_cols = {
            "lacks_name": col("source").isNull(),
            "name": coalesce("source", lit("")),
        }
        ranked = (
            Timeline.of(sources.withColumns(sort_cols), [], list(sort_cols))
            .with_running(rank=running_count())
            .rows
        )
        weight = lit([float(w) for w in weights])[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    budget: float | None = None,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document. Adds ``size``, ``source_size``, ``target`` and ``copies``.

    ``size`` defaults to a document's word count; pass a token count to mix by tokens. ``budget`` defaults to
    the total corpus size and is allocated to sources by weight. Each target is capped at ``max_rate`` times
    its source's size, and the excess is redistributed. A source's sampling rate is its target divided by its
    size. Each document gets ``floor(rate)`` copies, plus one more with probability equal to the fractional
    part. The draw is a hash of ``seed``, id and text, so it is deterministic across reruns and retries.

    Null or empty text has size 0, and a source with only such texts gets no copies. A null source is treated
    as its own source. Long texts are never split or truncated. Null ids are allowed. Duplicate rows are
    counted separately and get the same draw. Empty input produces an empty result. Other columns are passed
    through unless their names collide with an output column.
    """
    planned, allocation_col, result_cols = _build_mix_plan(
        docs, weighting, size, budget, max_rate, seed
    )
    return planned.withColumns(result_cols).drop(allocation_col)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    size: Column | None = None,
    budget: float | None = None,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_mix`` specifies."""
    planned, allocation_col, result_cols = _build_mix_plan(
        docs, weighting, size, budget, max_rate, seed
    )
    return planned.withColumn(
        allocation_col, explode(inclusive_range(1, result_cols["copies"]))
    ).drop(allocation_col)


def _build_mix_plan(
    docs: DataFrame,
    weighting: Weighting,
    size: Column | None,
    budget: float | None,
    max_rate: float,
    seed: int,
) -> tuple[DataFrame, str, dict[str, Column]]:
    """Return the documents joined to their source's allocation struct, its column name, and the result columns."""
    size = (
        word_count(col("text"))
        if size is None
        else coalesce(size.cast("bigint"), lit(0))
    )
    doc_salt = salt(docs, "doc_id", "text")
    allocation_col = unique_column_name(docs, "share")
    allocations = _compute_source_targets(
        docs.select("source", size.alias("size"), doc_salt.alias("salt")),
        weighting,
        budget,
        max_rate,
    )
    allocations = hint_lookup_join(
        allocations, 1 + coalesce(octet_length("source"), lit(0)) / 64
    )

    allocation = col(allocation_col)
    join_condition = col("source").eqNullSafe(allocation["source"]) & (
        doc_salt == allocation["salt"]
    )
    uniform_draw = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    base_copies = floor(allocation["rate"])
    copies = (
        base_copies + (uniform_draw < allocation["rate"] - base_copies).cast("int")
    ).cast("int")
    result_cols = {
        "size": size,
        "source_size": allocation["source_size"],
        "target": allocation["target"],
        "copies": copies,
    }
    return (
        docs.join(
            allocations.select(struct("*").alias(allocation_col)), join_condition
        ),
        allocation_col,
        result_cols,
    )


@staged_result
def _compute_source_targets(
    sizes: DataFrame, weighting: Weighting, budget: float | None, max_rate: float
) -> DataFrame:
    """Compute each source's size, target and sampling rate, with one row per distinct (source, salt) pair."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), collect_set("salt").alias("salts")
    )
    sources = stage(weighting(stage(totals)))
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    weight = col("weight")
    source_size = col("source_size")
    cap = source_size * float(max_rate)
    target_per_weight = _solve_target_per_weight(
        sources.filter(weight > 0), cap, budget
    )
    target = when(weight > 0, least(weight * target_per_weight, cap)).otherwise(0.0)
    rate = coalesce(try_divide(target, source_size), lit(0.0))
    return sources.select(
        "source",
        source_size,
        target.alias("target"),
        rate.alias("rate"),
        explode("salts").alias("salt"),
    )


def _solve_target_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Use water-filling to find the target per unit weight at which the capped targets sum to ``budget``."""
    target_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * target_per_weight >= cap
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if n_capped == prev_n_capped:
            return target_per_weight
        target_per_weight = max(
            target_per_weight, (budget - (capped_total or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped
