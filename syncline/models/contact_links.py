"""Record linkage from manually entered target contacts to source contacts, trained on already linked replicas.

Contacts are blocked on equal values for combinations of fields. Within each block, a target contact's
candidates are the two adjacent source contacts in profile sort order (sorted neighbourhood). A common
last name therefore yields two candidates just like a rare one, and no all-pairs comparison is needed.
A logistic regression then scores each candidate pair on the agreement levels of the six match fields.
"""

from itertools import combinations
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    flatten,
    least,
    levenshtein,
    lit,
    lower,
    posexplode,
    regexp_replace,
    struct,
    to_json,
    transform,
    trim,
    try_divide,
    when,
    zip_with,
)

from syncline.functions.json_values import null_if_empty, text_of, with_objects
from syncline.models.regression import fit_regression, probability
from syncline.operators.joins import get_last_per_key, skew_join, union_all
from syncline.operators.timelines import Timeline, running_count
from syncline.workspace import stage

MATCH_FIELDS = ("firstname", "lastname", "email", "phone", "mobile", "birthday")

_PHONE_FIELDS = ("phone", "mobile")
_FIELD_COMBINATIONS = [
    names
    for size in (1, 2, len(MATCH_FIELDS))
    for names in combinations(MATCH_FIELDS, size)
]
_FIELD_COMBINATIONS += [
    ("firstname", "lastname", extra_field) for extra_field in MATCH_FIELDS[2:]
]

# Field agreement levels. None of them applies when the value is missing on either side.
_EQUAL, _SIMILAR, _DIFFERENT = _LEVELS = (1, 2, 3)
_MAX_EDIT_DISTANCE = 2

_PRIOR_STRENGTH = 1.0


class Contacts(NamedTuple):
    """``targets`` has a ``label`` where the link is known; ``candidates`` holds the target-source candidate pairs."""

    targets: DataFrame
    candidates: DataFrame


def get_latest_source_contacts(journal: DataFrame) -> DataFrame:
    """Return ``source_id``, ``seq`` and ``profile`` for the latest parseable version of each contact."""
    updates = with_objects(journal.filter(~col("is_deleted")), record="record_json")
    versions = updates.filter(col("record").isNotNull())
    profiles = versions.select(
        col("record_id").alias("source_id"),
        "seq",
        _build_profile("record").alias("profile"),
    )
    return get_last_per_key(profiles, ["source_id"], ["seq"], ["profile"])


def prepare_contacts(
    sources: DataFrame, target_records: DataFrame, key_field: str, hold_out_every: int
) -> Contacts:
    """Label target contacts by their key field, assign a holdout set and generate candidate pairs.

    Contacts whose key field references an unknown source contact are excluded.
    """
    sources = stage(sources)
    target_profiles = with_objects(target_records, stored="record_json").select(
        "record_no",
        "record_id",
        null_if_empty(text_of("stored", key_field)).alias("label"),
        _build_profile("stored").alias("profile"),
    )
    joined = skew_join(
        target_profiles,
        sources.select(col("source_id").alias("label"), "seq"),
        ["label"],
    )
    is_held_out = col("label").isNotNull() & (col("record_no") % hold_out_every == 0)
    valid_targets = joined.filter(col("label").isNull() | col("seq").isNotNull())
    targets = stage(valid_targets.withColumn("is_held_out", is_held_out).drop("seq"))
    return Contacts(targets, stage(_build_candidate_pairs(sources, targets)))


def train_link_model(candidates: DataFrame) -> LogisticRegressionModel:
    """Train on the labelled candidates outside the holdout set, aggregated by agreement pattern.

    Two synthetic pairs, one agreeing on every field and one on none, keep the fit well defined
    when the labels contain only one class.
    """
    training_pairs = candidates.filter(col("label").isNotNull() & ~col("is_held_out"))
    pattern_counts = training_pairs.groupBy(
        "agreement", (col("label") == col("source_id")).alias("is_match")
    ).count()
    is_match = col("id") == 0
    synthetic_pairs = candidates.sparkSession.range(0, 2, 1, 1).select(
        array_repeat(when(is_match, _EQUAL).otherwise(_DIFFERENT), len(MATCH_FIELDS)),
        is_match,
        lit(1),
    )
    examples = pattern_counts.union(synthetic_pairs).select(
        _feature_vector().alias("features"), col("is_match").alias("label"), "count"
    )
    return fit_regression(examples, _PRIOR_STRENGTH)


def propose_links(
    candidates: DataFrame, model: LogisticRegressionModel, threshold: float
) -> DataFrame:
    """Return ``record_no, source_id, score`` for each target's best candidate that meets the threshold.

    Falls back to the unique exact name match, if there is one.
    """
    scored = model.transform(
        candidates.withColumn("features", _feature_vector())
    ).withColumn("score", probability())
    eligible = scored.filter((col("score") >= threshold) | col("is_only_namesake"))
    best_matches = get_last_per_key(
        eligible, ["record_no"], ["score", "is_only_namesake", "source_id"]
    )
    return best_matches.select("record_no", "source_id", "score")


def held_out_accuracy(contacts: Contacts, proposals: DataFrame) -> DataFrame:
    """Return one row comparing the model's holdout accuracy with a unique exact name match baseline."""
    name_matches = contacts.candidates.filter("is_only_namesake").select(
        "record_no", col("source_id").alias("namesake")
    )
    held_out = contacts.targets.filter("is_held_out").join(
        proposals, "record_no", "left"
    )
    return held_out.join(name_matches, "record_no", "left").agg(
        count("*").alias("held_out"),
        try_divide(count_if(col("source_id") == col("label")), count("*")).alias(
            "model_accuracy"
        ),
        try_divide(count_if(col("namesake") == col("label")), count("*")).alias(
            "equal_names_accuracy"
        ),
    )


def _build_profile(record_col: str) -> Column:
    """Build a struct of the normalized match fields and the raw first and last name."""

    def normalize_field(name: str) -> Column:
        text = text_of(record_col, name)
        return null_if_empty(
            regexp_replace(text, "[^0-9]", "")
            if name in _PHONE_FIELDS
            else lower(trim(text))
        )

    raw_name = to_json(
        array(text_of(record_col, "firstname"), text_of(record_col, "lastname"))
    )
    return struct(
        *(normalize_field(name).alias(name) for name in MATCH_FIELDS),
        raw_name.alias("written_name"),
    )


def _blocking_keys(contacts: DataFrame, *columns: str) -> DataFrame:
    """Emit a hashed blocking key for each fully populated field combination. Combination 0 is the raw name."""
    hash_exprs = (
        f"if({' and '.join(f'profile.{name} is not null' for name in names)},"
        f" xxhash64({', '.join(f'profile.{name}' for name in names)}), null)"
        for names in [("written_name",), *_FIELD_COMBINATIONS]
    )
    keys = contacts.select(
        *columns, posexplode(array(*map(expr, hash_exprs))).alias("combination", "key")
    )
    return keys.filter(col("key").isNotNull())


def _find_neighbours(sources: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``record_no, seq, is_only_namesake`` for the sources adjacent to each target within its blocks.

    Blocks are sorted by profile rank, which is more compact than the profile itself.
    """
    contacts = union_all(
        sources.select("seq", "profile"), targets.select("record_no", "profile")
    )
    ranked = Timeline.of(contacts, [], ["profile", "record_no", "seq"]).with_running(
        rank=running_count()
    )
    keys = _blocking_keys(stage(ranked.rows), "seq", "record_no", "rank")
    block_cols = ["combination", "key"]

    block_sizes = keys.groupBy(*block_cols).agg(
        count("seq").alias("holders"), count("record_no").alias("seekers")
    )
    block_members = skew_join(
        keys, block_sizes.filter(least("holders", "seekers") > 0), block_cols, "inner"
    )
    is_source = col("seq").isNotNull()
    position = col("place")
    indexed = stage(
        Timeline.staged(block_members, block_cols, ["rank"])
        .with_running(place=running_count(is_source))
        .rows
    )
    target_probes = (
        indexed.filter(~is_source)
        .drop("seq")
        .withColumn("place", explode(array(position, position + 1)))
    )
    neighbours = skew_join(
        target_probes,
        indexed.filter(is_source).select(*block_cols, "place", "seq"),
        [*block_cols, "place"],
        "inner",
    )
    is_unique_name_match = bool_or((col("combination") == 0) & (col("holders") == 1))
    return neighbours.groupBy("record_no", "seq").agg(
        is_unique_name_match.alias("is_only_namesake")
    )


def _build_candidate_pairs(sources: DataFrame, targets: DataFrame) -> DataFrame:
    pairs = _find_neighbours(sources, targets)
    paired_profiles = skew_join(
        pairs.join(targets, "record_no"),
        sources.withColumnRenamed("profile", "other"),
        ["seq"],
        "inner",
    )

    def compare_values(target_value: Column, source_value: Column) -> Column:
        edit_distance = levenshtein(target_value, source_value, _MAX_EDIT_DISTANCE)
        return (
            when(target_value == source_value, _EQUAL)
            .when(edit_distance >= 0, _SIMILAR)
            .when(target_value != source_value, _DIFFERENT)
            .otherwise(0)
        )

    field_arrays = (
        array(*(f"{side}.{name}" for name in MATCH_FIELDS))
        for side in ("profile", "other")
    )
    agreement = zip_with(*field_arrays, compare_values).alias("agreement")
    return paired_profiles.select(
        "record_no", "label", "is_held_out", "source_id", "is_only_namesake", agreement
    )


def _feature_vector() -> Column:
    one_hot = transform(
        "agreement",
        lambda level: array(
            *((level == category).cast("double") for category in _LEVELS)
        ),
    )
    return array_to_vector(flatten(one_hot))
