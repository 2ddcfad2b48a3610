"""Finding benchmark items inside documents, by SimHash over item-sized windows. It uses built-in functions only.

1. A window of each item size slides over the texts, and its SimHash votes are updated at each step.
2. Fingerprints are cut into blocks and looked up in a multi-index of the items. Two fingerprints within
   the radius differ by at most ``radius // blocks`` bits in some block, and the index lists every value
   that near to an item's block. So an equi-join finds all of them (Norouzi et al., 2012).
3. Each candidate is verified by the exact weighted similarity of its shingles.

Sliding every size over every text would cost the corpus times the number of sizes. A window can only
pass step 3 if most of its shingles occur somewhere in the benchmark, so the windows slide only over the
stretches where that holds. This loses no match: a shingle of the item weighs at most 1 and any other
exactly 1, so the similarity never exceeds the share of the window's own shingles that the item has.
"""

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    from_json,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    ln,
    lower,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    posexplode,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from syncline.llm.columns import let, inclusive_range
from syncline.llm.joins import DOC_KEY, join_findings, hint_lookup_join, text_hash
from syncline.operators.joins import skew_join
from syncline.workspace import stage, staged_result

# A window or item has ``size`` shingles of ``width`` words.
_SHAPE_COLUMNS = ("width", "size")
_SPAN_KEY = (*DOC_KEY, *_SHAPE_COLUMNS, "first_word")
# The Bloom filter is a table of at most 2 ** 20 words of 64 bits, whatever the benchmark's size.
_FILTER_SLOT_BITS = 20
_DIGITS = 9


@staged_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_distance: int = 17,
    blocks: int = 6,
) -> DataFrame:
    """Pair documents with the ``benchmark`` items (``item_id``, ``text``) that they contain, exactly or nearly.

    Words are lower-cased runs of letters and digits. A window of an item's length matches if its
    fingerprint is within ``max_distance`` bits of the item's and their weighted Jaccard similarity
    reaches ``min_similarity``. A shingle counts as often as it occurs. One of the item weighs
    ``1 / (1 + ln n)`` if n different items have it, so shared instructions count little; any other weighs 1.
    The default radius admits every exact copy, and 99% of the windows at a similarity of just 0.8.

    Returns the best window, the earliest on a tie, per document and item: ``doc_id``, ``text_hash``,
    ``item_id``, ``first_word`` (from zero), ``n_words``, ``distance`` and ``similarity``.

    An item shorter than a shingle, such as "Yes.", is too common to tell a leak, and matches only a text
    that has just its words. A text shorter than an item is one window.
    Null and wordless texts match nothing. Texts of any length are read whole. Null ids are reported as
    null. Repeated rows on either side count once. An empty table on either side gives an empty result.
    Other columns are ignored.
    """
    if not 0 < min_similarity <= 1 or not 2 <= blocks <= 64:
        raise ValueError(
            "min_similarity must lie in (0, 1], and blocks between 2 and 64"
        )
    texts = docs.select("doc_id", "text")
    items = stage(_shingle_benchmark_items(benchmark, shingle_words))
    passages = stage(_build_passages(items))
    promising = _find_candidate_spans(
        _shingle_positions(texts, shingle_words), passages, min_similarity
    )
    stretches = stage(_fingerprint_spans(texts, promising))
    candidates = _find_candidate_windows(stretches, passages, max_distance, blocks)

    window = F.slice("shingles", col("step") + 1, col("size"))
    verified = (
        candidates.join(
            stretches.drop("fingerprints").withColumn("stretch", struct(*_SPAN_KEY)),
            "stretch",
        )
        .join(
            hint_lookup_join(passages.select("passage", "weights"), F.size("weights")),
            "passage",
        )
        .select(*_SPAN_KEY, "passage", "shingles", "weights", inline("near"))
        .withColumn("n_words", least("size", F.size("shingles")) + col("width") - 1)
        .withColumn(
            "similarity", _weighted_jaccard(col("weights"), _value_counts(window))
        )
    )
    best = struct(
        (-col("similarity")).alias("loss"),
        (col("first_word") + col("step")).alias("at"),
        "distance",
    )
    return (
        verified.groupBy(*DOC_KEY, "passage", "n_words")
        .agg(F.min(best).alias("best"))
        .filter(-col("best.loss") >= min_similarity)
        .join(hint_lookup_join(items.select("passage", "item_id")), "passage")
        .select(
            *DOC_KEY,
            "item_id",
            col("best.at").alias("first_word"),
            "n_words",
            "best.distance",
            (-col("best.loss")).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """The rows of ``docs``, unchanged, in which ``find_contamination`` finds nothing."""
    matches = find_contamination(docs, benchmark, **settings)
    return join_findings(docs, hint_lookup_join(matches.select(*DOC_KEY)), "left_anti")


def _shingle_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Each item's shingles. Items with the same words are one ``passage``."""
    words = col("words")
    return (
        benchmark.select("item_id", _extract_words(col("text")).alias("words"))
        .filter(F.size(words) > 0)
        .distinct()
        .withColumn("width", least(F.size(words), lit(shingle_words)))
        .select(
            "item_id",
            unhex(sha2(array_join(words, " "), 256)).alias("passage"),
            "width",
            _shingles(words, col("width")).alias("shingles"),
        )
    )


def _build_passages(items: DataFrame) -> DataFrame:
    """Each passage's shape and fingerprint, and a map from its shingles to their count and weight."""
    distinct = (
        items.drop("item_id")
        .dropDuplicates(["passage"])
        .withColumn("size", F.size("shingles"))
    )
    counted = distinct.select(
        "passage", explode(_value_counts(col("shingles"))).alias("shingle", "count")
    )
    rarity = counted.groupBy("shingle").agg(
        (1 / (1 + ln(F.count("*")))).alias("weight")
    )
    entries = map_from_entries(
        sort_array(collect_list(struct("shingle", struct("count", "weight"))))
    )
    weights = (
        skew_join(counted, rarity, ["shingle"])
        .groupBy("passage")
        .agg(entries.alias("weights"))
    )
    fingerprint = _sliding_simhash(col("shingles"), col("size"))[0]
    return distinct.select(
        "passage", *_SHAPE_COLUMNS, fingerprint.alias("fingerprint")
    ).join(weights, "passage")


def _find_candidate_spans(
    places: DataFrame, passages: DataFrame, min_similarity: float
) -> DataFrame:
    """Ranges of window starts that hold every window with enough shingles from items of its size."""
    shingles = passages.select(
        *_SHAPE_COLUMNS, explode(map_keys("weights")).alias("shingle")
    )
    known = stage(
        shingles.select(*_SHAPE_COLUMNS, xxhash64("shingle").alias("hash")).distinct()
    )
    hits = _apply_bloom_filter(places, known).join(hint_lookup_join(known), "hash")

    # Starts are taken a size at a time. A window from one such lap ends in that lap or the next.
    size = col("size")
    at = col("at")
    lap = col("lap")
    needed = ceil(least(size, "n_shingles") * (min_similarity - 10.0**-_DIGITS))
    return (
        hits.withColumn("lap", explode(array(floor(at / size), floor(at / size) - 1)))
        .filter(lap >= 0)
        .groupBy(*DOC_KEY, "n_shingles", *_SHAPE_COLUMNS, "lap")
        .agg(
            F.count("*").alias("n_hits"),
            greatest(lap * size, F.min(at) - (size - needed))
            .cast("int")
            .alias("first_word"),
            least((lap + 1) * size - 1, F.max(at) - needed + 1)
            .cast("int")
            .alias("last_start"),
        )
        .filter((col("n_hits") >= needed) & (col("first_word") <= col("last_start")))
        .groupBy(*DOC_KEY)
        .agg(
            collect_list(struct(*_SHAPE_COLUMNS, "first_word", "last_start")).alias(
                "ranges"
            )
        )
    )


def _shingle_positions(texts: DataFrame, width: int) -> DataFrame:
    """The hash and position of every shingle. A text with fewer words is one shingle.

    Zipped slices stay in generated code, which lambdas do not.
    """
    worded = texts.select(
        "doc_id", text_hash(), _extract_words(col("text")).alias("words")
    )
    count = greatest(array_size("words") - (width - 1), lit(1))
    names = [f"word_{place}" for place in range(width)]
    zipped = arrays_zip(
        *(
            F.slice("words", place + 1, count).alias(name)
            for place, name in enumerate(names)
        )
    )
    shingle = concat_ws(" ", *(col("shingle")[name] for name in names))
    exploded = worded.select(
        *DOC_KEY, count.alias("n_shingles"), posexplode(zipped).alias("at", "shingle")
    )
    return exploded.select(
        *DOC_KEY, "n_shingles", "at", xxhash64(shingle).alias("hash")
    )


def _apply_bloom_filter(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The rows whose ``hash`` may be among the ``known`` ones, found without a shuffle."""
    slot = shiftrightunsigned("hash", 64 - _FILTER_SLOT_BITS).alias("slot")
    bits = (
        _bit_mask(shiftrightunsigned("hash", shift).bitwiseAND(63).cast("int"))
        for shift in (0, 6, 12, 18)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    table = known.groupBy(slot).agg(bit_or(mask).alias("bits"))
    probed = rows.select("*", slot).join(broadcast(table), "slot")
    return probed.filter(col("bits").bitwiseAND(mask) == mask).drop("slot", "bits")


def _fingerprint_spans(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """The shingles of each stretch, and the fingerprint of each window in it. Only a whole text may fall short."""

    def cut(words: Column, starts: Column) -> Column:
        n_words = (
            starts["last_start"]
            - starts["first_word"]
            + starts["size"]
            + starts["width"]
            - 1
        )
        return starts.withField(
            "words", F.slice(words, starts["first_word"] + 1, n_words)
        )

    fetched = join_findings(
        texts, hint_lookup_join(stage(ranges), F.size("ranges")), "inner"
    )
    cuts = let(
        _extract_words(col("text")),
        lambda words: transform("ranges", lambda starts: cut(words, starts)),
    )
    return (
        fetched.select("doc_id", text_hash(), "text", "ranges")
        .select(*DOC_KEY, inline(cuts))
        .filter(
            (F.size("words") >= col("size") + col("width") - 1)
            | (col("first_word") == 0)
        )
        .select(*_SPAN_KEY, _shingles(col("words"), col("width")).alias("shingles"))
        .withColumn(
            "fingerprints",
            _sliding_simhash(col("shingles"), least("size", F.size("shingles"))),
        )
    )


def _find_candidate_windows(
    stretches: DataFrame, passages: DataFrame, max_distance: int, blocks: int
) -> DataFrame:
    """Per stretch and passage of its shape, the windows that are ``near``: within ``max_distance`` bits."""
    bounds = [math.ceil(64 * block / blocks) for block in range(blocks + 1)]
    widths = [end - start for start, end in zip(bounds, bounds[1:])]

    def key(block: int, flipped: Column) -> Column:
        value = shiftrightunsigned("fingerprint", bounds[block]).bitwiseAND(
            (1 << widths[block]) - 1
        )
        return xxhash64(*_SHAPE_COLUMNS, lit(block), value.bitwiseXOR(flipped))

    def nearby_keys(block: int) -> Column:
        choices = (
            combinations(range(widths[block]), n)
            for n in range(max_distance // blocks + 1)
        )
        flips = [
            sum(1 << bit for bit in chosen) for choice in choices for chosen in choice
        ]
        return transform(
            from_json(lit(str(flips)), "array<bigint>"),
            lambda flipped: key(block, flipped),
        )

    index = passages.select(
        "passage",
        col("fingerprint").alias("wanted"),
        explode(concat(*map(nearby_keys, range(blocks)))).alias("key"),
    )
    windows = stretches.select(
        struct(*_SPAN_KEY).alias("stretch"),
        *_SHAPE_COLUMNS,
        posexplode("fingerprints").alias("step", "fingerprint"),
    )
    return (
        windows.withColumn(
            "key", explode(array(*(key(block, lit(0)) for block in range(blocks))))
        )
        .join(hint_lookup_join(stage(index)), "key")
        .withColumn("distance", bit_count(col("fingerprint").bitwiseXOR(col("wanted"))))
        .filter(col("distance") <= max_distance)
        .groupBy("stretch", "passage")
        .agg(collect_set(struct("step", "distance")).alias("near"))
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(all_words: Column, width: Column) -> Column:
    def joined(words: Column) -> Column:
        return transform(
            inclusive_range(1, F.size(words) - width + 1),
            lambda at: array_join(F.slice(words, at, width), " "),
        )

    return let(all_words, joined)


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), place)


def _sliding_simhash(shingles: Column, size: Column) -> Column:
    """The SimHash of each run of ``size`` shingles, of which there must be at least one."""
    zero = lit(0).cast("bigint")

    def with_majority(state: Column) -> Column:
        bits = transform(
            state["votes"],
            lambda votes, place: when(2 * votes > size, _bit_mask(place)).otherwise(
                zero
            ),
        )
        return array_append(
            state["done"],
            aggregate(bits, zero, lambda value, bit: value.bitwiseOR(bit)),
        )

    def advance(state: Column, step: Column) -> Column:
        entering = step["entering"]
        leaving = coalesce(step["leaving"], zero)
        votes = transform(
            state["votes"],
            lambda n, place: n + getbit(entering, place) - getbit(leaving, place),
        )
        done = when(step["leaving"].isNull(), state["done"]).otherwise(
            with_majority(state)
        )
        return struct(votes.alias("votes"), done.alias("done"))

    def steps(hashes: Column) -> Column:
        return transform(
            hashes,
            lambda own, at: struct(
                own.alias("entering"), get(hashes, at - size).alias("leaving")
            ),
        )

    start = struct(array_repeat(lit(0), 64), array()).cast(
        "struct<votes:array<int>,done:array<bigint>>"
    )
    hashes = transform(shingles, lambda shingle: xxhash64(shingle))
    return aggregate(let(hashes, steps), start, advance, with_majority)


def _value_counts(values: Column) -> Column:
    """A map from each value of an array to the number of times it occurs."""

    def runs(ordered: Column) -> Column:
        def as_map(ends: Column) -> Column:
            lengths = transform(
                ends, lambda end, run: end - coalesce(get(ends, run - 1), lit(0))
            )
            return map_from_arrays(
                transform(ends, lambda end: ordered[end - 1]), lengths
            )

        ends = F.filter(
            inclusive_range(1, F.size(ordered)),
            lambda end: ~ordered[end - 1].eqNullSafe(get(ordered, end)),
        )
        return let(ends, as_map)

    return let(sort_array(values), runs)


def _weighted_jaccard(weights: Column, window_counts: Column) -> Column:
    """The weighted Jaccard similarity of a passage and a window."""

    def terms(_: Column, item: Column, found: Column) -> Column:
        wanted = coalesce(item["count"], lit(0))
        found = coalesce(found, lit(0))
        weight = coalesce(item["weight"], lit(0.0))
        common = least(wanted, found)
        return array(common * weight, wanted * weight + (found - common))

    return aggregate(
        map_values(map_zip_with(weights, window_counts, terms)),
        array(lit(0.0), lit(0.0)),
        lambda sums, term: array(sums[0] + term[0], sums[1] + term[1]),
        lambda sums: F.round(sums[0] / sums[1], _DIGITS),
    )
