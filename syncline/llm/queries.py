"""Corpus jobs: each applies one operator, with its production settings, to a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    inline_outer,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from syncline.functions.json_values import typed_literal
from syncline.llm.columns import normalize_whitespace
from syncline.llm.decontamination import find_contamination
from syncline.llm.exact_dedup import find_exact_duplicates
from syncline.llm.hard_negatives import mine_hard_negatives
from syncline.llm.line_dedup import remove_repeated_chunks
from syncline.llm.mixing import cyclic_weights, plan_mix
from syncline.llm.quality import evaluate_quality
from syncline.llm.simhash import near_duplicate_groups
from syncline.llm.substring_dedup import remove_repeated_passages
from syncline.llm.tables import read_corpus_table
from syncline.llm.token_counts import count_tokens, prose_sections
from syncline.llm.token_store import write_tokens
from syncline.llm.tokenization import Vocabulary
from syncline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from syncline.llm.vectors import is_finite, quantise
from syncline.llm.whitening import fit_whitening, whiten
from syncline.workspace import new_scratch_path, stage

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 1
COUNT_VOCABULARY = "byte_bpe_50k.tiktoken"
EMBEDDING_SCALE = 256


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a hash of the remaining words."""
    deduped = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 20% held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(docs, data_dir))
    score = col("toxicity")
    predicted = (score >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score"), predicted
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled rows of ``docs``, holding out 20% of the labels."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~_is_held_out()
        ),
    )


def token_output(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each document's offset, token count and checksum."""
    return write_and_read_tokens(
        read_corpus_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def write_and_read_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run the ``token_output`` job on ``docs``. ``out_dir`` defaults to a path in the shared scratch directory."""
    path = out_dir or new_scratch_path(docs.sparkSession, "tokens")
    store = write_tokens(
        docs, path, Vocabulary.load(STORE_VOCABULARY, tokenizer_dir), STORE_END_ID
    )
    n_tokens = (octet_length("ids") / 4).cast("bigint")
    return store.read().select(
        "doc_id", "start", n_tokens.alias("n_tokens"), crc32("ids").alias("ids_crc32")
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens of each document's first sentence, body and last line."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs,
        prose_sections(col("text")),
        Vocabulary.load(COUNT_VOCABULARY, tokenizer_dir),
    )
    sections = counts.select(
        "doc_id", col("n_tokens").alias("doc_tokens"), inline_outer("sections")
    )
    return sections.withColumnsRenamed(
        {"name": "section", "start": "char_start", "end": "char_end"}
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its best-matching window."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("text_hash")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the quality rules."""
    metrics = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), report=metrics
    )
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate line chunks removed, keeping the first occurrence in the corpus."""
    deduped = remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_chunks = size("removed_chunks").cast("bigint").alias("n_removed_chunks")
    return deduped.select("doc_id", "n_lines", "n_removed_lines", n_chunks, "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3 and return the number of words each document contributes."""
    mix_plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def exact_dedup(spark: SparkSession, data_dir: str, *, batches: int = 2) -> DataFrame:
    """Group by whitespace-normalized text and return each document with its group's smallest id and size."""
    groups = find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), batches=batches
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def hard_negatives(
    spark: SparkSession, data_dir: str, *, anchor_every: int = 50
) -> DataFrame:
    """Mine three hard negatives for each of five positives per anchor.

    Anchors are the embeddings whose id is a multiple of ``anchor_every``.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(
        embeddings, col("vec_id") % anchor_every == 0, scale=EMBEDDING_SCALE
    )


def embedding_whitening(
    spark: SparkSession, data_dir: str, *, components: int = 4
) -> DataFrame:
    """Return each embedding's leading whitened components and their explained variance ratios.

    ``deviation`` is the exact squared distance from the mean times n squared, or null on bigint overflow.
    """
    valid = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    quantised = stage(
        valid.select("vec_id", quantise(col("embedding"), EMBEDDING_SCALE).alias("x"))
    )
    model = fit_whitening(quantised, col("x"), components)
    n = lit(model.n).cast("bigint")
    zero = lit(0).cast("bigint")

    def scale_and_centre(value: Column, total: Column) -> Column:
        return try_subtract(try_multiply(n, coalesce(value, zero)), total)

    centred = zip_with(
        "x", typed_literal(model.sums, "array<bigint>"), scale_and_centre
    )
    deviation = aggregate(
        centred, zero, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    exploded = whiten(
        quantised.withColumn("deviation", deviation), col("x"), model
    ).select("*", posexplode("whitened"))
    return exploded.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        typed_literal(model.explained, "array<double>")[col("pos")].alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
