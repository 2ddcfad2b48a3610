"""Pipeline that turns raw documents into a training-ready token store.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage
except the last returns input rows with the schema unchanged, regardless of column names. See each operator
for how it handles null, empty and very long texts, null ids, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from syncline.__main__ import main
from syncline.llm.decontamination import drop_contaminated
from syncline.llm.mixing import mix_sources
from syncline.llm.queries import SOURCE_WEIGHTS, write_and_read_tokens, toxicity_model
from syncline.llm.simhash import drop_near_duplicates
from syncline.llm.tables import read_corpus_table
from syncline.llm.toxicity import drop_toxic
from syncline.workspace import staged_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Keep all documents if there are no training labels."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep the original document id."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def write_token_store(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token ids, then read back and return their locations and checksums."""
    return write_and_read_tokens(docs, out_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("token_output", write_token_store),
]


@staged_result
def run(spark: SparkSession, sf_dir: str, *, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    The token store is written to ``out_dir``, which defaults to the shared working directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, write_stage) = STAGES
    for _, stage in preprocessing_stages:
        docs = staged_result(stage)(spark, docs, sf_dir)
    return write_stage(spark, docs, sf_dir, out_dir)


if __name__ == "__main__":
    main(jobs={"run": run})
