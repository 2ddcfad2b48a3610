"""Model training jobs. Each saves its model to ``model`` and writes one row of evaluation metrics to ``report``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from syncline.defaults import CAPTURE_START
from syncline.functions.times import from_epoch
from syncline.models import contact_links, refusals
from syncline.operators.records import filter_by_module
from syncline.sources.tables import read_table, write_table
from syncline.workspace import new_scratch_path, scratch, stage


@scratch()
def contact_link_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    module: str = "Contacts",
    id_prefix: str = "12",
    key_field: str = "cf_1163",
    hold_out_every: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Predict the source contact matching each unlinked target contact, to avoid duplicates on the initial sync.

    Linked contacts whose record number is a multiple of ``hold_out_every`` are held out and scored as if unlinked
    to measure accuracy. If no linked contacts remain for training, no model is trained and no links are proposed.
    """
    out_dir = out_dir or new_scratch_path(spark)
    journal = read_table(spark, data_dir, "source_changes").filter(
        col("record_id").startswith(f"{id_prefix}x")
    )
    target_records = filter_by_module(
        read_table(spark, data_dir, "target_records"), [module]
    )
    source_contacts = contact_links.get_latest_source_contacts(journal)
    contacts = contact_links.prepare_contacts(
        source_contacts, target_records, key_field, hold_out_every
    )

    needs_scoring = col("label").isNull() | col("is_held_out")
    if contacts.targets.filter(~needs_scoring).isEmpty():
        predictions = contacts.candidates.select(
            "record_no", "source_id", lit(0.0).alias("score")
        ).filter(lit(False))
    else:
        model = contact_links.train_link_model(contacts.candidates)
        model.write().overwrite().save(f"{out_dir}/model")
        predictions = contact_links.propose_links(
            contacts.candidates.filter(needs_scoring), model, threshold
        )

    scoring_targets = contacts.targets.filter(needs_scoring).select(
        "record_no", "record_id", "is_held_out"
    )
    links = write_table(
        scoring_targets.join(predictions, "record_no", "left"), f"{out_dir}/links"
    )
    write_table(
        contact_links.held_out_accuracy(
            contacts, links.select("record_no", "source_id")
        ),
        f"{out_dir}/report",
    )
    return links.drop("record_no")


@scratch()
def call_refusal_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_before: int = CAPTURE_START,
) -> DataFrame:
    """Train a refusal classifier on service calls before ``train_before`` (epoch seconds) and score the rest."""
    out_dir = out_dir or new_scratch_path(spark)
    calls = stage(
        refusals.build_call_features(read_table(spark, data_dir, "service_calls"))
    )
    is_training = col("called_at") < from_epoch(train_before)
    model = refusals.train_refusal_model(calls.filter(is_training))
    model.write().overwrite().save(f"{out_dir}/model")

    predictions = refusals.score_calls(calls.filter(~is_training), model).select(
        "call_no", "is_refused", "risk"
    )
    risk_scores = write_table(predictions, f"{out_dir}/risks")
    write_table(
        refusals.evaluate_log_loss(risk_scores, calls.filter(is_training)),
        f"{out_dir}/report",
    )
    return risk_scores
