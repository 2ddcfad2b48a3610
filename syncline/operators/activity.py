"""Parse and aggregate activity files: one JSON object of network metrics per grid square and time interval."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, lit, map_values, to_json, when

from syncline.functions.fields import filter_fields
from syncline.functions.json_values import (
    typed_literal,
    as_variant_map,
    json_type,
    get_member,
    with_columns_evaluated_once,
    with_objects,
)
from syncline.functions.messages import KEEP_NULLS_OPTIONS, partition_for
from syncline.functions.times import MILLISECOND, from_epoch

# JSON field to column name mappings for an activity file and its "user" object, in serialization order.
ACTIVITY_FIELDS = {
    "SquareId": "square_id",
    "TimeInterval": "time_interval",
    "CountryCode": "country_code",
    "SmsInActivity": "sms_in",
    "SmsOutActivity": "sms_out",
    "CallInActivity": "call_in",
    "CallOutActivity": "call_out",
    "InternetTrafficActivity": "internet_traffic",
}
USER_FIELDS = {"firstName": "first_name", "lastName": "last_name"}

_USER_TYPE = f"struct<{','.join(f'{name}:string' for name in USER_FIELDS)}>"
ACTIVITY_TYPE = f"struct<{','.join(f'{name}:string' for name in ACTIVITY_FIELDS)},user:{_USER_TYPE}>"


def parse_activity(files: DataFrame, text_col: str = "file_text") -> DataFrame:
    """Parse each file into an ``activity`` struct with a fixed schema, or null with a failure ``reason``.

    Numbers and booleans are cast to strings and unknown fields are dropped. A file is malformed if it
    has an object or array where a string is expected.
    """

    def has_nested_values(value: Column, field_names: dict[str, str]) -> Column:
        schema_fields = filter_fields(
            as_variant_map(value), typed_literal(list(field_names), "array<string>")
        )
        return exists(
            map_values(schema_fields),
            lambda field_value: json_type(field_value).isin("object", "array"),
        )

    user = get_member("content", "user")
    has_schema_mismatch = (
        has_nested_values(col("content"), ACTIVITY_FIELDS)
        | ~json_type(user).isin("object", "null")
        | has_nested_values(user, USER_FIELDS)
    )
    reason = (
        when(col(text_col).isNull(), "missing")
        .when(col("content").isNull(), "no_json_object")
        .when(has_schema_mismatch, "wrong_shape")
    )
    validated = with_columns_evaluated_once(
        with_objects(files, content=text_col), reason=reason
    )
    activity = when(col("reason").isNull(), col("content").try_cast(ACTIVITY_TYPE))
    return with_columns_evaluated_once(validated, activity=activity).drop("content")


def activity_columns() -> list[Column]:
    """Flatten the ten string fields of ``activity`` into top-level columns."""
    return [
        *(
            col("activity")[name].alias(column)
            for name, column in ACTIVITY_FIELDS.items()
        ),
        *(
            col("activity.user")[name].alias(column)
            for name, column in USER_FIELDS.items()
        ),
    ]


def filter_malformed_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("activity").isNull()).drop("activity")


def build_activity_messages(
    parsed: DataFrame, topic: str, key: str, num_partitions: int
) -> DataFrame:
    """Build one message per valid file, serializing every schema field, including nulls.

    The messages share one key but need no ordering, so they are partitioned by file name.
    """
    return parsed.filter(col("activity").isNotNull()).select(
        "file_name",
        lit(topic).alias("topic"),
        lit(key).alias("msg_key"),
        to_json("activity", KEEP_NULLS_OPTIONS).alias("msg_value"),
        partition_for("file_name", num_partitions).alias("partition_no"),
    )


def aggregate_daily_totals(parsed: DataFrame) -> DataFrame:
    """Aggregate SMS, call and internet totals per grid square and UTC day.

    Sums use decimal arithmetic, so they do not depend on the order in which files arrive.
    """
    activity = col("activity")

    def sum_metrics(*field_names: str) -> Column:
        metrics = (
            when(
                activity[name].rlike(r"\A[0-9]{1,15}(\.[0-9]+)?\z"), activity[name]
            ).otherwise("0")
            for name in field_names
        )
        return F.sum(sum(metric.cast("decimal(31,15)") for metric in metrics)).cast(
            "double"
        )

    samples = parsed.filter(
        (activity["SquareId"] != "")
        & activity["TimeInterval"].rlike(r"\A[0-9]{1,13}\z")
    )
    day = from_epoch(activity["TimeInterval"], MILLISECOND).cast("date")
    return samples.groupBy(
        activity["SquareId"].alias("square_id"), day.alias("activity_day")
    ).agg(
        count("*").alias("samples"),
        sum_metrics("SmsInActivity", "SmsOutActivity").alias("sms_total"),
        sum_metrics("CallInActivity", "CallOutActivity").alias("call_total"),
        sum_metrics("InternetTrafficActivity").alias("internet_total"),
    )
