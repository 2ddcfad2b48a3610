"""Message wire format, partitioning and log ordering."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    format_string,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from syncline.functions.json_values import ColumnOrName, as_column, quote_json_string

UPDATE = "update"
DELETE = "delete"

# Rows with the same topic, partition and offset are duplicates of the same message.
POSITION_COLUMNS = ("topic", "partition_no", "offset_no")
LOG_ORDER = ("sent_at", "topic", "partition_no", "offset_no")
TOPIC_ORDER = ("sent_at", "partition_no", "offset_no")

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# MurmurHash2 multiplier and the seed used by Kafka producers.
_MURMUR_FACTOR = 0x5BD1E995
_MURMUR_SEED = 0x9747B28C


def operation_name(is_deleted: ColumnOrName) -> Column:
    return when(as_column(is_deleted), DELETE).otherwise(UPDATE)


def change_key(operation: ColumnOrName, module: ColumnOrName) -> Column:
    """The key of a change message, such as ``{"operation":"update","module":"Contacts"}``."""
    return to_json(
        struct(
            as_column(operation).alias("operation"), as_column(module).alias("module")
        ),
        KEEP_NULLS_OPTIONS,
    )


def change_value(
    operation: ColumnOrName, record_id: ColumnOrName, record_json: ColumnOrName
) -> Column:
    """Build a change message value: the record JSON for an update, or the quoted record id for a delete."""
    return when(as_column(operation) == DELETE, quote_json_string(record_id)).otherwise(
        as_column(record_json)
    )


def command_json(**parameters: ColumnOrName) -> Column:
    """Serialize service call parameters as a JSON object, omitting nulls.

    ``element`` is already a JSON string, so it is double-encoded, as the service expects.
    """
    values = (as_column(value).alias(name) for name, value in parameters.items())
    return to_json(struct(*values), {"ignoreNullFields": "true"})


def partition_for(key: ColumnOrName, num_partitions: int) -> Column:
    """Hash a key to a topic partition, so messages with the same key share a partition."""
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def broker_partition(key: ColumnOrName, num_partitions: int) -> Column:
    """Return the partition a Kafka producer assigns to a non-null key, using 32-bit MurmurHash2 of its UTF-8 bytes."""
    key_bytes = as_column(key).cast("binary")
    length = octet_length(key)

    def murmur_multiply(value: Column) -> Column:
        return (value * _MURMUR_FACTOR).bitwiseAND(0xFFFFFFFF)

    def xor_shift(value: Column, shift: int) -> Column:
        return value.bitwiseXOR(shiftright(value, shift))

    def read_uint32_le(offset: Column) -> Column:
        hex_digits = concat(
            lit("0"),
            *(F.hex(substring(key_bytes, offset + i, 1)) for i in (4, 3, 2, 1))
        )
        return conv(hex_digits, 16, 10).cast("bigint")

    def mix_block(state: Column, offset: Column) -> Column:
        block = read_uint32_le(offset)
        block_hash = murmur_multiply(state).bitwiseXOR(
            murmur_multiply(xor_shift(murmur_multiply(block), 24))
        )
        tail_hash = murmur_multiply(state.bitwiseXOR(block))
        return (
            when(offset + 4 <= length, block_hash)
            .when(offset < length, tail_hash)
            .otherwise(state)
        )

    offsets = sequence(lit(0), length, lit(4))
    seed = lit(_MURMUR_SEED).bitwiseXOR(length)
    digest = aggregate(
        offsets,
        seed,
        mix_block,
        lambda state: xor_shift(murmur_multiply(xor_shift(state, 13)), 15),
    )
    return (digest.bitwiseAND(0x7FFFFFFF) % num_partitions).cast("int")


def mask_sessions(key: ColumnOrName) -> Column:
    """Mask every ``sessionID`` value in a message key, even if the key is malformed JSON."""
    return regexp_replace(key, r'("sessionID" *: *")[^"]*', "$1***")


def format_trace_line() -> Column:
    """Format a message row as a single human-readable line."""
    line = format_string(
        "Topic - %s, Partition - %s, Key: %s, Value: %s",
        "topic",
        "partition_no",
        mask_sessions("msg_key"),
        "msg_value",
    )
    return regexp_replace(line, r"[\r\n]", " ")


def split_topics(subscription: str) -> list[str]:
    """Split a comma-separated topic list, removing all spaces."""
    return [topic for topic in subscription.replace(" ", "").split(",") if topic]
