"""Test column expressions for strict JSON parsing, the wire format, field maps, IDs and timestamps."""

import json
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, length, lit, size, struct, to_json

from syncline.functions import fields, ids, json_values, messages, times
from syncline.functions.arrays import count_at_most
from syncline.functions.json_values import (
    as_variant_map,
    get_member,
    text_of,
    with_json,
    with_objects,
)
from syncline.plans.requests import message_decode
from syncline.streaming.capture import sync_publish
from tests.sequential import values

JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**30), 10**30) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=6,
)
# Synthetic prefixes and suffixes for corrupting valid JSON.
CORRUPTION_FRAGMENTS = st.sampled_from(
    [
        "",
        "",
        " ",
        "\n",
        "]",
        "}",
        ",",
        ",1",
        ",0]",
        "x",
        "{}",
        "\x00",
        "\x0b",
        "//",
        "\ufeff",
    ]
)


def evaluate(spark, texts, expression, parse=with_json):
    """Evaluate an expression for each input string, exposed as columns ``text`` (raw) and ``value`` (parsed)."""
    df = parse(
        spark.createDataFrame(enumerate(texts), "number int, text string"), value="text"
    )
    return [
        row[1]
        for row in sorted(
            df.select("number", expression).collect(), key=lambda row: row[0]
        )
    ]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    cases=st.lists(
        st.tuples(CORRUPTION_FRAGMENTS, JSON_VALUES, CORRUPTION_FRAGMENTS),
        min_size=40,
        max_size=40,
    )
)
def test_json_parsing_matches_strict_parser(spark, cases):
    texts = [prefix + json.dumps(value) + suffix for prefix, value, suffix in cases]
    assert list(map(values.parse, evaluate(spark, texts, to_json("value")))) == list(
        map(values.parse, texts)
    )


def test_with_objects_accepts_only_valid_json_objects(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        None,
        "",
        "{",
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":01}',
        '{"a":NaN}',
        '{"a":1,"a":1}',
        '{"a":"\t"}',
    ]
    non_objects = [
        "null",
        "[]",
        '"{}"',
        "[{}]",
        "{} {}",
        "{}]",
        "{},0]",
        "{} x",
        "{}}",
        '{"a":"}"}}',
        "1 }",
    ]
    is_object = col("value").isNotNull()
    assert not any(evaluate(spark, malformed + non_objects, is_object, with_objects))
    assert all(
        evaluate(spark, ["{}", ' \r\n{"a":{"a":1},"A":2}\t'], is_object, with_objects)
    )


def test_response_with_large_string_is_published(spark, dataset, out):
    result = {
        "updated": [{"id": "12x1", "description": "d" * 21_000_000}, {"id": "12x2"}],
        "deleted": ["12x3"],
    }
    data = dataset(
        sync_responses=[
            (
                1,
                datetime(2020, 1, 28),
                "0",
                json.dumps({"success": True, "result": result}),
            )
        ]
    )
    published_df = sync_publish(spark, data.path, out).select(
        "record_id", length("msg_value") > 21_000_000
    )
    assert dict(published_df.collect()) == {"12x1": True, "12x2": False, "12x3": False}


def test_well_formed_json_exceeding_variant_limit_raises(spark, monkeypatch):
    # A synthetic duplicate key stands in for oversized input: both fail in the variant builder.
    monkeypatch.setattr(json_values, "_SURE_TO_FIT", 2_000)
    truncated = '{"a":"' + "long" * 1_000
    assert evaluate(spark, [truncated, truncated + '"} x'], col("value").isNull()) == [
        True,
        True,
    ]
    with pytest.raises(Exception, match="too large for a Spark variant"):
        evaluate(spark, [truncated + '","a":2}'], col("value").isNull())


def make_nested_json(depth):
    return '{"a":[' * (depth // 2) + '"},]"' + "]}" * (depth // 2)


def test_extracts_fields_regardless_of_nesting_depth_or_key_name(spark):
    long_name = "n" * 60_000
    objects = [
        {"deep": make_nested_json(1_200), "n": "1.5"},
        {"a": "[1,2]", "deep": make_nested_json(100_000), "b": "{}"},
        {long_name: "true", 'q"{': "7"},
        {"inner": f'{{"{long_name}":1}}'},
    ]
    texts = [
        f" {{ {', '.join(f'{json.dumps(name)} : {raw}' for name, raw in obj.items())} }}"
        for obj in objects
    ]
    assert (
        evaluate(spark, texts, json_values.as_string_map("value"), with_objects)
        == objects
    )
    assert evaluate(
        spark, texts[:1], json_values.json_type(get_member("value", "n"))
    ) == ["number"]

    # Synthetic, deliberately malformed JSON.
    malformed = [
        bad
        for text in texts
        for bad in (text[:-1], f"{text} x", f"{text},{{}}", text.replace(" : ", " "))
    ]
    malformed += [
        f'{{"{long_name}":1,"{long_name}":2}}',
        f'{{"{long_name}\t":1}}',
        f'{{"a":{make_nested_json(1_200)},"a":1}}',
    ]
    assert all(evaluate(spark, malformed, col("value").isNull(), with_objects))


def test_deep_nesting_is_decoded_in_requests_but_raises_in_responses(
    spark, dataset, out
):
    key = json.dumps({"module": "Contacts", "n" * 60_000: 1})
    value = f'{{"phone":"1","extra":{make_nested_json(1_200)}}}'
    response = (
        1,
        datetime(2020, 1, 28),
        "0",
        f'{{"success":true,"result":{{"updated":[{value}]}}}}',
    )
    data = dataset(
        request_messages=[("save_topic", 0, 1, response[1], key, value)],
        sync_responses=[response],
    )
    (decoded,) = message_decode(spark, data.path).collect()
    assert "Contacts" in tuple(decoded) and decoded.field_count == 2
    with pytest.raises(Exception, match="nested too deeply"):
        sync_publish(spark, data.path, out)


def test_extracts_json_member_values_and_types(spark):
    cases = {
        '{"a":" x "}': (" x ", "string", " x ", None),
        '{"a":"true"}': ("true", "string", "true", None),
        '{"a":true}': ("true", "boolean", None, True),
        '{"a":1}': ("1", "number", None, None),
        '{"a":-0.25}': ("-0.25", "number", None, None),
        '{"a":[1, {"b": null}]}': ('[1,{"b":null}]', "array", None, None),
        '{"a":{ }}': ("{}", "object", None, None),
        '{"a":null}': (None, "null", None, None),
        '{"A":1}': (None, None, None, None),
    }
    extractors = (
        text_of,
        json_values.json_type,
        json_values.string_of,
        json_values.boolean_of,
    )
    extracted = struct(*(extract(get_member("value", "a")) for extract in extractors))
    assert list(map(tuple, evaluate(spark, cases, extracted))) == list(cases.values())


def test_any_member_name_can_be_read(spark):
    names = ["a.b", "a[0]", 'it\'s "so"', "", "$", "é", "7"]
    text = json.dumps({name: name + "!" for name in names})
    assert evaluate(
        spark, [text], array(*(text_of("value", name) for name in names))
    ) == [[n + "!" for n in names]]


def test_change_key_is_compact_json_with_operation_first(spark):
    (key,) = evaluate(spark, ["577"], messages.change_key("text", "text"))
    assert key == '{"operation":"577","module":"577"}'
    assert evaluate(spark, [key], text_of("value", "operation")) == ["577"]


def test_deleted_id_is_serialized_as_json_string(spark):
    value = messages.change_value(lit("delete"), "text", lit("{}"))
    assert evaluate(spark, ["12x7", 'é/"\\\n😀'], value) == [
        '"12x7"',
        '"é/\\"\\\\\\n😀"',
    ]


def test_session_ids_are_masked_even_in_malformed_keys(spark):
    # The session IDs are dummy values.
    keys = [
        '{"sessionID" : "abc","sessionID":"def"}',
        '{"sessionID":"cut of',
        '{"sessionID":null}',
    ]
    masked = [
        '{"sessionID" : "***","sessionID":"***"}',
        '{"sessionID":"***',
        '{"sessionID":null}',
    ]
    assert evaluate(spark, keys, messages.mask_sessions("text")) == masked


def test_owner_is_overwritten_or_defaulted_when_missing(spark):
    texts = ["{}", '{"assigned_user_id":null}', '{"assigned_user_id":"19x9"}']

    def get_owners(set_owner):
        return evaluate(
            spark,
            texts,
            text_of(
                set_owner(as_variant_map("value"), lit("19x1"))[fields.OWNER_FIELD]
            ),
        )

    assert get_owners(fields.stamp_owner) == ["19x1", "19x1", "19x1"]
    assert get_owners(fields.default_owner) == ["19x1", None, "19x9"]


def test_id_is_set_in_valid_and_malformed_json(spark):
    texts = [' { "a" : 1.50 }', "{ }", '{"id":null,"a":1}', '{"a":{"id":1}}', '{"a":']
    results = evaluate(
        spark, texts, fields.json_with_id("text", "value", lit("n")), with_objects
    )
    assert list(map(values.parse, results)) == [
        values.parse_fields(text) | {"id": "n"} for text in texts
    ]


def test_ids_split_on_first_two_separators(spark):
    cases = {
        "12x7": ("12", 7),
        "12": ("12", None),
        "1x2x3": ("1", 2),
        "x007": ("", 7),
        "12x7\n": ("12", None),
    }
    parts = struct(ids.id_prefix("text"), ids.parse_id_number("text"))
    assert list(map(tuple, evaluate(spark, cases, parts))) == list(cases.values())


def test_timestamps_are_parsed_strictly_in_utc(spark):
    out_of_range = ["2020-02-30 00:00:00", "2020-01-01 00:00:60"]
    malformed = ["2020-1-01 00:00:00", "2020-01-01T00:00:00", "2020-01-01"]
    assert not any(evaluate(spark, out_of_range + malformed, times.parse_time("text")))

    texts = ["2019-03-10 02:30:15", "1969-12-31 23:59:59"]
    timestamp = times.parse_time("text")
    assert evaluate(spark, texts, times.format_time(timestamp)) == texts
    assert evaluate(spark, texts, times.to_epoch(timestamp)) == [1552185015, -1]
    hours = [datetime(2019, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert evaluate(spark, texts, times.floor_time(timestamp, times.HOUR)) == hours


def test_binary_search_count_matches_linear_scan(spark):
    cases_df = spark.range(20 * 42).selectExpr(
        "int(id % 42) - 1 AS value",
        "slice(sequence(0, 40, 2), 1, int(id div 42)) AS evens",
    )
    expected_count = size(F.filter("evens", lambda x: x <= col("value")))
    assert cases_df.filter(
        ~count_at_most(col("evens"), col("value")).eqNullSafe(expected_count)
    ).isEmpty()
