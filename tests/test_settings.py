"""Tests for catalogs, routing rules, query conditions and the CLI."""

import json
from contextlib import nullcontext
from pathlib import Path

import pytest

from syncline.__main__ import main, parse_job_args
from syncline.catalog import MAX_MODULES, Catalog, Module
from syncline.jobs import JOBS
from syncline.operators.changes import decode_changes, filter_valid_changes
from syncline.operators.conditions import any_of, equals, like
from syncline.operators.replica import get_live_records, build_typed_replica
from syncline.routing import Route, Routing
from syncline.sources.tables import MESSAGE_SCHEMA
from tests.odd_tables import MODULE_SETTINGS
from tests.rows import make_change, make_record, make_request
from tests.support import read_output, run_job


def test_rejects_duplicate_id_prefix(spark, dataset, out):
    data = dataset(
        module_settings=[
            *MODULE_SETTINGS,
            MODULE_SETTINGS[0] | {"module_name": "People"},
        ]
    )
    with pytest.raises(ValueError, match=r"id prefix twice: \['12'\]"):
        run_job(spark, "module_catalog", data, out)


def test_rejects_oversized_catalog(spark):
    with pytest.raises(ValueError, match="at most"):
        Catalog.from_settings(spark.range(MAX_MODULES + 1))


def test_replication_settings_override_stored_settings(spark, odd):
    settings = {
        "modules": {
            "Cases": {
                "fieldsConsiderate": ["title", "title"],
                "fieldsDoQuery": ["case_ref", "title"],
            }
        }
    }
    (module,) = Catalog.load(spark, odd.path).with_replication(settings).replicated()
    assert (module.name, module.copied_fields, module.key_field) == (
        "Cases",
        ("title",),
        "case_ref",
    )


def test_replica_rebuild_handles_special_characters_in_field_names(spark, dataset, out):
    data = dataset(
        change_messages=[
            make_change(
                1, "update", "10x1", "Leads", **{"lead_no": "L1", "it's.a/name": "v"}
            )
        ]
    )
    (row,) = run_job(spark, "replica_rebuild", data, out, modules=["Leads"]).rows
    assert (row.source_id, row["it's.a/name"]) == ("10x1", "v")
    assert read_output(out, "tables", "Leads")[0]["lead_no"] == "10x1"


def test_operators_accept_custom_catalog_and_dataframe(spark):
    people_module = Module(
        "People", id_prefix="7", copied_fields=("name", "email"), key_field="source_ref"
    )
    messages_df = spark.createDataFrame(
        [make_change(n, "update", "7x1", "People", name=f"v{n}") for n in (1, 2)],
        MESSAGE_SCHEMA,
    )
    live_df = get_live_records(
        filter_valid_changes(decode_changes(messages_df, Catalog([people_module])))
    )
    (row,) = build_typed_replica(live_df, people_module, user="19x1").collect()
    assert row.asDict() == {
        "name": "v2",
        "email": None,
        "assigned_user_id": "19x1",
        "source_ref": "7x1",
    }


def test_topics_and_routes_can_be_overridden(spark, dataset, out):
    routing = Routing(
        save_topic="new",
        routes=[Route("people", "Contacts", "Person", "enrol", is_ticket=True)],
    )
    messages = [
        make_request(1, "new", "people"),
        make_request(2, "new", "orderTickets"),
        make_request(3, "save_topic"),
    ]
    data = dataset(request_messages=messages)
    assert sorted(
        row[2:8]
        for row in run_job(spark, "request_routing", data, out, routing=routing).rows
    ) == [
        (1, "create", "Contacts", "Person", "enrol", True),
        (2, "create", "orderTickets", "orderTickets", "create", False),
    ]


def test_rejects_ambiguous_routing():
    with pytest.raises(ValueError, match="more than one route"):
        Routing(routes=[Route("a", "b", "c", "d")] * 2)
    with pytest.raises(ValueError, match="must differ"):
        Routing(get_topic="save_topic")


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (equals("lastname", "x' or '1'='1"), ["12x1"]),
        (equals("lastname", "%"), []),
        (like("lastname", "a\\_"), ["12x2"]),
        (like("lastname", "_.%"), ["12x3"]),
        (any_of(equals("id", "12x4"), like("phone", "%")), ["12x3", "12x4"]),
    ],
)
def test_condition_values_are_not_interpreted_as_sql(
    condition, expected, spark, dataset, out
):
    records = [
        make_record("12x1", lastname="x' or '1'='1"),
        make_record("12x2", lastname="a\\b"),
        make_record("12x3", lastname="😀.\n", phone=""),
        make_record("12x4", lastname="a_", phone=None),
    ]
    rows = run_job(
        spark, "record_query", dataset(target_records=records), out, condition=condition
    ).rows
    assert sorted(row.record_id for row in rows) == expected


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        ({"module": "contacts"}, "unknown module"),
        ({"condition": equals("nickname", "x")}, "no field 'nickname'"),
        ({"condition": ["<", "phone", "1"]}, "not a condition"),
        ({"condition": "phone = 1"}, "not a condition"),
    ],
)
def test_rejects_invalid_query(settings, complaint, spark, odd, out):
    with pytest.raises(ValueError, match=complaint):
        run_job(spark, "record_query", odd, out, **settings)


def test_cli_settings_are_converted_to_job_parameter_types():
    assert parse_job_args(
        JOBS["capture_stream"],
        ["topic=007", "start=5", 'modules=["Leads"]', "period=1 minute"],
    ) == {
        "topic": "007",
        "start": 5,
        "modules": ["Leads"],
        "period": "1 minute",
    }
    route = {"module": "m", "table_name": "t", "write_name": "w", "create_op": "c"}
    routing_args = parse_job_args(
        JOBS["request_stream"],
        [f"routing={json.dumps({'get_topic': 'g', 'routes': [route]})}"],
    )
    assert routing_args == {"routing": Routing(get_topic="g", routes=(Route(**route),))}
    connect_args = parse_job_args(
        JOBS["remote_command_delivery"], ["connect=contextlib:nullcontext"]
    )
    assert connect_args == {"connect": nullcontext}
    with pytest.raises(ValueError, match="no setting 'colour'"):
        parse_job_args(JOBS["capture_stream"], ["colour=red"])


@pytest.mark.usefixtures("spark")
def test_cli_runs_job_and_writes_result(dataset, out, capsys):
    data = dataset(
        target_records=[make_record("12x1", phone="1"), make_record("12x2", phone="2")]
    )
    main(
        [
            "record_query",
            data.path,
            "--out",
            out,
            "--set",
            'condition=["=", "phone", "2"]',
        ]
    )
    assert [row["record_id"] for row in read_output(out, "result")] == ["12x2"]
    assert "12x2" in capsys.readouterr().out


def test_cli_leaves_no_intermediate_checkpoints(spark, odd, out):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    main(["external_key_lookup", odd.path, "--out", out])
    assert (
        read_output(out, "result") and set(checkpoint_dir.iterdir()) == entries_before
    )
