"""Registry of all jobs that run on a directory of tables or files, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from syncline.plans import (
    capture,
    history,
    index,
    learning,
    messaging,
    monitoring,
    records,
    repair,
    replication,
    requests,
)
from syncline.streaming.activity import activity_rollup_stream, feed_folder
from syncline.streaming.appending import topic_append_stream
from syncline.streaming.capture import capture_stream, sync_publish
from syncline.streaming.commands import command_merge_stream
from syncline.streaming.index import index_stream, ticket_access_stream
from syncline.streaming.monitors import change_rate_stream, topic_trace_stream
from syncline.streaming.polling import source_poll_stream
from syncline.streaming.remote import remote_replication
from syncline.streaming.remote_requests import remote_request_stream
from syncline.streaming.replica import (
    replica_bootstrap,
    replica_stream,
    sync_to_replica,
)
from syncline.streaming.request_patterns import (
    request_session_stream,
    resend_dedup_stream,
    save_signed_match_stream,
)
from syncline.streaming.requests import request_stream, ticket_sales_stream

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


BATCH_JOBS = _index_by_name(
    capture.change_scan,
    capture.module_catalog,
    capture.record_id_split,
    capture.module_resolve,
    capture.message_encode,
    capture.change_union,
    capture.change_unnest,
    capture.retrieve_by_id,
    capture.sync_export,
    capture.sync_outages,
    capture.sync_cursor_audit,
    capture.describe_catalog,
    replication.change_decode,
    replication.operation_split,
    replication.latest_change,
    replication.change_log_compaction,
    replication.redundant_update_filter,
    replication.field_projection,
    replication.external_key_mapping,
    replication.external_key_lookup,
    replication.first_match,
    replication.replica_commands,
    replication.command_build,
    replication.record_delete,
    replication.replica_rebuild,
    replication.quarantine_replay,
    repair.replica_reconcile,
    repair.replica_backfill,
    repair.replica_dedupe,
    repair.echo_chains,
    repair.contact_clusters,
    requests.topic_dispatch,
    requests.message_decode,
    requests.request_routing,
    requests.module_alias,
    requests.create_routing,
    requests.request_validation,
    requests.owner_stamp,
    requests.request_commands,
    requests.request_writes,
    requests.revise_replies,
    requests.lookup_id_or_name,
    requests.lookup_id_or_name_at,
    requests.custom_creates,
    records.record_query,
    records.json_export,
    records.record_create,
    records.record_update,
    records.record_revise,
    records.record_upsert,
    records.command_log_merge,
    records.command_log_replay,
    records.invoke_operation,
    records.remote_command_delivery,
    messaging.topic_scan,
    messaging.message_trace,
    messaging.message_defaults,
    messaging.topic_publish,
    messaging.response_classify,
    messaging.reply_routing,
    messaging.ticket_fanout,
    messaging.failed_write_redrive,
    index.index_put,
    index.index_patch,
    index.index_delete,
    index.ticket_index_reconcile,
    history.record_history,
    history.snapshot_as_of,
    history.field_change_log,
    monitoring.capture_loss_audit,
    monitoring.change_order_audit,
    monitoring.capture_lag_quantiles,
    monitoring.partition_audit,
    monitoring.service_error_report,
    monitoring.schema_drift,
    monitoring.changed_records_estimate,
    monitoring.hot_records,
    monitoring.field_inventory,
    monitoring.search_field_profile,
    learning.contact_link_model,
    learning.call_refusal_model,
)

STREAM_JOBS = _index_by_name(
    capture_stream,
    sync_publish,
    replica_stream,
    sync_to_replica,
    replica_bootstrap,
    request_stream,
    ticket_sales_stream,
    index_stream,
    ticket_access_stream,
    activity_rollup_stream,
    topic_trace_stream,
    change_rate_stream,
    request_session_stream,
    resend_dedup_stream,
    save_signed_match_stream,
    topic_append_stream,
    command_merge_stream,
)

# These jobs read a directory of JSON files instead of a directory of tables.
FILE_JOBS = _index_by_name(messaging.scan_folder, feed_folder)

# These jobs require a caller-supplied client for the record service or the sources.
CLIENT_JOBS = _index_by_name(
    source_poll_stream,
    remote_replication,
    replication.remote_lookup_delete,
    remote_request_stream,
)

JOBS = BATCH_JOBS | STREAM_JOBS | FILE_JOBS | CLIENT_JOBS
