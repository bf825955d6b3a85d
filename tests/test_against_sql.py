"""Each job against a DuckDB statement of its result, on small inputs and
on the copy of the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import bag_diff, duckdb_rows, spark_rows
from stowline.plans import cdc, cdc_sql, messages, messages_sql, requests, rows, rows_sql

CASES = [
    (cdc.cdc_change_log, cdc_sql.CHANGE_LOG_SQL),
    (cdc.cdc_mirror, cdc_sql.MIRROR_SQL),
    (cdc.cdc_schema_history, cdc_sql.SCHEMA_HISTORY_SQL),
    (cdc.cdc_live_rows, cdc_sql.LIVE_ROWS_SQL),
    (cdc.cdc_deleted_rows, cdc_sql.DELETED_ROWS_SQL),
    (cdc.cdc_mirror_from_snapshot, cdc_sql.MIRROR_FROM_SNAPSHOT_SQL),
    (cdc.cdc_routed_tables, cdc_sql.ROUTED_TABLES_SQL),
    (cdc.cdc_out_of_order_changes, cdc_sql.OUT_OF_ORDER_SQL),
    (cdc.due_date_groups_from_mirror, cdc_sql.DUE_DATE_GROUPS_FROM_MIRROR_SQL),
    (cdc.mirror_copy_to_text_table, cdc_sql.MIRROR_COPY_SQL),
    (cdc.reconcile_mirror_with_operational, cdc_sql.RECONCILE_SQL),
    (rows.list_records, rows_sql.LIST_RECORDS_SQL),
    (rows.is_store_empty, rows_sql.IS_STORE_EMPTY_SQL),
    (rows.derive_done_flags, rows_sql.DERIVE_DONE_SQL),
    (rows.format_date_columns, rows_sql.FORMAT_DATES_SQL),
    (rows.due_date_groups_from_rows, rows_sql.DUE_DATE_GROUPS_FROM_ROWS_SQL),
    (rows.validate_operational_rows, rows_sql.VALIDATE_ROWS_SQL),
    (rows.export_delimited_dump, rows_sql.EXPORT_DUMP_SQL),
    (rows.load_dump_files, rows_sql.LOAD_DUMP_SQL),
    (requests.find_records_by_key, rows_sql.FIND_BY_KEY_SQL),
    (requests.delete_records_by_key, rows_sql.DELETE_BY_KEY_SQL),
    (messages.decode_message_keys, messages_sql.DECODE_KEYS_SQL),
    (rows.encode_message_keys, messages_sql.ENCODE_KEYS_SQL),
    (messages.split_message_fragments, messages_sql.SPLIT_FRAGMENTS_SQL),
    (messages.register_lake_tables, cdc_sql.REGISTERED_TABLE_COUNTS_SQL),
    (rows.clear_text_table, rows_sql.CLEARED_TEXT_TABLE_SQL),
    (rows.dump_round_trip_diff, rows_sql.DUMP_ROUND_TRIP_DIFF_SQL),
    (messages.stream_messages_to_raw_table, messages_sql.RAW_MESSAGES_SQL),
    (messages.stream_messages_to_console, messages_sql.RAW_MESSAGES_SQL),
    (messages.stream_resume_after_stop, messages_sql.RAW_MESSAGES_SQL),
    (messages.stream_relay_messages, messages_sql.RELAYED_MESSAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"{base} missing")
    s_cols, s_rows = spark_rows(job(spark, base))
    d_cols, d_rows = duckdb_rows(sql, base)
    assert s_cols == d_cols
    only_spark, only_sql = bag_diff(s_rows, d_rows)
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
