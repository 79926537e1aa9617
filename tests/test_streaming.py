"""Live tables converge to the same result regardless of arrival order, batch size or restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from holdfast.jobs import JOBS
from holdfast.operators.skew import fits_in_memory
from holdfast.plans.explore import register_warehouse_views
from holdfast.session import session_settings
from holdfast.sources.warehouse import LIVE, Warehouse
from holdfast.streaming.alerts import stream_escalation_alerts
from holdfast.streaming.runner import Pace, consume_stream, read_stream
from holdfast.streaming.usage import (
    MAX_STATE_STORES,
    stream_feature_usage_daily,
    stream_usage_ingest,
)
from tests.helpers import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    day,
    make_rows,
    crash_after_publish,
    crash_before_publish,
)

# Job name -> (last table published by each micro-batch, raw tables read as streams).
STREAMS = {
    "stream_usage_ingest": ("feature_usage", ["feature_usage"]),
    "stream_feature_usage_daily": ("feature_usage_daily", ["feature_usage"]),
    "stream_account_activity": (
        "account_activity",
        ["feature_usage", "support_tickets", "churn_events"],
    ),
    "stream_escalation_alerts": ("escalations", ["support_tickets"]),
    "stream_current_mrr": ("subscriptions", ["subscription_extracts"]),
}


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_with_crashes_before_and_after_publish(
    spark, awkward, awkward_rows, tmp_path, warehouse, name
):
    (table, streamed_tables), source = STREAMS[name], str(tmp_path / "arriving")
    add_file(source, "subscriptions", awkward_rows["subscriptions"])

    def add_files_and_run(slice_index: int):
        for raw_table in streamed_tables:
            add_file(source, raw_table, awkward_rows[raw_table][slice_index::3])
        return JOBS[name](spark, source, warehouse, Pace(files_per_batch=1))

    add_files_and_run(2)
    with crash_before_publish(f"{LIVE}/{table}"):
        add_files_and_run(0)
    with crash_after_publish(f"{LIVE}/{table}"):
        JOBS[name](spark, source, warehouse)
    assert_matches_sql(add_files_and_run(1), name, awkward)
    assert not spark.streams.active


@pytest.mark.parametrize(
    "name",
    ["stream_account_activity", "stream_escalation_alerts", "stream_current_mrr"],
)
def test_single_row_batch_does_not_rewrite_existing_files(
    spark, tables, awkward_rows, warehouse, name
):
    def get_live_paths() -> set[str]:
        return {
            path
            for table in Warehouse(spark, warehouse).tables_in(LIVE).values()
            for path in table.paths()
        }

    source = tables(**awkward_rows)
    late_date = day("2024-11-01")
    JOBS[name](spark, source, warehouse)
    paths_before = get_live_paths()
    ticket = make_rows(
        "ticket_id account_id submitted_at escalation_flag",
        ("late", "a5", late_date, True),
    )
    add_file(source, "support_tickets", ticket)
    extract = make_rows(
        "subscription_id extract_date mrr_amount churn_flag",
        ("s5", day("2025-01-01"), 7, False),
    )
    add_file(source, "subscription_extracts", extract)
    assert_matches_sql(JOBS[name](spark, source, warehouse), name, source)
    assert paths_before < get_live_paths()
    assert {
        spark.read.parquet(path).count() for path in get_live_paths() - paths_before
    } == {1}


def test_deltas_are_compacted_once_larger_than_base(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr("holdfast.streaming.live.MIN_DELTAS", 2)
    columns = "subscription_id extract_date mrr_amount churn_flag"
    for month in (1, 2, 4, 3):
        add_file(
            tmp_path,
            "subscription_extracts",
            make_rows(columns, ("s", day(f"2024-0{month}-01"), month, False)),
        )
    JOBS["stream_current_mrr"](spark, str(tmp_path), warehouse, Pace(files_per_batch=1))
    assert len(Warehouse(spark, warehouse).table(LIVE, "subscriptions").paths()) == 2
    register_warehouse_views(spark, warehouse)
    assert_same_rows(spark.table("live_subscriptions").select("mrr_amount"), [(4,)])
    assert_same_rows(spark.table("live_current_mrr"), [(None, 1, 0, 4)])


def test_micro_batch_has_size_estimate(spark, awkward, warehouse):
    table = Warehouse(spark, warehouse).table(LIVE, "copy")
    size_checks = []

    def process_batch(batch_df, _):
        size_checks.append(fits_in_memory(batch_df.distinct()))
        table.append(batch_df)

    consume_stream(
        read_stream(spark, awkward, "feature_usage", Pace()),
        table,
        process_batch,
        Pace(),
    )
    assert size_checks == [True]


def test_daily_usage_caps_state_stores_with_many_shuffle_partitions(
    spark, awkward, warehouse
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        stream_feature_usage_daily(spark, awkward, warehouse)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    state_dir = Path(warehouse, LIVE, "feature_usage_daily", "checkpoint", "state", "0")
    assert len(list(state_dir.glob("[0-9]*"))) == MAX_STATE_STORES


def test_alerts_update_on_late_tickets_and_ignore_duplicates(
    spark, tmp_path, warehouse
):
    def ingest_and_get_alerts(*days_of_may: int):
        tickets = [
            (f"t{day_num}", "a", day(f"2024-05-{day_num:02}"), True)
            for day_num in days_of_may
        ]
        columns = "ticket_id account_id submitted_at escalation_flag"
        add_file(tmp_path, "support_tickets", make_rows(columns, *tickets))
        alerts_df = stream_escalation_alerts(spark, str(tmp_path), warehouse)
        return alerts_df.select("escalated_tickets", "alert_ticket_id")

    assert_same_rows(ingest_and_get_alerts(5, 6, 6), [])
    assert_same_rows(ingest_and_get_alerts(7, 5), [(3, "t7")])
    assert_same_rows(ingest_and_get_alerts(1), [(4, "t6")])


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, warehouse):
    def wait_for_row_count(row_count: int) -> None:
        for _ in range(240):
            table = Warehouse(spark, warehouse).table(LIVE, "feature_usage")
            if table.exists and table.read().count() == row_count:
                return
            time.sleep(0.5)
        pytest.fail(f"The table never had {row_count} rows")

    add_file(tmp_path, "feature_usage", make_rows("usage_id", ["u1"]))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_usage_ingest, spark, str(tmp_path), warehouse, Pace(poll_seconds=1)
        )
        try:
            wait_for_row_count(1)
            add_file(tmp_path, "feature_usage", make_rows("usage_id", ["u1"], ["u2"]))
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(future.result().select("usage_id"), [("u1",), ("u2",)])
