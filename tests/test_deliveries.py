"""Tests for idempotent loading and merging of CSV deliveries. Malformed lines are synthetic."""

from __future__ import annotations

import csv

import pytest

from holdfast.plans.corrections import delivery_merge
from holdfast.plans.csv_load import (
    churn_events_csv_load,
    load_files,
    raw_csv_load,
    ingest_csv_files,
)
from holdfast.plans.usage_delivery import (
    feature_usage_delivery_upsert,
    usage_totals_incremental_refresh,
)
from holdfast.session import session_settings
from holdfast.sources.raw import RawTables
from holdfast.sources.schemas import BUSINESS_TABLES
from holdfast.sources.warehouse import (
    ANALYTICS,
    CURRENT,
    INBOX,
    QUARANTINE,
    RAW,
    STAGING,
    Warehouse,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_csv_lines,
    make_rows,
    shuffles_of_writes,
    crash_before_publish,
)

STORED_USAGE = make_rows(
    "usage_id subscription_id usage_date feature_name usage_count",
    ("moved", "s", day("2024-10-05"), "search", 1),
    ("moved", "s", day("2024-11-05"), "search", 2),
    ("moved", None, day("2024-11-05"), "search", 4),
    ("kept", "s", day("2024-12-05"), "search", 8),
)
JANUARY_DELIVERY = make_csv_lines(
    "feature_usage",
    "january.csv",
    100,
    "moved,s,2025-01-05,search,16,,,",
    "new,s,2025-01-05,search,32,,,",
    "broken,s,2025-01-32,search,1,,,",
)
FEBRUARY_DELIVERY = make_csv_lines(
    "feature_usage",
    "february.csv",
    200,
    "new,s,2025-02-05,search,64,,,",
    "late,s,2025-01-05,search,128,,,",
)


def test_load_is_idempotent_after_crash_and_rerun(spark, awkward, warehouse):
    churn_events_csv_load(spark, awkward, warehouse)
    with crash_before_publish("audit/loaded_files"):
        raw_csv_load(spark, awkward, warehouse)
    raw_csv_load(spark, awkward, warehouse)
    load_log = raw_csv_load(spark, awkward, warehouse)
    assert_matches_sql(load_log, "raw_csv_load", awkward)

    loaded_counts = dict(load_log.groupBy("source_table").sum("loaded_rows").collect())
    raw = RawTables(spark, f"{warehouse}/{RAW}")
    for name, schema in BUSINESS_TABLES.items():
        assert (raw.table(name).schema, raw.table(name).count()) == (
            schema,
            loaded_counts[name],
        )
    quarantined = Warehouse(spark, warehouse).table(QUARANTINE, "csv_lines").read()
    rejected_counts = load_log.select("file_name", "rejected_lines").collect()
    assert_same_rows(
        quarantined.filter("reason IS NOT NULL").groupBy("file_name").count(),
        rejected_counts,
    )


def test_lines_are_ingested_once_with_sequential_ids(spark, tmp_path, warehouse):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    january = [f"u{i},s" for i in range(300)]
    (delivery_dir / "feature_usage_01.csv").write_text(
        "\r\n".join([*january, "", "last"])
    )
    (delivery_dir / "invoices.csv").write_text("i1\n")
    (delivery_dir / "notes.txt").write_text("not a delivery\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        ingest_csv_files(spark, str(delivery_dir), warehouse)
    (delivery_dir / "accounts_02.csv").write_text("a1\n")
    files = ingest_csv_files(spark, str(delivery_dir), warehouse)

    assert_same_rows(
        files.drop("file_name"), [("feature_usage", 302), ("", 1), ("accounts", 1)]
    )
    lines = RawTables(spark, f"{warehouse}/{INBOX}").csv_lines
    assert_same_rows(
        lines.select("line_id", "line"),
        enumerate([*january, "", "last", "i1", "a1"], start=1),
    )


@pytest.mark.parametrize(
    "deliveries",
    [
        (JANUARY_DELIVERY, FEBRUARY_DELIVERY, JANUARY_DELIVERY),
        (FEBRUARY_DELIVERY, JANUARY_DELIVERY),
    ],
)
def test_upsert_keeps_latest_record_regardless_of_merge_order(
    spark, tables, warehouse, deliveries
):
    store = Warehouse(spark, warehouse)
    december_paths = set()
    for lines in deliveries:
        source = tables(feature_usage=STORED_USAGE, csv_lines=lines)
        merged = feature_usage_delivery_upsert(spark, source, warehouse)
        december_paths.update(store.table(STAGING, "feature_usage").paths(["202412"]))
    assert_same_rows(
        merged.select("usage_id", "usage_count", "line_id"),
        [
            ("moved", 4, None),
            ("kept", 8, None),
            ("moved", 16, 101),
            ("new", 64, 201),
            ("late", 128, 202),
        ],
    )
    assert len(december_paths) == 1
    quarantined = store.table(QUARANTINE, "usage_lines").read()
    assert_same_rows(
        quarantined.select("line_id", "reason"), [(103, "invalid usage_date")]
    )


def test_upsert_recovers_after_crash(spark, tables, awkward, awkward_rows, warehouse):
    initial_lines = [
        line
        for line in awkward_rows["csv_lines"]
        if line["file_name"].endswith("_0.csv")
    ]
    initial_source = tables(
        feature_usage=awkward_rows["feature_usage"], csv_lines=initial_lines
    )
    feature_usage_delivery_upsert(spark, initial_source, warehouse)
    with crash_before_publish("staging/feature_usage"):
        feature_usage_delivery_upsert(spark, awkward, warehouse)
    merged = feature_usage_delivery_upsert(spark, awkward, warehouse)
    assert_matches_sql(merged, "feature_usage_delivery_upsert", awkward)


def test_corrections_replace_rows_in_every_current_table(spark, tables, warehouse):
    first_source = tables(
        accounts=make_rows(
            "account_id signup_date seats",
            ("a1", day("2024-03-01"), 1),
            ("a2", None, 2),
        ),
        support_tickets=make_rows("ticket_id priority", ("t1", "low"), ("t1", "low")),
        csv_lines=make_csv_lines(
            "accounts",
            "a_01.csv",
            0,
            "a1,,,,2024-04-01,,,10,,",
            "a3,,,,,,,3,,",
            ",,,,,,,,,",
        ),
    )
    second_source = tables(
        csv_lines=[
            *make_csv_lines(
                "accounts", "a_02.csv", 10, "a3,,,,,,,29,,", "a3,,,,,,,30,,"
            ),
            *make_csv_lines("support_tickets", "t_02.csv", 20, "t1,,,,,urgent,,,"),
        ]
    )
    delivery_merge(spark, first_source, warehouse)
    with crash_before_publish("current/accounts"):
        delivery_merge(spark, second_source, warehouse)
    delivery_merge(spark, second_source, warehouse)

    current = RawTables(spark, f"{warehouse}/{CURRENT}")
    assert_same_rows(
        current.accounts.select("account_id", "seats"),
        [("a1", 10), ("a2", 2), ("a3", 30)],
    )
    assert_same_rows(
        current.support_tickets.select("ticket_id", "priority"), [("t1", "urgent")]
    )
    assert current.churn_events.isEmpty()
    quarantined = (
        Warehouse(spark, warehouse).table(QUARANTINE, "keyless_accounts").read()
    )
    assert_same_rows(
        quarantined.select("file_name", "line_id", "reason"),
        [("a_01.csv", 3, "missing account_id")],
    )


def test_incremental_refresh_processes_each_file_once(spark, tables, warehouse):
    def get_totals_table():
        return Warehouse(spark, warehouse).table(ANALYTICS, "feature_daily_totals")

    usage_totals_incremental_refresh(
        spark, tables(feature_usage=STORED_USAGE, csv_lines=JANUARY_DELIVERY), warehouse
    )
    december_paths = get_totals_table().paths(["202412"])
    february_source = tables(csv_lines=FEBRUARY_DELIVERY)
    with crash_before_publish("analytics/feature_daily_totals"):
        usage_totals_incremental_refresh(spark, february_source, warehouse)
    changes = usage_totals_incremental_refresh(spark, february_source, warehouse)
    assert_same_rows(
        changes.select("action", "added_events", "events"),
        [("update", 1, 3), ("insert", 1, 1)],
    )

    usage_totals_incremental_refresh(
        spark, tables(csv_lines=JANUARY_DELIVERY + FEBRUARY_DELIVERY), warehouse
    )
    assert [
        row.usage_count
        for row in get_totals_table().read().orderBy("usage_date").collect()
    ] == [1, 6, 8, 176, 64]
    assert get_totals_table().paths(["202412"]) == december_paths


def make_fixed_name_delivery(month: int) -> list[dict]:
    usage = [
        f"u{month},s,2025-0{month}-05,search,{month},,,",
        "again,s,2025-01-05,search,8,,,",
        "broken",
    ]
    return [
        *make_csv_lines(
            "feature_usage",
            "feature_usage.csv",
            100 * month,
            *usage,
            ",s,2025-01-05,search,1,,,",
        ),
        *make_csv_lines(
            "churn_events", "churn_events.csv", 100 * month + 50, f"c{month},a,,,,,,,"
        ),
    ]


@pytest.mark.parametrize(
    ("job", "layer", "table"),
    [
        (raw_csv_load, RAW, "feature_usage"),
        (churn_events_csv_load, RAW, "churn_events"),
        (delivery_merge, CURRENT, "feature_usage"),
        (usage_totals_incremental_refresh, ANALYTICS, "feature_daily_totals"),
    ],
)
def test_incremental_loads_with_reused_file_names_match_full_rebuild(
    spark, tables, tmp_path, job, layer, table
):
    january = make_fixed_name_delivery(1)
    february = make_fixed_name_delivery(2)
    incremental, rebuilt = (
        Warehouse(spark, tmp_path / name) for name in ("monthly", "rebuilt")
    )
    full_source = tables(feature_usage=STORED_USAGE, csv_lines=january + february)
    job(spark, full_source, rebuilt.path)
    for lines in (january, february):
        job(
            spark, tables(feature_usage=STORED_USAGE, csv_lines=lines), incremental.path
        )
    assert_same_rows(
        incremental.table(layer, table).read(),
        rebuilt.table(layer, table).read().collect(),
    )
    assert_matches_sql(
        job(spark, full_source, incremental.path), job.__name__, full_source
    )


def test_file_is_reingested_only_when_content_changes(spark, tmp_path, warehouse):
    for content, expected_total_lines in [
        ("a1\na2\n", 2),
        ("a1\na2\n", 2),
        ("a2\na1\n", 4),
    ]:
        (tmp_path / "accounts.csv").write_text(content)
        assert (
            ingest_csv_files(spark, str(tmp_path), warehouse).first().total_lines
            == expected_total_lines
        )


def test_preserves_multiline_fields_and_isolates_unclosed_quotes(
    spark, tmp_path, warehouse
):
    texts = [
        "a\nb",
        "a\r\nb\r",
        "\n",
        "\n\n",
        'x,\n"y"\n,',
        ",",
        "plain",
        "\r",
        '"\n"',
        "\n",
        "c9,a,,,,,,,\n" * 40,
    ]
    with (tmp_path / "churn_events.csv").open("w", newline="") as file:
        file.write(
            'open,a,,,,,,,"never closed\r\nbetween,a,,,,,,,fine\r\nstray",a,,,,,,,\r\n'
        )
        csv.writer(file).writerows(
            [f"c{i}", "a", *[""] * 6, text] for i, text in enumerate(texts)
        )
        file.write(
            'bad,a,2025-13-01,,,,,,"two\nlines"\r\nopen,a,,,,,,,"never closed\r\nlast,a,,,,,,,fine'
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        profile = (
            load_files(spark, str(tmp_path), warehouse)
            .filter("source_table = 'churn_events'")
            .first()
        )
    assert (profile.loaded_rows, profile.rejected_records, profile.multiline_rows) == (
        13,
        4,
        9,
    )
    loaded = RawTables(spark, f"{warehouse}/{RAW}").churn_events.select(
        "churn_event_id", "feedback_text"
    )
    written_rows = [(f"c{i}", text) for i, text in enumerate(texts)]
    assert_same_rows(loaded, [*written_rows, ("between", "fine"), ("last", "fine")])


def test_line_ids_are_contiguous_and_only_blocks_with_multiline_records_are_shuffled(
    spark, tmp_path, warehouse, as_if_large
):
    records = [f"c{i},a,,,,,,,{'x' * 500}" for i in range(2_000)]
    records[700] = 'c700,a,,,,,,,"' + "\n".join(["y" * 20_000] * 3) + '"'
    (tmp_path / "churn_events_1.csv").write_text("\n".join(records[:1_500]))
    (tmp_path / "churn_events_2.csv").write_text("\n".join(records[1_500:]))
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "30000"}
    ), shuffles_of_writes() as shuffle_sizes:
        ingest_csv_files(spark, str(tmp_path), warehouse)
    lines = RawTables(spark, f"{warehouse}/{INBOX}").csv_lines
    assert_same_rows(lines.select("line_id", "line"), enumerate(records, start=1))
    assert 0 < sum(shuffle_sizes) < sum(map(len, records))
