"""Tests for the jobs that build and update the silver, gold and serving tables."""

import logging
import math
import threading
from datetime import date

import pytest

from shopmetrics import schemas
from shopmetrics.jobs import daily, late
from shopmetrics.jobs import gold as gold_jobs
from shopmetrics.jobs.exploration import exploratory_report, save_cleaned_snapshot
from shopmetrics.jobs.inspection import layer_report
from shopmetrics.jobs.migration import migrate_silver
from shopmetrics.jobs.purge import purge_crawlers
from shopmetrics.jobs.quarantine import quarantine_lines
from shopmetrics.jobs.silver import (
    LoadReport,
    MalformedTimestampsError,
    bronze_to_silver,
    replace_silver,
)
from shopmetrics.operators import joins
from shopmetrics.operators.gold import daily_product_metrics
from shopmetrics.sources.csv import csv_lines
from shopmetrics.sources.parquet import DatedTable, gold_table, silver_table
from tests.support import (
    assert_same_table,
    event,
    fail_on_call,
    make_df,
    instant,
    to_sorted_rows,
    count_rows_read,
    make_silver_df,
    get_parquet_mtimes,
    make_df_from_tuples,
    write_csv,
)

APRIL_1, APRIL_2, APRIL_3, QUIET_DAY = (date(2020, 4, day) for day in (1, 2, 3, 9))
EVENTS = [
    event("2020-04-01 00:00:00"),
    event("2020-04-01 23:59:59", "purchase"),
    event("2020-04-01 23:59:59", "purchase"),
    event("2020-04-02 00:00:00", product_id=2, brand=None, price=math.nan),
    event("2020-04-03 12:00:00", product_id=3),
    event(None),
    event(user_id=None),
]
MALFORMED_EVENT = event("2020-04-31 12:00:00")
FAST_RETRY_POLICY = daily.RetryPolicy(
    poll_interval=0.05, input_timeout=20, retry_delay=0
)


@pytest.fixture
def export(tmp_path):
    return write_csv(tmp_path / "landing" / "april.csv", EVENTS)


@pytest.fixture
def silver(spark, tmp_path):
    return replace_silver(make_df(spark, EVENTS), f"{tmp_path}/silver")


@pytest.fixture
def gold(silver, tmp_path):
    return gold_jobs.rebuild_gold(silver.read(), f"{tmp_path}/gold")


def make_run_requests(spark, *date_strings, first_id=1):
    rows = [
        (run_id, instant("2020-05-01 08:00:00"), date_string)
        for run_id, date_string in enumerate(date_strings, start=first_id)
    ]
    return make_df_from_tuples(spark, rows, schemas.RUN_REQUESTS.toDDL())


def make_late_events(spark, rows, arrived="2020-04-05 00:00:00"):
    return make_df(
        spark,
        [row | {"delivery_id": 1, "arrived_at": instant(arrived)} for row in rows],
        schemas.LATE_EVENTS,
    )


def test_load_is_idempotent_and_reports_row_counts(spark, export, tmp_path):
    for strict in (False, True):
        assert bronze_to_silver(
            spark, export, f"{tmp_path}/silver", strict
        ) == LoadReport(rows_in=7, rows_clean=5)
    assert silver_table(spark, f"{tmp_path}/silver").dates() == [
        APRIL_1,
        APRIL_2,
        APRIL_3,
    ]


def test_load_without_valid_rows_empties_silver(spark, silver, tmp_path):
    assert bronze_to_silver(
        spark, write_csv(tmp_path / "bad.csv", [MALFORMED_EVENT]), silver.path
    ) == LoadReport(1, 0)


def test_load_counts_rows_without_rereading_silver(spark, export, tmp_path):
    assert count_rows_read(
        spark, lambda: bronze_to_silver(spark, export, f"{tmp_path}/silver")
    ) == len(EVENTS)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize(
    ("records", "kept"),
    [([], 0), ([event(None), event(user_id=None)], 0), (EVENTS * 100, 500)],
)
def test_load_report_matches_written_row_count(
    spark, large_cluster, tmp_path, records, kept, strict
):
    export = write_csv(tmp_path / "export.csv", records)
    silver = silver_table(spark, f"{tmp_path}/silver")
    assert bronze_to_silver(spark, export, silver.path, strict) == LoadReport(
        len(records), kept
    )
    assert silver.read().count() == kept


def test_load_of_empty_file_reports_zero_rows(spark, silver, tmp_path):
    (tmp_path / "empty.csv").touch()
    assert bronze_to_silver(spark, f"{tmp_path}/empty.csv", silver.path) == LoadReport(
        0, 0
    )
    assert silver.read().isEmpty()


def test_failed_strict_load_leaves_silver_unchanged(spark, silver, tmp_path):
    mtimes_before = get_parquet_mtimes(silver.path)
    with pytest.raises(MalformedTimestampsError) as exc_info:
        bronze_to_silver(
            spark,
            write_csv(tmp_path / "bad.csv", [*EVENTS, MALFORMED_EVENT]),
            silver.path,
            strict=True,
        )
    assert to_sorted_rows(exc_info.value.findings) == [
        (MALFORMED_EVENT["event_time"], 1)
    ]
    assert get_parquet_mtimes(silver.path) == mtimes_before


def test_jobs_reject_overwriting_their_input(spark, export, silver, tmp_path):
    with pytest.raises(ValueError, match="would destroy the input"):
        bronze_to_silver(spark, export, str(tmp_path))
    with pytest.raises(ValueError, match="would destroy the input"):
        gold_jobs.silver_to_gold(
            spark, silver.path, silver.path, APRIL_1, None, keep_other_dates=False
        )


def test_silver_to_gold_can_drop_other_partitions(spark, silver, gold):
    gold_jobs.silver_to_gold(
        spark, silver.path, gold.path, APRIL_2, None, keep_other_dates=False
    )
    assert gold.dates() == [APRIL_2]


def test_daily_run_times_out_without_input(spark, tmp_path):
    with pytest.raises(TimeoutError):
        daily.run_daily(
            spark,
            f"{tmp_path}/*.csv",
            f"{tmp_path}/data",
            APRIL_1,
            None,
            daily.RetryPolicy(0.01, 0.05),
        )
    assert not list(tmp_path.iterdir())


def test_daily_run_retries_only_failed_stage(spark, export, tmp_path, monkeypatch):
    load_calls = fail_on_call(monkeypatch, daily, "bronze_to_silver")
    publish_calls = fail_on_call(monkeypatch, daily, "silver_to_gold", 1)
    assert daily.run_daily(
        spark, export, f"{tmp_path}/data", APRIL_1, None, FAST_RETRY_POLICY
    ).dates() == [APRIL_1]
    assert (len(load_calls), len(publish_calls)) == (1, 2)


def test_resumed_run_skips_completed_stages(spark, export, tmp_path, monkeypatch):
    load_calls = fail_on_call(monkeypatch, daily, "bronze_to_silver")
    fail_on_call(monkeypatch, daily, "silver_to_gold", 1, 2)
    args = (
        spark,
        export,
        f"{tmp_path}/data",
        APRIL_1,
        None,
        FAST_RETRY_POLICY,
        "nightly",
    )
    with pytest.raises(OSError, match="Simulated"):
        daily.run_daily(*args)
    assert daily.run_daily(*args).dates() == [APRIL_1]
    assert len(load_calls) == 1


def test_backfill_rejects_invalid_dates_and_rewrites_only_requested_partitions(
    spark, gold, tmp_path
):
    mtimes_before = get_parquet_mtimes(f"{gold.path}/processing_date={APRIL_3}")
    corrected_silver = replace_silver(
        make_df(spark, [event(product_id=8)]), f"{tmp_path}/corrected"
    )
    requests_df = make_run_requests(
        spark, None, "2020-04-31", "2020-04-02", "", "2020-04-01"
    )
    report = gold_jobs.backfill_gold(
        corrected_silver.read_dates, requests_df, gold.path, f"{tmp_path}/progress"
    )
    assert report == gold_jobs.BackfillReport(
        [APRIL_1, APRIL_2], rejected_run_ids=[2, 4]
    )
    assert to_sorted_rows(gold.read().select("processing_date", "product_id")) == [
        (APRIL_1, 8),
        (APRIL_3, 3),
    ]
    assert get_parquet_mtimes(f"{gold.path}/processing_date={APRIL_3}") == mtimes_before


def test_resumed_backfill_skips_completed_dates(spark, silver, tmp_path, monkeypatch):
    def run_backfill(requests_df):
        return gold_jobs.backfill_gold(
            silver.read_dates,
            requests_df,
            f"{tmp_path}/gold",
            f"{tmp_path}/progress",
            1,
        ).dates

    requests_df = make_run_requests(spark, "2020-04-03", "2020-04-02", "2020-04-01")
    fail_on_call(monkeypatch, DatedTable, "replace_dates", 2)
    with pytest.raises(OSError, match="Simulated"):
        run_backfill(requests_df)
    assert run_backfill(requests_df) == [APRIL_2, APRIL_3]
    assert_same_table(
        gold_table(spark, f"{tmp_path}/gold").read(),
        daily_product_metrics(silver.read()),
    )
    assert run_backfill(
        requests_df.union(make_run_requests(spark, "2020-04-01", first_id=9))
    ) == [APRIL_1]


def test_merge_inserts_new_events_once_without_rewriting_files(spark, silver):
    mtimes_before = get_parquet_mtimes(silver.path)
    new_event = EVENTS[3] | {"brand": "unknown"}
    rows = [EVENTS[3], new_event, new_event, MALFORMED_EVENT]
    assert late.merge_late_events(
        make_late_events(spark, rows), silver.path
    ) == late.MergeReport(1, 2, 1, [APRIL_2])
    redelivered_df = make_late_events(spark, rows, arrived="2020-04-08 00:00:00")
    assert late.merge_late_events(redelivered_df, silver.path) == late.MergeReport(
        0, 3, 1, [APRIL_2]
    )
    assert to_sorted_rows(silver.read().groupBy("arrived_at").count()) == [
        (instant("2020-04-05 00:00:00"), 1),
        (None, 5),
    ]
    assert mtimes_before.items() <= get_parquet_mtimes(silver.path).items()


@pytest.mark.parametrize("write", ["append", "replace_dates"])
def test_restate_rewrites_only_partitions_with_new_events_even_after_failure(
    spark, silver, gold, monkeypatch, write
):
    mtimes_before = get_parquet_mtimes(f"{gold.path}/processing_date={APRIL_2}")
    rows = [
        EVENTS[3],
        event(event_type="cart"),
        event(product_id=None),
        event("2020-04-09 08:00:00"),
    ]
    fail_on_call(monkeypatch, DatedTable, write, 1)
    with pytest.raises(OSError, match="Simulated"):
        late.restate_gold(make_late_events(spark, rows), silver.path, gold.path)
    restated = late.restate_gold(make_late_events(spark, rows), silver.path, gold.path)
    assert restated.dates == [APRIL_1, QUIET_DAY]
    assert_same_table(gold.read(), daily_product_metrics(silver.read()))
    assert to_sorted_rows(
        restated.gold.select("processing_date", "product_id", "change")
    ) == [
        (APRIL_1, 1, "updated"),
        (APRIL_1, None, "inserted"),
        (APRIL_2, 2, "kept"),
        (APRIL_3, 3, "kept"),
        (QUIET_DAY, 1, "inserted"),
    ]
    assert get_parquet_mtimes(f"{gold.path}/processing_date={APRIL_2}") == mtimes_before


def test_cumulative_deliveries_restate_each_date_once(spark, silver, gold):
    first_delivery_df = make_late_events(spark, [event(product_id=8)])
    late.merge_late_events(first_delivery_df, silver.path)
    assert late.restate_gold(first_delivery_df, silver.path, gold.path).dates == [
        APRIL_1
    ]
    partition_mtimes = get_parquet_mtimes(f"{gold.path}/processing_date={APRIL_1}")
    all_deliveries_df = first_delivery_df.union(
        make_late_events(
            spark, [event("2020-04-02 09:00:00")], arrived="2020-04-06 00:00:00"
        )
    )
    restated = late.restate_gold(all_deliveries_df, silver.path, gold.path)
    assert restated.dates == [APRIL_2]
    assert to_sorted_rows(
        restated.gold.filter("change <> 'kept'").select("processing_date", "product_id")
    ) == [(APRIL_2, 1)]
    assert (
        get_parquet_mtimes(f"{gold.path}/processing_date={APRIL_1}") == partition_mtimes
    )

    table_mtimes = get_parquet_mtimes(gold.path)
    assert late.restate_gold(all_deliveries_df, silver.path, gold.path).dates == []
    assert get_parquet_mtimes(gold.path) == table_mtimes
    assert_same_table(gold.read(), daily_product_metrics(silver.read()))


def test_header_missing_user_id_leaves_silver_unchanged(
    spark, silver, export, tmp_path
):
    mtimes_before = get_parquet_mtimes(silver.path)
    (tmp_path / "may.csv").write_text(
        "event_time,customer\n2020-05-01 00:00:00 UTC,1\n"
    )
    with pytest.raises(ValueError, match="may.csv lacks user_id"):
        bronze_to_silver(spark, [export, f"{tmp_path}/may.csv"], silver.path)
    assert get_parquet_mtimes(silver.path) == mtimes_before


def test_unpartitioned_silver_can_be_published_and_migrated(
    spark, silver, gold, tmp_path, monkeypatch
):
    unpartitioned_path, new_silver_path, new_gold_path = (
        f"{tmp_path}/{name}" for name in ("flat", "new-silver", "new-gold")
    )
    silver.read().select(*schemas.EVENT_COLUMNS).write.parquet(unpartitioned_path)
    mtimes_before = get_parquet_mtimes(unpartitioned_path)
    assert (
        gold_jobs.silver_to_gold(
            spark, unpartitioned_path, new_gold_path, APRIL_1, None
        )
        == 3
    )
    assert to_sorted_rows(
        migrate_silver(spark, unpartitioned_path, new_silver_path, new_gold_path)
    )[0] == (APRIL_1, 3, 3, 1, 1, 0, 2, 20.0)
    assert_same_table(silver_table(spark, new_silver_path).read(), silver.read())
    assert_same_table(gold_table(spark, new_gold_path).read(), gold.read())
    assert get_parquet_mtimes(unpartitioned_path) == mtimes_before

    original_overwrite = DatedTable.overwrite
    monkeypatch.setattr(
        DatedTable,
        "overwrite",
        lambda table, df: original_overwrite(table, df.distinct()),
    )
    with pytest.raises(RuntimeError, match="had 3 rows, but 2"):
        migrate_silver(spark, unpartitioned_path, new_silver_path, new_gold_path)


def test_interrupted_purge_quarantines_each_crawler_event_exactly_once(
    spark, tmp_path, monkeypatch
):
    crawler_events = [
        event(user_id=9, product_id=product) for product in [1, *range(1, 31)]
    ]
    crawler_events.append(
        event("2020-04-09 08:00:00", "other", user_id=9, user_session=None)
    )
    silver = replace_silver(
        make_df(spark, EVENTS + crawler_events), f"{tmp_path}/silver"
    )
    gold = gold_jobs.rebuild_gold(silver.read(), f"{tmp_path}/gold")
    mtimes_before = get_parquet_mtimes(f"{silver.path}/event_date={APRIL_2}")
    args = (spark, silver.path, gold.path, f"{tmp_path}/quarantine")
    fail_on_call(monkeypatch, DatedTable, "replace_dates", 2, after_effect=True)
    with pytest.raises(OSError, match="Simulated"):
        purge_crawlers(*args)
    for _ in range(2):
        purged_gold_df = purge_crawlers(*args).select(
            "processing_date", "unique_users", "removed_events"
        )
        assert to_sorted_rows(purged_gold_df) == [
            (APRIL_1, 1, 2),
            (APRIL_2, 1, 0),
            (APRIL_3, 1, 0),
        ]
    assert_same_table(silver.read().drop("arrived_at"), make_silver_df(spark, EVENTS))
    assert_same_table(
        silver_table(spark, args[-1]).read().drop("arrived_at"),
        make_silver_df(spark, crawler_events),
    )
    assert get_parquet_mtimes(f"{silver.path}/event_date={APRIL_2}") == mtimes_before


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_subsequent_purge_adds_edge_case_and_duplicate_events_to_quarantine(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    def make_crawler_events(user_id):
        sparse_event = dict.fromkeys(schemas.EVENT_COLUMNS) | {
            "event_time": "1582-10-10 12:00:00 UTC",
            "user_id": user_id,
        }
        edge_case_event = event(
            "2020-04-02 08:00:00", "", user_id=user_id, brand="", price=math.nan
        )
        return [event(user_id=user_id, product_id=product) for product in range(30)] + [
            sparse_event,
            edge_case_event,
        ] * 2

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    silver = replace_silver(
        make_df(spark, make_crawler_events(9)), f"{tmp_path}/silver"
    )
    gold = gold_jobs.rebuild_gold(silver.read(), f"{tmp_path}/gold")
    quarantine = silver_table(spark, f"{tmp_path}/quarantine")
    assert purge_crawlers(spark, silver.path, gold.path, quarantine.path).isEmpty()
    assert silver.read().isEmpty()

    replace_silver(make_df(spark, EVENTS + make_crawler_events(8)), silver.path)
    gold_jobs.rebuild_gold(silver.read(), gold.path)
    purged_gold_df = purge_crawlers(spark, silver.path, gold.path, quarantine.path)
    assert_same_table(
        purged_gold_df.drop("removed_events"),
        daily_product_metrics(make_silver_df(spark, EVENTS)),
    )
    assert_same_table(silver.read().drop("arrived_at"), make_silver_df(spark, EVENTS))
    assert_same_table(
        quarantine.read().drop("arrived_at"),
        make_silver_df(spark, make_crawler_events(9) + make_crawler_events(8)),
    )
    for path in (silver.path, quarantine.path):
        assert set(spark.read.parquet(path).columns) == set(
            schemas.SILVER_WITH_SOURCE_FILE.names
        )


def test_reconciliation_finds_stale_and_missing_dates(spark, silver, gold):
    late.merge_late_events(
        make_late_events(spark, [event(user_id=5), event("2020-04-09 08:00:00")]),
        silver.path,
    )
    status_df = late.reconcile_layers(spark, silver.path, gold.path).select(
        "event_date", "status"
    )
    assert to_sorted_rows(status_df) == [
        (APRIL_1, "stale"),
        (APRIL_2, "ok"),
        (APRIL_3, "ok"),
        (QUIET_DAY, "missing"),
    ]


def test_layer_report_continues_after_unreadable_layers(
    spark, silver, tmp_path, caplog
):
    # Simulate a corrupt file by writing plain text with a .parquet extension.
    (tmp_path / "corrupt.parquet").write_text("not a Parquet file")
    empty_gold = gold_jobs.rebuild_gold(silver.read().limit(0), f"{tmp_path}/gold")
    unreadable_layers = {
        "missing": f"{tmp_path}/missing",
        "corrupt": f"{tmp_path}/corrupt.parquet",
    }
    with caplog.at_level(logging.INFO, "shopmetrics"):
        report = layer_report(
            spark, unreadable_layers | {"silver": silver.path, "gold": empty_gold.path}
        ).collect()
    assert [(row.readable, row.n_rows, bool(row.error)) for row in report] == [
        (False, None, True),
        (False, None, True),
        (True, 5, False),
        (True, 0, False),
    ]
    assert "processing_date:date" in report[-1].schema_text
    assert caplog.text.count("'user_session': 's1'") == 5


def test_every_line_is_either_accepted_or_quarantined(spark, tmp_path):
    write_csv(
        tmp_path / "landing" / "a.csv",
        [*EVENTS, "", MALFORMED_EVENT, event(price="n/a"), "too,few"],
    )
    write_csv(tmp_path / "landing" / "only-header.csv", [])
    validation = quarantine_lines(
        csv_lines(spark, f"{tmp_path}/landing"), f"{tmp_path}/checked"
    )
    assert to_sorted_rows(validation.file_counts) == [
        ("a.csv", 4, 7),
        ("only-header.csv", 0, 0),
    ]
    assert to_sorted_rows(validation.accepted.select("line_no", "event_time"))[0] == (
        2,
        instant("2020-04-01 00:00:00"),
    )
    assert dict(to_sorted_rows(validation.quarantine.select("line_no", "reason"))) == {
        5: "bad_number",
        7: "missing_time",
        8: "missing_user",
        9: "blank",
        10: "bad_time",
        11: "bad_number",
        12: "field_count",
    }


def test_snapshot_reports_cleaning_statistics(spark, tmp_path):
    rows = [
        *EVENTS,
        EVENTS[3] | {"brand": "unknown"},
        event(user_session=None, user_id=None),
    ]
    snapshot = save_cleaned_snapshot(make_df(spark, rows), f"{tmp_path}/april")
    assert snapshot.path == f"{tmp_path}/april-cleaned-6.parquet"
    assert (snapshot.rows, snapshot.repeats_removed) == (
        {"raw": 9, "with_session": 8, "cleaned": 6},
        2,
    )
    assert [
        (snapshot.nulls[name], snapshot.nulls_after[name])
        for name in ("brand", "user_id")
    ] == [(1, 0), (2, 1)]


def test_exploratory_report_includes_summary_metrics(spark, export, tmp_path):
    report_df = exploratory_report(spark, export, f"{tmp_path}/april")
    metrics = {
        (section, label): value for section, label, value in to_sorted_rows(report_df)
    }
    expected = {
        ("rows", "raw"): 7,
        ("nulls", "price"): 1,
        ("event_type", "view"): 5,
        ("date", "2020-04-01"): 3,
        ("hour", "0"): 2,
        ("brand", "acme"): 5,
        ("main_category", "toys"): 6,
        ("price", "p99"): 10,
        ("funnel", "view_to_purchase"): 20,
        ("funnel", "cart_to_purchase"): None,
    }
    assert expected.items() <= metrics.items()
    assert (tmp_path / "april-cleaned-6.parquet").is_dir()
