"""Edge-case tests for the streaming jobs on typed records, and tests for the freshness monitor."""

import time
from dataclasses import replace
from datetime import timedelta
from queue import Queue
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import collect_sorted_tuples
from tests.shops import NOON, make_message, make_record, make_sale, write_shop
from tests.streams import MicroBatchSource
from tillbook.folders import Folder
from tillbook.ledger import Ledger
from tillbook.plans.live import stream_freshness_monitor
from tillbook.schemas import CHANGE_DDL
from tillbook.sources.topics import FolderTopic, KafkaTopic
from tillbook.streaming.corrections import EFFECTIVE_CHANGES, start_redelivery_filter
from tillbook.streaming.expiry import (
    OUT_OF_ORDER,
    RECENT_VERSIONS,
    ACTIVE_SALES,
    start_expiring_totals,
)
from tillbook.streaming.freshness import (
    FRESHNESS_READINGS,
    FreshnessMonitor,
    observe_position,
)
from tillbook.streaming.late_routing import (
    HOURLY_SALES,
    LATE_RECORDS,
    start_late_routing,
)
from tillbook.streaming.live_figures import (
    LEADERBOARD,
    SLIDING_SALES,
    start_leaderboard,
    start_sliding_sales,
)
from tillbook.streaming.memory import (
    last_changes,
    detect_out_of_order_rows,
    latest_versions_lookup,
)
from tillbook.streaming.running_sales import start_daily_running_sales
from tillbook.streaming.runtime import catch_up, start_job
from tillbook.streaming.velocity import VELOCITY_ALERTS, start_velocity_alerts

TICK = timedelta(microseconds=1)


@pytest.fixture
def records(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "records", CHANGE_DDL)


def test_revert_to_earlier_values_is_not_deduplicated(records, warehouse, run):
    amounts = [float("nan"), float("nan"), None, None, float("nan")]
    versions = [make_record(seq, "a", amount) for seq, amount in enumerate(amounts)]
    records.send(versions[:3], versions[2:])
    catch_up(start_redelivery_filter(records.stream(), warehouse, run))
    assert collect_sorted_tuples(warehouse.read(EFFECTIVE_CHANGES).select("seq")) == [
        (0,),
        (2,),
        (4,),
    ]


def test_state_lookup_returns_only_ids_in_batch(records, warehouse, run):
    records.send(
        [
            make_record(1, "a"),
            make_record(2, "b"),
            make_record(3, ""),
            make_record(4, None),
        ],
        [
            make_record(5, "a"),
            make_record(5, "a"),
            make_record(6, "c"),
            make_record(7, None),
        ],
        [make_record(8, ""), make_record(9, "a")],
    )
    changes_df, state_seqs = records.stream(), []

    def process_batch(batch):
        state_seqs.append(sorted(row.seq for row in batch.held.collect()))
        with last_changes(batch) as (_, commit):
            commit()

    catch_up(
        start_job(
            "job",
            changes_df,
            warehouse,
            run,
            process_batch,
            recall=latest_versions_lookup("job", changes_df),
        )
    )
    assert state_seqs == [[], [1], [3, 5]]


def test_resumes_from_checkpoint_without_state_timestamps(
    records, warehouse, run, monkeypatch
):
    records.send([make_record(1, "a"), make_record(2, "b"), make_record(3, None)])
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "make", lambda *_: None)
        catch_up(start_redelivery_filter(records.stream(), warehouse, run))
    correction = make_record(6, "b", None)
    records.send(
        [],
        [
            make_record(4, "a", product_category=None),
            make_record(5, "a"),
            correction,
            correction,
        ],
    )
    catch_up(start_redelivery_filter(records.stream(), warehouse, run))
    assert collect_sorted_tuples(warehouse.read(EFFECTIVE_CHANGES).select("seq")) == [
        (1,),
        (2,),
        (6,),
    ]


def test_out_of_order_detection_does_not_rescan_batch(records, warehouse, run):
    records.send(
        [make_record(1, "a"), make_record(4, None)],
        [],
        [make_record(4, None), make_record(6, "a"), make_record(6, "a")],
        [make_record(5, "b")],
    )
    changes_df, results = records.stream(), []

    def check_batch_order(batch):
        out_of_order_df, high_water_marks = detect_out_of_order_rows(
            replace(batch, rows=batch.rows.filter("boolean(raise_error('read again'))"))
        )
        results.append((out_of_order_df is not None, *high_water_marks.values()))
        with last_changes(batch) as (_, commit):
            commit(**high_water_marks)

    catch_up(
        start_job(
            "job",
            changes_df,
            warehouse,
            run,
            check_batch_order,
            recall=latest_versions_lookup("job", changes_df),
        )
    )
    assert results == [(False, 4), (False, 6), (True, 6)]


def test_transaction_state_expires_after_exactly_seven_inactive_days(
    records, warehouse, run
):
    week_later = NOON + timedelta(days=7)
    records.send(
        [
            make_record(1, "in time", 1.0),
            make_record(2, "expired", 10.0),
            make_record(3, "quiet", 100.0),
        ],
        [
            make_record(4, "in time", 2.0, arrived_at=week_later),
            make_record(5, "expired", 20.0, arrived_at=week_later + TICK),
        ],
    )
    catch_up(start_expiring_totals(records.stream(), warehouse, run))
    assert collect_sorted_tuples(
        warehouse.read(ACTIVE_SALES).select("n_transactions", "total_sales")
    ) == [(4, 132.0)]
    assert collect_sorted_tuples(warehouse.read(RECENT_VERSIONS).select("seq")) == [
        (4,),
        (5,),
    ]


def test_duplicate_of_expired_record_is_not_double_counted(records, warehouse, run):
    expired_record = make_record(2, "b", 10.0, arrived_at=NOON - timedelta(days=30))
    records.send([make_record(1, "a", 1.0), expired_record], [expired_record])
    catch_up(start_expiring_totals(records.stream(), warehouse, run))
    assert collect_sorted_tuples(
        warehouse.read(ACTIVE_SALES).select("n_transactions", "total_sales")
    ) == [(2, 11.0)]


def test_expiring_totals_routes_out_of_order_record_to_side_table(
    records, warehouse, run
):
    records.send(
        [make_record(8, "c", 2.0), make_record(10, "a", 1.0)],
        [make_record(5, "b", 50.0), make_record(8, "c", 2.0)],
    )
    catch_up(start_expiring_totals(records.stream(), warehouse, run))
    assert collect_sorted_tuples(
        warehouse.read(ACTIVE_SALES).select("total_sales")
    ) == [(3.0,)]
    assert collect_sorted_tuples(
        warehouse.read(OUT_OF_ORDER).select("seq", "amount")
    ) == [(5, 50.0)]


def test_change_out_of_order_for_its_id_is_routed_to_side_table(
    records, warehouse, run
):
    records.send(
        [make_record(8, "a"), make_record(10, "b")],
        [make_record(5, "a", 50.0), make_record(6, "c"), make_record(8, "a")],
    )
    catch_up(start_redelivery_filter(records.stream(), warehouse, run))
    assert sorted(
        collect_sorted_tuples(warehouse.read(EFFECTIVE_CHANGES).select("seq"))
    ) == [(6,), (8,), (10,)]
    assert collect_sorted_tuples(
        warehouse.read(warehouse.tables["redelivery_filter_out_of_order"]).select("seq")
    ) == [(5,)]


def test_daily_running_sales_quarantines_malformed_messages(topic, warehouse, run):
    topic.send([make_message(1, "not JSON")])
    catch_up(start_daily_running_sales(topic.stream(), warehouse, run))
    assert collect_sorted_tuples(Ledger(warehouse).quarantine()) == [
        (1, "not JSON", "malformed")
    ]


def test_late_records_are_routed_to_side_table(frame, records, warehouse, run):
    window_close_time = NOON + timedelta(hours=3)
    late_record = make_record(2, "b", 2.0, arrived_at=window_close_time)
    records.send(
        [make_record(1, "a", 1.0, arrived_at=window_close_time - TICK), late_record],
        [late_record, make_record(3, "a", 9.0, arrived_at=window_close_time)],
    )
    catch_up(start_late_routing(records.stream(), warehouse, run))
    assert collect_sorted_tuples(warehouse.read(HOURLY_SALES)) == [
        (NOON, 1, 1.0, 1, 2.0)
    ]
    assert collect_sorted_tuples(
        warehouse.read(LATE_RECORDS).drop("window_start")
    ) == collect_sorted_tuples(frame([late_record]))


def test_event_time_correction_removes_empty_windows(records, warehouse, run):
    corrected_time = NOON + timedelta(minutes=30)
    records.send(
        [make_record(1, "a", 1.0)],
        [make_record(2, "a", 2.0, transaction_date=corrected_time)],
    )
    catch_up(start_sliding_sales(records.stream(), warehouse, run))
    windows = dict(
        collect_sorted_tuples(
            warehouse.read(SLIDING_SALES).select("window_start", "total_sales")
        )
    )
    assert windows == {
        corrected_time - timedelta(minutes=offset): 2.0 for offset in (0, 15, 30, 45)
    }


def test_correction_promotes_next_product_to_leaderboard(records, warehouse, run):
    records.send(
        [
            make_record(1, "a", 9.0, product_id="first"),
            make_record(2, "b", 5.0, product_id="second"),
        ],
        [make_record(3, "a", 9.0, product_id=None)],
    )
    catch_up(start_leaderboard(records.stream(), warehouse, run, size=1))
    assert collect_sorted_tuples(warehouse.read(LEADERBOARD)) == [
        (NOON.date(), 1, "second", 5.0, 1)
    ]


def test_fifth_distinct_transaction_triggers_velocity_alert(records, warehouse, run):
    changes = [
        make_record(seq, transaction_id)
        for seq, transaction_id in enumerate("abacbdefa")
    ]
    records.send(changes[:3], changes[3:7], changes[7:])
    catch_up(start_velocity_alerts(records.stream(), warehouse, run))
    assert collect_sorted_tuples(warehouse.read(VELOCITY_ALERTS)) == [
        ("ada", NOON, 6, 6)
    ]


def _run_freshness_monitor(topic, warehouse, run, on_batch, alerts, stall_seconds=300):
    topic.send(
        *(
            [make_message(seq, "x", arrived_at=NOON + timedelta(minutes=seq))]
            for seq in range(2)
        )
    )
    writer = (
        observe_position(topic.stream())
        .writeStream.foreachBatch(on_batch)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", run.progress).start()
    FreshnessMonitor(
        query, FolderTopic(str(topic.folder)), warehouse, stall_seconds, alerts.put
    ).follow(0.2)


def test_monitor_reports_lag_after_each_batch(topic, warehouse, run):
    alerts = Queue()
    _run_freshness_monitor(
        topic, warehouse, run, lambda batch_df, _: batch_df.collect(), alerts
    )
    readings_df = warehouse.read(FRESHNESS_READINGS).select(
        "batch_id", "n_messages", "n_pending", "status", "lag_seconds"
    )
    assert (
        collect_sorted_tuples(readings_df)
        == [(0, 1, 1, "behind", 60.0), (1, 1, 0, "current", 0.0)]
        and alerts.empty()
    )


def test_monitor_alerts_when_job_stalls(topic, warehouse, run):
    alerts = Queue()
    _run_freshness_monitor(
        topic,
        warehouse,
        run,
        lambda batch_df, _: (alerts.get(timeout=60), batch_df.collect()),
        alerts,
        stall_seconds=0.5,
    )
    assert collect_sorted_tuples(
        warehouse.read(FRESHNESS_READINGS)
        .filter("status = 'stalled'")
        .select("n_pending")
    ) == [(1,), (2,)]


def test_monitor_alerts_when_job_fails(topic, warehouse, run):
    alerts = Queue()
    with pytest.raises(StreamingQueryException):
        _run_freshness_monitor(topic, warehouse, run, lambda batch_df, _: 1 / 0, alerts)
    assert alerts.qsize() == 1 and alerts.get().n_pending == 2


def test_monitor_counts_each_ledger_job_message_once(spark, tmp_path):
    shop_dir = write_shop(
        tmp_path,
        txn_messages=[make_message(seq, make_sale(f"t{seq % 7}")) for seq in range(30)],
    )
    readings = stream_freshness_monitor(spark, shop_dir).orderBy("batch_id").collect()
    assert (
        sum(row.n_messages for row in readings) == 30
        and readings[0].n_pending == 30 - readings[0].n_messages
    )
    assert [row.status for row in readings] == ["behind", "behind", "current"]


def test_monitor_records_batches_beyond_recent_progress_limit(
    topic, warehouse, run, setting
):
    setting("spark.sql.streaming.numRecentProgressUpdates", 3)
    writer = observe_position(topic.stream()).writeStream.format("noop")
    query = writer.option("checkpointLocation", run.progress).start()
    monitor = FreshnessMonitor(query, FolderTopic(str(topic.folder)), warehouse)
    topic.send(*([make_message(seq, "x")] for seq in range(7)))
    catch_up(query)
    monitor.close()
    assert collect_sorted_tuples(
        warehouse.read(FRESHNESS_READINGS).select("batch_id", "n_pending")
    ) == [(n, 6 - n) for n in range(7)]


@pytest.mark.parametrize("hung_batch", [0, 1])
def test_monitor_alerts_once_on_stalled_batch_without_offset_lag(
    topic, warehouse, run, hung_batch
):
    batch_blocked = Event()
    batch_released = Event()
    alerts = []

    def block_batch(batch_df, batch_id):
        batch_df.collect()
        if batch_id == hung_batch:
            batch_blocked.set()
            batch_released.wait(60)

    topic.send([make_message(0, "x")], [make_message(1, "x")])
    query = (
        observe_position(topic.stream())
        .writeStream.foreachBatch(block_batch)
        .start(checkpointLocation=run.progress)
    )
    assert batch_blocked.wait(60)
    monitor = FreshnessMonitor(
        query, KafkaTopic("broker:9092"), warehouse, 0.2, alerts.append
    )
    for _ in range(4):
        monitor.poll()
        time.sleep(0.25)
    batch_released.set()
    catch_up(query)
    monitor.close()
    assert [(alert.status, alert.n_pending) for alert in alerts] == [("stalled", 0)]
