"""Tests for streaming jobs across batches, restarts and crashes."""

import json
import threading
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.metrics.alerts import AlertRules
from tallyhouse.operators.metrics.lateness import RetentionPolicy
from tallyhouse.plans.incremental import DailyFacts
from tallyhouse.plans.metrics import MetricStore
from tallyhouse.queries import metrics_sql, streams
from tallyhouse.schemas import MESSAGES_SCHEMA, MONITORED_ORDERS_SCHEMA
from tallyhouse.sources.replay import Replay
from tallyhouse.sources.stored import StoredTable, UpsertTable
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.topics import FolderTopic
from tallyhouse.streaming import (
    alerting,
    distinct,
    monitors,
    processor,
    retention,
    visits,
)
from tallyhouse.streaming.runner import Runner
from tests.odd_rows import DAY, NOON
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    stopping_at,
    stream_events,
    table,
    write_tables,
)

TWO_WINDOW_RETENTION = RetentionPolicy(windows=2, flush_seconds=1)


@pytest.fixture
def runner(folder):
    return Runner(folder / "checkpoint", flush_seconds=0)


@pytest.fixture
def replay_of(spark, folder):
    """Return a Replay factory for batches of (session, event type, event time); batch ``n`` arrives at second ``n``."""

    def make_replay(*batches):
        events = stream_events(
            spark,
            [
                (*event, batch_id)
                for batch_id, batch in enumerate(batches)
                for event in batch
            ],
        )
        return Replay(
            events,
            F.unix_seconds("received_at"),
            folder / "replay",
            range(len(batches) - 1),
        )

    return make_replay


def views(*event_times):
    return [("s", "page_view", float(ts)) for ts in event_times]


def read_event_rates(store):
    return (
        store.metrics.read()
        .where("metric = 'events_per_minute'")
        .select("window_start", "value")
    )


def publish_payloads(spark, topic, *payloads):
    messages = table(
        spark,
        "topic_messages",
        [(0, None, json.dumps(payload).encode(), at(0)) for payload in payloads],
    )
    messages.write.mode("append").parquet(topic.folder.path)


def test_restart_reads_only_new_rows_and_preserves_counts(folder, runner, replay_of):
    replay = replay_of(views(1, 2), views(3, 61), [])
    store = MetricStore(folder)
    rows_read = []
    for batch in replay.batches:
        job = processor.process_events(replay.stream(), store, runner)
        job.feed(replay, [batch])
        rows_read.append(
            sum(progress.numInputRows for progress in job.queries[0].recentProgress)
        )
    assert rows_read == [2, 2, 0]
    assert_rows(read_event_rates(store), [(0, 3), (60, 1)])


def test_output_is_exactly_once_after_crash_between_metrics_and_alerts(
    spark, folder, runner, replay_of
):
    replay = replay_of(views(1, 2), [("s", "purchase", 3.0)])
    store = MetricStore(folder)
    with stopping_at(store, "insert_alerts"):
        processor.process_events(
            replay.stream(), store, runner, rules=AlertRules.of(spark)
        ).feed(replay, [0])
    with processor.process_events(
        replay.stream(), store, runner, rules=AlertRules.of(spark)
    ) as job:
        job.catch_up()
        job.feed(replay, [1])
    assert_rows(
        store.metrics.read().select("metric", "value"),
        [("events_per_minute", 3), ("conversion_rate", 0.5)],
    )
    assert_rows(
        store.alerts.read().select("ts", "message"),
        [(60, "conversion_rate=0.0000 breached threshold (< 0.02)")],
    )


def test_watermark_evicts_old_windows_and_drops_late_events(folder, runner, replay_of):
    replay = replay_of(views(61, 121, 251), views(252), views(62, 122))
    store = MetricStore(folder)
    job = processor.process_events(replay.stream(), store, runner, retention_windows=2)
    job.feed(replay)
    assert_rows(read_event_rates(store), [(60, 1), (120, 2), (240, 2)])
    assert job.queries[0].lastProgress.stateOperators[0].numRowsTotal == 2


def test_future_dated_event_does_not_close_windows(spark, folder, runner):
    topic = FolderTopic(folder / "topic")
    store = MetricStore(folder)
    publish_payloads(
        spark,
        topic,
        {"event_type": "click", "event_ts": 1},
        {"event_type": "click", "event_ts": 1e9},
    )
    with processor.process_topic(topic, store, runner, retention_windows=2) as job:
        for ts in (61, 62):
            job.catch_up()
            publish_payloads(spark, topic, {"event_type": "click", "event_ts": ts})
        job.catch_up()
    assert_rows(read_event_rates(store), [(0, 1), (60, 2)])
    assert_rows(store.rejects.read().select("outcome"), [("premature",)])


def test_late_events_are_written_to_rejects_when_retention_is_set(spark, folder):
    topic = FolderTopic(folder / "topic")
    store = MetricStore(folder)
    for event_times in (1, 251), (119, 120):
        publish_payloads(
            spark,
            topic,
            *({"event_type": "click", "event_ts": ts} for ts in event_times),
        )
        Runner(folder / "checkpoint", None).run(
            partial(processor.process_topic, topic, store, retention_windows=2)
        )
    assert_rows(read_event_rates(store), [(0, 1), (120, 1), (240, 1)])
    rejects = store.rejects.read().select("msg_value", "outcome")
    assert_rows(rejects, [(b'{"event_type": "click", "event_ts": 119}', "late")])


def test_multi_file_topic_is_flushed_per_file_across_crash(spark, folder):
    topic = FolderTopic(folder / "topic", max_bytes_per_batch=1)
    store = MetricStore(folder)
    for second in range(3):
        payloads = json.dumps(
            {"event_type": "click", "event_ts": f"19700101T00000{second}"}
        ), str(second)
        messages = table(
            spark,
            "topic_messages",
            [(second, None, payload.encode(), at(0)) for payload in payloads],
        )
        messages.coalesce(1).write.parquet(f"{topic.folder.path}/{second}")
    rules = AlertRules.of(spark, {"events_per_minute": ("gt", 1.0)})
    runner = Runner(folder / "checkpoint", None)
    start_job = partial(processor.process_topic, topic, store, rules=rules)
    with stopping_at(store, "upsert_metrics"):
        runner.run(start_job)
    runner.run(start_job)
    assert_rows(read_event_rates(store), [(0, 3)])
    assert_rows(store.alerts.read().select("ts", "value"), [(60, 2)])
    assert_rows(store.rejects.read().select("msg_value"), [(b"0",), (b"1",), (b"2",)])


def test_messages_are_archived_exactly_once_across_restarts(spark, folder):
    topic = FolderTopic(folder / "topic")
    archive = StoredTable(folder / "archive", MESSAGES_SCHEMA)
    for payload in (1, 2):
        publish_payloads(spark, topic, payload)
        for _ in range(2):
            Runner(folder / "checkpoint", None).run(
                partial(processor.archive_topic, topic, archive)
            )
    assert_rows(archive.read().select("msg_value"), [(b"1",), (b"2",)])


def test_count_by_type_recovers_after_crash(folder, runner, replay_of):
    replay = replay_of(views(1, 61), [("s", "scroll", 2.0)])
    counts = processor.open_window_counts_table(folder / "counts")
    processor.count_by_type(replay.stream(), counts, runner).feed(replay, [0])
    with stopping_at(counts, "upsert"):
        processor.count_by_type(replay.stream(), counts, runner).feed(replay, [1])
    with processor.count_by_type(replay.stream(), counts, runner) as job:
        job.catch_up()
    assert_rows(
        counts.read().select("window_start", "total", "page_view", "n_other"),
        [(0, 2, 1, 1), (60, 1, 1, 0)],
    )


def test_sliding_windows_preserve_counts_across_restart(folder, runner, replay_of):
    replay = replay_of(views(1, 61), [("s", "purchase", 2.0)])
    store = MetricStore(folder)
    for batch in replay.batches:
        processor.process_sliding_windows(replay.stream(), store, runner, 120, 60).feed(
            replay, [batch]
        )
    conversion_rates = (
        store.metrics.read()
        .where("metric = 'conversion_rate'")
        .select("window_start", "value")
    )
    assert_rows(conversion_rates, [(-60, 1), (0, 0.5), (60, 0)])


def test_alerting_keeps_first_breach_per_window_across_restart(spark, folder, runner):
    rows = [
        (0, 0.0, 60.0, "m", 7.0, at(0)),
        (1, 0.0, 60.0, "m", 9.0, at(1)),
        (2, 60.0, 120.0, "m", 8.0, at(1)),
    ]
    replay = Replay(
        table(spark, "metric_writes", rows),
        F.unix_seconds("created_at"),
        folder / "replay",
        [0],
    )
    rules = AlertRules.of(spark, {"m": ("gt", 5.0)})
    store = MetricStore(folder)
    for batch in replay.batches:
        alerting.alert_on_writes(replay.stream(), rules, store, runner).feed(
            replay, [batch]
        )
    assert_rows(store.alerts.read().select("ts", "value"), [(60, 7), (120, 8)])


def test_active_users_are_counted_once_across_crash(spark, folder, runner):
    events = table(
        spark,
        "raw_events",
        [(n, user_id, "click", NOON, "s") for n, user_id in enumerate((1, 2, 2, 3))],
    )
    replay = Replay(events, F.col("event_id"), folder / "replay", [1])
    facts = DailyFacts(folder)
    with stopping_at(facts.summary, "upsert"):
        distinct.track_active_users(replay.stream(), facts, runner).feed(replay, [0])
    distinct.track_active_users(replay.stream(), facts, runner).feed(replay, [1])
    assert_rows(facts.read().select("date", "dau", "n_events"), [(DAY, 3, 4)])


@pytest.mark.parametrize(
    "query", [streams.stream_late_data, streams.stream_closed_window_alerts]
)
def test_query_commits_once_per_non_empty_clock_hour(spark, tmp_path, query):
    events = [
        ("e", "u", "s", "click", float(second), at(second))
        for second in (0, 3599, 3600, 9e4, 2e5, 3e5)
    ]
    with patch.object(
        UpsertTable, "upsert", autospec=True, side_effect=UpsertTable.upsert
    ) as upsert_spy:
        query(spark, write_tables(tmp_path, {"stream_events": events}))
    assert upsert_spy.call_count == 5


def test_shutdown_flushes_pending_messages_and_keeps_rejects(spark, folder):
    topic = FolderTopic(folder / "topic")
    store = MetricStore(folder)
    stop_event = threading.Event()
    publish_payloads(spark, topic, {"event_type": "click", "event_ts": 1})

    def start_job(runner):
        job = processor.process_topic(topic, store, runner)
        if not stop_event.is_set():
            while not all(query.lastProgress for query in job.queries):
                assert not job.queries[0].awaitTermination(0.05)
            publish_payloads(
                spark, topic, {"event_type": "click", "event_ts": 2}, ["no event"]
            )
            stop_event.set()
        return job

    Runner(folder / "checkpoint", flush_seconds=86_400).run(start_job, stop_event)
    assert_rows(read_event_rates(store), [(0, 2)])
    assert_rows(
        store.rejects.read().select("msg_value", "outcome"),
        [(b'["no event"]', "undecodable")],
    )
    assert store.describe() == "metrics written: yes; alerts written: no"
    assert not spark.streams.active


@pytest.mark.parametrize("data", ["small_data", "odd_data", "empty_data"])
def test_alerts_on_every_window_whose_final_value_breaches_threshold(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    final_breaches_sql = f"""
        with {metrics_sql.decoded} select window_end as ts, metric, threshold, value as final_value
        from ({metrics_sql.select_minute_metrics("topic_events")}) join alert_rules using (metric)
        where {metrics_sql.breached}"""
    assert_matches_sql(
        streams.stream_event_to_alert(spark, data_dir).drop("alert_value"),
        final_breaches_sql,
        data_dir,
    )


EVENT_BATCHES = [views(-0.5, 61, 121, 251), views(62, 122, 301), views(123, 181)]
EXPECTED_RETAINED_WINDOWS = [
    (-60, 1, True),
    (60, 1, True),
    (120, 2, True),
    (180, 1, False),
    (240, 1, False),
    (300, 1, False),
]


def test_restart_does_not_reopen_closed_windows(folder, runner, replay_of):
    replay = replay_of(*EVENT_BATCHES)
    for batch in replay.batches:
        metrics = retention.RetainedMetrics(folder / "metrics", TWO_WINDOW_RETENTION)
        retention.process_with_retention(replay.stream(), metrics, runner).feed(
            replay, [batch]
        )
    assert_rows(metrics.read().drop("conversion_rate"), EXPECTED_RETAINED_WINDOWS)


def test_single_batch_catch_up_drops_same_late_events(folder, runner, replay_of):
    replay = replay_of(*EVENT_BATCHES)
    metrics = retention.RetainedMetrics(folder / "metrics", TWO_WINDOW_RETENTION)
    for batch in replay.batches:
        replay.deliver(batch)
    with retention.process_with_retention(replay.stream(), metrics, runner) as job:
        job.catch_up()
    assert_rows(metrics.read().drop("conversion_rate"), EXPECTED_RETAINED_WINDOWS)


def test_events_with_null_arrival_time_are_counted(spark, folder):
    metrics = retention.RetainedMetrics(folder, TWO_WINDOW_RETENTION)
    for batch_id, received_at in enumerate([None, at(1), None]):
        metrics.apply(
            table(spark, "stream_events", [("e", "u", "s", "click", 1.0, received_at)]),
            str(batch_id),
        )
    assert_rows(metrics.read(), [(0, 3, 0, False)])


def test_closed_window_alerts_exactly_once_across_crash(
    spark, folder, runner, replay_of
):
    replay = replay_of(*EVENT_BATCHES)
    store = MetricStore(folder)
    metrics = retention.RetainedMetrics(folder / "windows", TWO_WINDOW_RETENTION)
    rules = AlertRules.of(spark, {"events_per_minute": ("ge", 1)})
    with stopping_at(store, "insert_alerts"):
        retention.alert_on_closed_windows(
            replay.stream(), metrics, rules, store, runner
        ).feed(replay, [0])
    retention.alert_on_closed_windows(
        replay.stream(), metrics, rules, store, runner
    ).feed(replay, [1, 2])
    assert_rows(store.alerts.read().select("ts", "value"), [(0, 1), (120, 1), (180, 2)])


def test_redelivered_events_are_deduplicated_after_crash(spark, folder, runner):
    event = ("id", None, "s", "page_view", 1.0)
    same_id = ("id", None, "s", "purchase", 1.0)
    events = table(
        spark,
        "stream_events",
        [(*event, at(0)), (*event, at(0)), (*event, at(1)), (*same_id, at(1))],
    )
    replay = Replay(events, F.unix_seconds("received_at"), folder / "replay", [0])
    metrics = distinct.DeduplicatedMetrics(folder)
    with stopping_at(metrics.summary, "upsert"):
        distinct.track_deduplicated_metrics(replay.stream(), metrics, runner).feed(
            replay, [0]
        )
    distinct.track_deduplicated_metrics(replay.stream(), metrics, runner).feed(
        replay, [1]
    )
    assert_rows(metrics.read(), [(0, 2, 1)])


def test_late_event_merges_two_visits_across_restarts(folder, runner, replay_of):
    replay = replay_of(views(100, 3700), [("s", "purchase", 1900.0)], views(0, 3700))
    store = visits.VisitStore(folder / "visits")
    expected = [
        [(100, 100, 1, 0), (3700, 3700, 1, 0)],
        [(100, 3700, 3, 1)],
        [(0, 3700, 5, 1)],
    ]
    for batch in replay.batches:
        visits.track_visits(replay.stream(), store, runner).feed(replay, [batch])
        assert_rows(store.read().drop("session_id"), expected[batch])


def test_orders_with_null_timestamp_are_quarantined(spark, folder, runner, odd_data):
    orders = read_table(spark, odd_data, "orders_drifted")
    replay = Replay(orders, F.col("id"), folder / "replay")
    monitor = monitors.QualityMonitor(
        folder, MONITORED_ORDERS_SCHEMA, "created_at", streams.ORDER_SHARES
    )
    for batches in [0], [1, 2]:
        monitor.start(replay.stream(), runner).feed(replay, batches)
    assert_rows(monitor.undated.read(), orders.where("created_at is null"))
    assert (
        monitor.hours.read().agg(F.sum("n_rows")).first()[0]
        == orders.where("created_at is not null").count()
    )


def test_drift_monitor_keeps_initial_baseline_across_restart(
    spark, folder, runner, odd_data
):
    orders = read_table(spark, odd_data, "orders_drifted")
    replay = Replay(orders, F.col("id"), folder / "replay")
    monitor = monitors.DriftMonitor(folder, "created_at", "amount")
    monitor.start(
        replay.stream(), read_table(spark, odd_data, "orders_clean"), runner
    ).feed(replay, [0])
    monitor.start(replay.stream(), orders, runner).feed(replay, [1, 2])
    assert_rows(monitor.days.read(), streams.stream_drift_monitor(spark, odd_data))
