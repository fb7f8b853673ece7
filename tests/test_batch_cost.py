"""Verify that a batch reads and writes only its affected partitions, regardless of history size.

The tests store many days of data, make all unaffected partitions unreadable, and then apply a batch.
"""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY, HOUR
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.metrics.alerts import AlertRules
from tallyhouse.operators.metrics.lateness import RetentionPolicy
from tallyhouse.plans.incremental import DailyFacts
from tallyhouse.plans.metrics import ALERTS_SCHEMA, MetricStore
from tallyhouse.queries import streams
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.session import configured
from tallyhouse.sources.commits import Commit, CommitLog
from tallyhouse.sources.replay import EVERY_POSITION, Replay
from tallyhouse.sources.stored import StoredTable, UpsertTable
from tallyhouse.streaming.distinct import DeduplicatedMetrics
from tallyhouse.streaming.retention import RetainedMetrics, alert_on_closed_windows
from tallyhouse.streaming.runner import Runner
from tallyhouse.streaming.visits import VisitStore
from tests.support import (
    assert_rows,
    at,
    readable_only,
    stream_events,
    table,
    write_tables,
)

DAYS = range(6)
NOON_TIMESTAMPS = [day * DAY + DAY / 2 for day in DAYS]


def test_deduplication_reads_only_affected_hour_partitions(spark, folder):
    def make_clicks(*timestamps):
        return table(
            spark,
            "stream_events",
            [("id", "u", "s", "click", ts, at(0)) for ts in timestamps],
        )

    metrics = DeduplicatedMetrics(folder)
    metrics.apply(make_clicks(0.5, *NOON_TIMESTAMPS), "history")
    with readable_only(metrics.seen, 0, 5 * 24 + 12), readable_only(
        metrics.summary, 0, 5
    ):
        metrics.apply(
            make_clicks(
                0.5,
                0.25,
                NOON_TIMESTAMPS[5],
                NOON_TIMESTAMPS[5] + 1,
                NOON_TIMESTAMPS[5] + 1,
            ),
            "new",
        )
    expected = [
        (0, 2),
        *((noon, 1) for noon in NOON_TIMESTAMPS[:5]),
        (NOON_TIMESTAMPS[5], 2),
    ]
    assert_rows(metrics.read().drop("conversion_rate"), expected)
    assert metrics.seen.read().count() == 9


def test_visits_merge_within_affected_partitions_and_across_midnight(spark, folder):
    visits = VisitStore(folder)
    visits.apply(
        stream_events(
            spark,
            [("s", "click", ts, 0) for ts in (0.5, *NOON_TIMESTAMPS, 5.0 * DAY - 1)],
        ),
        "history",
    )
    with readable_only(visits.table, 0, 5):
        visits.apply(
            stream_events(
                spark, [("s", "click", ts, 0) for ts in (0.25, 5.0 * DAY + 1)]
            ),
            "new",
        )
    multi_event_visits_df = (
        visits.read().where("n_events > 1").select("first_ts", "last_ts")
    )
    assert_rows(multi_event_visits_df, [(0.25, 0.5), (5 * DAY - 1, 5 * DAY + 1)])


def test_closed_windows_are_not_read_again(spark, folder):
    metrics = RetainedMetrics(folder, RetentionPolicy())
    for batch_id, timestamps in enumerate(
        [(0.5, *NOON_TIMESTAMPS), (0.5, NOON_TIMESTAMPS[5])]
    ):
        metrics.apply(
            stream_events(
                spark, [("s", "click", ts, 10 * batch_id) for ts in timestamps]
            ),
            str(batch_id),
        )
    with readable_only(metrics.table, 5):
        upserted = metrics.apply(
            stream_events(spark, [("s", "click", ts, 20) for ts in (0.5, 7.0 * DAY)]),
            "new",
        )
        assert_rows(
            metrics.closed_by(upserted).select("window_start", "value"),
            [(NOON_TIMESTAMPS[5], 2), (NOON_TIMESTAMPS[5], 0)],
        )


def test_hourly_flush_runs_few_spark_jobs_and_lists_no_earlier_batches(spark, tmp_path):
    events = [
        ("e", "u", "s", "click", float(hour * HOUR), at(hour * HOUR))
        for hour in range(4)
    ]
    data_dir = write_tables(
        tmp_path,
        {"stream_events": events, "alert_rules": [("events_per_minute", "ge", 1.0)]},
    )
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    original_deliver = Replay.deliver
    cumulative_job_counts, inbox_listings = [], []

    def spy_deliver(replay, batch):
        cumulative_job_counts.append(scheduler.numTotalJobs())
        inbox_listings.append(replay._inbox.names())
        original_deliver(replay, batch)

    with patch.object(Replay, "deliver", spy_deliver):
        alerts_df = streams.stream_closed_window_alerts(spark, data_dir)
    assert_rows(alerts_df.select("ts"), [(hour * HOUR + 60,) for hour in range(3)])
    assert inbox_listings == [[], ["batch-0"], ["batch-1"], ["batch-2"]]
    assert cumulative_job_counts[-1] - cumulative_job_counts[-2] <= 8


def test_replay_writes_one_file_per_position(spark, folder):
    replay = Replay(spark.range(0, 60, 1, 6), F.col("id") % 3, folder, EVERY_POSITION)
    assert len(replay.batches) == len(list(Path(folder.path).rglob("*.parquet"))) == 3


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_flush_preserves_existing_midnight_alert_with_and_without_broadcast(
    spark, folder, broadcast_threshold
):
    store = MetricStore(folder)
    metrics = RetainedMetrics(folder / "windows", RetentionPolicy())
    store.insert_alerts(
        create_local_df(
            spark,
            [(float(DAY), "events_per_minute", 9.0, 1.0, "text", at(0))],
            ALERTS_SCHEMA,
        )
    )
    arrivals = [
        (DAY - 61.0, 0),
        (DAY - 1.0, 0),
        (None, 10),
        (0.5, 20),
        (DAY - 62.0, 20),
        (3.0 * DAY, 20),
    ]
    events_df = stream_events(spark, [("s", "click", *arrival) for arrival in arrivals])
    replay = Replay(
        events_df, F.unix_seconds("received_at"), folder / "replay", EVERY_POSITION
    )
    rules = AlertRules.of(spark, {"events_per_minute": ("ge", 1.0)})
    runner = Runner(folder / "checkpoint", 0)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    ):
        alert_on_closed_windows(replay.stream(), metrics, rules, store, runner).feed(
            replay
        )
    assert_rows(store.alerts.read().select("ts", "value"), [(DAY - 60, 2), (DAY, 9)])


def test_window_closed_by_another_writer_stays_closed(spark, folder):
    writer_a = RetainedMetrics(folder, RetentionPolicy())
    writer_b = RetainedMetrics(folder, RetentionPolicy())
    for batch_id, (writer, ts) in enumerate(
        [(writer_a, 0.5), (writer_b, float(HOUR)), (writer_a, 0.5)]
    ):
        writer.apply(
            stream_events(spark, [("s", "click", ts, 10 * batch_id)]), str(batch_id)
        )
    assert_rows(
        writer_a.read().drop("conversion_rate"), [(0, 1, True), (HOUR, 1, False)]
    )


def test_insert_alerts_reads_only_affected_partitions_and_skips_empty_writes(
    spark, folder
):
    def make_alerts(*timestamps):
        return create_local_df(
            spark,
            [(ts, "m", 1.0, 0.0, "text", at(0)) for ts in timestamps],
            ALERTS_SCHEMA,
        )

    store = MetricStore(folder)
    store.insert_alerts(make_alerts(60.0, *NOON_TIMESTAMPS))
    with readable_only(store.alerts, 0, 5):
        assert_rows(
            store.insert_alerts(
                make_alerts(60.0, NOON_TIMESTAMPS[5], NOON_TIMESTAMPS[5] + 60)
            ).select("ts"),
            [(NOON_TIMESTAMPS[5] + 60,)],
        )
        paths_before = set(Path(folder.path).rglob("*"))
        for noop_batch_df in make_alerts(), make_alerts(60.0):
            assert store.insert_alerts(noop_batch_df).isEmpty()
        assert set(Path(folder.path).rglob("*")) == paths_before


def test_compaction_skips_unaffected_partitions(spark, folder):
    upsert_table = UpsertTable(
        folder, "day long, n long", ["day"], F.col("day"), compact_after=2
    )
    upsert_table.upsert(
        create_local_df(spark, [(day, -1) for day in DAYS], upsert_table.schema)
    )
    with readable_only(upsert_table, 0, 5):
        for n in range(4):
            upsert_table.upsert(
                create_local_df(spark, [(0, n), (5, n)], upsert_table.schema)
            )
    assert_rows(
        upsert_table.read(), [(day, 3 if day in (0, 5) else -1) for day in DAYS]
    )
    # The first three of this partition's five writes have been compacted into one file.
    assert len(upsert_table.read(partitions=[5]).inputFiles()) == 3


def test_large_backfill_with_null_date_rewrites_only_affected_days(spark, folder):
    def make_events(start_day, end_day):
        return spark.range(start_day, end_day).selectExpr(
            "id as user_id", "date_from_unix_date(nullif(id, 7)) as event_date"
        )

    facts = DailyFacts(folder)
    facts.apply("history", make_events(-3, 1))
    with readable_only(facts.log, 0):
        facts.apply("backfill", make_events(0, 1_002))
    assert facts.summary.read_last_batch().count() == 1_002
    assert_rows(
        facts.read().groupBy("dau", "n_events").count(), [(1, 1, 1_004), (1, 2, 1)]
    )


def test_commit_lookup_avoids_large_directory_listings(folder):
    log = CommitLog(folder)
    for sequence in (1, 2, 3, 998, 999, 1_000, 999_999, 1_000_000):
        log.record(Commit(sequence, {}, {}, f"batch {sequence}"))
    (folder / "_commits/000001/001").create()

    listings, original_names = [], Folder.names
    with patch.object(
        Folder,
        "names",
        lambda directory: listings.append(original_names(directory)) or listings[-1],
    ):
        assert log.newest().sequence == 1_000_000
        assert log.of_batch("batch 2").sequence == 2 and log.of_batch("other") is None
    assert max(map(len, listings)) == 2
