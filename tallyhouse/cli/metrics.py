"""CLI commands for the streaming pipeline, from publishing events to reading alerts."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.common import (
    Commands,
    deliver,
    resolve_now,
    show,
    stop_signal,
    add_now_argument,
    add_output_argument,
)
from tallyhouse.functions.times import MINUTE
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.metrics import messages, series
from tallyhouse.operators.metrics.alerts import (
    LOOKBACK_WINDOWS,
    AlertRules,
    group_alert_episodes,
)
from tallyhouse.plans.metrics import MetricStore, run_alerter_pass
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import bytes_per_wave
from tallyhouse.schemas import ALERT_RULES_SCHEMA
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.topics import FolderTopic, KafkaTopic, Topic
from tallyhouse.streaming import carts, distinct, processor, visits
from tallyhouse.streaming.runner import FLUSH_SECONDS, STATE_PARTITIONS, Job, Runner

_BYTES_PER_MESSAGE = 128

METRIC_REPORTS: dict[str, Callable[[MetricStore, argparse.Namespace], DataFrame]] = {
    "latest": lambda store, _: series.get_latest_metric_values(
        store.metrics.read(), store.alerts.read()
    ),
    "newest": lambda store, args: series.newest(
        store.metrics.read(), "window_start", args.limit or series.RECENT_METRICS_LIMIT
    ),
    "series": lambda store, _: series.metric_series(store.metrics.read()),
    "gaps": lambda store, args: series.find_metric_gaps(
        store.metrics.read(), args.window_seconds
    ),
    "alerts": lambda store, args: series.newest(
        store.alerts.read(), "ts", args.limit or series.RECENT_ALERTS_LIMIT
    ),
    "episodes": lambda store, args: group_alert_episodes(
        store.alerts.read(), args.window_seconds
    ),
    "rejects": lambda store, _: store.rejects.read(),
}
EVENT_JOBS: dict[str, Callable[[DataFrame, Folder, Runner], Job]] = {
    "counts": lambda events, folder, runner: processor.count_by_type(
        events, processor.open_window_counts_table(folder), runner
    ),
    "sliding": lambda events, folder, runner: processor.process_sliding_windows(
        events, MetricStore(folder), runner
    ),
    "distinct": lambda events, folder, runner: distinct.track_deduplicated_metrics(
        events, distinct.DeduplicatedMetrics(folder), runner
    ),
    "visits": lambda events, folder, runner: visits.track_visits(
        events, visits.VisitStore(folder), runner
    ),
    "carts": lambda events, folder, runner: carts.track_carts(
        events, carts.CartStore(folder), runner
    ),
}


def publish(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish stored events to the topic as JSON messages keyed by session."""
    _open_topic(spark, args).publish(read_table(spark, args.input, "stream_events"))
    return True


def process(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Consume the topic and update metrics and alerts until stopped by a signal."""
    rules = None if args.no_alerts else _load_rules(spark, args)
    topic = _open_consumer_topic(
        spark, args, in_order=args.retention_windows is not None
    )
    store = MetricStore(Folder(spark, args.store))
    options = {
        "window_seconds": args.window_seconds,
        "retention_windows": args.retention_windows,
        "rules": rules,
    }
    _run_until_stopped(
        spark, args, partial(processor.process_topic, topic, store, **options)
    )
    print(store.describe())
    return True


def follow(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Consume the topic and update counts by type, sliding-window or deduplicated metrics, visits or carts."""
    events = messages.get_valid_events(
        messages.decode_events(_open_consumer_topic(spark, args).subscribe())
    )
    _run_until_stopped(
        spark,
        args,
        partial(EVENT_JOBS[args.job], events, Folder(spark, args.store) / args.job),
    )
    return True


def alert(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Evaluate the alert rules against recent metric windows and store each breach once."""
    rules = _load_rules(spark, args)
    store = MetricStore(Folder(spark, args.store))
    with stop_signal() as stop_event:
        while True:
            now = resolve_now(args).timestamp()
            recent_metrics = store.metrics_since(
                now - args.lookback_windows * args.window_seconds
            )
            show(
                run_alerter_pass(
                    recent_metrics,
                    store,
                    rules,
                    now,
                    args.lookback_windows,
                    args.window_seconds,
                )
            )
            if args.poll_seconds is None or stop_event.wait(args.poll_seconds):
                return True


def health(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Fail unless recent metrics exist and an alert has been stored."""
    store = MetricStore(Folder(spark, args.store))
    now = resolve_now(args).timestamp()
    recent_metrics = store.metrics_since(
        now - args.lookback_windows * args.window_seconds
    )
    status = series.stream_health(
        recent_metrics,
        store.alerts.read(),
        now,
        args.lookback_windows,
        args.window_seconds,
    ).first()
    print(status.asDict())
    return status.healthy


def metrics_report(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Report on the stored metrics and alerts."""
    return deliver(
        METRIC_REPORTS[args.report](MetricStore(Folder(spark, args.store)), args),
        args,
        args.limit,
    )


def register(commands: Commands) -> None:
    """Register the streaming subcommands and their arguments."""
    _add_topic_arguments(commands.add("publish", publish, "input"))

    subparser = _add_rule_arguments(
        _add_consumer_arguments(commands.add("process", process, "store", "checkpoint"))
    )
    subparser.add_argument("--window-seconds", type=int, default=MINUTE)
    subparser.add_argument(
        "--retention-windows",
        type=int,
        help="reject events further behind; by default all count",
    )
    subparser.add_argument(
        "--no-alerts", action="store_true", help="leave alerting to the alert command"
    )

    subparser = _add_consumer_arguments(
        commands.add("follow", follow, "store", "checkpoint")
    )
    subparser.add_argument("job", choices=EVENT_JOBS)
    subparser.add_argument(
        "--state-partitions",
        type=int,
        help="of the counts and sliding jobs; fixed at their first start",
    )

    subparser = _add_rule_arguments(
        _add_lookback_arguments(commands.add("alert", alert, "store"), LOOKBACK_WINDOWS)
    )
    subparser.add_argument(
        "--poll-seconds", type=float, help="repeat at this interval until stopped"
    )

    _add_lookback_arguments(
        commands.add("health", health, "store"), series.HEALTH_LOOKBACK_WINDOWS
    )

    subparser = add_output_argument(commands.add("metrics", metrics_report, "store"))
    subparser.add_argument("report", choices=METRIC_REPORTS)
    subparser.add_argument(
        "--limit", type=int, help="how many of the newest metrics or alerts to report"
    )
    subparser.add_argument("--window-seconds", type=int, default=MINUTE)


def _add_topic_arguments(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    subparser.add_argument(
        "--topic", required=True, help="a folder, or with --kafka the topic's name"
    )
    subparser.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers")
    return subparser


def _add_consumer_arguments(
    subparser: argparse.ArgumentParser,
) -> argparse.ArgumentParser:
    subparser.add_argument("--flush-seconds", type=float, default=FLUSH_SECONDS)
    subparser.add_argument(
        "--max-batch",
        type=int,
        help="most bytes of a folder, or Kafka messages, per flush",
    )
    subparser.add_argument(
        "--once", action="store_true", help="process what has arrived, then end"
    )
    subparser.set_defaults(state_partitions=STATE_PARTITIONS)
    return _add_topic_arguments(subparser)


def _add_rule_arguments(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    rules_group = subparser.add_mutually_exclusive_group()
    rules_group.add_argument(
        "--rule", nargs=3, action="append", metavar=("METRIC", "OP", "THRESHOLD")
    )
    rules_group.add_argument(
        "--rules", metavar="PATH", help="Parquet table of metric, op and threshold"
    )
    return subparser


def _add_lookback_arguments(
    subparser: argparse.ArgumentParser, windows: int
) -> argparse.ArgumentParser:
    subparser.add_argument("--window-seconds", type=int, default=MINUTE)
    subparser.add_argument("--lookback-windows", type=int, default=windows)
    return add_now_argument(subparser)


def _open_topic(
    spark: SparkSession, args: argparse.Namespace, max_batch: int | None = None
) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, max_batch)
    return FolderTopic(Folder(spark, args.topic), max_batch)


def _open_consumer_topic(
    spark: SparkSession, args: argparse.Namespace, in_order: bool = False
) -> Topic:
    """Open the topic with a micro-batch size limit, by default about one task per core.

    A folder topic preserves message order only when no limit is set.
    """
    if args.kafka:
        return _open_topic(
            spark, args, args.max_batch or bytes_per_wave(spark) // _BYTES_PER_MESSAGE
        )
    return _open_topic(
        spark, args, args.max_batch or (None if in_order else bytes_per_wave(spark))
    )


def _load_rules(spark: SparkSession, args: argparse.Namespace) -> AlertRules:
    if args.rules:
        # Snapshot the table so later edits cannot introduce unvalidated rules into a running job.
        return AlertRules(materialize(spark.read.parquet(args.rules)))
    inline_rules = [
        (metric, op, float(threshold)) for metric, op, threshold in args.rule or ()
    ]
    return (
        AlertRules(create_local_df(spark, inline_rules, ALERT_RULES_SCHEMA))
        if inline_rules
        else AlertRules.of(spark)
    )


def _run_until_stopped(
    spark: SparkSession, args: argparse.Namespace, start: Callable[[Runner], Job]
) -> None:
    with stop_signal() as stop_event:
        flush_seconds = None if args.once else args.flush_seconds
        Runner(
            Folder(spark, args.checkpoint), flush_seconds, args.state_partitions
        ).run(start, stop_event)
