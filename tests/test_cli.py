"""End-to-end tests that run CLI commands in typical operational sequences."""

import re

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.cli.metrics import EVENT_JOBS
from tallyhouse.plans.incremental import DailyFacts
from tallyhouse.plans.metrics import MetricStore
from tallyhouse.queries.quality import SUITES
from tallyhouse.queries.streams_sql import STREAM_WINDOW_METRICS
from tallyhouse.runtime.files import Folder
from tallyhouse.sources.replay import split_into_ranges
from tallyhouse.sources.tables import read_table
from tests.odd_rows import VALID_RAW_TABLES
from tests.support import assert_matches_sql, assert_rows, write_tables

NOW_OPTION = "--now 2026-06-14T12:00:00Z"


@pytest.fixture
def run(spark):
    return lambda command: main(command.split(), spark)


def test_load_then_refresh(run, tmp_path, small_data):
    lines = [
        (name, ",".join(map(str, row)))
        for name, rows in VALID_RAW_TABLES.items()
        for row in rows
    ]
    landing_dir = write_tables(
        tmp_path / "landing",
        {"landing_lines": [(n, 1, *line) for n, line in enumerate(lines)]},
    )
    assert run(f"load --input {landing_dir} --raw {tmp_path}/raw") == 0
    assert (
        run(
            f"refresh --raw {tmp_path}/raw --warehouse {tmp_path}/marts --golden 2024-01-11 2 30.50 2"
        )
        == 0
    )
    assert run(f"refresh --input {small_data} --warehouse {tmp_path}/marts") == 1


def test_rejected_delivery_returns_nonzero_exit_code(run, tmp_path, odd_data):
    assert run(f"load --input {odd_data} --raw {tmp_path}/raw") == 1


def test_streaming_pipeline_passes_health_check_end_to_end(
    run, tmp_path, small_data, capsys
):
    store_option = f"--store {tmp_path}/live"
    topic_option = f"--topic {tmp_path}/topic"
    assert run(f"publish --input {small_data} {topic_option}") == 0
    assert (
        run(
            f"process {topic_option} {store_option} --checkpoint {tmp_path}/progress --once --no-alerts"
        )
        == 0
    )
    assert run(f"health {store_option} {NOW_OPTION}") == 1
    assert run(f"alert {store_option} {NOW_OPTION} --rule events_per_minute gt 1") == 0
    assert run(f"health {store_option} {NOW_OPTION}") == 0
    capsys.readouterr()
    assert run(f"metrics alerts {store_option} --limit 2") == 0
    assert capsys.readouterr().out.count("breached threshold (> 1.0)") == 2


def test_processor_counts_all_events_across_batches_by_default(
    spark, run, tmp_path, medium_data
):
    messages_df = read_table(spark, medium_data, "topic_messages")
    store = MetricStore(Folder(spark, tmp_path / "live"))
    for batch_df in split_into_ranges(messages_df, "received_at", 4):
        batch_df.write.mode("append").parquet(f"{tmp_path}/topic")
        assert (
            run(
                f"process --topic {tmp_path}/topic --store {tmp_path}/live --checkpoint {tmp_path}/at --once"
            )
            == 0
        )
    metrics_df = store.metrics.read().select(
        "window_start", "window_end", "metric", "value"
    )
    assert_matches_sql(metrics_df, STREAM_WINDOW_METRICS, medium_data)
    n_events = (
        metrics_df.where("metric = 'events_per_minute'")
        .groupBy()
        .sum("value")
        .first()[0]
    )
    assert n_events + store.rejects.read().count() == messages_df.count()


def test_increment_is_idempotent_per_name(spark, run, tmp_path):
    increment_command = f"increment --input {write_tables(tmp_path / 'new', VALID_RAW_TABLES)} --warehouse {tmp_path}"
    assert [
        run(f"{increment_command} --name {name}")
        for name in ("monday", "monday", "tuesday")
    ] == [0, 0, 0]
    assert_rows(
        DailyFacts(Folder(spark, tmp_path / "daily_facts"))
        .read()
        .select("dau", "n_events"),
        [(2, 6)],
    )


@pytest.mark.parametrize("job", EVENT_JOBS)
def test_follow_consumes_topic_for_each_event_job(run, tmp_path, small_data, job):
    path_options = f"--store {tmp_path}/live --checkpoint {tmp_path}/progress"
    assert (
        run(
            f"follow {job} --topic {small_data}/topic_messages.parquet {path_options} --once --state-partitions 2"
        )
        == 0
    )
    assert len(list(tmp_path.glob("progress/*/state/0/[0-9]"))) == (
        2 if job in ("counts", "sliding") else 0
    )
    assert any(
        pq.read_metadata(part_file).num_rows
        for part_file in (tmp_path / "live" / job).rglob("*.parquet")
    )


def test_processor_rejects_missing_topic_and_changed_config(
    run, tmp_path, small_data, caplog
):
    process_command = f"process --store {tmp_path}/live --checkpoint {tmp_path}/progress --once --topic {small_data}"
    assert run(f"{process_command}/absent") == 2
    assert (
        run(
            f"{process_command}/topic_messages.parquet --max-batch 1000 --retention-windows 30"
        )
        == 2
    )
    assert run(f"{process_command}/topic_messages.parquet") == 0
    assert run(f"{process_command}/topic_messages.parquet --window-seconds 300") == 2
    assert (
        "no topic" in caplog.text and "was made with window_seconds=60" in caplog.text
    )


def test_quality_run_history_and_export(run, tmp_path, small_data, capsys, caplog):
    history_option = f"--history {tmp_path}/history"
    quality_command = f"quality --suites {SUITES}/orders --input {small_data} {history_option} {NOW_OPTION} --run-id first"
    assert run(f"{quality_command} --min-score 99") == 1
    assert "of 12 checks failed" in capsys.readouterr().out
    assert run(f"history failing {history_option}") == 0
    assert "orders_drifted" in capsys.readouterr().out
    assert run(f"{quality_command} --run-id earlier --now 2026-06-13T12:00:00Z") == 0
    capsys.readouterr()
    assert run(f"history trends {history_option}") == 0
    trend_rows = re.findall(r"\|(\w+) *\|.*\|orders_(\w+)", capsys.readouterr().out)
    assert trend_rows == [
        (run_id, name)
        for run_id in ("earlier", "first")
        for name in ("clean", "drifted")
    ]
    assert run(f"export {history_option} --output {tmp_path}/export") == 0
    assert run(f"{quality_command} --run-id second --allow orders_clean") == 2
    assert "'orders_drifted' is not among the allowed tables" in caplog.text


def test_rejects_empty_suite_directory_and_multiple_rules_per_metric(run, tmp_path):
    assert run(f"quality --suites {tmp_path} --history {tmp_path}/history") == 2
    assert run(f"alert --store {tmp_path}/live --rule m gt 300 --rule m lt 5") == 2


def test_query_writes_parquet_output(spark, run, tmp_path, small_data):
    assert run(f"query dim_users --input {small_data} --output {tmp_path}/out") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == spark.read.parquet(f"{small_data}/raw_users.parquet").count()
    )
