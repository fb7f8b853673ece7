"""Tests for stored tables, the shared scratch folder, replays and topics."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_df
from tallyhouse.runtime import scratch
from tallyhouse.runtime.files import Folder
from tallyhouse.sources.commits import Commit, CommitLog
from tallyhouse.sources.database import Database
from tallyhouse.sources.replay import split_into_ranges
from tallyhouse.sources.stored import (
    InsertOnlyTable,
    ReleaseStore,
    StoredTable,
    UpsertTable,
)
from tallyhouse.sources.tables import make_folder_reader, restrict_reader, select
from tallyhouse.sources.topics import (
    from_kafka_records,
    encode_kafka_slices,
    to_kafka_records,
)
from tests.support import assert_rows, at, collect_sorted_rows, stream_events, table

KEY_AMOUNT_SCHEMA = "key string, amount bigint"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, KEY_AMOUNT_SCHEMA)


@pytest.fixture
def failing(spark):
    return spark.range(4).selectExpr(
        "string(id) as key", "if(id = 3, raise_error('stopped midway'), id) as amount"
    )


def test_append_is_idempotent_per_batch_name(folder, pairs):
    stored_table = StoredTable(folder, KEY_AMOUNT_SCHEMA)
    assert stored_table.is_empty()
    stored_table.append(pairs(("a", 1)), "first / batch")
    assert_rows(stored_table.append(pairs(("a", 2)), "first / batch"), [("a", 1)])
    stored_table.append(pairs(("a", 1)), "second")
    assert_rows(StoredTable(folder, KEY_AMOUNT_SCHEMA).read(), [("a", 1), ("a", 1)])
    assert_rows(stored_table.read(before="second"), [("a", 1)])


def test_failed_write_leaves_table_unchanged(folder, pairs, failing):
    stored_table = StoredTable(folder, KEY_AMOUNT_SCHEMA)
    stored_table.append(pairs(("a", 1)))
    with pytest.raises(Exception, match="stopped midway"):
        stored_table.replace(failing)
    assert_rows(stored_table.read(), [("a", 1)])


def test_replace_preserves_existing_reader_snapshots(folder, pairs):
    stored_table = StoredTable(folder, KEY_AMOUNT_SCHEMA)
    stored_table.append(pairs(("a", 1)))
    snapshot = stored_table.read()
    stored_table.replace(pairs())
    assert_rows(stored_table.read(), [])
    assert_rows(snapshot, [("a", 1)])


def test_upsert_keeps_latest_row_across_compactions(folder, pairs):
    upsert_table = UpsertTable(folder, KEY_AMOUNT_SCHEMA, ["key"], compact_after=3)
    for i in range(7):
        upsert_table.upsert(
            pairs(("same", -i), (f"own {i}", i), (None, i)), f"batch {i}"
        )
    upsert_table.upsert(pairs(("same", 99)), "batch 0")
    assert_rows(
        upsert_table.read(),
        [("same", -6), (None, 6), *((f"own {i}", i) for i in range(7))],
    )
    input_dirs = {
        Path(path).parents[1].name for path in upsert_table.read().inputFiles()
    }
    assert len(input_dirs) <= 3
    assert upsert_table.superseded() and input_dirs.isdisjoint(
        Path(p).parent.name for p in upsert_table.superseded()
    )


def test_merge_combines_only_matching_rows_and_is_idempotent(folder, pairs):
    def sum_amounts(changes, existing):
        return (
            changes.union(existing).groupBy("key").agg(F.sum("amount").alias("amount"))
        )

    totals = UpsertTable(folder, KEY_AMOUNT_SCHEMA, ["key"])
    totals.merge(pairs(("a", 1), ("a", 2), ("b", 5)), sum_amounts, "first")
    for _ in range(2):
        assert_rows(
            totals.merge(pairs(("a", 10), ("c", 1)), sum_amounts, "second"),
            [("a", 13), ("c", 1)],
        )
    assert_rows(totals.read(), [("a", 13), ("b", 5), ("c", 1)])


def test_insert_new_skips_existing_keys_including_null(folder, pairs):
    insert_only_table = InsertOnlyTable(folder, KEY_AMOUNT_SCHEMA, ["key"])
    insert_only_table.insert_new(pairs(("a", 1), (None, 1)))
    assert_rows(
        insert_only_table.insert_new(pairs(("a", 2), (None, 2), ("A", 2))), [("A", 2)]
    )
    assert_rows(insert_only_table.read(), [("a", 1), (None, 1), ("A", 2)])


def test_release_is_published_atomically(folder, pairs, failing):
    releases = ReleaseStore(folder)
    with pytest.raises(FileNotFoundError):
        releases.read("left")
    releases.publish({"left": pairs(("old", 1)), "right": pairs(("old", 2))})
    with pytest.raises(Exception, match="stopped midway"):
        releases.publish({"left": pairs(("new", 1)), "right": failing})
    releases.draft().write({"left": pairs(("unpublished", 1))})
    assert_rows(
        releases.read("left").union(releases.read("right")), [("old", 1), ("old", 2)]
    )


def test_publishing_stale_draft_raises_write_conflict(folder, pairs):
    releases = ReleaseStore(folder)
    stale_draft = releases.draft()
    stale_draft.write({"table": pairs(("slow", 1))})
    assert releases.superseded() == []
    releases.publish({"table": pairs(("fast", 1))})
    with pytest.raises(RuntimeError, match="Another writer"):
        stale_draft.publish()
    assert_rows(releases.read("table"), [("fast", 1)])
    assert releases.superseded() == [stale_draft.folder.path]


def test_exactly_one_concurrent_writer_commits(folder):
    commit_log = CommitLog(folder)
    with ThreadPoolExecutor(6) as pool:
        for sequence in range(1, 6):
            futures = [
                pool.submit(commit_log.record, Commit(sequence, {str(writer): []}, {}))
                for writer in range(6)
            ]
            successful_writers = [
                str(writer)
                for writer, future in enumerate(futures)
                if not future.exception()
            ]
            assert successful_writers == list(commit_log.newest().live)


def test_job_cleans_up_own_scratch_data_and_keeps_result(spark):
    def list_scratch_paths():
        root = Path(spark.conf.get("spark.checkpoint.dir"))
        return {*root.glob("table-*"), *root.glob("*/rdd-*")}

    @scratch.stores_result
    def double_ids(df):
        return scratch.checkpoint_to_scratch(
            scratch.materialize(df).selectExpr("2 * id as id")
        )

    input_df = scratch.materialize(spark.range(2))
    initial_paths = list_scratch_paths()
    with scratch.freeing_scratch():
        assert_rows(double_ids(input_df), [(0,), (2,)])
        assert len(list_scratch_paths() - initial_paths) == 1
    assert list_scratch_paths() == initial_paths


def test_temporary_folder_cleanup_preserves_siblings(spark):
    sibling_folder = scratch.scratch_folder(spark, "job").create()
    with scratch.temporary_folder(spark, "job") as temp_folder:
        temp_folder.touch("file")
    assert sibling_folder.exists() and not temp_folder.exists()


def test_folder_names_support_commas_and_spaces(spark, tmp_path):
    folder = Folder(spark, tmp_path / "a, b").create()
    assert folder.names() == (folder / "absent").names() == []
    for name in ("y,z", "x 1"):
        folder.touch(name)
    assert folder.names() == ["x 1", "y,z"]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        scratch.scratch_folder(spark, "job").path for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_range_splits_are_ordered_and_keep_ties_together(spark):
    splits = [
        collect_sorted_rows(df)
        for df in split_into_ranges(spark.range(90).selectExpr("id div 10 as n"), "n")
    ]
    assert sum(map(len, splits)) == 90
    assert max(splits[0]) < min(splits[1]) and max(splits[1]) < min(splits[2])


def test_range_splits_are_non_empty_for_skewed_data(spark):
    skewed_df = spark.range(100).selectExpr("least(id, 2) as n")
    assert [df.count() for df in split_into_ranges(skewed_df, "n")] == [1, 1, 98]


def test_restricted_reader_rejects_tables_outside_allowlist(spark, small_data):
    read = restrict_reader(make_folder_reader(spark, small_data), ["orders_clean"])
    assert "amount" in read("orders_clean").columns
    with pytest.raises(ValueError, match="raw_users"):
        read("raw_users")


def test_query_parameters_prevent_sql_injection(spark, pairs):
    read = {"pairs": pairs(("a", 1), ("' or true --", 2))}.get
    assert_rows(
        select(
            spark,
            read,
            "select amount from {pairs} where key = :key",
            key="' or true --",
        ),
        [(2,)],
    )


def test_kafka_records_are_partitioned_by_key_and_ordered(spark, as_if_large):
    events = stream_events(
        spark, [(str(n % 3), "click", float(n), -n) for n in range(30)]
    )
    records = (
        to_kafka_records(events)
        .select("*", F.spark_partition_id().alias("task"))
        .collect()
    )
    for session in range(3):
        key_records = [record for record in records if int(record.key) == session]
        assert len({record.task for record in key_records}) == 1
        assert [json.loads(record.value)["event_ts"] for record in key_records] == list(
            range(27 + session, -1, -3)
        )


def test_hot_key_is_split_into_ordered_kafka_slices(spark, as_if_large):
    events = stream_events(
        spark, [("hot", "click", float(n * 7 % 90), n * 7 % 90) for n in range(90)]
    )
    null_arrival_df = table(
        spark, "stream_events", [("e", "u", "hot", "click", 90.0, None)]
    )
    slices = [
        df.collect()
        for df in encode_kafka_slices(
            events.union(null_arrival_df), events_per_slice=25
        )
    ]
    assert max(map(len, slices)) <= 25
    assert [
        json.loads(record.value)["event_ts"] for records in slices for record in records
    ] == list(range(91))


def test_kafka_records_convert_to_messages_with_distinct_ids(spark):
    records = [(b"k", b"v", partition, 7, at(5)) for partition in (0, 1)]
    messages = from_kafka_records(
        create_local_df(
            spark,
            records,
            "key binary, value binary, partition int, offset long, timestamp timestamp",
        )
    )
    assert messages.dtypes == table(spark, "topic_messages", []).dtypes
    assert len({row[0] for row in collect_sorted_rows(messages)}) == 2


def test_large_database_table_uses_partitioned_jdbc_read():
    session = MagicMock()
    session.read.load.return_value.first.return_value = (1.5, 499.5)
    Database(
        session,
        "jdbc:example:",
        {"fetchsize": "7"},
        {"orders": "amount"},
        connections=4,
    ).read("orders")
    partitioning = {
        "partitionColumn": "amount",
        "lowerBound": 1,
        "upperBound": 500,
        "numPartitions": 4,
    }
    assert {
        "dbtable": "orders",
        "fetchsize": "7",
        **partitioning,
    }.items() <= session.read.load.call_args.kwargs.items()
