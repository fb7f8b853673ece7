"""Tests for SCD Type 2 order history against hand-computed versions, including interrupted runs and reruns."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.order_history import OrderHistory
from tests.support import assert_rows, readable_only, stopping_at, table, write_tables


def order(order_id, amount):
    return f"{order_id},7,{amount},2024-01-11 10:00:00,placed"


DELIVERIES = {
    1: [order(1, "5"), order(2, "6"), order(3, "1"), order(3, "7")],
    2: [order("01", "5.00"), order(2, "6.5"), "3,7,cut off"],
    4: [order(2, "6.5")],
    5: [order(1, "5"), order(2, "6")],
}
LINES = [
    (line_id, delivery_no, "raw_orders", line)
    for line_id, (delivery_no, line) in enumerate(
        (n, line) for n in DELIVERIES for line in DELIVERIES[n]
    )
]
EXPECTED_VERSIONS = [
    (1, 5.0, 1, 4, "removed"),
    (1, 5.0, 5, None, None),
    (2, 6.0, 1, 2, "changed"),
    (2, 6.5, 2, 5, "changed"),
    (2, 6.0, 5, None, None),
    (3, 7.0, 1, 4, "removed"),
]


@pytest.fixture
def lines(spark):
    return table(spark, "landing_lines", LINES)


def versions(history):
    return history.read().selectExpr(
        "order_id", "double(amount)", "valid_from", "valid_to", "end_reason"
    )


def test_tracks_inserts_and_updates_and_deletes_only_on_valid_extract(folder, lines):
    history = OrderHistory(folder)
    history.update(lines)
    assert_rows(versions(history), EXPECTED_VERSIONS)
    assert_rows(
        history.quarantine.read().select("line_id", "reason"),
        [(6, "wrong_field_count")],
    )
    snapshots = {
        0: [],
        1: [(1, 5), (2, 6), (3, 7)],
        3: [(1, 5), (2, 6.5), (3, 7)],
        4: [(2, 6.5)],
        9: [(1, 5), (2, 6)],
    }
    for delivery_no, expected in snapshots.items():
        assert_rows(
            history.as_of(delivery_no).selectExpr("order_id", "double(amount)"),
            expected,
        )


def test_interrupted_delivery_is_atomic_and_rerun_adds_no_duplicates(folder, lines):
    history = OrderHistory(folder)
    history.update(lines.where("delivery_no <= 2"))
    committed_versions = versions(history).collect()
    with stopping_at(history.latest, "publish"):
        history.update(lines)
    assert_rows(versions(history), committed_versions)
    history.update(lines)
    assert_rows(versions(history), EXPECTED_VERSIONS)
    assert history.quarantine.read().count() == 1


def test_update_does_not_read_archive_and_rejects_out_of_order_delivery(
    spark, folder, lines
):
    history = OrderHistory(folder)
    history.update(lines.where("delivery_no <= 4"))
    with readable_only(history.archive):
        history.update(lines.where("delivery_no = 5"))
    with pytest.raises(ValueError, match="Delivery 3 comes too late"):
        history.update(
            table(spark, "landing_lines", [(99, 3, "raw_orders", order(1, "9"))])
        )
    assert_rows(versions(history), EXPECTED_VERSIONS)


def test_orders_command_exports_snapshot_from_stored_history(spark, tmp_path):
    landing_dir = write_tables(tmp_path / "landing", {"landing_lines": LINES})
    command = f"orders --history {tmp_path}/kept"
    assert main(f"{command} --input {landing_dir}".split(), spark) == 0
    assert main(f"{command} --as-of 4 --output {tmp_path}/out".split(), spark) == 0
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        [(2, 7, Decimal("6.50"), datetime(2024, 1, 11, 10), "placed")],
    )
