"""Order version history (SCD Type 2), preserving the versions that a full reload would overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import create_local_df, union_tables
from tallyhouse.operators.keyed import last_per_key
from tallyhouse.operators.warehouse.versions import (
    ORDER_VERSIONS_SCHEMA,
    merge_order_versions,
    orders_as_of,
)
from tallyhouse.plans.loading import open_quarantine_table, order_deliveries
from tallyhouse.runtime.files import Folder
from tallyhouse.sources.stored import ReleaseStore, StoredTable

_PROGRESS_SCHEMA = "delivery_no int"


class OrderHistory:
    """SCD Type 2 history of all orders, maintained from full extracts.

    Each delivery is committed atomically by publishing the open versions together with the versions it closed.
    The next delivery first moves those closed versions to an append-only archive. Each delivery therefore processes
    about two extracts' worth of data regardless of history size, and an interruption never leaves one partly applied.
    """

    def __init__(self, folder: Folder):
        self.quarantine = open_quarantine_table(folder / "quarantine")
        self.latest = ReleaseStore(folder / "latest")
        self.archive = StoredTable(
            folder / "archive", ORDER_VERSIONS_SCHEMA, F.col("valid_to")
        )
        self._spark = folder.spark

    def update(self, lines_df: DataFrame) -> None:
        """Quarantine invalid order lines and apply pending deliveries in ascending order.

        A new delivery older than the latest applied one raises ``ValueError``, because closed versions are immutable.
        """
        last_applied = self.last_delivery()
        with order_deliveries(lines_df, self.quarantine) as deliveries:
            if None in deliveries:
                raise ValueError("Every order line needs a delivery number")
            for delivery_no, parsed_df in deliveries.items():
                if last_applied is None or delivery_no > last_applied:
                    self._apply(delivery_no, parsed_df, last_applied)
                    last_applied = delivery_no
                elif delivery_no < last_applied and not self.archive.has(
                    f"delivery {delivery_no}"
                ):
                    raise ValueError(
                        f"Delivery {delivery_no} comes too late: the history has reached delivery {last_applied}"
                    )

    def last_delivery(self) -> int | None:
        """Return the latest applied delivery number, or ``None`` if no delivery has been applied."""
        return (
            self.latest.read("progress", _PROGRESS_SCHEMA).first().delivery_no
            if self.latest.exists()
            else None
        )

    def read(self) -> DataFrame:
        """Read one row per order version. Open versions have null ``valid_to`` and ``end_reason``."""
        return self._versions(self.archive.partitions())

    def as_of(self, delivery_no: int) -> DataFrame:
        """Read the order snapshot as of a delivery, pruning archive partitions of versions closed by then."""
        later_partitions = {
            valid_to for valid_to in self.archive.partitions() if valid_to > delivery_no
        }
        return orders_as_of(self._versions(later_partitions), delivery_no)

    def _apply(
        self, delivery_no: int, parsed_df: DataFrame, previous_delivery_no: int | None
    ) -> None:
        latest_df = self._latest_versions()
        if previous_delivery_no is not None:
            self.archive.append(
                latest_df.where("valid_to is not null"),
                f"delivery {previous_delivery_no}",
            )
        orders_df = last_per_key(
            parsed_df.where("reason is null").drop("csv_line"),
            ["order_id"],
            ["line_id"],
        )
        is_complete = parsed_df.where("reason is not null").isEmpty()
        versions_df = merge_order_versions(
            latest_df.where("valid_to is null"), orders_df, delivery_no, is_complete
        )
        self.latest.publish(
            {
                "versions": versions_df,
                "progress": create_local_df(
                    self._spark, [(delivery_no,)], _PROGRESS_SCHEMA
                ),
            }
        )

    def _versions(self, partitions: set[int]) -> DataFrame:
        # Skip the latest delivery's partition: after an interrupted run, its closed versions may also be in the archive.
        return union_tables(
            [
                self._latest_versions(),
                self.archive.read(partitions=partitions - {self.last_delivery()}),
            ]
        )

    def _latest_versions(self) -> DataFrame:
        if not self.latest.exists():
            return create_local_df(self._spark, [], ORDER_VERSIONS_SCHEMA)
        return self.latest.read("versions", ORDER_VERSIONS_SCHEMA)
