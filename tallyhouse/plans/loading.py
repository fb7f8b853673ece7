"""Table load jobs: full delivery loads, order upserts and table overwrites."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import missing_to_null
from tallyhouse.operators.frames import prepend_literal_columns, union_tables
from tallyhouse.operators.warehouse.landing import (
    parse_lines,
    to_typed_rows,
    validate_deliveries,
)
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import temporary_folder
from tallyhouse.runtime.session import run_concurrently
from tallyhouse.schemas import LANDING_LINES_SCHEMA, MONITORED_TABLES, RAW_TABLES
from tallyhouse.sources.replay import write_partition_folders
from tallyhouse.sources.stored import ReleaseStore, StoredTable, UpsertTable
from tallyhouse.sources.tables import require_allowed


def load_deliveries(lines: DataFrame, raw_store: ReleaseStore) -> DataFrame:
    """Overwrite the three raw tables with the latest valid delivery, and return a report on all deliveries.

    Any invalid line or duplicate key rejects the whole delivery. Each accepted delivery supersedes the
    previous one, so only the latest is written. If none is accepted, existing tables are unchanged and
    missing tables are created empty. ``n_stored`` is the row count read back from the newly published tables.
    """
    report_df = validate_deliveries(lines)
    latest_delivery_no = (
        report_df.where("accepted").agg(F.max("delivery_no")).first()[0]
    )
    if latest_delivery_no is None:
        if not raw_store.exists():
            raw_store.publish(
                {
                    table: to_typed_rows(lines.where("false"), table)
                    for table in RAW_TABLES
                }
            )
        return report_df.selectExpr("*", "0L as n_stored")

    delivery_df = lines.where(F.col("delivery_no") == latest_delivery_no)
    published = raw_store.publish(
        {table: to_typed_rows(delivery_df, table) for table in RAW_TABLES}
    )
    tagged_df = union_tables(
        prepend_literal_columns(
            published[table].select(),
            delivery_no=latest_delivery_no,
            target_table=table,
        )
        for table in published
    )
    counts_df = tagged_df.groupBy("delivery_no", "target_table").agg(
        F.count("*").alias("n_stored")
    )
    return report_df.join(counts_df, ["delivery_no", "target_table"], "left").fillna(
        0, "n_stored"
    )


def read_loaded_raw_tables(raw_store: ReleaseStore) -> dict[str, DataFrame]:
    """Read the most recently published raw tables as input for a warehouse refresh."""
    return {
        table: raw_store.read(table, schema) for table, schema in RAW_TABLES.items()
    }


def open_quarantine_table(folder: Folder) -> UpsertTable:
    """Open the table of invalid lines, keyed by ``line_id``, with each line's rejection ``reason``."""
    return UpsertTable(folder, f"{LANDING_LINES_SCHEMA}, reason string", ["line_id"])


@contextmanager
def order_deliveries(
    lines: DataFrame, quarantine: UpsertTable
) -> Iterator[dict[int | None, DataFrame]]:
    """Quarantine invalid order lines, and yield all parsed lines (valid or not) keyed by ascending delivery number.

    Lines are parsed once and partitioned by delivery, so each DataFrame scans only its own partition.
    """
    parsed_df = parse_lines(lines, "raw_orders")
    spark = lines.sparkSession
    with temporary_folder(spark, "deliveries") as temp_folder:
        partition_folders = write_partition_folders(
            parsed_df, F.col("delivery_no"), temp_folder / "parsed"
        )
        reader = spark.read.schema(parsed_df.schema).option("recursiveFileLookup", True)
        quarantine.upsert(reader.parquet(temp_folder.path).where("reason is not null"))
        yield {
            delivery_no: reader.parquet(folder.path)
            for delivery_no, folder in partition_folders.items()
        }


class MergedOrders:
    """Orders deduplicated across overlapping deliveries, with a quarantine table for invalid lines."""

    def __init__(self, folder: Folder):
        schema = f"{RAW_TABLES['raw_orders']}, first_delivery_no int, last_delivery_no int, line_id bigint"
        self.orders = UpsertTable(
            folder / "orders", schema, ["order_id"], resolve=_get_latest_orders
        )
        self.quarantine = open_quarantine_table(folder / "quarantine")

    def merge(self, lines: DataFrame) -> None:
        """Quarantine invalid order lines and upsert the valid ones, one delivery at a time.

        Each order keeps the line with the highest delivery number, then line ID, regardless of write order.
        Merging is therefore idempotent and safe for out-of-order deliveries.
        """
        lineage_exprs = (
            "delivery_no as first_delivery_no",
            "delivery_no as last_delivery_no",
        )
        with order_deliveries(lines, self.quarantine) as deliveries:
            for parsed_df in deliveries.values():
                self.orders.upsert(
                    parsed_df.where("reason is null").selectExpr("*", *lineage_exprs)
                )

    def read(self) -> DataFrame:
        """Read one row per order."""
        return self.orders.read().drop("line_id")


class MonitoredTables:
    """Stored copies of the tables under quality monitoring. Only tables declared in ``schemas`` are allowed."""

    def __init__(self, folder: Folder, schemas: Mapping[str, str] = MONITORED_TABLES):
        self._spark = folder.spark
        self._tables = {
            name: StoredTable(folder / name, schema) for name, schema in schemas.items()
        }

    def replace(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Create or overwrite each named table with its DataFrame, converting NaN to null."""
        load_tasks = []
        for name, df in table_dfs.items():
            require_allowed(name, self._tables)
            table = self._tables[name]
            columns = (
                missing_to_null(F.col(field.name), field.dataType).alias(field.name)
                for field in table.schema
            )
            load_tasks.append(partial(table.replace, df.select(*columns)))
        run_concurrently(self._spark, load_tasks)

    def read(self, name: str) -> DataFrame:
        """Read a table's current contents."""
        require_allowed(name, self._tables)
        return self._tables[name].read()


def _get_latest_orders(versions: DataFrame) -> DataFrame:
    version = F.struct(
        "last_delivery_no", "line_id", "user_id", "amount", "order_ts", "status"
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.min("first_delivery_no").alias("first_delivery_no"),
            F.max(version).alias("newest"),
        )
        .select("order_id", "first_delivery_no", "newest.*")
    )
