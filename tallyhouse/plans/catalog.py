"""Register warehouse views and tables in the Spark catalog so they can be queried by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tallyhouse.functions.text import quoted
from tallyhouse.operators.warehouse.marts import MARTS, build_marts
from tallyhouse.operators.warehouse.staging import STAGING_MODELS, StagedTables
from tallyhouse.plans.refresh import Warehouse
from tallyhouse.runtime.files import Folder
from tallyhouse.schemas import RAW_TABLES
from tallyhouse.sources.tables import table_path

STAGING_SCHEMA = "staging"
MARTS_SCHEMA = "marts"


def raw_file_relations(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Map each raw table in ``input_dir`` to a path-based Parquet relation that a view can select from."""
    paths = {
        table: Folder(spark, table_path(input_dir, table)).qualified()
        for table in RAW_TABLES
    }
    return {table: f"parquet.{quoted(path)}" for table, path in paths.items()}


def materialize_layers(
    raw_relations: Mapping[str, str], warehouse: Warehouse
) -> list[str]:
    """Publish the staging models as views and rebuild the marts as tables, without running data tests.

    ``raw_relations`` maps each raw table to its SQL identifier. Returns the published view and table names.
    """
    spark = warehouse.folder.spark
    _create_schema(warehouse, STAGING_SCHEMA)
    views = [f"{STAGING_SCHEMA}.{name}" for name in STAGING_MODELS]
    for view, model in zip(views, STAGING_MODELS.values()):
        spark.sql(
            f"create or replace view {view} as {model.sql(raw_relations[model.source])}"
        )
    warehouse.releases.publish(build_marts(StagedTables(*map(spark.table, views))))
    return views + register_marts(warehouse)


def register_marts(warehouse: Warehouse) -> list[str]:
    """Point the catalog's mart tables at the published files, so readers never see a partial write."""
    spark = warehouse.folder.spark
    _create_schema(warehouse, MARTS_SCHEMA)
    locations = {
        f"{MARTS_SCHEMA}.{name}": warehouse.releases.location(name) for name in MARTS
    }
    for table, path in locations.items():
        if spark.catalog.tableExists(table):
            spark.sql(f"alter table {table} set location :path", {"path": path})
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path, "parquet")
    return list(locations)


def _create_schema(warehouse: Warehouse, schema: str) -> None:
    location = warehouse.folder / schema
    location.spark.sql(
        f"create schema if not exists {schema} location :path",
        {"path": location.qualified()},
    )
