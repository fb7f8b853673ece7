"""Read and write relational database tables through Spark's JDBC source."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC connection whose ``read`` method can be used as a ``TableReader``.

    ``split_columns`` maps each large table to a numeric, date or timestamp partition column. Those tables are
    read in parallel as ``connections`` ranges of that column. All other tables are read by a single task.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_columns: Mapping[str, str] = field(default_factory=dict)
    connections: int = 16
    rows_per_trip: int = 10_000

    def read(self, table: str) -> DataFrame:
        """Read a table with predicate pushdown and column pruning."""
        return self._load(
            dbtable=table, fetchsize=self.rows_per_trip, **self._ranges(table)
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Truncate and reload the table, creating it if it does not exist."""
        self._save(df, "overwrite", dbtable=table, truncate=True)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist."""
        self._save(df, "append", dbtable=table)

    def _ranges(self, table: str) -> dict[str, object]:
        column = self.split_columns.get(table)
        if column is None:
            return {}
        lower, upper = self._load(
            query=f"SELECT min({column}) AS low, max({column}) AS high FROM {table}"
        ).first()
        if lower is None:
            return {}
        if isinstance(lower, (float, Decimal)):
            lower, upper = math.floor(lower), math.ceil(upper)
        return {
            "partitionColumn": column,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self.connections,
        }

    def _load(self, **options: object) -> DataFrame:
        return self.spark.read.load(
            format="jdbc", url=self.url, **{**options, **self.options}
        )

    def _save(self, df: DataFrame, mode: str, **options: object) -> None:
        defaults = {"numPartitions": self.connections, "batchsize": self.rows_per_trip}
        df.write.save(
            format="jdbc",
            mode=mode,
            url=self.url,
            **{**defaults, **options, **self.options},
        )
