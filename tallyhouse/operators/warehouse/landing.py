"""Parse and validate CSV extracts. Lines are split on commas, with no quote handling or trimming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallyhouse.operators.frames import union_tables
from tallyhouse.operators.keyed import skew_aware_join
from tallyhouse.operators.warehouse.marts import GRAND_TOTAL_TYPE
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import RAW_TABLES

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Required format for each type. A cast alone would also accept padding, signs and partial dates.
_TYPE_PATTERNS = {
    LongType: "[0-9]++",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse the lines for one raw table, adding typed columns and a rejection ``reason`` for invalid lines."""
    fields = StructType.fromDDL(RAW_TABLES[table]).fields
    table_lines_df = lines_df.where(F.col("target_table") == table)
    # Wrap the split in a generator (explode) so it is evaluated once, regardless of downstream filters.
    split_df = table_lines_df.select(
        "*", F.explode(F.array(F.split("csv_line", ","))).alias("parts")
    )
    typed_df = split_df.withColumns(
        {field.name: _parse_field(i, field.dataType) for i, field in enumerate(fields)}
    )
    error_cases = [
        "when csv_line is null then 'null_line'",
        f"when size(parts) != {len(fields)} then 'wrong_field_count'",
        "when array_contains(parts, '') then 'empty_field'",
        *(f"when {field.name} is null then 'invalid_{field.name}'" for field in fields),
    ]
    return typed_df.selectExpr(
        "* except (parts)", f"case {' '.join(error_cases)} end as reason"
    )


def to_typed_rows(lines_df: DataFrame, table: str) -> DataFrame:
    """Convert validated lines to rows matching the raw table's schema."""
    return parse_lines(lines_df, table).select(
        *StructType.fromDDL(RAW_TABLES[table]).names
    )


def validate_deliveries(lines_df: DataFrame) -> DataFrame:
    """Count lines, invalid lines and duplicate keys per delivery and table, for all deliveries at once.

    A delivery is ``accepted`` if none of its tables has an invalid line or a duplicate key.
    """
    unknown_table_df = lines_df.where(
        F.isnull("target_table") | ~F.col("target_table").isin(*RAW_TABLES)
    )
    keyed_dfs = [
        unknown_table_df.selectExpr(
            "delivery_no", "target_table", "null as key", "null as amount"
        )
    ]
    for table, schema in RAW_TABLES.items():
        columns = StructType.fromDDL(schema).names
        amount_sql = "amount" if "amount" in columns else "null"
        exprs = (
            f"if(reason is null, {columns[0]}, null) as key",
            f"if(reason is null, {amount_sql}, null) as amount",
        )
        keyed_dfs.append(
            parse_lines(lines_df, table).selectExpr(
                "delivery_no", "target_table", *exprs
            )
        )

    by_key = union_tables(keyed_dfs).groupBy("delivery_no", "target_table", "key")
    table_stats_df = materialize(
        by_key.agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
        .groupBy("delivery_no", "target_table")
        .agg(
            F.sum("n").alias("n_lines"),
            F.expr("sum(if(key is null, n, 0))").alias("n_bad"),
            F.expr("count_if(key is not null and n > 1)").alias("n_repeated_keys"),
            F.sum("amount").cast(GRAND_TOTAL_TYPE).alias("amount_total"),
        )
    )
    status_df = table_stats_df.groupBy("delivery_no").agg(
        F.expr("max(n_bad + n_repeated_keys) = 0 as accepted")
    )
    return skew_aware_join(table_stats_df, status_df, "delivery_no")


def _parse_field(position: int, data_type: DataType) -> Column:
    text = F.get("parts", position)
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]{{1,{data_type.precision - data_type.scale}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
    else:
        pattern = _TYPE_PATTERNS[type(data_type)]
    return F.when(
        text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type.simpleString())
    )
