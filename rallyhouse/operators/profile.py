"""Exact profiling statistics for a table's integer and string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from rallyhouse.functions.rates import total
from rallyhouse.schemas import INT, TEXT, schema_of
from rallyhouse.sources.literals import create_literal_table

_COLUMN_SCHEMA = schema_of(position=INT, column_name=TEXT, data_type=TEXT)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row/null/distinct counts, min, max and maximum string length.

    The table is read once and shuffled by column and value, so each column's distinct count is
    distributed across all tasks.
    """
    fields = list(enumerate(df.schema))
    unpivoted = df.select(
        F.inline(
            F.array(*[_to_value_struct(position, field) for position, field in fields])
        )
    )
    is_not_null = F.isnotnull("number") | F.isnotnull("text")
    stats = (
        unpivoted.groupBy("position", "number", "text")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            total(F.when(~is_not_null, F.col("count"))).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.coalesce(F.min("text"), F.min("number").cast("string")).alias(
                "min_value"
            ),
            F.coalesce(F.max("text"), F.max("number").cast("string")).alias(
                "max_value"
            ),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    metadata = [
        (index, field.name, field.dataType.simpleString()) for index, field in fields
    ]
    return (
        create_literal_table(df.sparkSession, metadata, _COLUMN_SCHEMA)
        .join(F.broadcast(stats), "position", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .drop("position")
    )


def _to_value_struct(position: int, field: StructField) -> Column:
    if not isinstance(field.dataType, (IntegralType, StringType)):
        raise TypeError(f"cannot profile {field.name}: {field.dataType.simpleString()}")
    value = F.col(f"`{field.name}`")
    null = F.lit(None)
    number, text = (
        (null, value) if isinstance(field.dataType, StringType) else (value, null)
    )
    return F.struct(
        F.lit(position).alias("position"),
        number.cast("long").alias("number"),
        text.cast("string").alias("text"),
    )
