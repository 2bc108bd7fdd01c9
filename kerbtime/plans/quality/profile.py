"""Monthly column profiles for detecting feed columns that turn null, constant or gain values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from kerbtime.functions.times import month_label
from kerbtime.sources.schemas import FOLDER_COLUMNS

# Use a separate field per data type to avoid lossy casts and cross-type comparisons.
_VALUE_FIELD_BY_TYPE = {"string": "text", "bigint": "whole", "double": "fraction"}


def profile_columns(feed_df: DataFrame) -> DataFrame:
    """Compute null, distinct, new and top value counts and min/max per partition month and column.

    The feed is scanned once, and equal values are partially aggregated before the shuffle.
    """
    cells = [
        _cell_struct(name, dtype)
        for name, dtype in feed_df.drop(*FOLDER_COLUMNS).dtypes
    ]
    value_key = ["column_name", *_VALUE_FIELD_BY_TYPE.values()]
    count = col("count")
    numeric_value = coalesce(col("whole").cast("double"), "fraction")
    is_not_null = col("text").isNotNull() | numeric_value.isNotNull()
    return (
        feed_df.select(month_label("dt").alias("month"), inline(array(*cells)))
        .groupBy(*value_key, "month")
        .count()
        .withColumn(
            "is_new",
            col("month") == F.min("month").over(Window.partitionBy(*value_key)),
        )
        .groupBy("month", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_not_null, 0).otherwise(count)).alias("null_count"),
            count_if(is_not_null).alias("distinct_values"),
            count_if(is_not_null & col("is_new")).alias("new_values"),
            F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
            F.min(numeric_value).alias("least_number"),
            F.max(numeric_value).alias("greatest_number"),
            F.min("text").alias("least_text"),
            F.max("text").alias("greatest_text"),
        )
    )


def _cell_struct(column_name: str, dtype: str) -> Column:
    fields = {
        field: lit(None).cast(field_type)
        for field_type, field in _VALUE_FIELD_BY_TYPE.items()
    }
    fields[_VALUE_FIELD_BY_TYPE[dtype]] = col(column_name)
    value_columns = (value.alias(field) for field, value in fields.items())
    return struct(lit(column_name).alias("column_name"), *value_columns)
