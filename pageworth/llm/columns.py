"""Column expressions for text, and helpers that evaluate an expensive expression only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str = "text") -> Column:
    """Split `text` into words on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(r"\S+"), 0)


def indices(count: Column) -> Column:
    """Return the integers from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    Spark inlines an expression into every downstream filter that uses it, but not across a
    generator. Passing the struct through `explode` ensures it is computed once per row.
    """
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that collides with no column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
