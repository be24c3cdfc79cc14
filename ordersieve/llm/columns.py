"""Column expressions shared by the text operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_of(column: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def unique_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it.

    Spark would otherwise re-evaluate an expression inside an array lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's prefix scan (e.g. running sum or max) in log n stride-doubling steps.

    Appending to an array inside `aggregate` would copy it for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(F.get(acc, i - stride), x)
            ),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(steps, array, scan_step)

    return bind(values, scan)


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names.

    The struct passes through a generator, which stops the optimizer from recomputing it in every
    filter and projection that uses a field. Other filters are still pushed down to the scan.
    """
    temp_column = unique_column_name("fields")
    exploded = df.withColumn(temp_column, F.explode(F.array(struct_expr)))
    field_names = exploded.schema[temp_column].dataType.names
    return exploded.withColumns(
        {name: F.col(temp_column)[name] for name in field_names}
    ).drop(temp_column)
