"""Aggregate expressions shared by several analyses."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def exact_sum(value: Column | str) -> Column:
    """Sum integers as ``decimal(30,0)``, which a few 18-digit star counts cannot overflow."""
    column = F.col(value) if isinstance(value, str) else value
    return F.sum(column.cast("decimal(20,0)"))


def safe_mean(total: Column | str, count: Column | str) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is 0."""
    column = F.col(total) if isinstance(total, str) else total
    return F.try_divide(column.cast("double"), count)


def format_mean(total: Column, count: Column) -> Column:
    """Format ``total / count`` to one decimal place, using integer math for exact half-up ties."""
    scaled = F.abs(total) * 20 + count
    divisor = count * 2
    magnitude = ((scaled - scaled % divisor) / (divisor * 10)).cast("decimal(21,1)")
    return F.when(total < 0, -magnitude).otherwise(magnitude).cast("string")


def bitmask_agg(bit_position: Column | str) -> Column:
    """Aggregate a group's bit positions (0 to 63) into a bigint bitmask."""
    one = F.lit(1).cast("bigint")
    return F.bit_or(
        F.call_function("shiftleft", one, F.floor(bit_position).cast("int"))
    )


def moving_median(col_name: str, window: WindowSpec) -> Column:
    """Return the median over a small window frame. Spark's ``median`` does not support frames."""
    values = F.sort_array(F.collect_list(col_name).over(window))
    size = F.size(values)
    lower, upper = (F.get(values, F.shiftright(index, 1)) for index in (size - 1, size))
    return (lower + upper) / 2


def collect_ordered_list(value: Column, order_by: Sequence[Column | str]) -> Column:
    """Collect a group's values into an array, sorted ascending by ``order_by``.

    Each array is built in a single task, so use this only on groups that are already limited to
    the top k, or that the output format requires as a single value anyway.
    """
    entries = F.collect_list(
        F.struct(F.struct(*order_by).alias("place"), value.alias("value"))
    )
    return F.sort_array(entries).getField("value")
