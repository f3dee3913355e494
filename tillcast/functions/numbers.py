"""Null-aware arithmetic on numbers, monetary amounts and short numeric arrays. Columns are passed by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)


def parse_scan_code(code: str) -> Column:
    """Parse a scan code as a bigint, ignoring surrounding spaces. Return null for non-digit input or overflow."""
    return F.when(
        F.rlike(code, F.lit(r"\A *[0-9]+ *\z")), F.expr(f"try_cast({code} AS bigint)")
    )


def sum_money(amount: str) -> Column:
    """Return the exact sum of amounts with two decimal places, or null if all are null.

    Spark sums decimals with a precision of up to 8 as integers, which is several times faster than summing wider
    ones, so only the rare amounts of a million or more are summed at full precision.
    """
    downcast = f"try_cast({amount} AS decimal(8, 2))"
    small_sum = f"sum({downcast})"
    large_sum = (
        f"sum({amount}) FILTER (WHERE {downcast} IS NULL AND {amount} IS NOT NULL)"
    )
    return F.expr(f"coalesce({small_sum} + {large_sum}, {small_sum}, {large_sum})")


def multiply_money(amount: str, count: str) -> Column:
    """Multiply an amount by `count`, skipping the slow decimal multiplication in the common case of a count of 1."""
    return F.expr(f"if({count} = 1, {amount}, {amount} * {count})")


def sequence_from_one(n: Column) -> Column:
    """Return the array [1, 2, ..., n], or an empty array for n < 1, where `sequence` would count down."""
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(
        F.array().cast("array<int>")
    )


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array of non-null values, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array of non-null values, or null if it is empty."""
    return F.try_divide(array_sum(values), F.array_size(values))


def array_root_mean_square(values: str) -> Column:
    """Return the root mean square of an array of non-null values, or null if it is empty."""
    sum_of_squares = F.expr(
        f"aggregate({values}, 0D, (total, value) -> total + value * value)"
    )
    return F.sqrt(F.try_divide(sum_of_squares, F.array_size(values)))


def array_median(values: str) -> Column:
    """Return the exact median of an array of non-null values, or null if it is empty."""
    sorted_values = f"sort_array({values})"
    n = f"array_size({values})"
    return F.expr(
        f"(get({sorted_values}, int(({n} - 1) / 2)) + get({sorted_values}, int({n} / 2))) / 2"
    )
