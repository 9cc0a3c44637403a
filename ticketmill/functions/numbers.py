"""Column expressions for numeric and timestamp arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when

from ticketmill.rules import Banding


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = col(column) if isinstance(column, str) else column
    return when(F.abs(value) < math.inf, value)


def clip(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Clip a value to [lower, upper]. Null values stay null, and null bounds are ignored."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def bucketize(banding: Banding) -> Column:
    """Return the bucket label for the source column's value, or null if it is out of range."""
    value = col(banding.source)
    min_edge = banding.edges[0]
    label = when(
        value < min_edge if banding.include_lowest else value <= min_edge, None
    )
    for upper, name in zip(banding.edges[1:], banding.labels, strict=True):
        label = label.when(value <= upper, name)
    return label


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds between two `timestamp_ntz` columns, regardless of the session time zone."""
    return (col(end) - col(start)).cast("decimal(20,6)")


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours between two `timestamp_ntz` columns."""
    return seconds_between(start, end).cast("double") / 3600


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return numerator / denominator, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_percentage(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return 100 * numerator / denominator with exact half-even rounding, or null if `denominator` is 0."""
    scaled = numerator.cast("decimal(20,0)") * 10 ** (decimals + 2)
    remainder = try_mod(scaled, denominator)
    quotient = try_divide(scaled - remainder, denominator).cast("bigint")
    should_round_up = (remainder * 2 > denominator) | (
        (remainder * 2 == denominator) & (quotient % 2 == 1)
    )
    return (quotient + should_round_up.cast("bigint")) / 10**decimals
