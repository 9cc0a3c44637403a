"""Outlier fences based on the interquartile range (IQR), constrained by each numeric field's valid range."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    when,
    zeroifnull,
)

from ticketmill import rules
from ticketmill.functions.literals import create_local_df
from ticketmill.functions.numbers import clip
from ticketmill.operators.quantiles import (
    compute_exact_quantiles,
    unpivot_finite_values,
)
from ticketmill.schema import NUMERIC_FIELDS

QUARTILES = {"q1": 0.25, "q3": 0.75}


class Bounds(NamedTuple):
    """Clipping bounds for a numeric column. Both are None if the column had no values to fit on."""

    lower: float | None
    upper: float | None


def _fence_bounds(
    q1: Column, q3: Column, minimum: Column, maximum: Column
) -> tuple[Column, Column]:
    """Return the lower and upper bounds, swapping them if out-of-range quartiles cause them to cross."""
    iqr_margin = (q3 - q1) * rules.IQR_MULTIPLIER
    lower = greatest(q1 - iqr_margin, minimum)
    upper = least(q3 + iqr_margin, maximum)
    has_quartiles = q1.isNotNull()
    return when(has_quartiles, least(lower, upper)), when(
        has_quartiles, greatest(lower, upper)
    )


def _valid_ranges_df(spark: SparkSession) -> DataFrame:
    rows = [
        (field, float(low), float(high))
        for field, (low, high) in rules.NUMBER_RANGES.items()
    ]
    return create_local_df(
        spark, rows, "column_name string, minimum double, maximum double"
    )


def _compute_fences(quartiles_df: DataFrame) -> DataFrame:
    lower, upper = _fence_bounds(col("q1"), col("q3"), col("minimum"), col("maximum"))
    return (
        _valid_ranges_df(quartiles_df.sparkSession)
        .join(quartiles_df, "column_name", "left")
        .select(
            "column_name",
            zeroifnull("n").alias("n"),
            "q1",
            "q3",
            lower.alias("lower_bound"),
            upper.alias("upper_bound"),
        )
    )


def compute_exact_fences(numbers: DataFrame) -> DataFrame:
    """Compute the value count, exact quartiles and bounds for each numeric field."""
    return _compute_fences(
        compute_exact_quantiles(
            unpivot_finite_values(numbers, NUMERIC_FIELDS), ["column_name"], QUARTILES
        )
    )


def compute_approximate_fences(numbers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate `compute_exact_fences` using mergeable sketches with a rank error of about n / accuracy."""
    approx_quartiles = percentile_approx("value", list(QUARTILES.values()), accuracy)
    quartiles_df = (
        unpivot_finite_values(numbers, NUMERIC_FIELDS)
        .groupBy("column_name")
        .agg(
            count("*").alias("n"),
            approx_quartiles[0].alias("q1"),
            approx_quartiles[1].alias("q3"),
        )
    )
    return _compute_fences(quartiles_df)


def fit_bounds(numbers: DataFrame) -> dict[str, Bounds]:
    """Collect the exact bounds for each numeric field so they can be applied to any table or stream."""
    return {
        row.column_name: Bounds(row.lower_bound, row.upper_bound)
        for row in compute_exact_fences(numbers).collect()
    }


def fill_missing_bounds(bounds: Mapping[str, Bounds]) -> dict[str, Bounds]:
    """Fall back to a field's valid range when it has no fitted bounds."""
    return {
        field: (
            Bounds(*map(float, rules.NUMBER_RANGES[field]))
            if field_bounds.lower is None
            else field_bounds
        )
        for field, field_bounds in bounds.items()
    }


def _is_below(value: Column, lower: Column) -> Column:
    return value < lower - rules.FENCE_TOLERANCE


def _is_above(value: Column, upper: Column) -> Column:
    return value > upper + rules.FENCE_TOLERANCE


def is_outlier(value: Column, bounds: Bounds) -> Column:
    """Check whether a value is outside its bounds by more than the floating-point tolerance."""
    return _is_below(value, lit(bounds.lower)) | _is_above(value, lit(bounds.upper))


def compute_fences_with_outlier_counts(numbers: DataFrame) -> DataFrame:
    """Compute exact fences and count the values `below` and `above` them. Reads the input twice."""
    fences_df = compute_exact_fences(numbers)
    local_fences_df = numbers.sparkSession.createDataFrame(fences_df.toArrow())
    value = col("value")
    outlier_counts_df = (
        unpivot_finite_values(numbers, NUMERIC_FIELDS)
        .join(local_fences_df, "column_name")
        .groupBy("column_name")
        .agg(
            count_if(_is_below(value, col("lower_bound"))).alias("below"),
            count_if(_is_above(value, col("upper_bound"))).alias("above"),
        )
    )
    return local_fences_df.join(outlier_counts_df, "column_name", "left").fillna(
        0, ["below", "above"]
    )


def clip_within_chunks(numbers: DataFrame) -> DataFrame:
    """Clip numeric fields to bounds fitted per `chunk_no`. Each chunk is small enough for a single task."""
    chunk_window = Window.partitionBy("chunk_no")
    with_quartiles_df = numbers.withColumns(
        {
            f"_{field}": percentile(field, list(QUARTILES.values())).over(chunk_window)
            for field in NUMERIC_FIELDS
        }
    )
    clipped_columns = {}
    for field, (low, high) in rules.NUMBER_RANGES.items():
        quartiles = col(f"_{field}")
        clipped_columns[field] = clip(
            col(field), *_fence_bounds(quartiles[0], quartiles[1], lit(low), lit(high))
        )
    return with_quartiles_df.withColumns(clipped_columns).select(numbers.columns)
