"""Exact quantiles, computed without collecting a column's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from ticketmill.functions.numbers import finite_or_null
from ticketmill.operators.ranking import with_running_total


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (*id_columns, column_name, value) rows, keeping only finite values."""
    return df.unpivot(list(id_columns), list(columns), "column_name", "value").where(
        finite_or_null("value").isNotNull()
    )


def compute_exact_quantiles(
    values_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the count `n` and linearly interpolated quantiles of `value` per group. Expects non-null values.

    Spark's `percentile` merges all distinct values of a group in one task's memory. This function instead
    counts each distinct value, ranks the values with a distributed running total, and aggregates only
    those at the required ranks.
    """
    counts_df = values_df.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    ranked_df = with_running_total(counts_df, keys, ["value"], col("copies"))

    def get_value_at(position: Column) -> Column:
        offset = position - col("weight_before")
        return F.max(when((offset >= 0) & (offset < col("copies")), col("value")))

    count = F.max("weight_total")
    quantiles = []
    for name, probability in probabilities.items():
        position = (col("weight_total") - 1) * probability
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        fraction = (count - 1) * probability % 1
        quantiles.append((lower + (upper * fraction - lower * fraction)).alias(name))
    return ranked_df.groupBy(*keys).agg(count.alias("n"), *quantiles)


def compute_column_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact median of each column's finite values, or None if it has none."""
    medians_df = compute_exact_quantiles(
        unpivot_finite_values(df, columns), ["column_name"], {"median": 0.5}
    )
    return dict.fromkeys(columns) | {
        row.column_name: row.median for row in medians_df.collect()
    }
