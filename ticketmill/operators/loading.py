"""Warehouse type conversion and load validation for cleaned tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, when

from ticketmill.errors import LoadError
from ticketmill.functions.numbers import finite_or_null
from ticketmill.schema import (
    DATE_FIELDS,
    FLAG_FIELDS,
    HOUR_FIELDS,
    KEY,
    NUMERIC_FIELDS,
    TICKET_FIELDS,
    require_columns,
)


def _to_decimal(field: str) -> Column:
    """Cast to nine decimal places to remove floating-point error (e.g. 24.005 stored as 24.00499999...)."""
    return col(field).try_cast("decimal(38,9)")


def _cast_to_warehouse_type(field: str) -> Column:
    if field in HOUR_FIELDS:
        return _to_decimal(field).try_cast("decimal(10,2)")
    if field in NUMERIC_FIELDS:
        return F.round(_to_decimal(field)).try_cast("int")
    if field in DATE_FIELDS:
        return col(field).cast("date")
    if field in FLAG_FIELDS:
        return expr(f"CASE {field} WHEN 'Yes' THEN true WHEN 'No' THEN false END")
    return col(field)


def with_warehouse_types(tickets_df: DataFrame) -> DataFrame:
    """Cast ticket fields to warehouse types. Halves round away from zero; values that do not fit become null."""
    require_columns(tickets_df, TICKET_FIELDS)
    return tickets_df.select(
        [_cast_to_warehouse_type(field).alias(field) for field in TICKET_FIELDS]
    )


def find_conversion_problems(tickets_df: DataFrame) -> DataFrame:
    """Count the values that `with_warehouse_types` would round or set to null, by column and problem type."""

    def classify_problem(field: str) -> Column:
        if field in FLAG_FIELDS:
            problem_type = when(_cast_to_warehouse_type(field).isNull(), "not_boolean")
        else:
            problem_type = (
                when(finite_or_null(field).isNull(), "not_finite")
                .when(_cast_to_warehouse_type(field).isNull(), "overflow")
                .when(_cast_to_warehouse_type(field) != _to_decimal(field), "fraction")
            )
        return when(isnotnull(field), problem_type).alias(field)

    fields = [*NUMERIC_FIELDS, *FLAG_FIELDS]
    return (
        tickets_df.select(KEY, *map(classify_problem, fields))
        .unpivot(KEY, fields, "column_name", "problem")
        .where("problem IS NOT NULL")
        .groupBy("column_name", "problem")
        .agg(count("*").alias("bad_values"), F.min(KEY).alias("first_ticket_id"))
    )


def summarize_upsert_impact(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Count each target column's non-null values and summarize how an upsert would affect matched tickets."""
    joined_df = target_df.alias("old").join(
        source_df.alias("new"), expr(f"old.{KEY} = new.{KEY}"), "left"
    )
    summary_exprs = [f"""struct(
            '{name}' AS column_name, {position} AS ordinal_position, '{data_type}' AS data_type,
            count(old.{name}) AS non_null,
            count_if(new.{KEY} IS NOT NULL AND old.{name} <=> new.{name}) AS unchanged,
            count_if(old.{name} IS NULL AND new.{name} IS NOT NULL) AS filled,
            count_if(new.{KEY} IS NOT NULL AND old.{name} IS NOT NULL AND new.{name} IS NULL) AS emptied,
            count_if(old.{name} != new.{name}) AS changed
        )""" for position, (name, data_type) in enumerate(target_df.dtypes, start=1)]
    return joined_df.selectExpr(f"inline(array({', '.join(summary_exprs)}))")


def count_unique(table: DataFrame, key: str = KEY) -> int:
    """Return the row count, raising `LoadError` if `key` contains nulls or duplicates."""
    row_count, non_null_count, distinct_count = table.agg(
        count("*"), count(key), count_distinct(key)
    ).first()
    if distinct_count != row_count:
        raise LoadError(
            f"{key} is no primary key: {row_count - non_null_count} rows lack it and {non_null_count - distinct_count} repeat one"
        )
    return row_count


def require_row_count(actual: int, expected: int) -> None:
    """Raise `LoadError` if the loaded row count differs from the expected count."""
    if actual != expected:
        raise LoadError(
            f"The loaded table has {actual} rows where {expected} were expected"
        )
