"""Table profiling: missing values, inferred types and cardinality."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnull,
    lit,
    lower,
    nullifzero,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ticketmill import rules
from ticketmill.functions import parsing
from ticketmill.functions.literals import array_literal, create_local_df
from ticketmill.functions.numbers import ratio_or_zero, rounded_percentage
from ticketmill.functions.text import matches_fully
from ticketmill.operators.identity import PARSED_ID, with_parsed_id
from ticketmill.operators.report import TOP_MISSING_COUNT
from ticketmill.schema import TICKET_FIELDS

# 2^14 HyperLogLog registers estimate distinct counts with a standard error below 1%.
_SKETCH_PRECISION = 14
_VALUE_TYPES = ("integer", "decimal", "date", "text")


def _fill_absent_column_counts(
    counts_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Add zero-count rows for columns missing from `counts_df`, e.g. when the profiled table is empty."""
    columns_df = create_local_df(
        counts_df.sparkSession, [(name,) for name in column_names], "column_name string"
    )
    return columns_df.join(counts_df, "column_name", "left").fillna(0)


def _count_missing_values(raw_df: DataFrame) -> DataFrame:
    """Return one row with `rows_read` and a `fields` array of null and missing counts, highest missing count first."""
    field_stats = [
        struct(
            count_if(parsing.is_missing(field)).alias("missing_values"),
            expr(f"{-position} AS tie_break"),
            expr(f"'{field}' AS column_name"),
            expr(f"count_if({field} IS NULL) AS null_values"),
        )
        for position, field in enumerate(TICKET_FIELDS)
    ]
    return raw_df.agg(
        count("*").alias("rows_read"),
        sort_array(array(*field_stats), asc=False).alias("fields"),
    )


def missing_values(raw_df: DataFrame) -> DataFrame:
    """Return each ticket field's null count, missing count, missing rate and rank by missing count."""
    return (
        _count_missing_values(raw_df)
        .select("rows_read", posexplode("fields").alias("position", "field"))
        .select(
            "field.column_name",
            "field.null_values",
            "field.missing_values",
            ratio_or_zero("field.missing_values", "rows_read").alias("missing_share"),
            (col("position") + 1).alias("missing_rank"),
        )
    )


def summarize_quality(raw_df: DataFrame) -> DataFrame:
    """Return one row with the missing rate, retention after cleaning and fields with the most missing values."""
    retained_count_df = with_parsed_id(raw_df).agg(count_distinct(PARSED_ID))
    totals_df = _count_missing_values(raw_df).select(
        "*",
        expr(
            "aggregate(fields.missing_values, 0L, (total, value) -> total + value)"
        ).alias("missing_cells"),
        retained_count_df.scalar().alias("rows_retained"),
    )
    rows_read = col("rows_read")
    missing_pct = rounded_percentage(
        col("missing_cells"), rows_read * len(TICKET_FIELDS), 3
    )
    incomplete_fields = F.filter(
        "fields", lambda field: field.missing_values > 0
    ).column_name
    return totals_df.select(
        "rows_read",
        lit(len(TICKET_FIELDS)).alias("total_columns"),
        "missing_cells",
        zeroifnull(missing_pct).alias("missing_pct"),
        "rows_retained",
        rounded_percentage(col("rows_retained"), rows_read, 2).alias("retention_pct"),
        F.slice(incomplete_fields, 1, TOP_MISSING_COUNT).alias("top_missing"),
    )


def profile_value_types(raw_df: DataFrame) -> DataFrame:
    """Count each ticket field's values by inferred type. Ties for `main_type` resolve to the broader type."""
    unpivoted_df = raw_df.unpivot([], list(TICKET_FIELDS), "column_name", "value")
    text = col("text")
    value_type = (
        when(text.isNull(), "missing")
        .when(~text.between("+", ":"), "text")
        .when(matches_fully(text, parsing.INTEGER_PATTERN), "integer")
        .when(parsing.parse_number(text).isNotNull(), "decimal")
        .when(parsing.parse_timestamp(text).isNotNull(), "date")
        .otherwise("text")
    )
    counts_df = (
        unpivoted_df.withColumn("text", parsing.trimmed_field("value"))
        .withColumn("type", value_type)
        .groupBy("column_name")
        .agg(
            *[
                count_if(col("type") == name).alias(f"{name}_values")
                for name in ("missing", *_VALUE_TYPES)
            ]
        )
    )
    max_count = nullifzero(greatest(*[f"{name}_values" for name in _VALUE_TYPES]))
    main_type = coalesce(
        *[
            when(col(f"{name}_values") == max_count, name)
            for name in reversed(_VALUE_TYPES)
        ]
    )
    return _fill_absent_column_counts(counts_df, TICKET_FIELDS).withColumn(
        "main_type", main_type
    )


def find_disallowed_values(raw_df: DataFrame) -> DataFrame:
    """Return each value outside its field's controlled vocabulary, lowercased, with its frequency.

    Raw values are aggregated first, so trimming and lookup run once per distinct value instead of once per row.
    """
    allowed_pairs = [
        f"{field}={spelling}"
        for field in rules.ALLOWED_VALUES
        for spelling in rules.get_spelling_map(field)
    ]
    return (
        raw_df.unpivot("row_no", list(rules.ALLOWED_VALUES), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("occurrences"), F.min("row_no").alias("first_row_no"))
        .withColumn("value", lower(parsing.trimmed_field("value")))
        .where(
            ~array_contains(
                array_literal(allowed_pairs), concat("column_name", lit("="), "value")
            )
        )
        .groupBy("column_name", "value")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min("first_row_no").alias("first_row_no"),
        )
    )


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count and whether it can be dummy-encoded."""

    def cast_to_string(name: str, data_type: str) -> Column:
        value = col(name)
        if data_type in ("float", "double"):
            # Adding zero normalizes -0.0 to 0.0.
            value = when(~isnan(value), value + 0.0)
        return value.cast("string").alias(name)

    counts_df = (
        df.select([cast_to_string(name, data_type) for name, data_type in df.dtypes])
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(when(isnull("value"), col("count"))).alias("null_values"),
            count("value").alias("distinct_values"),
        )
    )
    is_text = col("column_name").isin(
        [name for name, data_type in df.dtypes if data_type == "string"]
    )
    return _fill_absent_column_counts(counts_df, df.columns).select(
        "column_name",
        is_text.alias("is_text"),
        "null_values",
        "distinct_values",
        (is_text & (col("distinct_values") < rules.MAX_CATEGORY_LEVELS)).alias(
            "encodable"
        ),
    )


def estimate_distinct_counts(raw_df: DataFrame) -> DataFrame:
    """Return each ticket field's non-missing and approximate distinct counts, by arrival month and overall ("all").

    The table is scanned once. Only sketches are shuffled, and the monthly sketches are merged for the total.
    """
    month = date_format(col("received_at").cast("date"), "yyyy-MM")
    normalized_df = raw_df.select(
        month.alias("month"),
        *[parsing.missing_to_null(field).alias(field) for field in TICKET_FIELDS],
    )
    sketches = [
        expr(
            f"struct('{field}' AS column_name, count({field}) AS filled,"
            f" hll_sketch_agg({field}, {_SKETCH_PRECISION}) AS sketch)"
        )
        for field in TICKET_FIELDS
    ]
    monthly_df = (
        normalized_df.groupBy("month")
        .agg(array(*sketches).alias("fields"))
        .select("month", inline("fields"))
        .withColumn("period", explode(array("month", lit("all"))))
    )
    default_rows = [(field, "all", 0) for field in TICKET_FIELDS]
    defaults_df = create_local_df(
        raw_df.sparkSession,
        default_rows,
        "column_name string, period string, filled bigint",
    )
    return (
        monthly_df.unionByName(defaults_df, allowMissingColumns=True)
        .groupBy("column_name", "period")
        .agg(
            F.sum("filled").alias("filled_values"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias(
                "distinct_estimate"
            ),
        )
    )


def build_column_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each column's position, data type and non-null count, ordered by table name and position."""

    def describe_columns(table_name: str, df: DataFrame) -> DataFrame:
        counts_df = df.agg(
            count("*").alias("row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        position = col("position")
        return counts_df.select(
            "row_count", posexplode("filled").alias("position", "non_null")
        ).select(
            lit(table_name).alias("table_name"),
            (position + 1).alias("ordinal_position"),
            get(array_literal(df.columns), position).alias("column_name"),
            get(array_literal(data_type for _, data_type in df.dtypes), position).alias(
                "data_type"
            ),
            "row_count",
            "non_null",
        )

    inventory_df = reduce(
        DataFrame.unionByName,
        [describe_columns(table_name, df) for table_name, df in tables.items()],
    )
    return inventory_df.orderBy("table_name", "ordinal_position")
