"""Helpers for building collection literals, local DataFrames and small expressions."""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat_ws,
    from_json,
    lit,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal. Values are sent to the JVM in one call, whereas `F.lit` needs one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(mapping: Mapping[str, str]) -> Column:
    """Build a string-to-string map literal. Spark map lookups are linear, so keep it small."""
    return from_json(lit(json.dumps(dict(mapping))), "map<string,string>")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as fitted values. Using Arrow lets the optimizer know its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def format_sql_in_list(values: Iterable[str]) -> str:
    """Escape and quote strings for a SQL `IN` list, which Spark optimizes into a hash set lookup."""
    escaped = (
        re.sub(r"['\\$]", lambda match: rf"\u{ord(match[0]):04x}", value)
        for value in values
    )
    return ", ".join(f"'{value}'" for value in escaped)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order. Names must not contain commas."""
    joined = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return array_remove(split(joined, ","), "")


def fill_null_label(value: Column | str) -> Column:
    """Replace null with "(none)" so that reports can group and filter on it."""
    return coalesce(value, lit("(none)"))
