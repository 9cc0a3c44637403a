"""Read and write well-formed CSV files that share a header, such as cleaned tickets and spreadsheet exports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, equal_null, lit, nullif, struct, when

from ticketmill.errors import InputError
from ticketmill.functions.csv_syntax import raw_fields, split_fields, unquote
from ticketmill.operators.joins import broadcast_if_small
from ticketmill.operators.ranking import with_position
from ticketmill.schema import CLEANED_SCHEMA
from ticketmill.sources import files
from ticketmill.sources.csv_records import assemble_records, select_lines_with_location
from ticketmill.sources.stored import list_commits, write_and_commit
from ticketmill.workspace import checkpoint

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss]",
}


def _resolve_input_pattern(spark: SparkSession, path: str) -> str:
    """Return an escaped glob for a file or directory, or for the latest commit of a job's output."""
    if not files.exists(spark, path):
        raise InputError(f"The input {path} does not exist")
    commits = list_commits(spark, path)
    return files.escape_glob(commits[-1].folder if commits else path)


def import_csv(
    spark: SparkSession, path: str, key_column: str | None = None
) -> DataFrame:
    """Read external CSV as string columns. Large files are read in parallel, and quoted empty fields are not null.

    If `key_column` is missing from the files, it is added as a row number in file order.
    """
    records = assemble_records(
        select_lines_with_location(
            spark.read.text(_resolve_input_pattern(spark, path), lineSep="\n")
        ),
        root_depth=0,
    )
    first_records = records.groupBy("file_name").agg(
        F.min(struct("position", "record")).alias("first")
    )
    headers = checkpoint(first_records.select("file_name", "first.*"))
    distinct_headers = headers.select(split_fields(col("record"))).distinct().take(2)
    if len(distinct_headers) != 1 or not (column_names := distinct_headers[0][0]):
        raise InputError(f"The files of {path} do not share one readable header")
    data_df = records.join(
        broadcast_if_small(headers.drop("record")),
        ["file_name", "position"],
        "left_anti",
    )
    parsed_df = data_df.withColumn(
        "fields", when(~col("is_too_long"), raw_fields(col("record")))
    ).drop("record")
    if malformed_count := parsed_df.where(
        ~equal_null(array_size("fields"), lit(len(column_names)))
    ).count():
        raise InputError(
            f"{malformed_count} records of {path} do not have the {len(column_names)} fields of their header"
        )
    fields = [
        nullif(col("fields")[index], lit("")) for index in range(len(column_names))
    ]
    if key_column and key_column not in column_names:
        numbered_df = with_position(parsed_df, [], ["file_name", "position"], "number")
        return numbered_df.select("number", *map(unquote, fields)).toDF(
            key_column, *column_names
        )
    return parsed_df.select(*map(unquote, fields)).toDF(*column_names)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV written by Spark, one task per file. Columns are strings unless a schema is given."""
    # With the default nullValue, Spark would also read quoted empty strings as null.
    return spark.read.options(**CSV_DIALECT).csv(
        _resolve_input_pattern(spark, path),
        schema,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_csv(df: DataFrame, path: str, label: str | None = None) -> str:
    """Overwrite the CSV at `path` in a single commit and return the commit directory."""
    return write_and_commit(
        df.sparkSession, path, df.write.options(**CSV_DIALECT).csv, label=label
    )


def write_cleaned_csv(tickets: DataFrame, path: str) -> DataFrame:
    """Overwrite the cleaned CSV at `path` and read back the written rows."""
    return read_csv(tickets.sparkSession, write_csv(tickets, path), CLEANED_SCHEMA)
