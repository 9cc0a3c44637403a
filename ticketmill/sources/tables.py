"""Resolve table and model paths, read job inputs and write job outputs."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from ticketmill.errors import InputError
from ticketmill.schema import KEY
from ticketmill.sources import files
from ticketmill.sources.stored import StoredTable
from ticketmill.workspace import get_application_dir, resolve_output_dir

TABLE_SETTING_PREFIX = "spark.ticketmill.table."
_SPLIT_BYTES = 128 << 20


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return an input table's path, under `data_dir` unless overridden in the session config."""
    return (
        spark.conf.get(TABLE_SETTING_PREFIX + name, None)
        or f"{data_dir}/{name}.parquet"
    )


def table_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint of the input tables, used to detect data that has already been processed."""
    return files.fingerprint(
        spark, *[table_path(spark, data_dir, name) for name in names]
    )


def model_path(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    *training_tables: str,
) -> str:
    """Return the path used to save and load a fitted model.

    Without an `output_dir`, jobs in the same application share a model as long as its training tables are unchanged.
    """
    if output_dir:
        return f"{resolve_output_dir(spark, output_dir)}/{name}"
    return f"{get_application_dir(spark)}/{name}-{table_version(spark, data_dir, *training_tables)}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, which may be plain Parquet or a ticket table stored by another job."""
    path = table_path(spark, data_dir, name)
    try:
        if not files.exists(spark, path):
            raise InputError(f"Table {name} was not found at {path}")
        stored_table = StoredTable(spark, path, [KEY])
        return (
            stored_table.read()
            if stored_table.exists()
            else spark.read.parquet(files.escape_glob(path))
        )
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"Table {name} at {path} cannot be read as Parquet") from error


def repartition_for_parallelism(df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition across all cores ahead of expensive per-row work if the scan would leave most of them idle."""
    spark = df.sparkSession
    paths = files.input_files(df)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(paths) <= cores / 2
        and sum(files.size(spark, path) for path in paths) <= _SPLIT_BYTES * cores / 2
    )
    return df.repartition(cores, unique_column) if is_small else df


def read_complaints(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given complaint columns, deduplicated by ID because the web form can redeliver complaints."""
    return (
        read_table(spark, data_dir, "complaints")
        .select("complaint_id", *columns)
        .dropDuplicates(["complaint_id"])
    )


def write_table(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite a job's output table and return it as stored."""
    spark = rows.sparkSession
    return StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/{name}"
    ).replace(rows)
