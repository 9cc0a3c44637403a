"""Jobs that build and maintain the feature table and the typed warehouse table."""

import logging
import sys
from contextlib import redirect_stdout
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_format,
    desc,
    isnotnull,
    lit,
    when,
)

from ticketmill.errors import ConfigurationError, InputError, LoadError
from ticketmill.operators.cleaning import CleaningRun
from ticketmill.operators.features import with_features
from ticketmill.operators.loading import (
    find_conversion_problems,
    count_unique,
    summarize_upsert_impact,
    require_row_count,
    with_warehouse_types,
)
from ticketmill.operators.profiling import build_column_inventory
from ticketmill.plans.cleaning import clean_tickets
from ticketmill.schema import CREATED, EMAIL, KEY, TICKET_FIELDS
from ticketmill.sources.stored import StoredTable
from ticketmill.sources.tables import read_table, write_table
from ticketmill.sources.warehouse import DatabaseTable, open_warehouse, table_names
from ticketmill.workspace import concurrently, resolve_output_dir

logger = logging.getLogger(__name__)

SOURCE_TABLES = (
    "assistant_replies",
    "complaints",
    "english_words",
    "kb_cases",
    "prediction_log",
    "stop_words",
    "support_keywords",
    "ticket_csv_records",
    "ticket_history",
    "tickets_raw",
)
PREVIEW_ROWS = 5


def store_features(tickets: DataFrame, output_dir: str | None) -> DataFrame:
    """Overwrite the feature table with the given cleaned tickets and their derived columns."""
    features = write_table(with_features(tickets), output_dir, "ticket_features")
    logger.info(
        "The feature table has %d rows and %d columns",
        features.count(),
        len(features.columns),
    )
    return features


def load_tickets(
    tickets: DataFrame, target: StoredTable | DatabaseTable, strict: bool = False
) -> DataFrame:
    """Overwrite the warehouse table with cleaned tickets, validating the key before and the row count after.

    Values that do not fit the target type are rounded or nulled and logged; a `strict` load raises LoadError instead.
    """
    typed = with_warehouse_types(tickets)
    checks = (
        partial(count_unique, tickets),
        lambda: find_conversion_problems(tickets).collect(),
    )
    expected_count, problem_rows = concurrently(tickets.sparkSession, *checks)
    problems = ", ".join(
        f"{row.column_name} {row.problem}: {row.bad_values}"
        for row in sorted(problem_rows)
    )
    if problems and strict:
        raise LoadError(f"Values do not fit the warehouse types: {problems}")
    loaded = target.replace(
        typed, check=lambda written: require_row_count(written.count(), expected_count)
    )
    logger.info(
        "Loaded %d tickets. Values rounded or nulled: %s",
        expected_count,
        problems or "none",
    )
    return loaded


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ticket history with 17 derived columns: durations, date parts, bands and flags."""
    return store_features(read_table(spark, data_dir, "ticket_history"), output_dir)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the typed warehouse table with the ticket history and return the loaded table."""
    history = read_table(spark, data_dir, "ticket_history")
    return load_tickets(
        history, open_warehouse(spark, resolve_output_dir(spark, output_dir)), strict
    )


def warehouse_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that casting to the warehouse types would change. If empty, a strict load would pass."""
    return find_conversion_problems(read_table(spark, data_dir, "ticket_history"))


def _show_preview(tickets: DataFrame) -> None:
    """Print a few tickets to stderr. Customer names and emails are masked because job output ends up in logs."""
    masked_columns = {
        field: when(isnotnull(field), "(hidden)") for field in ("customer_name", EMAIL)
    }
    with redirect_stdout(sys.stderr):
        tickets.limit(PREVIEW_ROWS).withColumns(masked_columns).show()


def inspect_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source tables with their columns, types and non-null counts, and print a ticket preview."""
    source_dfs = concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in SOURCE_TABLES]
    )
    tables = dict(zip(SOURCE_TABLES, source_dfs, strict=True))
    _show_preview(tables["ticket_history"])
    return build_column_inventory(tables)


def inspect_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """Build the column inventory for the tables in a Spark catalog namespace, such as a JDBC database schema."""
    try:
        names = [
            row.tableName
            for row in spark.sql(f"SHOW TABLES IN {namespace}")
            .where("NOT isTemporary")
            .collect()
        ]
        tables = {name: spark.table(f"{namespace}.`{name}`") for name in names}
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"The tables of {namespace} cannot be reached") from error
    if not tables:
        raise InputError(f"There are no tables in {namespace}")
    return build_column_inventory(tables)


def preview_tickets(
    spark: SparkSession, data_dir: str, count: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the most recently created tickets, cast to the warehouse types, for a quick check before a load."""
    latest = (
        read_table(spark, data_dir, "ticket_history")
        .orderBy(desc(CREATED), desc(KEY))
        .limit(count)
    )
    return with_warehouse_types(latest)


def _created_month() -> Column:
    return coalesce(
        date_format(col(CREATED).cast("date"), "yyyy-MM"), lit("none")
    ).alias("created_month")


def refresh_all_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw tickets, build their features and load the warehouse; reconcile the results by month.

    Each stage reads persisted upstream output and commits its own table atomically, so the job is safe to
    rerun after an interruption at any point.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    tickets = clean_tickets(spark, data_dir, resolved_dir)
    features, warehouse = concurrently(
        spark,
        partial(store_features, tickets, resolved_dir),
        partial(load_tickets, tickets, open_warehouse(spark, resolved_dir)),
    )
    feature_totals = features.groupBy(_created_month()).agg(
        F.count("*").alias("feature_rows"),
        F.sum("high_priority").alias("high_priority_tickets"),
        count_if(col("ticket_status") == "Resolved").alias("resolved_tickets"),
        count_if(col("resolution_speed") == "Slow").alias("slow_tickets"),
    )
    warehouse_totals = warehouse.groupBy(_created_month()).agg(
        F.count("*").alias("warehouse_rows"),
        count_if("sla_breached").alias("breached_tickets"),
        F.sum("resolution_time_hours").alias("resolution_hours"),
    )
    return feature_totals.join(warehouse_totals, "created_month", "full")


def _clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return CleaningRun(read_table(spark, data_dir, "tickets_raw")).tickets()


def append_new_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append cleaned export rows with new ids to the tickets table, which is initialized from the history.

    Existing rows are never rewritten. The `origin` column distinguishes history rows from appended ones.
    """
    history = read_table(spark, data_dir, "ticket_history")
    target = StoredTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/tickets", [KEY]
    )
    batch, _ = concurrently(
        spark,
        partial(_clean_export, spark, data_dir),
        partial(
            target.create,
            history.select(*TICKET_FIELDS, lit("history").alias("origin")),
        ),
    )
    target.append(
        batch.join(target.read().select(KEY), KEY, "left_anti").withColumn(
            "origin", lit("added")
        )
    )
    return target.read()


def _read_or_load_warehouse(
    target: StoredTable | DatabaseTable, data_dir: str
) -> DataFrame:
    """The warehouse table, which is loaded from the history if it does not exist yet."""
    try:
        if target.exists():
            return target.read()
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(
            "The warehouse cannot be reached; check its location in the session's settings"
        ) from error
    return load_tickets(read_table(target.spark, data_dir, "ticket_history"), target)


def audit_loaded_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Print the warehouse's tables and a ticket preview, and count the values an upsert would overwrite per column.

    This is a dry run of `upsert_tickets`: the loaded table is not modified.
    """
    target = open_warehouse(spark, resolve_output_dir(spark, output_dir))
    cleaned, existing = concurrently(
        spark,
        partial(_clean_export, spark, data_dir),
        partial(_read_or_load_warehouse, target, data_dir),
    )
    print("Tables in the warehouse:", ", ".join(table_names(target)), file=sys.stderr)
    _show_preview(existing)
    return summarize_upsert_impact(existing, with_warehouse_types(cleaned))


def upsert_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned export into the warehouse table by id, writing only the export's rows.

    If the table does not exist yet, it is loaded from the history first. Returns the merged table, with
    an `action` of inserted, updated or kept. Upserting the same export is idempotent.
    """
    target = open_warehouse(spark, resolve_output_dir(spark, output_dir))
    if isinstance(target, DatabaseTable):
        raise ConfigurationError(
            "Merging needs a warehouse folder; a database can only be reloaded"
        )

    cleaned, existing = concurrently(
        spark,
        partial(_clean_export, spark, data_dir),
        partial(_read_or_load_warehouse, target, data_dir),
    )

    def validate_batch(written: DataFrame) -> None:
        require_row_count(
            *concurrently(spark, partial(count_unique, written), cleaned.count)
        )

    batch = target.upsert(with_warehouse_types(cleaned), check=validate_batch)
    upserted = batch.join(
        existing.select(KEY, lit("updated").alias("action")), KEY, "left"
    )
    unchanged = existing.join(batch, KEY, "left_anti").withColumn("action", lit("kept"))
    return upserted.fillna({"action": "inserted"}).unionByName(unchanged)


JOBS = (
    engineer_features,
    load_warehouse,
    warehouse_load_check,
    inspect_warehouse,
    inspect_catalog,
    audit_loaded_warehouse,
    preview_tickets,
    refresh_all_tables,
    append_new_tickets,
    upsert_tickets,
)
