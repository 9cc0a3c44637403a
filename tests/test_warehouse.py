"""Tests for warehouse loads: validation, idempotency and JDBC targets."""

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_matches_sql, assert_same_rows, run_sql
from ticketmill.errors import InputError, LoadError
from ticketmill.operators.loading import require_row_count
from ticketmill.plans import evaluation, evaluation_sql, warehouse, warehouse_sql
from ticketmill.schema import TICKET_FIELDS
from ticketmill.sources import files
from ticketmill.sources.stored import StoredTable
from ticketmill.sources.tables import read_table
from ticketmill.sources.warehouse import open_warehouse, table_names


def test_invalid_loads_are_rejected_before_writing(spark, awkward_dir, tmp_path):
    history_df = read_table(spark, awkward_dir, "ticket_history")
    target = StoredTable(spark, str(tmp_path))
    with pytest.raises(LoadError, match="no primary key"):
        warehouse.load_tickets(
            history_df.withColumn("ticket_id", col("ticket_id") % 5), target
        )
    with pytest.raises(LoadError, match="customer_age fraction"):
        warehouse.load_tickets(history_df, target, strict=True)
    assert not target.exists()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            warehouse.append_new_tickets, warehouse_sql.APPEND_NEW_TICKETS, id="append"
        ),
        pytest.param(
            evaluation.record_run_metrics,
            evaluation_sql.RECORD_RUN_METRICS,
            id="metrics",
        ),
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job, statement):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), statement, awkward_dir)


def test_upsert_is_repeatable_before_and_after_full_reload(
    spark, awkward_dir, tmp_path
):
    first_df, second_df = (
        warehouse.upsert_tickets(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(
        second_df.collect(), first_df.replace("inserted", "updated", "action").collect()
    )
    warehouse.load_warehouse(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        warehouse.upsert_tickets(spark, awkward_dir, str(tmp_path)).collect(),
        first_df.collect(),
    )
    statement = f"SELECT * EXCLUDE (action) FROM ({warehouse_sql.UPSERT_TICKETS})"
    assert_matches_sql(
        open_warehouse(spark, str(tmp_path)).read(), statement, awkward_dir
    )


def test_jdbc_warehouse_can_be_loaded_and_inspected(spark, sample_dir, settings):
    # Derby runs embedded in Spark's JVM, so no port is opened.
    url = "jdbc:derby:memory:desk;create=true"
    settings(
        {
            "spark.ticketmill.warehouse.location": url,
            "spark.ticketmill.warehouse.jdbc.numPartitions": "3",
            "spark.sql.catalog.desk": "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
            "spark.sql.catalog.desk.url": url,
        }
    )
    expected = run_sql(warehouse_sql.LOAD_WAREHOUSE, sample_dir)[1]
    warehouse.load_warehouse(spark, sample_dir)
    assert_same_rows(warehouse.load_warehouse(spark, sample_dir).collect(), expected)
    columns = warehouse.inspect_catalog(spark, "desk.APP").collect()
    assert [(row.column_name, row.row_count) for row in columns] == [
        (name, len(expected)) for name in TICKET_FIELDS
    ]
    with pytest.raises(Exception, match="duplicate key"):
        warehouse.preview_tickets(spark, sample_dir).write.jdbc(
            url, "customer_support_tickets", "append"
        )

    database = open_warehouse(spark, "unused")
    with pytest.raises(LoadError):
        database.replace(
            warehouse.preview_tickets(spark, sample_dir),
            lambda df: require_row_count(df.count(), 6),
        )
    assert (database.read().count(), table_names(database)) == (
        len(expected),
        ["CUSTOMER_SUPPORT_TICKETS"],
    )


def test_audit_shows_loaded_table_with_pii_masked(spark, awkward_dir, settings, capsys):
    warehouse.audit_loaded_warehouse(spark, awkward_dir)
    stderr = capsys.readouterr().err
    assert "warehouse: customer_support_tickets" in stderr and "(hidden)" in stderr
    settings({"spark.ticketmill.warehouse.location": "jdbc:nowhere:desk"})
    with pytest.raises(InputError, match="warehouse cannot be reached"):
        warehouse.audit_loaded_warehouse(spark, awkward_dir)


def test_unreachable_namespace_raises_input_error(spark, settings):
    settings(
        {
            "spark.sql.catalog.lost": "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
        }
    )
    with pytest.raises(InputError, match="lost.public cannot be reached"):
        warehouse.inspect_catalog(spark, "lost.public")


@pytest.mark.parametrize(
    ("job", "output", "statement"),
    [
        pytest.param(
            warehouse.refresh_all_tables,
            "ticket_features",
            warehouse_sql.REFRESH_ALL_TABLES,
            id="refresh",
        ),
    ],
)
def test_rerun_succeeds_after_failure_before_commit(
    spark, awkward_dir, tmp_path, job, output, statement
):
    original_write_file = files.write_file

    def fail_before_commit(session, path, content):
        if f"/{output}/" in path:
            raise RuntimeError("stopped for the test")
        original_write_file(session, path, content)

    with pytest.MonkeyPatch.context() as patched, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        patched.setattr(files, "write_file", fail_before_commit)
        job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), statement, awkward_dir)
