"""Access to the warehouse table, backed by a Parquet directory or a JDBC database."""

import uuid
from collections.abc import Callable, Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, raise_error

from ticketmill.schema import KEY
from ticketmill.sources import files
from ticketmill.sources.stored import StoredTable, has_commits

LOCATION_SETTING = "spark.ticketmill.warehouse.location"
JDBC_SETTING_PREFIX = "spark.ticketmill.warehouse.jdbc."
TABLE_NAME = "customer_support_tickets"

# batchsize sets the rows per insert; numPartitions caps the concurrent connections per load.
_JDBC_DEFAULTS = {"dbtable": TABLE_NAME, "batchsize": "1000", "numPartitions": "16"}
_DEFAULT_RENAME_SQL = "ALTER TABLE {} RENAME TO {}"
_RENAME_SQL_BY_DIALECT = {
    "derby": "RENAME TABLE {} TO {}",
    "db2": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
}


class DatabaseTable:
    """The warehouse table in a standard SQL database. `options` are Spark JDBC data source options."""

    def __init__(self, spark: SparkSession, url: str, options: Mapping[str, str]):
        self.spark = spark
        self.options = {**_JDBC_DEFAULTS, **options, "url": url}

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.options["dbtable"].rpartition(".")[2].strip('"').lower() in map(
            str.lower, self.table_names()
        )

    def table_names(self) -> list[str]:
        """List the table names in the database."""
        with closing(self._connect()) as connection:
            result_set = connection.getMetaData().getTables(None, None, "%", None)
            names = []
            while result_set.next():
                if result_set.getString("TABLE_TYPE") in ("TABLE", "BASE TABLE"):
                    names.append(result_set.getString("TABLE_NAME"))
            return names

    def replace(
        self, rows: DataFrame, check: Callable[[DataFrame], object] | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows`, keeping their types and adding a primary key, and return them as stored.

        The rows are loaded into a staging table, which gets the primary key and is validated. It is then swapped
        in within a single transaction, so a failed load leaves the warehouse unchanged.
        """
        target_name = self.options["dbtable"]
        schema, dot, unqualified_name = target_name.rpartition(".")
        staging_name = f"{schema}{dot}ticket_load_{uuid.uuid4().hex[:12]}"
        staging_table = DatabaseTable(
            self.spark, self.options["url"], self.options | {"dbtable": staging_name}
        )
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        rename_sql = _RENAME_SQL_BY_DIALECT.get(
            self.options["url"].split(":")[1], _DEFAULT_RENAME_SQL
        ).format(staging_name, unqualified_name)
        # Spark declares a column NOT NULL only if its expression is non-nullable.
        non_null_key = coalesce(KEY, raise_error(f"A {KEY} is null"), lit(0))
        try:
            rows.withColumn(KEY, non_null_key).write.format("jdbc").options(
                **staging_table.options
            ).save()
            self._execute(
                f"ALTER TABLE {staging_name} ADD PRIMARY KEY ({dialect.quoteIdentifier(KEY)})"
            )
            if check:
                check(staging_table.read())
            self._execute(*[f"DROP TABLE {target_name}"] * self.exists(), rename_sql)
        finally:
            if staging_table.exists():
                self._execute(f"DROP TABLE {staging_name}")
        return self.read()

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned by ticket ID range."""
        ids = self._open().select(KEY)
        min_row = ids.orderBy(KEY).first()
        max_row = ids.orderBy(KEY, ascending=False).first()
        if min_row is None:
            return self._open()
        return self._open(
            partitionColumn=KEY, lowerBound=min_row[0], upperBound=max_row[0]
        )

    def _open(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**(self.options | options)).load()

    def _connect(self):
        """Open a connection using Spark's JDBC connection factory."""
        sql = self.spark._jvm.org.apache.spark.sql
        scala_options = self.spark._jvm.PythonUtils.toScalaMap(self.options)
        jdbc_options = sql.execution.datasources.jdbc.JDBCOptions(scala_options)
        return (
            sql.jdbc.JdbcDialects.get(jdbc_options.url())
            .createConnectionFactory(jdbc_options)
            .apply(-1)
        )

    def _execute(self, *statements: str) -> None:
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()


def table_names(table: StoredTable | DatabaseTable) -> list[str]:
    """Return the sorted names of all tables in the warehouse that contains `table`."""
    if isinstance(table, DatabaseTable):
        return sorted(table.table_names())
    sibling_paths = files.glob(
        table.spark, files.qualify_path(table.spark, table.path).rpartition("/")[0], "*"
    )
    return [
        path.rpartition("/")[2]
        for path in sibling_paths
        if has_commits(table.spark, path)
    ]


def get_configured_database(spark: SparkSession) -> DatabaseTable | None:
    """Return the JDBC warehouse table from the session config, or None if none is configured."""
    location = spark.conf.get(LOCATION_SETTING, "")
    if not location.startswith("jdbc:"):
        return None
    options = {
        key.removeprefix(JDBC_SETTING_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_SETTING_PREFIX)
    }
    return DatabaseTable(spark, location, options)


def open_warehouse(spark: SparkSession, output_dir: str) -> StoredTable | DatabaseTable:
    """Open the warehouse table from the session config, defaulting to one under `output_dir`."""
    location = spark.conf.get(LOCATION_SETTING, "") or f"{output_dir}/{TABLE_NAME}"
    return get_configured_database(spark) or StoredTable(spark, location, [KEY])
