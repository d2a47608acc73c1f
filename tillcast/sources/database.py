"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.evaluation import is_local_mode

URL_SETTING = "spark.tillcast.database.url"

_ROWS_PER_CALL = 10_000


@dataclass(frozen=True)
class Database:
    """A database client configured with a JDBC URL, JDBC `options` and a maximum number of connections per table."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._connection(spark) as connection:
            options = _get_jdbc_class(spark, "JdbcOptionsInWrite")(
                self._scala_options(spark, table)
            )
            return _get_jdbc_class(spark, "JdbcUtils").tableExists(connection, options)

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table from a DataFrame. The write is not atomic: each task commits separately."""
        writer = df.repartition(self.connections).write
        writer.save(
            format="jdbc", **{"batchsize": _ROWS_PER_CALL, **self._options(table)}
        )

    def read(
        self, spark: SparkSession, table: str, partition_col: str | None = None
    ) -> DataFrame:
        """Read a table or aliased subquery, in parallel if `partition_col` names an integer column."""
        options = {
            "preferTimestampNTZ": True,
            "fetchsize": _ROWS_PER_CALL,
            **self._options(table),
        }
        if partition_col:
            column = self.quoted(spark, partition_col)
            low, high = self.read(
                spark,
                f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) t",
            ).first()
            if low != high:
                options |= {
                    "partitionColumn": partition_col,
                    "lowerBound": low,
                    "upperBound": high,
                }
        return spark.read.load(
            format="jdbc", **{"numPartitions": self.connections, **options}
        )

    def transact(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements atomically in a single transaction."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new staging table and yield its name. The table is dropped on exit unless it was renamed."""
        spark = df.sparkSession
        table = f"staged_{uuid.uuid4().hex[:16]}"
        try:
            self.create(table, df)
            yield table
        finally:
            if self.has_table(spark, table):
                self.transact(spark, f"DROP TABLE {table}")

    def renaming(self, table: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {table} TO {new_name}"
        return f"ALTER TABLE {table} RENAME TO {new_name}"

    def quoted(self, spark: SparkSession, column: str) -> str:
        return self._dialect(spark).quoteIdentifier(column)

    def _options(self, table: str) -> dict[str, str]:
        return {**self.options, "url": self.url, "dbtable": table}

    def _scala_options(self, spark: SparkSession, table: str):
        return spark._jvm.PythonUtils.toScalaMap(self._options(table))

    def _dialect(self, spark: SparkSession):
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _connection(self, spark: SparkSession) -> closing:
        """Open a connection through Spark's connection factory, so that the same drivers and options apply."""
        options = _get_jdbc_class(spark, "JDBCOptions")(
            self._scala_options(spark, "none")
        )
        return closing(self._dialect(spark).createConnectionFactory(options).apply(-1))


def _get_jdbc_class(spark: SparkSession, name: str):
    return getattr(
        spark._jvm, f"org.apache.spark.sql.execution.datasources.jdbc.{name}"
    )


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by `URL_SETTING`.

    If it is unset, a local session falls back to an embedded in-memory Derby database, which is visible only to
    this process and is dropped on exit.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(url)
        return
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that the whole cluster can reach."
        )
    java = spark._jvm.java
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:tillcast{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
