"""Parallel JDBC reads and writes for SQL database tables."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructField

from ordertrail.errors import LoadMismatchError
from ordertrail.session import is_local_mode

URL_SETTING = "spark.ordertrail.database.url"

_CATALOG_CLASS = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_MAX_WRITE_ATTEMPTS = 3

# Reads partitioned on a string column assign rows to partitions by the value's last character.
_KEY_SUFFIX_CHARACTERS = "0123456789abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from every executor.

    Attributes:
        url: The JDBC URL.
        options: Additional JDBC options, such as ``user`` and ``password``.
        connections: Maximum number of connections per table read or write.
        batch_rows: Rows per insert batch.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 1000

    def ensure_schema(self, schema: str) -> None:
        """Create a schema if it is missing. Spark's JDBC catalog handles dialect differences."""
        catalog = f"database_{uuid4().hex}"
        prefix = f"spark.sql.catalog.{catalog}"
        settings = {
            f"{prefix}.{key}": value for key, value in self._connection().items()
        }
        settings[prefix] = _CATALOG_CLASS
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.`{schema}`")
        finally:
            for key in settings:
                self.spark.conf.unset(key)

    def replace(self, schema: str, name: str, rows: DataFrame) -> None:
        """Overwrite a table with ``rows``, which is evaluated twice and should be materialized.

        Each task commits independently. If an executor is lost just after a commit, the retried
        task inserts duplicates, so the row count is verified and the write is retried on mismatch.
        """
        expected_count = rows.count()
        repartitioned_df = rows.repartition(self.connections)
        writer = (
            repartitioned_df.write.format("jdbc")
            .mode("overwrite")
            .options(**self._connection())
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer.save(
                dbtable=_quote_identifier(schema, name), batchsize=self.batch_rows
            )
            actual_count = self.count(schema, name)
            if actual_count == expected_count:
                return
        raise LoadMismatchError(
            f"{schema}.{name} holds {actual_count} rows, not {expected_count}"
        )

    def count(self, schema: str, name: str) -> int:
        """Return a table's row count, pushing the aggregation down to the database."""
        query = f"SELECT COUNT(*) AS row_count FROM {_quote_identifier(schema, name)}"
        return self._reader().option("query", query).load().first()[0]

    def read(
        self, schema: str, name: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read any table over parallel connections, without modifying it.

        ``partition_column`` is an integer or string column, ideally indexed; rows where it is null
        are included. Defaults to the first such column whose name ends in ``_id`` or ``_key``.
        """
        table = _quote_identifier(schema, name)
        df = self._reader().load(dbtable=table)
        column = (
            df.schema[partition_column]
            if partition_column
            else next(filter(_is_partition_key, df.schema), None)
        )
        if column is None:
            return df
        quoted_column = _quote_identifier(column.name)
        if not isinstance(column.dataType, IntegralType):
            return self._reader().jdbc(
                self.url, table, predicates=self._by_last_character(quoted_column)
            )
        bounds_query = f"SELECT MIN({quoted_column}) AS lowest, MAX({quoted_column}) AS highest FROM {table}"
        lower_bound, upper_bound = self._reader().load(query=bounds_query).first()
        return self._reader().load(
            dbtable=table,
            partitionColumn=column.name,
            lowerBound=lower_bound or 0,
            upperBound=upper_bound or 0,
            numPartitions=self.connections,
        )

    def _by_last_character(self, column: str) -> list[str]:
        """Build one partition predicate per connection, such that each row matches exactly one."""
        suffix_groups = (
            _KEY_SUFFIX_CHARACTERS[n :: self.connections]
            for n in range(1, self.connections)
        )
        predicates = [
            " OR ".join(f"{column} LIKE '%{c}'" for c in group)
            for group in suffix_groups
            if group
        ]
        return [
            *predicates,
            f"{column} IS NULL OR NOT ({' OR '.join(predicates) or '1 = 0'})",
        ]

    def _connection(self) -> dict[str, str]:
        return {"url": self.url, **self.options}

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format("jdbc")
        return reader.options(
            preferTimestampNTZ=True, fetchsize=self.batch_rows
        ).options(**self._connection())


def _is_partition_key(column: StructField) -> bool:
    is_supported_type = isinstance(column.dataType, IntegralType | StringType)
    return is_supported_type and column.name.lower().endswith(("_id", "_key"))


def _quote_identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database, private to this process and with no open port."""
    if not is_local_mode(spark):
        raise ValueError(
            f"executors cannot reach an embedded database; set {URL_SETTING}"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:ordertrail_{uuid4().hex}"
    try:
        # Use few connections: concurrent inserts into one Derby table just block each other.
        yield Database(spark, f"{url};create=true", connections=2)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


@contextmanager
def session_database(spark: SparkSession, **settings) -> Iterator[Database]:
    """Yield the database configured in ``URL_SETTING``, falling back to an embedded one.

    ``settings`` are additional ``Database`` fields, such as ``options`` and ``connections``.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(spark, url, **settings)
    else:
        with embedded_database(spark) as database:
            yield replace(database, **settings)
