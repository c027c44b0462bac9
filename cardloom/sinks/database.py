"""JDBC sink for the serving database.

Spark commits JDBC writes per task, so a retried task can duplicate rows and a failed job leaves a
partial write. Executors therefore load a staging table, each writing one numbered chunk of the
export. A duplicated, incomplete or missing chunk is deleted and retried individually. A single
database transaction then copies the staged rows into the target table.
"""

import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from cardloom.operators.cleanse import conform_schema
from cardloom.schema import SERVING_TABLE_SCHEMA
from cardloom.session import is_local_mode
from cardloom.sinks.tables import RowCountMismatchError
from cardloom.workspace import empty_dataframe, materialize, unique_name

SETTINGS_PREFIX = "spark.cardloom.jdbc."
# Column used for range reads of the serving table.
INDEXED_COLUMN = "edhrecRank"
# Maximum write attempts per chunk before the load fails.
MAX_ATTEMPTS = 3

_PART, _ROW = "load_part", "load_row"

log = logging.getLogger("cardloom")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and write limits.

    ``part_rows`` caps the rows committed per task, which bounds the cost of a retry.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    batch_size: int = 1000
    part_rows: int = 100_000

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Configure a new in-memory Derby database, visible only to this process."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SETTINGS_PREFIX}url: executors cannot share an embedded one"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:memory:{unique_name('catalog')};create=true",
            # Disable predicate pushdown: Derby stores text as CLOB, which it cannot compare.
            {
                "driver": "org.apache.derby.jdbc.EmbeddedDriver",
                "pushDownPredicate": "false",
            },
            max_connections=4,
        )

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Read the ``spark.cardloom.jdbc.*`` settings, falling back to an embedded database."""
        keys = ("url", "user", "password", "driver")
        settings = {key: spark.conf.get(SETTINGS_PREFIX + key, None) for key in keys}
        url = settings.pop("url")
        if not url:
            return cls.embedded(spark)
        return cls(url, {key: value for key, value in settings.items() if value})


def validate_table_name(table: str) -> str:
    """Check that a table name, optionally schema-qualified, is safe to interpolate into SQL."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", table, re.ASCII):
        raise ValueError(f"{table!r} is not a plain table name")
    return table


class Transaction:
    """Runs SQL statements in a single transaction on a JDBC connection."""

    def __init__(self, connection):
        self.connection = connection
        self.quote = connection.getMetaData().getIdentifierQuoteString()

    def column(self, name: str) -> str:
        return f"{self.quote}{name}{self.quote}"

    def execute(self, sql: str, *params: str) -> int:
        return self._prepare(sql, params).executeLargeUpdate()

    def numbers(self, sql: str, *params: str) -> list[tuple[int, ...]]:
        """Fetch a small result set of integer columns. NULL is returned as 0."""
        result_set = self._prepare(sql, params).executeQuery()
        rows = []
        indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        while result_set.next():
            rows.append(tuple(map(result_set.getLong, indexes)))
        result_set.close()
        return rows

    def text_columns(self, table: str) -> list[str]:
        metadata = self._prepare(f"SELECT * FROM {table}", ()).getMetaData()
        indexes = range(1, metadata.getColumnCount() + 1)
        text_indexes = (
            i
            for i in indexes
            if re.search("(?i)char|text|clob", metadata.getColumnTypeName(i))
        )
        return [self.column(metadata.getColumnName(i)) for i in text_indexes]

    def has_index(self, table: str, column: str) -> bool:
        metadata = self.connection.getMetaData()
        normalized_name = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table
        )
        schema, _, name = normalized_name.rpartition(".")
        # The MySQL driver treats schemas as catalogs.
        namespace = (None, schema or None)
        if not metadata.supportsSchemasInTableDefinitions():
            namespace = (schema or self.connection.getCatalog(), None)
        index_info = metadata.getIndexInfo(*namespace, name, False, True)
        found = False
        while index_info.next():
            is_leading_column = index_info.getInt("ORDINAL_POSITION") == 1
            found = (
                found
                or is_leading_column
                and index_info.getString("COLUMN_NAME") == column
            )
        return found

    def _prepare(self, sql: str, params: tuple[str, ...]):
        statement = self.connection.prepareStatement(sql)
        for index, param in enumerate(params, start=1):
            statement.setString(index, param)
        return statement


def _connect(spark: SparkSession, database: Database):
    properties = spark._jvm.java.util.Properties()
    for key, value in database.properties.items():
        properties.setProperty(key, value)
    return spark._jvm.java.sql.DriverManager.getConnection(database.url, properties)


@contextmanager
def transaction(spark: SparkSession, database: Database) -> Iterator[Transaction]:
    connection = _connect(spark, database)
    try:
        connection.setAutoCommit(False)
        yield Transaction(connection)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def _write(
    rows: DataFrame, database: Database, table: str, mode: str, **options: str
) -> None:
    writer = rows.write.options(batchsize=database.batch_size, **options)
    writer.jdbc(database.url, table, mode=mode, properties=dict(database.properties))


def jdbc_create_table(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType = SERVING_TABLE_SCHEMA,
    **options: str,
) -> None:
    """Create the table if it does not exist. An existing table keeps its schema and data."""
    _write(
        empty_dataframe(spark, schema),
        database,
        validate_table_name(table),
        "ignore",
        **options,
    )


def jdbc_create_index(
    spark: SparkSession, database: Database, table: str, column: str
) -> None:
    """Index an integer column, unless it is already the leading column of an index."""
    with transaction(spark, database) as txn:
        if not txn.has_index(validate_table_name(table), column):
            index_name = unique_name("ix")
            txn.execute(f"CREATE INDEX {index_name} ON {table} ({txn.column(column)})")


class LoadResult(NamedTuple):
    """Load metrics: ``rows`` loaded, chunk count (``parts``) and rows ``sent`` including retries."""

    rows: int = 0
    parts: int = 0
    sent: int = 0


class _StagingArea:
    """A materialized export split into numbered chunks, and the staging table they load into."""

    def __init__(self, rows: DataFrame, database: Database, table: str):
        self.spark = rows.sparkSession
        self.database = database
        self.table = table
        numbered_df = rows.hint("rebalance").withColumn(
            _ROW, monotonically_increasing_id()
        )
        chunk_id = col(_ROW) - col(_ROW) % database.part_rows
        self.export = materialize(numbered_df.withColumn(_PART, chunk_id), "export")
        self.sizes = dict(sorted(self.export.groupBy(_PART).count().collect()))
        self.sent = 0

    def complete(self) -> None:
        """Write all missing or invalid chunks, up to ``max_connections`` at a time."""
        for chunk_ids in batched(
            self._unsound(list(self.sizes)), self.database.max_connections
        ):
            last_error = None
            for _ in range(MAX_ATTEMPTS):
                try:
                    self._send(chunk_ids)
                except (Py4JJavaError, PySparkException) as error:
                    last_error = error
                if not (chunk_ids := self._unsound(chunk_ids)):
                    break
                log.warning(
                    "%s: %d parts are unsound; error: %s",
                    self.table,
                    len(chunk_ids),
                    last_error,
                )
            else:
                raise RowCountMismatchError(
                    f"{self.table}: {len(chunk_ids)} parts did not arrive"
                ) from last_error

    def _send(self, chunk_ids: Sequence[int]) -> None:
        self.sent += sum(self.sizes[chunk_id] for chunk_id in chunk_ids)
        partition_id = array_position(lit(list(chunk_ids)), col(_PART)).cast("int")
        chunks_df = self.export.filter(col(_PART).isin(*chunk_ids)).repartitionById(
            len(chunk_ids), partition_id
        )
        _write(chunks_df, self.database, self.table, "append")

    def _unsound(self, chunk_ids: Sequence[int]) -> list[int]:
        """Return the IDs of chunks with missing or duplicate rows, and delete their staged rows."""
        if not chunk_ids:
            return []
        with transaction(self.spark, self.database) as txn:
            chunk_col = txn.column(_PART)
            row_col = txn.column(_ROW)
            count_rows = txn.numbers(
                f"SELECT {chunk_col}, COUNT(*), COUNT(DISTINCT {row_col}) FROM {self.table} "
                f"WHERE {chunk_col} BETWEEN {chunk_ids[0]} AND {chunk_ids[-1]} GROUP BY {chunk_col}"
            )
            staged_counts = {chunk_id: counts for chunk_id, *counts in count_rows}
            invalid_ids = [
                chunk_id
                for chunk_id in chunk_ids
                if staged_counts.get(chunk_id) != [self.sizes[chunk_id]] * 2
            ]
            for chunk_id in sorted(staged_counts.keys() & invalid_ids):
                txn.execute(f"DELETE FROM {self.table} WHERE {chunk_col} = {chunk_id}")
        return invalid_ids


def _copy_rows(txn: Transaction, names: list[str], source: str, target: str) -> int:
    columns = ", ".join(txn.column(name) for name in names)
    return txn.execute(
        f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {source}"
    )


def load_via_staging(
    rows: DataFrame,
    database: Database,
    table: str,
    key: str | None,
    pre_insert: Callable[[Transaction], object],
) -> LoadResult:
    """Stage the rows, then run ``pre_insert`` and insert each exactly once in one transaction."""
    spark = rows.sparkSession
    staging = _StagingArea(rows, database, unique_name(validate_table_name(table)))
    expected_rows = sum(staging.sizes.values())
    jdbc_create_table(spark, database, table, rows.schema.toNullable())
    if key in rows.columns:
        jdbc_create_index(spark, database, table, key)
    jdbc_create_table(spark, database, staging.table, staging.export.schema)
    try:
        jdbc_create_index(spark, database, staging.table, _PART)
        # A straggler task attempt may still commit after its chunk has been validated.
        for _ in range(MAX_ATTEMPTS):
            staging.complete()
            with suppress(RowCountMismatchError), transaction(spark, database) as txn:
                pre_insert(txn)
                if _copy_rows(txn, rows.columns, staging.table, table) != expected_rows:
                    raise RowCountMismatchError
                return LoadResult(expected_rows, len(staging.sizes), staging.sent)
        raise RowCountMismatchError(
            f"{table} is left as it is: its staged rows keep changing"
        )
    finally:
        with transaction(spark, database) as txn:
            txn.execute(f"DROP TABLE {staging.table}")


def jdbc_truncate_reload(
    rows: DataFrame, database: Database, table: str, key: str | None = INDEXED_COLUMN
) -> LoadResult:
    """Atomically replace the table's rows, preserving its schema.

    If ``rows`` contains the ``key`` column, the table is indexed on it to support range reads.
    """
    # TRUNCATE cannot be rolled back in MySQL.
    delete_sql = f"DELETE FROM {table}"
    return load_via_staging(
        rows, database, table, key, lambda txn: txn.execute(delete_sql)
    )


def jdbc_append(
    rows: DataFrame,
    database: Database,
    table: str,
    load: str | None = None,
    key: str | None = INDEXED_COLUMN,
) -> LoadResult:
    """Atomically append the rows to the table.

    ``load`` is an optional idempotency key. It is recorded in ``<table>_loads`` in the same
    transaction, and later loads with the same value are skipped.
    """
    if load is None:
        return load_via_staging(rows, database, table, key, lambda txn: None)
    spark = rows.sparkSession
    load_log_table = f"{table}_loads"
    varchar_options = {"createTableColumnTypes": "name VARCHAR(200)"}
    jdbc_create_table(
        spark,
        database,
        load_log_table,
        StructType().add("name", "string"),
        **varchar_options,
    )
    with transaction(spark, database) as txn:
        if txn.numbers(
            f"SELECT 1 FROM {load_log_table} WHERE {txn.column('name')} = ?", load
        ):
            return LoadResult()
    insert_sql = f"INSERT INTO {load_log_table} VALUES (?)"
    return load_via_staging(
        rows, database, table, key, lambda txn: txn.execute(insert_sql, load)
    )


def jdbc_transfer(
    spark: SparkSession,
    query: str | DataFrame,
    database: Database,
    table: str,
    load: str | None = None,
) -> LoadResult:
    """Append the result of a warehouse query to the serving table, serializing arrays as JSON."""
    df = spark.sql(query) if isinstance(query, str) else query
    return jdbc_append(conform_schema(df, SERVING_TABLE_SCHEMA), database, table, load)
