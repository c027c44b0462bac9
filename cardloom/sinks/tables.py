"""External Parquet tables that jobs maintain in the Spark catalog.

Spark's overwrite mode deletes the old files before writing the new ones. To avoid this, data is
written to a new directory first, and ``ALTER TABLE`` then updates the table or partition location.
An interrupted job leaves an orphaned directory. Each table supports one writer at a time, and
resuming a job in another process requires a persistent catalog, such as a Hive metastore.
"""

import hashlib
import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import LongType, StructField, StructType

from cardloom import storage
from cardloom.functions.sql_text import sql_literal, sql_name
from cardloom.sinks import catalog
from cardloom.workspace import empty_dataframe, unique_name

_PROPERTY_PREFIX = "cardloom."

Partition = tuple[str, ...]


class RowCountMismatchError(RuntimeError):
    """Raised when the written row count differs from the source row count."""


def get_table_name(spark: SparkSession, root: str) -> str:
    """Return the catalog name of the table stored under ``root``."""
    qualified_path = storage.qualify_path(spark, root)
    label = re.sub("[^a-z0-9]", "_", qualified_path.rpartition("/")[2].lower())[:32]
    return (
        f"cardloom_{label}_{hashlib.sha256(qualified_path.encode()).hexdigest()[:16]}"
    )


def _normalise_partitions(values: Iterable) -> set[Partition]:
    return {
        tuple(map(str, value if isinstance(value, tuple) else (value,)))
        for value in values
    }


class StoredTable:
    """An external Parquet table stored under ``root``.

    Partition values must be non-null numbers, dates or strings without special characters.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = get_table_name(spark, root)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.schema = schema.toNullable()
        self.partition_by = tuple(partition_by)
        self._columns, self._keys = self.schema, self.partition_by

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is empty before the first write."""
        if (name := self._declared_as()) is None:
            return empty_dataframe(self.spark, self.schema)
        df = catalog.scan_table(self.spark, name)
        if partitions is not None:
            requested_partitions = sorted(_normalise_partitions(partitions))
            # Per-column filters let the metastore prune; Spark then matches exact combinations.
            for key, values in zip(self.partition_by, zip(*requested_partitions)):
                dtype = self.schema[key].dataType.simpleString()
                literals = ", ".join(
                    f"CAST({sql_literal(value)} AS {dtype})" for value in set(values)
                )
                df = df.filter(f"{sql_name(key)} IN ({literals})")
            partition_cols = (col(key).cast("string") for key in self.partition_by)
            df = df.filter(
                concat_ws("/", *partition_cols).isin(
                    list(map("/".join, requested_partitions))
                )
            )
        return df.selectExpr(*map(sql_name, self.schema.names))

    def partitions(self) -> set[Partition]:
        """Return the values of all non-empty partitions as strings."""
        return {values[: len(self.partition_by)] for values in self._listed()}

    @property
    def notes(self) -> dict:
        """Job metadata stored in the table properties, such as the dates already processed."""
        name = self._declared_as()
        properties = (
            self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect() if name else []
        )
        return {
            key.removeprefix(_PROPERTY_PREFIX): json.loads(bytes.fromhex(value))
            for key, value in properties
            if key.startswith(_PROPERTY_PREFIX)
        }

    def note(self, properties: Mapping) -> None:
        """Set table properties, hex-encoded because Spark redacts values containing "token"."""
        self._declare()
        self._alter(f"SET {_format_table_properties(properties)}")

    def overwrite(self, rows: DataFrame, expected_rows: int | None = None) -> None:
        """Atomically replace all rows, first validating the count if ``expected_rows`` is given.

        If the table is partitioned or its schema has changed, it is recreated and loses its
        table properties (``notes``).
        """
        output_dir, locations = self._write(rows, "load")
        if expected_rows is not None:
            actual_rows = (
                self.spark.read.schema(self.schema).parquet(output_dir).count()
            )
            if actual_rows != expected_rows:
                raise RowCountMismatchError(
                    f"{self.root}: wrote {actual_rows} rows instead of {expected_rows}"
                )
        if not self._keys and catalog.finish_pending_replacement(self.spark, self.name):
            if (
                self.spark.table(self.name).schema.simpleString()
                == self.schema.simpleString()
            ):
                return self._alter(f"SET LOCATION {sql_literal(output_dir)}")
        with catalog.replacing(self.spark, self.name) as name:
            self._create(name, f"{self.root}/table" if self._keys else output_dir)
            self._add(locations, name)

    def overwrite_partitions(self, rows: DataFrame, partitions: Iterable) -> None:
        """Overwrite the given partitions with ``rows``, leaving other partitions unchanged."""
        self.repoint(self._write(rows, "load")[1], partitions)

    def repoint(self, locations: Mapping[Partition, str], partitions: Iterable) -> None:
        """Set the location of each given partition, dropping those missing from ``locations``.

        Updates are atomic per partition, but not across partitions.
        """
        target_partitions = _normalise_partitions(partitions)
        if unexpected_partitions := locations.keys() - target_partitions:
            raise ValueError(
                f"{self.root}: rows fall outside the replaced partitions: {unexpected_partitions}"
            )
        self._declare()
        existing_partitions = self._listed() & target_partitions
        self._add(
            {
                values: locations[values]
                for values in locations.keys() - existing_partitions
            }
        )
        for values in sorted(existing_partitions):
            if values in locations:
                self._alter(
                    f"{self._spec(values)} SET LOCATION {sql_literal(locations[values])}"
                )
            else:
                self._alter(f"DROP {self._spec(values)}")

    def _write(self, rows: DataFrame, label: str) -> tuple[str, dict[Partition, str]]:
        output_dir = f"{self.root}/{unique_name(label)}"
        rows.to(self._columns).write.partitionBy(*self._keys).parquet(output_dir)
        return output_dir, list_written_partitions(self.spark, output_dir, self._keys)

    def _declared_as(self) -> str | None:
        name = catalog.resolve_table_name(self.spark, self.name)
        if name is None and storage.exists(self.spark, f"{self.root}/_table"):
            raise RuntimeError(
                f"{self.root} holds {self.name}, which this catalog does not know"
            )
        return name

    def _declare(self) -> None:
        """Create the table if it does not exist; otherwise add any missing columns."""
        if self._declared_as() is None:
            return self._create(self.name, f"{self.root}/table")
        catalog.finish_pending_replacement(self.spark, self.name)
        existing_columns = set(self.spark.table(self.name).columns)
        if new_fields := [
            field for field in self.schema if field.name not in existing_columns
        ]:
            self._alter(f"ADD COLUMNS ({StructType(new_fields).toDDL()})")

    def _create(self, name: str, location: str) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(sql_name, self._keys))})"
            if self._keys
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({self._columns.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {sql_literal(location)}"
        )
        # Without this marker file, a job that lost its catalog would resume from an empty table.
        if not storage.exists(self.spark, f"{self.root}/_table"):
            storage.create_text_file(self.spark, f"{self.root}/_table", self.name)

    def _listed(self, spec: str = "") -> set[Partition]:
        name = self._declared_as()
        paths = (
            self.spark.sql(f"SHOW PARTITIONS {name} {spec}").collect() if name else []
        )
        return {_parse_partition_values(path) for (path,) in paths}

    def _spec(self, values: Partition) -> str:
        pairs = zip(self._keys, values, strict=True)
        assignments = (
            f"{sql_name(key)} = {sql_literal(value)}" for key, value in pairs
        )
        return f"PARTITION ({', '.join(assignments)})"

    def _add(self, locations: Mapping[Partition, str], name: str | None = None) -> None:
        specs = [
            f"{self._spec(values)} LOCATION {sql_literal(path)}"
            for values, path in locations.items()
        ]
        if specs:
            self._alter(f"ADD {' '.join(specs)}", name)

    def _alter(self, clause: str, name: str | None = None) -> None:
        self.spark.sql(f"ALTER TABLE {name or self.name} {clause}")


class BatchAppendTable(StoredTable):
    """A table that is also partitioned by batch ID to support idempotent appends."""

    def __init__(self, *args):
        super().__init__(*args)
        self._columns = StructType([*self.schema, StructField("batch", LongType())])
        self._keys = (*self.partition_by, "batch")

    def append(self, rows: DataFrame, batch: int) -> None:
        """Append a batch. A retried batch adds only the partitions it has not yet committed."""
        _, locations = self._write(
            rows.withColumn("batch", lit(batch)), f"batch_{batch}"
        )
        self._declare()
        committed_partitions = self._listed(f"PARTITION (batch = {batch})")
        self._add(
            {
                values: locations[values]
                for values in locations.keys() - committed_partitions
            }
        )

    def overwrite(self, rows: DataFrame, expected_rows: int | None = None) -> None:
        super().overwrite(rows.withColumn("batch", lit(-1)), expected_rows)


def _format_table_properties(properties: Mapping) -> str:
    assignments = (
        f"{sql_literal(f'{_PROPERTY_PREFIX}{key}')} = '{json.dumps(value).encode().hex()}'"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(assignments)})"


def _parse_partition_values(path: str) -> Partition:
    return tuple(segment.partition("=")[2] for segment in path.split("/"))


def list_written_partitions(
    spark: SparkSession, output_dir: str, partition_cols: Sequence[str]
) -> dict[Partition, str]:
    """Map each partition written under ``output_dir`` to its directory."""
    paths = (
        storage.find(spark, output_dir, "/".join(f"{key}=*" for key in partition_cols))
        if partition_cols
        else []
    )
    return {_parse_partition_values(path): f"{output_dir}/{path}" for path in paths}
