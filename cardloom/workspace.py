"""Scratch space in the cluster's shared directory, for intermediate results and trial outputs."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardloom import storage
from cardloom.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, defaulting to a temp directory in local mode."""
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardloom-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark)}/cardloom-{app_id}/{unique_name(label)}"


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from the plan."""
    return spark.createDataFrame([], schema).limit(0)


class _ThreadLocalScratch(threading.local):
    """Holds each thread's innermost ``Scratch``. The state is dropped when pickled for a task."""

    innermost: "Scratch | None" = None

    def __reduce__(self) -> tuple:
        return type(self), ()


_blocks = _ThreadLocalScratch()


class Scratch:
    """Context manager that deletes, on exit, the tables written by ``materialize`` in its scope.

    This bounds the storage used by long-running or iterative jobs. Only directories that this
    thread materialized within the scope are deleted, never an input or a path obtained directly
    from ``new_scratch_path``. Data needed after exit must be written elsewhere or retained with
    ``keep``.
    """

    def __enter__(self) -> "Scratch":
        self._written: dict[DataFrame, str] = {}
        self._outer, _blocks.innermost = _blocks.innermost, self
        return self

    def __exit__(self, *_) -> None:
        _blocks.innermost = self._outer
        self.retire(*self._written)

    def keep(self, table: DataFrame) -> DataFrame:
        """Transfer a table to the enclosing scope, or retain it permanently if there is none."""
        path = self._written.pop(table)
        if self._outer is not None:
            self._outer._written[table] = path
        return table

    def retire(self, *tables: DataFrame) -> None:
        """Delete the given tables immediately, ignoring any that this scope does not own."""
        for table in tables:
            if path := self._written.pop(table, None):
                filesystem, hadoop_path = storage.resolve_hadoop_path(
                    table.sparkSession, path
                )
                filesystem.delete(hadoop_path, True)


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame that reads the result.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics and Parquet column pruning. The table is deleted when the enclosing ``Scratch``
    scope exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    if _blocks.innermost is not None:
        _blocks.innermost._written[table] = path
    return table
