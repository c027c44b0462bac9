"""Versioned output for reports and indexes that are fully rebuilt and read by path.

Each build writes to a new numbered directory. Readers use the latest one with a ``_SUCCESS``
marker, so in-progress and failed builds are never visible.
"""

from pyspark.sql import DataFrame, SparkSession

from cardloom import storage


def allocate_version_dir(spark: SparkSession, root: str) -> str:
    """Return the next version directory under ``root``, counting incomplete versions too."""
    versions = [
        int(name.partition("_")[2]) for name in storage.find(spark, root, "edition_*")
    ]
    return f"{root}/edition_{max(versions, default=0) + 1:08d}"


def get_current_version_dir(
    spark: SparkSession, root: str, final_subdir: str = ""
) -> str:
    """Return the latest complete version directory.

    For versions with multiple outputs, ``final_subdir`` names the one that is written last.
    """
    pattern = "/".join(filter(None, ["edition_*", final_subdir, "_SUCCESS"]))
    if not (success_markers := storage.find(spark, root, pattern)):
        raise FileNotFoundError(f"nothing has been published at {root}")
    return f"{root}/{success_markers[-1].partition('/')[0]}"


def store(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    """Write a version, or one of its outputs, as Parquet and read it back."""
    committer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    df.write.options(maxRecordsPerFile=rows_per_file, **committer_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, root: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as the current version under ``root`` and read it back."""
    return store(df, allocate_version_dir(df.sparkSession, root), rows_per_file)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest published version under ``root``."""
    return spark.read.parquet(get_current_version_dir(spark, root))
