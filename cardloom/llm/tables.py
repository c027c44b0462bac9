"""Read corpus tables, stored as ``<data_dir>/<name>.parquet``, and prepare training labels."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit, xxhash64

from cardloom import storage
from cardloom.operators.ranking import top_k
from cardloom.sources.tables import TASK_BYTES, get_table_path
from cardloom.workspace import materialize


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table. With ``spread``, repartition it if its files would leave most cores idle."""
    path = get_table_path(data_dir, name)
    df = spark.read.parquet(path)
    if spread:
        num_cores = spark.sparkContext.defaultParallelism
        num_files, total_bytes = storage.get_disk_usage(spark, path)
        if 2 * max(num_files, total_bytes // TASK_BYTES) <= num_cores:
            return df.repartition(num_cores)
    return df


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifiers."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 4 == 2, lit(False))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the labelled documents outside the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def resolve_majority_labels(labels: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id`` by majority vote, resolving ties to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(
        (avg("label") >= 0.5).cast("int").alias("label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int, per_label: bool = False
) -> DataFrame:
    """Sample up to ``limit`` documents, overall or per label, as ``doc_id``, ``text``, ``label``.

    Sampling orders by a hash of the id, so it is deterministic. Only sampled texts are shuffled.
    """
    matched_labels = resolve_majority_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    strata = (
        [matched_labels.filter(col("label") == label) for label in (0, 1)]
        if per_label
        else [matched_labels]
    )
    samples = (
        stratum.orderBy(xxhash64("doc_id"), "doc_id").limit(limit) for stratum in strata
    )
    sampled_labels = materialize(
        reduce(lambda acc, df: acc.union(df), samples), "drawn"
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return top_k(sampled_docs, ["doc_id"], [xxhash64("text")], 1).drop("position")
