"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix, tokenize.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from cardloom.llm.decontamination import drop_contaminated
from cardloom.llm.mixing import mix_documents
from cardloom.llm.queries import cycling_weights, round_trip_token_digests
from cardloom.llm.simhash import drop_near_duplicates
from cardloom.llm.tables import read_corpus_table, read_training_labels
from cardloom.llm.toxicity import drop_toxic, fit_toxicity_model
from cardloom.workspace import materialize

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"


def _use_small_batches(spark: SparkSession) -> None:
    """Use small Arrow batches for Python workers, unless the session already configures a size.

    The operators process one megabyte at a time anyway. Spark's default 64 MB batches are held in
    several off-heap copies, where executor memory is tightest.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are treated as non-toxic. Duplicate rows are kept or dropped together.
    """
    _use_small_batches(spark)
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_training_labels(spark, sf_dir, "toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Null and empty texts form one cluster, null ids sort last, and duplicate rows collapse to one.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    _use_small_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, using the input word count as the total budget.

    Upsampled copies keep their id. Null is treated as a regular source, and a text that is null or
    has no words is emitted once.
    """
    return mix_documents(docs, cycling_weights)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return the position, length and checksum of each document copy.

    A null or empty text is encoded as just the end-of-document token.
    """
    _use_small_batches(spark)
    return round_trip_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Every stage reads the full text, ignores extra columns and returns no rows for empty input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
