"""Queries that run each operator with production settings on a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2

from cardloom.llm import mixing, quality, sharding, token_counts, toxicity
from cardloom.llm.decontamination import find_contamination
from cardloom.llm.embedding_dedup import find_embedding_duplicates
from cardloom.llm.html_text import extract_pages
from cardloom.llm.line_dedup import dedup_lines
from cardloom.llm.simhash import find_simhash_groups
from cardloom.llm.tables import is_held_out, read_corpus_table, read_training_labels
from cardloom.llm.token_files import read_token_files, write_token_files
from cardloom.llm.tokenizing import tokenizer_path
from cardloom.workspace import new_scratch_path

QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 40
CONTEXT_TOKENS = 4096


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Return the repeating weights 1, 2, 3, 1, 2, 3, ... in source order."""
    return [i % 3 + 1 for i in range(len(sources))]


def _read_documents(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", spread)


def _add_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    held_out = is_held_out(col("doc_id"))
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding held-out labels from training."""
    labels = read_training_labels(spark, data_dir, "quality")
    model = quality.fit_quality_model(
        _read_documents(spark, data_dir, spread=False), labels
    )
    score = quality.quality_score(spark, model, col("text"))
    return _add_predictions(_read_documents(spark, data_dir), score, QUALITY_THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix with cycling source weights."""
    sized_df = mixing.compute_document_sizes(_read_documents(spark, data_dir))
    mixed_df = mixing.assign_copies(
        sized_df, mixing.plan_mix(sized_df, cycling_weights)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "rate"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and near-duplicate group, along with the audited recall."""
    result = find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))
    return result.vectors.withColumn(
        "audited_recall", lit(result.recall).cast("double")
    )


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each frequent line only in the last document containing it, and summarize the output."""
    deduped_df = dedup_lines(_read_documents(spark, data_dir), keep="last")
    digest = sha2("text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report which item it contains."""
    return find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards clustered by source, language and size, and list their rows."""
    text = col("text")
    sharded_df = sharding.write_shards(
        _read_documents(spark, data_dir, spread=False),
        new_scratch_path(spark, "shards"),
        ["source", "lang", sharding.estimate_row_bytes(text)],
        NUM_SHARDS,
    )
    return sharded_df.select(
        "doc_id",
        sharding.estimate_row_bytes(text).alias("size"),
        crc32(coalesce(text, lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_simhash_groups(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_pages(
        read_corpus_table(spark, data_dir, "pages", spread=True)
    )
    length = F.length("text").cast("bigint").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", length)


def round_trip_token_digests(docs: DataFrame) -> DataFrame:
    """Write token files, read them back and return each document's offset, length and checksum."""
    spark = docs.sparkSession
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, tokenizer_path())
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset, length and checksum of every document in the corpus's token files."""
    return round_trip_token_digests(_read_documents(spark, data_dir, spread=False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, excluding held-out labels from training."""
    docs = _read_documents(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    return _add_predictions(
        docs, toxicity.toxicity_score(model, col("text")), toxicity.TOXICITY_THRESHOLD
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, context overflow flag and how many characters fit."""
    model_path = tokenizer_path(token_counts.DEFAULT_MODEL)
    counts_df = token_counts.with_prefix_table(
        _read_documents(spark, data_dir), model_path
    )
    prefix_table = col(token_counts.TABLE)
    return counts_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(prefix_table).alias("n_tokens"),
        (token_counts.token_count(prefix_table) > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.fitting_chars(prefix_table, CONTEXT_TOKENS)
        .cast("bigint")
        .alias("fitting_chars"),
    )
