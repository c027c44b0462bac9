"""Similarity search on rules text, and clustering of cards by colours, types and keywords."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from cardloom.functions.text import words
from cardloom.operators.joins import salted_join
from cardloom.operators.similarity import find_top_k_similar
from cardloom.plans.learning.features import (
    get_latest_per_name,
    hash_tokens,
    build_list_tokens,
)
from cardloom.sinks.editions import publish
from cardloom.sources.tables import read_table
from cardloom.workspace import materialize, new_scratch_path

CLUSTERING_FIELDS = ("colors", "types", "keywords")
FIT_TASKS = 32


def find_similar_names(
    records: DataFrame, k: int = 5, threshold: float = 0.5
) -> DataFrame:
    """For each name, find up to ``k`` others whose rules text word overlap is at least ``threshold``."""
    tokenized = get_latest_per_name(records, ["text"]).select(
        col("name").alias("key"), words(col("text")).alias("items")
    )
    return find_top_k_similar(tokenized, k, threshold).toDF(
        "name", "similar_name", "position", "similarity"
    )


def _assign_clusters(
    vectors: DataFrame, k: int, seed: int, num_partitions: int
) -> DataFrame:
    """Run k-means on distinct ``tokens`` arrays, weighted by the count in ``names``."""
    if vectors.limit(2).count() < 2:
        return vectors.withColumn("cluster", lit(0))
    # Initial centroids are sampled by row position, so partitioning and order must be deterministic.
    ordered = vectors.repartition(num_partitions, "tokens").sortWithinPartitions(
        "tokens"
    )
    hashed = hash_tokens(ordered, 2**14)
    model = KMeans(k=k, seed=seed, weightCol="names", predictionCol="cluster").fit(
        hashed
    )
    return model.transform(hashed).drop("features")


def cluster_names(
    records: DataFrame,
    root: str,
    k: int = 8,
    seed: int = 0,
    num_partitions: int = FIT_TASKS,
) -> DataFrame:
    """Return each name's ``cluster`` and its squared ``distance`` to the cluster centroid.

    Each cluster's ``size`` and the ``mean`` of every ``token`` in it are written to
    ``root/families``. Hashed vectors are used only for cluster assignment; centroids and distances
    are exact. The model is fitted on the distinct vectors in ``num_partitions`` partitions, and is
    reproducible for the same ``seed`` and ``num_partitions``.
    """
    tokens = sort_array(array_distinct(build_list_tokens(*CLUSTERING_FIELDS))).alias(
        "tokens"
    )
    cards = materialize(
        get_latest_per_name(records, CLUSTERING_FIELDS).select("name", tokens), "cards"
    )
    distinct_vectors = cards.groupBy("tokens").agg(count("*").alias("names"))
    vectors = materialize(
        _assign_clusters(distinct_vectors, k, seed, num_partitions), "vectors"
    )

    # A null token represents the empty vector, so a cluster of cards without tokens is not dropped.
    exploded = vectors.withColumn("token", explode_outer("tokens"))
    # Broadcast the sizes here and the norms below, since both have only one row per cluster.
    sizes = broadcast(vectors.groupBy("cluster").agg(F.sum("names").alias("size")))
    mean = when(col("token").isNotNull(), col("names") / col("size")).otherwise(0.0)
    token_counts = exploded.groupBy("cluster", "token").agg(
        F.sum("names").alias("names")
    )
    token_means = token_counts.join(sizes, "cluster").select(
        "cluster", "size", "token", mean.alias("mean")
    )
    centroids = publish(token_means, f"{root}/families")

    norms = broadcast(
        centroids.groupBy("cluster").agg(F.sum(col("mean") ** 2).alias("norm"))
    )
    distance = greatest(size("tokens") - 2 * col("product") + col("norm"), lit(0.0))
    distances = (
        salted_join(exploded, centroids, ["cluster", "token"], "left")
        .groupBy("tokens", "cluster")
        .agg(coalesce(F.sum("mean"), lit(0.0)).alias("product"))
        .join(norms, "cluster")
        .select("tokens", "cluster", distance.alias("distance"))
    )
    return salted_join(cards, distances, ["tokens"]).drop("tokens")


def similar_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each card name, find up to five others with similar rules text."""
    return find_similar_names(read_table(spark, data_dir, "raw_cards"))


def cluster_cards(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Group all card names into eight clusters by colours, types and keywords."""
    records = read_table(spark, data_dir, "raw_cards")
    return cluster_names(records, new_scratch_path(spark, "clusters"), seed=seed)
