"""Connected components and shortest paths. Each step is materialized to avoid recomputation.

Tables with one row per node use a sort-merge join hint. Without it, Spark would broadcast a table
that compresses well, pulling every node through the driver on each iteration.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from cardloom.operators.joins import grid_join, salted_join
from cardloom.workspace import materialize

# Maximum number of edges a task contracts at a time.
CONTRACTION_CHUNK_EDGES = 1_000_000


def contract_edges(links: pa.Table) -> pa.Table:
    """Map each non-root node to the smallest node in its connected component within ``links``."""
    endpoints = pa.chunked_array(links["node"].chunks + links["root"].chunks)
    nodes = pc.unique(endpoints).sort()
    src, dst = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        endpoint_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )


def _contract(links: DataFrame, chunk_size: int) -> DataFrame:
    """Contract edges within each partition, like a map-side combiner before a shuffle."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= chunk_size:
                yield from contract_edges(pa.Table.from_batches(chunk)).to_batches()
                chunk, buffered_rows = [], 0
        if buffered_rows:
            yield from contract_edges(pa.Table.from_batches(chunk)).to_batches()

    node_type = links.schema["node"].dataType.simpleString()
    return links.mapInArrow(contract_partition, f"node {node_type}, root {node_type}")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_root_df = links.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("_least")
    )
    joined_df = salted_join(links, min_root_df.hint("merge"), ["root"], "left")
    return joined_df.select("node", coalesce("_least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_root_df = links.groupBy("node").agg(F.min("root").alias("_least"))
    joined_df = salted_join(links, min_root_df.hint("merge"), ["node"])
    child = when(col("root") == col("_least"), col("node")).otherwise(col("root"))
    return joined_df.select(child.alias("node"), col("_least").alias("root")).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has a single root and no root has a root of its own."""
    roles_df = links.select(
        "node", lit(1).alias("roots"), lit(0).alias("is_root")
    ).union(links.select("root", lit(0), lit(1)))
    counts_df = roles_df.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("ties")
    )
    return counts_df.filter(col("ties") > 1).isEmpty()


def connected_components(
    edges_df: DataFrame, chunk_size: int = CONTRACTION_CHUNK_EDGES
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    The input holds undirected edges between ``a`` and ``b``. Roots have no output row. Alternates
    the large-star and small-star steps of Kiveris et al. (2014), which converge in a roughly
    logarithmic number of iterations regardless of graph diameter.
    """
    links = edges_df.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while True:
        links = materialize(_contract(links, chunk_size), "links")
        if _has_converged(links):
            return links
        links = _small_star(materialize(_large_star(links), "links"))


def compute_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to every other reachable ``target``.

    Edges are directed. Each iteration extends the longest known paths with known paths of up to
    ``stride`` hops. Along chains the stride doubles, so the iteration count is logarithmic in the
    depth. Where paths fan out the stride stays short, because a long one would produce many
    duplicate pairs. High-degree nodes are salted across tasks for both incoming and outgoing edges.
    """
    source = col("source")
    target = col("target")
    hops = col("hops")
    direct_df = edges_df.filter(source != target).select(source, target).distinct()
    paths_df = new_paths_df = materialize(direct_df.withColumn("hops", lit(1)), "paths")
    counts_by_hops, depth = {}, 1
    while True:
        counts_by_hops |= dict(new_paths_df.groupBy("hops").count().collect())
        if depth not in counts_by_hops:
            return paths_df
        cumulative_counts = accumulate(
            counts_by_hops[distance] for distance in range(1, depth + 1)
        )
        stride = max(
            n
            for n, count in enumerate(cumulative_counts, start=1)
            if count <= 2 * n * counts_by_hops[1]
        )
        frontier_df = new_paths_df.filter(hops == depth).select(
            source, target.alias("via")
        )
        next_hops_df = paths_df.filter(hops <= stride).select(
            source.alias("via"), target, hops
        )
        extended_df = (
            grid_join(frontier_df, next_hops_df, ["via"])
            .filter(source != target)
            .groupBy(source, target)
            .agg((F.min(hops) + depth).alias("hops"))
            .join(paths_df, ["source", "target"], "left_anti")
        )
        new_paths_df = materialize(extended_df, "paths")
        paths_df, depth = paths_df.union(new_paths_df), depth + stride
