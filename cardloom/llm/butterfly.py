"""Distributed Merkle trees whose inclusion proofs are built bottom-up by a butterfly exchange.

A tree's leaves are split into partitions that each hold one aligned subtree. In round r, partitions
whose IDs differ only in digit r exchange their current nodes. Each computes the same parent hash
and records the others' nodes as siblings. After the last round every partition has the root and its
own path to it, so no top-down pass is needed.

Leaves are rows with a ``tree``, the tree's ``size``, a zero-based ``index`` and a ``digest``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardloom.workspace import materialize

PARTITION = ["tree", "partition"]

# One step per level: the left and right siblings of the node on the path to the root.
_PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """Children per node and levels per partition. ``local_levels`` does not affect any digest."""

    fanout: int = 3
    local_levels: int = 6

    def __post_init__(self):
        if self.fanout < 2 or not 1 <= self.partition_leaves <= 2**14:
            raise ValueError(
                "a node has two children or more, and a partition 1 to 16,384 leaves"
            )

    @property
    def partition_leaves(self) -> int:
        return self.fanout**self.local_levels


def _parent_digest(children: Column) -> Column:
    return sha2(array_join(children, ""), 256)


def _proof_step(left: Column, right: Column) -> Column:
    return struct(left.alias("left"), right.alias("right"))


def _apply_proof_step(node: Column, step: Column) -> Column:
    return _parent_digest(concat(step["left"], array(node), step["right"]))


def root_from_proof(digest: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its proof. Returns null for a null digest."""
    return when(digest.isNotNull(), aggregate(proof, digest, _apply_proof_step))


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _parent_level(nodes: Column, fanout: int) -> Column:
    starts = sequence(lit(1), size(nodes), lit(fanout))
    return transform(
        starts, lambda start: _parent_digest(F.slice(nodes, start, fanout))
    )


def _build_subtrees(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per partition, with sorted ``members`` and node digests from ``level0`` up."""
    member = struct("index", *leaves.drop("tree", "size", "index").columns)
    subtrees = (
        leaves.withColumn("partition", _int_div(col("index"), shape.partition_leaves))
        .repartition(*PARTITION)
        .groupBy(*PARTITION, "size")
        .agg(sort_array(collect_list(member)).alias("members"))
        .withColumn("level0", col("members.digest"))
    )
    for level in range(shape.local_levels):
        # Even a partition's only node is hashed again while the tree has other nodes at that level.
        nodes = col(f"level{level}")
        has_parent = col("size") > shape.fanout**level
        parents = when(has_parent, _parent_level(nodes, shape.fanout)).otherwise(nodes)
        subtrees = subtrees.withColumn(f"level{level + 1}", parents)
    return subtrees


def _exchange_round(partitions: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Compute the parent node of each group of ``fanout`` partitions spaced ``stride`` apart."""
    partition_id = col("partition")
    node = col("node")
    step = col("step")
    group_window = Window.partitionBy("tree", "group").orderBy("partition")
    left = collect_list(node).over(group_window.rowsBetween(-fanout, -1))
    right = collect_list(node).over(group_window.rowsBetween(1, fanout))
    grouped = partitions.withColumn(
        "group", partition_id - _int_div(partition_id, stride) % fanout * stride
    )
    has_nodes = node.isNotNull() | (size(step["left"]) > 0)
    has_parent = (col("partitions") > stride) & has_nodes
    return grouped.withColumn("step", _proof_step(left, right)).select(
        *PARTITION,
        "partitions",
        when(has_parent, _apply_proof_step(node, step)).otherwise(node).alias("node"),
        when(has_parent, concat("upper", array(step)))
        .otherwise(col("upper"))
        .alias("upper"),
    )


def butterfly_exchange(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each partition's tree root as ``top`` and its leaves' proof suffix as ``upper``.

    Each tree is padded with empty partitions up to a power of the fanout. These have no node of
    their own and only relay hashes, which keeps every group full even when the tree is incomplete.
    """
    partition_id = col("partition")
    num_partitions = col("partitions")
    subtree_roots = _build_subtrees(
        leaves.select("tree", "size", "index", "digest"), shape
    ).select(
        *PARTITION,
        (_int_div(col("size") - 1, shape.partition_leaves) + 1).alias("partitions"),
        col(f"level{shape.local_levels}")[0].alias("node"),
    )
    subtree_roots = materialize(subtree_roots, "subtrees").withColumn(
        "upper", array().cast(_PROOF_SCHEMA)
    )
    max_partitions = subtree_roots.agg(F.max(num_partitions)).first()[0] or 0
    strides = [1]
    while strides[-1] < max_partitions:
        strides.append(strides[-1] * shape.fanout)

    padded_count = coalesce(
        *(when(num_partitions <= stride, stride) for stride in strides)
    )
    padded_ids = posexplode(
        sequence(partition_id, padded_count - 1, num_partitions)
    ).alias("relay", "partition")
    state = subtree_roots.filter(num_partitions > 1).select(
        "tree", padded_ids, num_partitions, "node", "upper"
    )
    state = state.withColumn("node", when(col("relay") == 0, col("node"))).drop("relay")
    for stride in strides[:-1]:
        state = _exchange_round(state, stride, shape.fanout)
    roots = state.filter(partition_id < num_partitions).unionByName(
        subtree_roots.filter(num_partitions == 1)
    )
    return roots.select(*PARTITION, col("node").alias("top"), "upper")


def attach_proofs(
    leaves: DataFrame, partitions: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return each leaf with its full ``proof`` and the other columns of its partition's row.

    Proofs are expanded only after the last shuffle, so they are never shuffled themselves.
    """
    fanout = shape.fanout

    def build_local_step(leaf_idx: Column, level: int) -> Column:
        nodes = col(f"level{level}")
        node_idx = _int_div(leaf_idx, fanout**level).cast("int")
        num_left = node_idx % fanout
        left = (node_idx - num_left + 1, num_left)
        right = (node_idx + 2, fanout - 1 - num_left)
        step = _proof_step(F.slice(nodes, *left), F.slice(nodes, *right))
        return when(col("size") > fanout**level, step)

    def with_proof(member: Column, leaf_idx: Column) -> Column:
        steps = array(
            *(build_local_step(leaf_idx, level) for level in range(shape.local_levels))
        )
        return member.withField(
            "proof", concat(array_compact(steps.cast(_PROOF_SCHEMA)), "upper")
        )

    passthrough_cols = partitions.drop("partition", "upper").columns
    subtrees = _build_subtrees(leaves, shape).join(partitions, PARTITION)
    return subtrees.select(*passthrough_cols, inline(transform("members", with_proof)))
