"""Detect near-duplicate embeddings with NN-descent (Dong, Charikar and Li, 2011).

Identical vectors are deduplicated into one node. Each node has a short neighbour list, initialized
from the leaves of random projection trees. Each pass compares a node's neighbours with each other
and keeps the candidates that improve their lists. A list that fills up with links (pairs that meet
the cosine threshold) doubles in capacity. If it is still full at maximum capacity, the comparison
expands to its whole connected component, whose links are counted in tiles instead of being stored.

Leaves and neighbourhoods are prefiltered using sketches quantized to one byte per dimension. Full
vectors are shuffled only for nodes that the sketches cannot rule out, and links are always
confirmed on the full vectors.

Tree depth depends on the number of nodes with the label, and a link within a leaf is never missed,
even in an oversized leaf. The probability of finding a pair therefore depends only on its angle and
the depth, and determines the number of trees. An audit then estimates recall by exact search on a
sample of nodes, inside and outside large components, and the search is retried with more trees
until both estimates are high enough. If they never are, it falls back to an exact search using a
final tree with one leaf per label.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from cardloom.llm import vector_blocks
from cardloom.llm.blocks import map_blocks, assign_pair_blocks
from cardloom.llm.neighbour_lists import LISTS_SCHEMA, SCREENED_SCHEMA, NeighbourRanking
from cardloom.operators.graphs import connected_components
from cardloom.operators.joins import fits_broadcast, salted_join
from cardloom.operators.ranking import top_k
from cardloom.workspace import Scratch, empty_dataframe, materialize

COSINE_THRESHOLD = 0.93

_PAIRS_SCHEMA = "node bigint, other bigint, cosine double"
_SKETCHES_SCHEMA = "node bigint, space bigint, sketch binary, codes array<bigint>"
_LINK_COUNTS_SCHEMA = "node bigint, links bigint"
_NO_COSINE_FLOOR = -2.0
# Stop when a pass grows the link count (capped at the initial list size) by at most this fraction.
_CONVERGENCE_THRESHOLD = 0.002
_MAX_PASSES = 10
# Above this many nodes, the audit sample size grows with the square root of the node count.
_AUDIT_SCALING_MIN_NODES = 10_000


@dataclass(frozen=True)
class Search:
    """Search tuning parameters. Only the audit sample of vectors is ever collected or broadcast.

    Unless ``trees`` is set, enough trees are built to find any given link with probability
    ``pair_chance``. The audit processes about ``audit_turn`` vectors per batch. If it still fails
    after ``max_attempts``, the search falls back to an exact pass, or only warns if
    ``exact_finish`` is disabled.
    """

    neighbours: int = 6
    max_neighbours: int = 24
    trees: int | None = None
    leaf_size: int = 512
    tile_size: int = 1024
    audit_nodes: int = 2000
    min_recall: float = 0.97
    max_attempts: int = 5
    pair_chance: float = 0.99
    audit_turn: int = 20_000
    exact_finish: bool = True

    def depth(self, num_nodes: int) -> int:
        """Return the depth that splits evenly distributed nodes into leaves of ``leaf_size``."""
        return (max(num_nodes - 1, 0) // self.leaf_size).bit_length()

    def trees_for(self, num_nodes: int, threshold: float) -> int:
        """Return the tree count needed to find a pair at ``threshold`` with ``pair_chance``."""
        collision_prob = (1 - math.acos(threshold) / math.pi) ** self.depth(num_nodes)
        if collision_prob >= self.pair_chance:
            return 1
        return math.ceil(math.log1p(-self.pair_chance) / math.log1p(-collision_prob))

    def probes_for(self, num_nodes: int) -> int:
        """Return the audit sample size for ``num_nodes`` nodes."""
        scale_factor = math.sqrt(max(num_nodes / _AUDIT_SCALING_MIN_NODES, 1))
        return min(num_nodes, math.ceil(self.audit_nodes * scale_factor))


class NearDuplicates(NamedTuple):
    """``vectors`` has one row per input row; ``links`` has stored links between distinct vectors."""

    vectors: DataFrame
    links: DataFrame
    recall: float | None


def _node_id() -> Column:
    """Return a hash of the label and vector, or null if either is invalid."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return when(is_valid, xxhash64("label", vector))


def _symmetric_edges(first: str, second: str) -> Column:
    """Explode a pair of columns into two (``node``, ``other``) rows, one per direction."""
    directions = (first, second), (second, first)
    return inline(
        array(
            *(
                struct(col(a).alias("node"), col(b).alias("other"))
                for a, b in directions
            )
        )
    )


class _NeighbourGraph:
    """NN-descent state: neighbour lists, their capacity (``room``) and known connected pairs."""

    def __init__(
        self, nodes: DataFrame, threshold: float, search: Search, scratch: Scratch
    ):
        self.nodes = nodes
        self.threshold = threshold
        self.search = search
        self.scratch = scratch
        self.spaces = materialize(
            nodes.groupBy("space").agg(count("*").alias("peers")), "spaces"
        )
        self.ranking = NeighbourRanking(
            threshold, search.neighbours, search.max_neighbours
        )
        self.room = search.neighbours
        self.lists = empty_dataframe(nodes.sparkSession, LISTS_SCHEMA)
        self.connected = empty_dataframe(nodes.sparkSession, _PAIRS_SCHEMA)

    def _sketches(self, trees: range | None) -> DataFrame:
        """Compute each node's ``sketch`` and leaf ``codes``. Without trees, all share one code."""
        trees, depth = (
            (range(1), lambda _: 0) if trees is None else (trees, self.search.depth)
        )
        sketch_batch = partial(vector_blocks.sketched, trees=trees, depth=depth)
        vectors = salted_join(
            self.nodes.select("node", "space", "vector"), self.spaces, ["space"]
        )
        return materialize(
            vectors.mapInArrow(partial(map, sketch_batch), _SKETCHES_SCHEMA), "sketches"
        )

    def _across_parts(
        self, leaves: DataFrame, oversized_leaves: DataFrame
    ) -> DataFrame:
        """Build a block for each pair of parts in an oversized leaf, so splitting loses no links.

        Members of a large ``widened`` component get their own parts, which are not paired with each
        other because the links between them are counted separately.
        """
        dense_members = self._members().filter(col("widened") & (col("parts") > 1))
        rows = salted_join(
            leaves.select("leaf", "node"), oversized_leaves.select("leaf"), ["leaf"]
        )
        rows = materialize(
            rows.join(dense_members.select("node", "root"), "node", "left"), "crowded"
        )
        rows = rows.withColumn("group", xxhash64("leaf", "root"))
        part_counts = rows.groupBy("group").agg(self._parts())
        part_id = xxhash64("group", pmod(xxhash64("node", "leaf"), col("parts")))
        rows = salted_join(rows, part_counts, ["group"]).withColumn("part", part_id)
        parts = rows.select("leaf", "root", "part").distinct()
        other_parts = parts.toDF("leaf", "other_root", "other")
        needs_comparison = coalesce(col("root") != col("other_root"), lit(True))
        block_id = xxhash64(least("part", "other"), greatest("part", "other")).alias(
            "block"
        )
        part_blocks = (
            parts.join(other_parts, "leaf")
            .filter(needs_comparison)
            .select("part", block_id)
        )
        cosine_floor = lit(self.ranking.below_links).alias("floor")
        return materialize(
            rows.join(part_blocks, "part").select("block", "node", cosine_floor),
            "meetings",
        )

    def _parts(self) -> Column:
        return ceil(count("*") / self.search.tile_size).alias("parts")

    def _entries(self) -> DataFrame:
        entries = inline(arrays_zip("others", "cosines", "new"))
        return self.lists.select("node", entries).toDF("node", "other", "cosine", "new")

    def _neighbourhoods(self, sketches: DataFrame) -> DataFrame:
        """Build a block of each node's forward and reverse neighbours, if any of them is new.

        As in the paper, each pass samples long lists, so hub nodes do not produce large blocks.
        """
        neighbours = (
            self._entries()
            .select(_symmetric_edges("node", "other"), "new")
            .groupBy("other", "node")
        )
        neighbours = neighbours.agg(F.max("new").alias("new")).withColumnRenamed(
            "other", "block"
        )
        sample_order = [desc("new"), xxhash64("block", "node", lit(self.room))]
        members = top_k(neighbours, ["block"], sample_order, 2 * self.search.neighbours)
        members = members.withColumn(
            "active", F.max("new").over(Window.partitionBy("block"))
        )
        # A candidate must beat a full list's lowest cosine, or be a link while capacity remains.
        min_cosine = array_min("cosines")
        cosine_floor = (
            when(F.size("others") < self.search.neighbours, _NO_COSINE_FLOOR)
            .when(
                col("listed") < self.room,
                least(min_cosine, lit(self.ranking.below_links)),
            )
            .otherwise(min_cosine)
        )
        floors = self.lists.select("node", cosine_floor.alias("floor"))
        node_state = sketches.select("node", "sketch").join(floors, "node", "left")
        return members.filter("active").join(
            node_state.fillna({"floor": _NO_COSINE_FLOOR}), "node"
        )

    def _links_in(self, blocks: DataFrame) -> DataFrame:
        """Find exact links per block. Broadcast ``blocks`` if small, so the join moves no vectors."""
        vectors = self.nodes.select("node", "vector")
        if fits_broadcast(blocks):
            blocks = vectors.join(broadcast(blocks), "node")
        else:
            blocks = salted_join(blocks, vectors, ["node"])
        find_links = partial(
            vector_blocks.links_in_blocks, self.threshold, self.search.max_neighbours
        )
        return materialize(map_blocks(blocks, find_links, _PAIRS_SCHEMA), "links")

    def _merge(
        self, exact_blocks: DataFrame, *candidate_lists: DataFrame
    ) -> tuple[int, bool]:
        """Merge the blocks' links and other candidates into the lists, doubling capacity when full.

        Returns the link count, with each list capped at its initial size, and whether the capacity
        grew.
        """
        pairs = self._links_in(exact_blocks)
        ranking = self.ranking
        previous_lists = self.lists
        self.connected = self.connected.union(pairs.filter(col("cosine").isNull()))
        link_lists = pairs.dropna().mapInArrow(
            partial(map, ranking.offers), LISTS_SCHEMA
        )
        existing_lists = previous_lists.withColumn(
            "new", array_repeat(lit(False), F.size("others"))
        )
        lists = reduce(
            DataFrame.union, [existing_lists, link_lists, *candidate_lists]
        ).withColumn("block", col("node"))
        merged = map_blocks(
            lists.drop("listed"), lambda rows, _: ranking.merge(rows), LISTS_SCHEMA
        )
        self.lists = materialize(merged, "neighbours")
        self.scratch.retire(previous_lists)
        capped_link_sum = F.sum(least("listed", lit(self.search.neighbours)))
        num_links, max_links = self.lists.agg(capped_link_sum, F.max("listed")).first()
        previous_capacity = self.room
        while self.room <= (max_links or 0) and self.room < self.search.max_neighbours:
            self.room = min(2 * self.room, self.search.max_neighbours)
        return num_links or 0, self.room > previous_capacity

    def _search(self, blocks: DataFrame) -> tuple[int, bool]:
        """Prefilter blocks by sketch, then ``_merge`` the possible links and other candidates."""
        blocks = blocks.select("block", "node", "sketch", "floor")
        screened = materialize(
            map_blocks(blocks, self.ranking.screen, SCREENED_SCHEMA), "screened"
        )
        needs_exact_check = col("block").isNotNull()
        exact_blocks = screened.filter(needs_exact_check).select(
            "block", "node", "floor"
        )
        result = self._merge(
            exact_blocks, screened.filter(~needs_exact_check).drop("block", "floor")
        )
        self.scratch.retire(screened)
        return result

    def descend(self, trees: range | None) -> None:
        """Seed the neighbour lists from ``trees``, or one leaf per label if None, and refine them.

        Oversized leaves are split into parts to avoid skew.
        """
        sketches = self._sketches(trees)
        leaf_codes = sketches.select("node", "sketch", "space", posexplode("codes"))
        leaves = leaf_codes.select(
            "node", "sketch", xxhash64("space", "pos", "col").alias("leaf")
        )
        part_counts = leaves.groupBy("leaf").agg(self._parts())
        oversized_leaves = materialize(part_counts.filter(col("parts") > 1), "leaves")
        salt = pmod(xxhash64("node", "leaf"), coalesce("parts", lit(1)))
        leaf_members = salted_join(
            leaves, oversized_leaves, ["leaf"], "left"
        ).withColumn("floor", lit(_NO_COSINE_FLOOR))
        num_links, _ = self._search(
            leaf_members.withColumn("block", xxhash64("leaf", salt))
        )
        if not oversized_leaves.isEmpty():
            num_links, _ = self._merge(self._across_parts(leaves, oversized_leaves))
        for _ in range(_MAX_PASSES):
            previous_count = num_links
            num_links, capacity_grew = self._search(self._neighbourhoods(sketches))
            if (
                num_links - previous_count <= _CONVERGENCE_THRESHOLD * previous_count
                and not capacity_grew
            ):
                return

    def links(self) -> DataFrame:
        """Return the deduplicated links in the neighbour lists, with ``a`` less than ``b``."""
        endpoints = least("node", "other").alias("a"), greatest("node", "other").alias(
            "b"
        )
        links = self._entries().filter(col("cosine") >= self.threshold)
        return links.groupBy(*endpoints).agg(F.max("cosine").alias("cosine"))

    def _members(self) -> DataFrame:
        """Return the linked nodes with their component's ``root``, ``size`` and ``parts``."""
        roots = connected_components(
            self.connected.selectExpr("node AS a", "other AS b")
        )
        roots = roots.union(roots.select("root", "root").distinct())
        link_counts = self.lists.filter(col("listed") > 0).select("node", "listed")
        members = self.nodes.join(roots, "node").join(link_counts, "node", "left")
        members = materialize(members.fillna(0, "listed"), "members")
        is_small = count("*") <= self.search.tile_size
        components = members.groupBy("root").agg(
            self._parts(),
            count("*").alias("size"),
            F.min("first_id").alias("component_id"),
            (is_small | (F.max("listed") >= self.room)).alias("widened"),
        )
        return materialize(salted_join(members, components, ["root"]), "members")

    def components(self) -> DataFrame:
        """Return each linked node's ``component_id``, component ``size`` and ``links`` count.

        Links are counted exactly in components that are small or have a saturated list. In a large,
        sparse component the neighbour lists already contain them.
        """
        members = self._members()
        tiles = assign_pair_blocks(
            members.filter("widened"), "root", "node", col("parts")
        )
        exact_counts = map_blocks(
            tiles.select("block", "node", "copies", "vector", "left", "right"),
            partial(vector_blocks.count_in_tiles, self.threshold),
            _LINK_COUNTS_SCHEMA,
        )
        sparse_members = members.filter(~col("widened")).select(
            col("node").alias("other"), "copies"
        )
        sparse_links = (
            self.links()
            .select(_symmetric_edges("a", "b"))
            .join(sparse_members, "other")
        )
        link_counts = exact_counts.union(sparse_links.select("node", "copies")).groupBy(
            "node"
        )
        link_counts = link_counts.agg(F.sum("links").alias("links"))
        components = members.select("node", "component_id", "size").join(
            link_counts, "node", "left"
        )
        return materialize(components, "components")


def _count_exact_links(graph: _NeighbourGraph, sample: DataFrame) -> DataFrame:
    """Count exact ``links`` for a bounded sample of nodes, which is temporarily broadcast."""
    threshold, sample = graph.threshold, sample.toArrow().combine_chunks()
    chunks = [
        pa.concat_batches([chunk])
        for chunk in sample.to_batches(graph.search.audit_nodes)
    ]
    probes = graph.nodes.sparkSession.sparkContext.broadcast(chunks)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                vector_blocks.count_probe_links(threshold, c, batch)
                for c in probes.value
            )

    vectors = graph.nodes.select("node", "space", "vector", "copies")
    link_counts = materialize(
        vectors.mapInArrow(count_links, _LINK_COUNTS_SCHEMA).filter(col("links") > 0),
        "audit",
    )
    probes.destroy()
    return link_counts


def _estimate_recall(
    graph: _NeighbourGraph, found: DataFrame, attempt: int
) -> list[float | None]:
    """Estimate the mean per-node link recall of each stratum from a fresh sample of nodes.

    Nodes inside and outside large components are sampled and scored separately, since the former
    are easy to find and would mask misses among the rest. A sample with no links gives None, unless
    it covers its whole stratum, which then has no links to miss and is omitted.
    """
    search = graph.search
    is_large = coalesce(col("size") > search.neighbours, lit(False)).alias("large")
    strata = graph.nodes.join(found, "node", "left").select(
        "node", "space", "vector", is_large
    )
    stratum_sizes = dict(strata.groupBy("large").count().collect())
    is_sampled = lit(False)
    for stratum, size in stratum_sizes.items():
        bucket = pmod(xxhash64("node", lit(attempt)), lit(size))
        is_sampled |= (col("large") == stratum) & (bucket < search.probes_for(size))
    num_batches = (
        sum(map(search.probes_for, stratum_sizes.values())) // search.audit_turn + 1
    )
    sample = strata.filter(is_sampled).drop("large")
    batch_id = pmod(col("node"), num_batches)
    batch_counts = [
        _count_exact_links(graph, sample.filter(batch_id == i))
        for i in range(num_batches)
    ]
    ground_truth = reduce(DataFrame.union, batch_counts)
    ground_truth = ground_truth.groupBy("node").agg(F.sum("links").alias("true_links"))
    node_recall = coalesce("links", lit(0)) / col("true_links")
    recalls = dict(
        ground_truth.join(found, "node", "left")
        .groupBy(is_large)
        .agg(avg(node_recall))
        .collect()
    )
    return [
        recalls.get(stratum)
        for stratum, size in stratum_sizes.items()
        if stratum in recalls or search.probes_for(size) < size
    ]


def _search_with_recall_check(graph: _NeighbourGraph) -> tuple[DataFrame, float | None]:
    """Retry NN-descent with more trees until the audit passes; return the components and recall."""
    search = graph.search
    max_space_size = graph.spaces.agg(F.max("peers")).first()[0]
    required_trees = search.trees_for(max_space_size or 0, graph.threshold)
    initial_trees = search.trees or required_trees
    for attempt in range(search.max_attempts):
        # Each retry doubles the total number of trees.
        total_trees = initial_trees * 2**attempt
        graph.descend(range(initial_trees * (2**attempt // 2), total_trees))
        components = graph.components()
        recalls = _estimate_recall(graph, components, attempt)
        if low_recalls := [
            recall
            for recall in recalls
            if recall is not None and recall < search.min_recall
        ]:
            warning_message = (
                f"only {min(low_recalls):.1%} of the audited links were found"
            )
        elif None in recalls and total_trees < required_trees:
            warning_message = f"the audit met no link, and only {total_trees} of {required_trees} trees were planted"
        else:
            break
    else:
        if search.exact_finish:
            graph.descend(None)
            components = graph.components()
            low_recalls, recalls = [], _estimate_recall(
                graph, components, search.max_attempts
            )
        else:
            warnings.warn(warning_message, stacklevel=3)
    return components, min(
        low_recalls or ([] if None in recalls else recalls), default=None
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    search: Search = Search(),
) -> NearDuplicates:
    """Link rows with the same ``label`` and ``embedding`` cosine similarity >= ``threshold``.

    For each row, ``vectors`` contains ``vec_id``, ``n_links`` (the number of other rows directly
    linked), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that id is its own). Pairs below the threshold are never linked. ``recall`` is the lower of the
    estimates inside and outside large components, or None if an audit sample had no links. If it
    stays too low, or is unknown with fewer trees than ``search.pair_chance`` requires, every label
    is searched exactly.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different lengths are not compared. Duplicate rows link to
    each other and are all returned; a row with a null id is never marked ``kept``. Empty input
    returns no rows.
    """
    rows = embeddings.select("vec_id", _node_id().alias("node"), "label", "embedding")
    space_key = xxhash64("label", F.size("embedding")).alias("space")
    nodes = (
        rows.filter(col("node").isNotNull())
        .groupBy("node", space_key, col("embedding").alias("vector"))
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    )
    with Scratch() as scratch:
        graph = _NeighbourGraph(
            scratch.keep(materialize(nodes, "vectors")), threshold, search, scratch
        )
        components, recall = _search_with_recall_check(graph)
        scratch.keep(components)
        scratch.keep(graph.lists)

    node_stats = graph.nodes.join(components, "node", "left").select(
        "node",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    component_id = coalesce("component_id", "vec_id")
    vectors = salted_join(
        rows.select("vec_id", "node"), node_stats, ["node"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )
    links = graph.links()
    for endpoint in "ab":
        id_lookup = graph.nodes.select(
            col("node").alias(endpoint), col("first_id").alias(f"vec_id_{endpoint}")
        )
        links = links.join(id_lookup, endpoint)
    return NearDuplicates(
        vectors, links.select("vec_id_a", "vec_id_b", "cosine"), recall
    )
