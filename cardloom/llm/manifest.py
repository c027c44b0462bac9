"""Merkle tree manifests: a root digest for a corpus and an inclusion proof for each row.

Each source has its own tree, with its rows as leaves. The roots of those trees (subroots) are the
leaves of a top-level tree, so a source can be compared or replaced independently. Digests are
lowercase hex SHA-256. A parent is the hash of its children's hex digests, even with only one child.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    octet_length,
    sha2,
)

from cardloom import storage
from cardloom.llm.butterfly import (
    PARTITION,
    TreeShape,
    butterfly_exchange,
    root_from_proof,
    attach_proofs,
)
from cardloom.operators.joins import broadcast_or_salted_join, salted_join
from cardloom.operators.ranking import with_global_row_number
from cardloom.workspace import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_ENTRY_COLUMNS = ("doc_id", "source", "index", "leaf", "subroot", "root", "proof")


def _length_prefixed(name: str) -> Column:
    value = col(name).cast("string")
    return coalesce(
        concat(octet_length(value).cast("string"), lit(":"), value), lit("-")
    )


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    return sha2(concat(*map(_length_prefixed, fields)), 256)


def _source_sort_key() -> Column:
    """Return a non-null string key that preserves the sort order of ``source``, nulls first."""
    return coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias(
        "key"
    )


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. The upper levels of the proofs are stored once per leaf partition."""

    root: str | None
    fields: Sequence[str]
    shape: TreeShape
    leaves: DataFrame
    partitions: DataFrame

    def proofs(self) -> DataFrame:
        """Return each row's inclusion proof.

        Columns are ``doc_id``, ``source``, ``index`` within the source, ``leaf``, ``subroot``,
        ``root`` and ``proof``, which lists the ``left`` and ``right`` siblings at each level on the
        path through the subroot.
        """
        return self._proved(self.leaves).select(*_ENTRY_COLUMNS)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` with a ``folded_root`` recomputed from each entry's row in ``docs``.

        An entry is ``verified`` if ``folded_root`` equals the root. When several rows share its id
        (including null), an unchanged row is preferred, then the one with the smallest digest. If
        no row matches, ``folded_root`` is null. Only digests are shuffled.
        """
        key = _length_prefixed("doc_id").alias("key")
        digest = col("digest")
        doc_digests = materialize(
            docs.select(key, leaf_digest(self.fields).alias("digest")), "shown"
        )
        distinct_digests = doc_digests.select(digest, digest.alias("intact")).distinct()
        fallback_digests = doc_digests.groupBy("key").agg(F.min(digest).alias("other"))
        entries = materialize(
            salted_join(self.leaves, distinct_digests, ["digest"], "left"), "entries"
        )
        entries = salted_join(
            entries.select("*", key), fallback_digests, ["key"], "left"
        )
        entries = entries.select(
            *self.leaves.columns, coalesce("intact", "other").alias("now")
        )
        computed_root = root_from_proof(col("now"), col("proof")).alias("folded_root")
        with_roots = self._proved(entries).select(*_ENTRY_COLUMNS, computed_root)
        return with_roots.withColumn(
            "verified", col("folded_root").eqNullSafe(col("root"))
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of new or changed rows missing from the manifest."""
        doc_digests = materialize(
            docs.select("doc_id", leaf_digest(self.fields).alias("leaf")), "shown"
        )
        manifest_digests = self.leaves.select(col("digest").alias("leaf")).distinct()
        return salted_join(doc_digests, manifest_digests, ["leaf"], "left_anti").select(
            "doc_id", "leaf"
        )

    def sources(self) -> DataFrame:
        """Return the ``tree`` id, row count (``size``) and ``subroot`` of each ``source``."""
        first_leaves = self.leaves.filter(col("index") == 0).select(
            "source", "tree", "size"
        )
        subroots = self.partitions.filter(col("partition") == 0).select(
            "tree", "subroot"
        )
        return first_leaves.join(subroots, "tree").select(
            "source", "tree", "size", "subroot"
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Count the rows ``removed`` and ``added`` for each changed ``source`` and ``doc_id``.

        A modified row counts as both, and null is treated as a regular id. No document text is
        read, and sources with the same subroot in both manifests never have their leaves shuffled.
        """
        if list(self.fields) != list(previous.fields):
            raise ValueError("manifests of different fields cannot be compared")
        delta = col("surplus")
        new_leaves = self._leaves_unlike(previous).withColumn("surplus", lit(1))
        old_leaves = previous._leaves_unlike(self).withColumn("surplus", lit(-1))
        return (
            new_leaves.union(old_leaves)
            .groupBy("source", "doc_id", "digest")
            .agg(F.sum(delta).alias("surplus"))
            .filter(delta != 0)
            .groupBy("source", "doc_id")
            .agg(
                F.sum(greatest(-delta, lit(0))).alias("removed"),
                F.sum(greatest(delta, lit(0))).alias("added"),
            )
        )

    def _leaves_unlike(self, other: "Manifest") -> DataFrame:
        """Return the leaves of sources that are missing from ``other`` or have a different subroot."""
        sources, other_sources = (
            manifest.sources().select("*", _source_sort_key())
            for manifest in (self, other)
        )
        changed_trees = sources.join(
            other_sources, ["key", "size", "subroot"], "left_anti"
        ).select("tree")
        leaves = broadcast_or_salted_join(
            self.leaves, changed_trees, ["tree"], "left_semi"
        )
        return leaves.select("source", "doc_id", "digest")

    def _proved(self, leaves: DataFrame) -> DataFrame:
        with_proofs = attach_proofs(leaves, self.partitions, self.shape)
        root = lit(self.root).cast("string")
        return with_proofs.withColumns({"leaf": col("digest"), "root": root})


def _hash_documents(docs: DataFrame, digest: Column) -> DataFrame:
    return docs.select("doc_id", "source", _source_sort_key(), digest.alias("digest"))


def _build_source_leaves(hashed_docs: DataFrame) -> DataFrame:
    """Index rows as leaves using one range-partitioned sort, which scales to any source size."""
    numbered, _ = with_global_row_number(hashed_docs, ["key", "doc_id", "digest"])
    trees = numbered.groupBy("key").agg(
        F.min("position").alias("tree"), count("*").alias("size")
    )
    index = (col("position") - col("tree")).alias("index")
    leaves = broadcast_or_salted_join(numbered, trees, ["key"])
    return leaves.select("tree", "size", index, "digest", "doc_id", "source")


def _build_top_tree(partitions: DataFrame, shape: TreeShape) -> DataFrame:
    """Return the corpus ``root`` and the subroot's inclusion ``proof`` for each source ``tree``."""
    subroots = partitions.filter(col("partition") == 0).select("tree", "top")
    numbered, source_count = with_global_row_number(subroots, ["tree"])
    leaves = numbered.select(
        lit(0).alias("tree"),
        lit(source_count).alias("size"),
        (col("position") - 1).alias("index"),
        col("top").alias("digest"),
        col("tree").alias("below"),
    )
    with_proofs = attach_proofs(leaves, butterfly_exchange(leaves, shape), shape)
    return with_proofs.select(
        col("below").alias("tree"), col("top").alias("root"), "proof"
    )


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = LEAF_FIELDS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Write the manifest of ``docs`` to a new folder. ``manifest.json`` is written last.

    Sources are sorted in byte order and their leaves by ``doc_id``, both ascending with nulls
    first. Ties are broken by digest, and each duplicate row gets its own leaf. A single leaf is its
    own subroot, and a single subroot is the root. Empty input has no entries and a root of None.

    Null and the empty string hash differently, and columns outside ``fields`` are not hashed. Text
    of any length is hashed in full as it is read, so only digests are shuffled.
    """
    hashed_docs = materialize(_hash_documents(docs, leaf_digest(fields)), "digests")
    return _write_hashed_manifest(hashed_docs, folder, fields, shape)


def update_manifest(
    previous: Manifest,
    docs: DataFrame,
    folder: str,
    withdrawn: Sequence[str | None] = (),
) -> Manifest:
    """Write an updated manifest to a new folder, replacing the sources present in ``docs``.

    Each source in ``docs``, including null, is fully overwritten by its new rows. Other sources are
    dropped if listed in ``withdrawn``; otherwise their stored leaves are reused without reading
    their text. The result matches running ``write_manifest`` on the full updated corpus.
    """
    incoming = materialize(
        _hash_documents(docs, leaf_digest(previous.fields)), "digests"
    )
    withdrawn_keys = ["" if source is None else f"+{source}" for source in withdrawn]
    existing = _hash_documents(previous.leaves, col("digest")).filter(
        ~col("key").isin(withdrawn_keys)
    )
    unchanged = broadcast_or_salted_join(
        existing, incoming.select("key").distinct(), ["key"], "left_anti"
    )
    return _write_hashed_manifest(
        incoming.unionByName(unchanged), folder, previous.fields, previous.shape
    )


def _write_hashed_manifest(
    hashed_docs: DataFrame, folder: str, fields: Sequence[str], shape: TreeShape
) -> Manifest:
    spark = hashed_docs.sparkSession
    _build_source_leaves(hashed_docs).write.parquet(f"{folder}/leaves")
    partitions = materialize(
        butterfly_exchange(spark.read.parquet(f"{folder}/leaves"), shape), "partitions"
    )
    top_tree = materialize(_build_top_tree(partitions, shape), "crown")
    salted_join(partitions, top_tree, ["tree"]).select(
        *PARTITION, col("top").alias("subroot"), concat("upper", "proof").alias("upper")
    ).write.parquet(f"{folder}/partitions")

    root = next((row.root for row in top_tree.select("root").head(1)), None)
    metadata = {"root": root, "fields": list(fields), "shape": asdict(shape)}
    storage.create_text_file(spark, f"{folder}/manifest.json", json.dumps(metadata))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest written by ``write_manifest``."""
    metadata = json.loads(storage.read_text(spark, f"{folder}/manifest.json"))
    tables = (
        spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "partitions")
    )
    return Manifest(
        metadata["root"], metadata["fields"], TreeShape(**metadata["shape"]), *tables
    )
