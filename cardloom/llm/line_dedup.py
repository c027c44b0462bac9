"""Deduplicate lines shared by many documents, such as licences, menus and signatures.

The text is scanned twice and is not shuffled to find the duplicates. A pair of Bloom filters
selects candidate lines, and only those are shuffled, as SHA-256 digests, for an exact count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    unhex,
    xxhash64,
)

from cardloom.llm.bloom import MAX_FILTER_BYTES, find_duplicate_candidates
from cardloom.llm.rows import ascii_lower, document_key, pack_row, unpack_row
from cardloom.operators.joins import broadcast_or_salted_join
from cardloom.workspace import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the document ``key``, line index (``place``) and ``digest`` of each long enough line."""
    stripped = transform(
        _lines(col("text")), lambda line: btrim(line, lit(_ASCII_WHITESPACE))
    )
    keyed_docs = docs.select(document_key().alias("key"), "text")
    lines = keyed_docs.select("key", posexplode(stripped).alias("place", "line"))
    digest = unhex(sha2(ascii_lower(col("line")), 256)).alias("digest")
    return lines.filter(length("line") >= min_chars).select("key", "place", digest)


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keep: str = "first",
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text`` and add ``n_lines`` and ``n_dropped``.

    Lines are split on LF and compared after trimming ASCII whitespace and lowercasing A to Z. A
    line with at least ``min_chars`` code points that appears under at least ``min_documents``
    distinct ids is kept only in the ``first`` or ``last`` document by id, including any repeats
    within that document.

    Null text is treated as one empty line and returned as an empty string. Rows sharing an id count
    as one document and are all returned. Rows with a null id are not counted and never retain a
    duplicate line. Existing ``n_lines`` and ``n_dropped`` columns are overwritten. Empty input
    returns no rows.
    """
    if keep not in ("first", "last") or min_documents < 2:
        raise ValueError("keep must be 'first' or 'last', and min_documents at least 2")
    lines = materialize(_hash_long_lines(docs, min_chars), "lines")
    candidates = materialize(
        find_duplicate_candidates(lines, xxhash64("digest"), filter_bytes), "suspects"
    )
    line_doc_pairs = candidates.select("digest", "key.doc_id").distinct()
    owner_id = F.min("doc_id") if keep == "first" else F.max("doc_id")
    duplicate_lines = (
        line_doc_pairs.groupBy("digest")
        .agg(count("doc_id").alias("documents"), owner_id.alias("owner"))
        .filter(col("documents") >= min_documents)
        .select("digest", "owner")
    )
    lines_to_drop = (
        broadcast_or_salted_join(candidates, duplicate_lines, ["digest"])
        .filter(~col("key.doc_id").eqNullSafe(col("owner")))
        .groupBy("key")
        .agg(collect_set("place").alias("places"))
    )
    joined = broadcast_or_salted_join(
        pack_row(docs, key=document_key()), lines_to_drop, ["key"], "left"
    ).select(
        "row",
        _lines(col("row.text")).alias("lines"),
        coalesce("places", array().cast("array<int>")).alias("places"),
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "places")
    return unpack_row(
        joined,
        text=array_join(
            transform(retained_indices, lambda index: col("lines")[index]), "\n"
        ),
        n_lines=size("lines").cast("bigint"),
        n_dropped=size("places").cast("bigint"),
    )
