"""Substring search backed by an inverted n-gram index.

Each distinct name and artist gets a sequential ID and is indexed by its n-grams: the trigrams of
its lowercased text, or the whole text if it is shorter. A value that contains a term appears in the
posting list of each of the term's n-grams. A search therefore intersects the shortest of those
lists, verifies the few remaining candidates, and fetches their cards. Posting lists are split into
blocks of consecutive IDs, which bounds the row size and lets blocks be intersected independently.

The number of distinct trigrams is limited, so their posting lists grow with the catalog, and
searching a whole query log would cost the catalog size times the log size. Values are therefore
also indexed by long n-grams: the eight characters at each offset, or the remaining suffix. A term
of at least that length intersects these much shorter lists, and a shorter term unions the lists it
is a prefix of. Most long terms have an n-gram so selective that only its list is worth reading.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cardloom.functions.numbers import floor_divide
from cardloom.functions.text import contains_ignoring_case
from cardloom.operators.joins import (
    fits_broadcast,
    grid_join,
    with_bloom_filter_flag,
    apply_bloom_filter,
    broadcast_or_salted_join,
    salted_join,
    split_hot_keys,
)
from cardloom.operators.ranking import (
    range_partition_and_sort,
    top_k,
    with_global_row_number,
)
from cardloom.sinks.editions import get_current_version_dir, allocate_version_dir, store
from cardloom.workspace import materialize

GRAM_LENGTH = 3
LONG_GRAM_LENGTH = 8
BLOCK_VALUES = 4096
# Beyond the shortest few, reading another posting list costs more than the verification it saves.
POSTING_LISTS_PER_TERM = 3
# The same applies to a list more than this many times as long as the shortest.
LENGTH_RATIO = 4
# Verifying this many candidates is cheaper than looking for a shorter posting list.
FEW_VALUES_THRESHOLD = 4

_MAX_SCAN_RANGES = 64
_VALUES_PER_RANGE = 512
_LIST = ["field", "gram"]
_NEEDLE = ["field", "needle"]


def _extract_ngrams(lowered: Column, min_length: int, max_length: int) -> Column:
    """Return the longest n-gram within the length bounds at each offset, deduplicated."""
    pattern = f"(?s)(?=(.{{{min_length},{max_length}}}))."
    return array_distinct(regexp_extract_all(lowered, lit(pattern), 1))


def grams(lowered: Column) -> Column:
    """Return the distinct trigrams of a lowercased text, or the whole text if it is shorter."""
    is_short = F.length(lowered) < GRAM_LENGTH
    return when(is_short, array(lowered)).otherwise(
        _extract_ngrams(lowered, GRAM_LENGTH, GRAM_LENGTH)
    )


def long_grams(lowered: Column) -> Column:
    """Return the distinct long n-grams of a lowercased text, except suffixes that fit a trigram."""
    return _extract_ngrams(lowered, GRAM_LENGTH + 1, LONG_GRAM_LENGTH)


def _gram_substrings(gram: Column) -> Column:
    """Return every distinct substring of a trigram, including the trigram itself."""
    spans = [
        (pos, length)
        for length in range(GRAM_LENGTH)
        for pos in range(1, GRAM_LENGTH + 1)
    ]
    return array_distinct(
        array(gram, *(F.substring(gram, pos, length) for pos, length in spans))
    )


def _openings(long_gram: Column) -> Column:
    """Return the prefixes of a long n-gram with lengths strictly between the two n-gram sizes."""
    lengths = range(GRAM_LENGTH + 1, LONG_GRAM_LENGTH)
    return array_distinct(
        array(*(F.substring(long_gram, 1, length) for length in lengths))
    )


class SubstringIndex:
    """The current index version under ``root``: six tables, each sorted by its leading columns.

    ``values`` holds ``value_id``, ``field``, ``value`` and the card count ``cards``. ``lists``
    holds the ``ids`` per ``field``, ``gram`` and ``block``, and ``lengths`` holds their count over
    all blocks as ``gram_values``. ``long_lists`` and ``long_lengths`` are the equivalents for long
    n-grams. ``cards`` stores each ``card`` under the ``value_id`` of each of its values.
    """

    def __init__(self, spark: SparkSession, root: str):
        version_dir = get_current_version_dir(spark, root, "cards")
        (
            self.values,
            self.lists,
            self.lengths,
            self.long_lists,
            self.long_lengths,
            self.cards,
        ) = (
            spark.read.parquet(f"{version_dir}/{table_name}")
            for table_name in (
                "values",
                "lists",
                "lengths",
                "long_lists",
                "long_lengths",
                "cards",
            )
        )

    @classmethod
    def build(
        cls,
        cards: DataFrame,
        root: str,
        fields: Sequence[str] = ("name", "artist"),
        block_values: int = BLOCK_VALUES,
        rows_per_file: int = 0,
    ) -> "SubstringIndex":
        """Index the given text columns, storing all card columns so that searches can return them."""
        version_dir = allocate_version_dir(cards.sparkSession, root)
        value_id = col("value_id")

        def write_sorted(df: DataFrame, table_name: str, *sort_cols: str) -> DataFrame:
            return store(
                range_partition_and_sort(df, sort_cols),
                f"{version_dir}/{table_name}",
                rows_per_file,
            )

        entries = cards.select(struct("*").alias("card"), *fields)
        entries = entries.unpivot("card", list(fields), "field", "value").filter(
            "value IS NOT NULL"
        )
        counts = materialize(
            entries.groupBy("field", "value").agg(count("*").alias("cards"))
        )
        numbered, _ = with_global_row_number(counts, ["field", "value"])
        values = write_sorted(
            numbered.withColumnRenamed("position", "value_id"), "values", "value_id"
        )
        ids = sort_array(collect_list(value_id)).alias("ids")
        size = count("*").alias("size")
        for prefix, tokenize in (("", grams), ("long_", long_grams)):
            lists = (
                values.withColumn("gram", explode(tokenize(lower("value"))))
                .groupBy(*_LIST, floor_divide(value_id, block_values).alias("block"))
                .agg(ids, size)
            )
            lists = write_sorted(lists, f"{prefix}lists", *_LIST, "block")
            lengths = lists.groupBy(*_LIST).agg(F.sum("size").alias("gram_values"))
            write_sorted(lengths, f"{prefix}lengths", *_LIST)
        indexed_cards = broadcast_or_salted_join(
            entries, values.drop("cards"), ["field", "value"]
        )
        write_sorted(indexed_cards.select(value_id, "card"), "cards", "value_id")
        return cls(cards.sparkSession, root)

    def entries(self) -> DataFrame:
        """Explode the postings into ``field``, ``gram``, ``value``, ``cards``, ``gram_values``."""
        lists = salted_join(self.lists, self.lengths, _LIST)
        postings = lists.select(*_LIST, "gram_values", explode("ids").alias("value_id"))
        joined = broadcast_or_salted_join(
            postings, self.values.drop("field"), ["value_id"]
        )
        return joined.select(*_LIST, "value", "cards", "gram_values")

    def candidates(self, field: str, term: str) -> DataFrame:
        """Return the ``ids`` of the values that may contain the term, per ``block``.

        A term of three or more characters reads only its shortest posting lists. A shorter term
        reads the lists of all trigrams that contain it.
        """
        lowered = lower(lit(term))
        gram = col("gram")
        in_field = col("field") == field
        term_grams = (
            self.lists.sparkSession.sql("VALUES (0)").select(grams(lowered)).first()[0]
        )
        if len(term_grams[0]) < GRAM_LENGTH:
            postings = self.lists.filter(in_field & gram.contains(lowered))
            postings = postings.select("block", explode("ids").alias("id"))
            return postings.groupBy("block").agg(collect_set("id").alias("ids"))
        gram_counts = (
            self.lengths.filter(in_field & gram.isin(term_grams))
            .select("gram_values", gram)
            .collect()
        )
        # If any n-gram is missing from the index, nothing can match and no list needs to be read.
        selected = [
            row.gram
            for row in sorted(gram_counts)[:POSTING_LISTS_PER_TERM]
            if len(gram_counts) == len(term_grams)
        ]
        lists = self.lists.filter(in_field & gram.isin(selected)).withColumn(
            "chosen", lit(len(selected))
        )
        return _intersect_postings(lists)

    def matching_values(self, field: str, term: str) -> DataFrame:
        """Return the rows of ``values`` that contain the literal term, ignoring case."""
        ids = self.candidates(field, term).select(explode("ids").alias("value_id"))
        return _fetch_by_value_ids(self.values, ids).filter(
            contains_ignoring_case(col("value"), lit(term))
        )

    def search(self, field: str, term: str) -> DataFrame:
        """Return the cards whose field contains the term, including duplicates."""
        return _fetch_by_value_ids(
            self.cards, self.matching_values(field, term)
        ).select("card.*")

    def suggest(self, field: str, term: str, k: int) -> DataFrame:
        """Return the first ``k`` values that contain the term, with their card count ``cards``.

        No cards are read, so the cost does not depend on how often a value was reprinted.
        """
        return (
            self.matching_values(field, term)
            .orderBy("value")
            .limit(k)
            .select("value", "cards")
        )

    def search_all(self, terms: DataFrame) -> DataFrame:
        """Return the ``search`` results for each distinct ``field`` and ``term``."""
        queries = _normalize_terms(terms)
        hits = grid_join(self._values_containing(queries), queries, _NEEDLE)
        hits = materialize(
            hits.select(struct("field", "term").alias("request"), "ids"), "hits"
        )
        return _join_cards(hits, self.cards).select("request.*", "card.*")

    def search_combined(self, requests: DataFrame) -> DataFrame:
        """Return each distinct request, as ``terms``, with every ``card`` matching all its terms.

        A request has one column per searched field. Null terms are ignored, and a request with no
        terms matches nothing. The index gives each term's card count without reading any cards, so
        only the cards of the most selective term are fetched, then filtered by the other terms.
        """
        fields = requests.columns
        terms = col("terms")
        card = col("card")
        queries = (
            requests.distinct()
            .select(
                struct("*").alias("terms"),
                *(lower(name).alias(name) for name in fields),
            )
            .unpivot("terms", fields, *_NEEDLE)
        )
        queries = materialize(queries.filter("needle IS NOT NULL"), "terms")
        matches = _joined(self._rarest_values(queries), self.cards, ["value_id"])
        for name in fields:
            term = terms[name]
            matches = matches.filter(
                term.isNull() | contains_ignoring_case(card[name], term)
            )
        return matches.select(terms, card)

    def suggest_all(self, terms: DataFrame, k: int) -> DataFrame:
        """Return ``suggest`` results per distinct ``field`` and ``term``, ranked by ``position``.

        ``matches`` is the total number of values that contain the term.
        """
        queries = _normalize_terms(terms)
        hits = self._values_containing(queries)
        match_counts = hits.groupBy(*_NEEDLE).agg(F.sum(F.size("ids")).alias("matches"))
        # IDs follow the sort order of the values, so rank by ID before fetching the text.
        lowest_ids = explode(F.slice(sort_array("ids"), 1, k)).alias("value_id")
        top_hits = top_k(
            hits.select(*_NEEDLE, lowest_ids), _NEEDLE, ["value_id"], k
        ).join(match_counts, _NEEDLE)
        top_hits = _joined(top_hits, queries, _NEEDLE)
        suggestions = _joined(top_hits, self.values.drop("field"), ["value_id"])
        return suggestions.select(
            "field", "term", "position", "value", "cards", "matches"
        )

    def _rarest_values(self, queries: DataFrame) -> DataFrame:
        """Return each request's ``terms`` with the ``value_id``s of its term with fewest cards."""
        hits = self._values_containing(queries).select(
            *_NEEDLE, explode("ids").alias("value_id")
        )
        hits = _joined(hits, self.values.select("value_id", "cards"), ["value_id"])
        hits = materialize(hits, "hits")
        card_counts = hits.groupBy(*_NEEDLE).agg(F.sum("cards").alias("cards"))
        order_by = [asc_nulls_first("cards"), "field"]
        rarest = top_k(
            salted_join(queries, card_counts, _NEEDLE, "left"), ["terms"], order_by, 1
        )
        return _joined(rarest.select("terms", *_NEEDLE), hits, _NEEDLE).select(
            "terms", "value_id"
        )

    def _values_containing(self, queries: DataFrame) -> DataFrame:
        """Return each distinct ``field`` and ``needle`` with the ``ids`` of the matching values.

        A needle may span several rows; each matching value appears in exactly one of them.
        """
        needles = queries.select(*_NEEDLE).distinct()
        length = F.length("needle")
        shortest = self._shortest_lists(needles.filter(length >= LONG_GRAM_LENGTH))
        intersected = _intersect_postings(
            _joined(shortest, self.long_lists, _LIST), *_NEEDLE
        )
        candidates = intersected.select(*_NEEDLE, explode("ids").alias("value_id"))
        verified = _joined(candidates, self.values.drop("field"), ["value_id"])
        verified = verified.filter(lower("value").contains(col("needle")))
        # The lists for short and medium needles have no false positives, so skip verification.
        short_grams = self._lists_containing(needles.filter(length <= GRAM_LENGTH))
        medium_needles = needles.filter(
            length.between(GRAM_LENGTH + 1, LONG_GRAM_LENGTH - 1)
        )
        lists = _joined(short_grams, self.lists, _LIST).select(*_NEEDLE, "block", "ids")
        lists = lists.unionByName(self._lists_opening_with(medium_needles))
        ids = array_distinct(flatten(collect_list("ids"))).alias("ids")
        merged = lists.groupBy(*_NEEDLE, "block").agg(ids).drop("block")
        return materialize(
            merged.union(verified.select(*_NEEDLE, array("value_id"))), "hits"
        )

    def _shortest_lists(self, needles: DataFrame) -> DataFrame:
        """Select the long n-grams to look up for each needle, with their count as ``chosen``.

        One rare n-gram is enough, and a Bloom filter of the common n-grams finds it without
        shuffling the needle once per offset. List lengths are joined only for needles with none.
        """
        needle_grams = _extract_ngrams(
            col("needle"), LONG_GRAM_LENGTH, LONG_GRAM_LENGTH
        )
        offset = col("place")
        common_grams = self.long_lengths.filter(
            col("gram_values") > FEW_VALUES_THRESHOLD
        )
        exploded = needles.select(
            *_NEEDLE, posexplode(needle_grams).alias("place", "gram")
        )
        # Pick by hash: the first rare n-gram overlaps common ones, so its list tends to be longer.
        rare_offset = min_by(offset, when(~col("is_common"), xxhash64("gram"))).alias(
            "place"
        )
        offsets = (
            with_bloom_filter_flag(exploded, common_grams, _LIST, "is_common")
            .groupBy(*_NEEDLE)
            .agg(rare_offset)
        )
        offsets = materialize(offsets, "places")
        rare_grams = offsets.filter(offset.isNotNull()).select(
            *_NEEDLE, lit(1), get(needle_grams, offset)
        )
        fallback_grams = offsets.filter(offset.isNull()).select(
            *_NEEDLE, explode(needle_grams).alias("gram")
        )
        with_lengths = salted_join(fallback_grams, common_grams, _LIST, "left")
        list_length = coalesce("gram_values", lit(1))
        needle_window = Window.partitionBy(*_NEEDLE)
        return (
            top_k(with_lengths, _NEEDLE, [list_length, "gram"], POSTING_LISTS_PER_TERM)
            .withColumn("least", F.min(list_length).over(needle_window))
            .filter(list_length <= LENGTH_RATIO * col("least"))
            .select(*_NEEDLE, count("*").over(needle_window).alias("chosen"), "gram")
            .union(rare_grams)
        )

    def _lists_opening_with(self, needles: DataFrame) -> DataFrame:
        """Join each needle to the ``block`` and ``ids`` of the long n-grams it is a prefix of."""
        prefix = explode(_openings(col("gram"))).alias("needle")
        lists = self.long_lists.select("field", prefix, "block", "ids")
        return _joined(needles, lists, _NEEDLE)

    def _lists_containing(self, needles: DataFrame) -> DataFrame:
        """Join each short needle to the trigrams that contain it."""
        substring = explode(_gram_substrings(col("gram"))).alias("needle")
        return _joined(needles, self.lengths.select(*_LIST, substring), _NEEDLE)


def _normalize_terms(terms: DataFrame) -> DataFrame:
    """Return the distinct non-null ``field`` and ``term`` pairs, with the lowercased ``needle``."""
    queries = terms.select("field", "term").dropna().distinct()
    return materialize(queries.withColumn("needle", lower("term")), "terms")


def _intersect_postings(lists: DataFrame, *by: str) -> DataFrame:
    """Intersect the ``ids`` in each ``block`` that is present in all ``chosen`` posting lists."""
    return (
        lists.groupBy(*by, "chosen", "block")
        .agg(collect_list("ids").alias("all"))
        .filter(F.size("all") == col("chosen"))
        .select(
            *by, "block", F.reduce("all", col("all")[0], array_intersect).alias("ids")
        )
    )


def _joined(requests: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join requests to a table, broadcasting the requests if they are small enough.

    Otherwise use a grid join, since either side may have hot keys. A Bloom filter drops unmatched
    table rows before the shuffle.
    """
    requests = materialize(requests, "requests")
    if fits_broadcast(requests):
        return table.join(broadcast(requests), list(on))
    return grid_join(apply_bloom_filter(table, requests, on), requests, on)


def _join_cards(hits: DataFrame, cards: DataFrame) -> DataFrame:
    """Join each ``request`` to every ``card`` stored under one of its ``ids``.

    Matches can far outnumber both the requests and the cards. Unless they fit in a broadcast, the
    ID arrays are exploded only after being co-partitioned with the cards of the same ID range.
    """
    pairs = hits.select("request", explode("ids").alias("value_id"))
    if fits_broadcast(pairs):
        return cards.join(broadcast(pairs), "value_id").select("request", "card")

    def get_range_id(value_id: Column) -> Column:
        return floor_divide(value_id, _VALUES_PER_RANGE)

    range_ids = explode(array_distinct(transform("ids", get_range_id)))
    ids_in_range = F.filter(
        "ids", lambda value_id: get_range_id(value_id) == col("stretch")
    )
    hits = hits.withColumn("stretch", range_ids).withColumn("ids", ids_in_range)
    cards = cards.withColumn("stretch", get_range_id(col("value_id")))
    # An ID range may be skewed on either side, so salt both sides to split it into a grid.
    salted_sides = split_hot_keys(cards, hits, ["stretch"])
    cards, hits = (side.withColumnRenamed("_salt", "part") for side in salted_sides)
    hits, cards = split_hot_keys(hits, cards, ["stretch", "part"])
    partition_cols = ["stretch", "part", "_salt"]
    requests = collect_list("request").over(
        Window.partitionBy(*partition_cols, "value_id")
    )
    return (
        cards.unionByName(hits, allowMissingColumns=True)
        .repartition(*partition_cols)
        .withColumn("value_id", explode(coalesce("ids", array("value_id"))))
        .select("card", requests.alias("requests"))
        .filter(col("card").isNotNull())
        .select(explode("requests").alias("request"), "card")
    )


def _fetch_by_value_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows with these ``value_id``s, using a few range predicates to prune the scan."""
    value_id = col("value_id")
    ids = materialize(ids.select(value_id), "ids")
    min_id, max_id = ids.agg(F.min(value_id), F.max(value_id)).first()
    if min_id is None:
        return table.limit(0)
    range_id = floor_divide(
        value_id - min_id, (max_id - min_id) // _MAX_SCAN_RANGES + 1
    )
    ranges = ids.groupBy(range_id).agg(F.min(value_id), F.max(value_id)).collect()
    pruned = table.filter(
        reduce(or_, (value_id.between(first, last) for _, first, last in ranges))
    )
    return broadcast_or_salted_join(pruned, ids, ["value_id"], "left_semi")
