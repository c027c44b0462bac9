"""Cards sorted by numeric id, so that a range query reads a contiguous range of files.

Ids are strings, so numeric predicates on them cannot be pushed down to the scan. Predicates on
``numeric_sort_key`` can, and the key is exact at any length. Storing it alongside the id lets
Parquet min/max statistics skip data above an id cap or before a pagination cursor.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, explode, lit, sequence

from cardloom.operators import routes
from cardloom.operators.cleanse import ID_KEY_COLUMN, filter_by_id_cap, with_id_sort_key
from cardloom.operators.joins import broadcast_or_salted_join, salted_join
from cardloom.operators.ranking import range_partition_and_sort, with_global_row_number
from cardloom.sinks.editions import publish, read_published
from cardloom.workspace import materialize


def write_sorted_by_id(df: DataFrame, root: str, rows_per_file: int = 0) -> DataFrame:
    """Publish a DataFrame sorted by numeric ``id``, with the sort key used by the id cap filter."""
    return publish(
        range_partition_and_sort(with_id_sort_key(df), [ID_KEY_COLUMN, "id"]),
        root,
        rows_per_file,
    )


class CardList:
    """The current card list under ``root``. ``cards`` includes a 1-based ``position`` column."""

    def __init__(self, spark: SparkSession, root: str):
        self._rows = read_published(spark, root)
        self.cards = self._rows.drop(ID_KEY_COLUMN)

    @classmethod
    def build(
        cls, cards_df: DataFrame, root: str, rows_per_file: int = 0
    ) -> "CardList":
        numbered_df, _ = with_global_row_number(*routes.with_list_order(cards_df))
        publish(numbered_df.sortWithinPartitions("position"), root, rows_per_file)
        return cls(cards_df.sparkSession, root)

    def capped(self, cap: int | None) -> DataFrame:
        """Return the cards whose id is numeric and at most ``cap``."""
        return filter_by_id_cap(self._rows, cap).drop(ID_KEY_COLUMN)

    def page(
        self, page: int = 1, page_size: int = routes.DEFAULT_PAGE_SIZE
    ) -> DataFrame:
        """Return a page by number, reading only the files that contain it regardless of offset."""
        if page < 1 or page_size < 1:
            raise ValueError(f"no such page: {page} of size {page_size}")
        page_filter = col("position").between(
            (page - 1) * page_size + 1, page * page_size
        )
        return self.cards.filter(page_filter).orderBy("position").limit(page_size)

    def page_after(
        self, cursor: str | None = None, page_size: int = routes.DEFAULT_PAGE_SIZE
    ) -> DataFrame:
        """Return the page after ``cursor`` using ``routes.page_after``.

        The rows omit ``position``, so cursors remain valid after a rebuild.
        """
        return routes.page_after(self._rows.drop("position"), cursor, page_size)

    def following(self, ids_df: DataFrame, count: int) -> DataFrame:
        """Return the next ``count`` cards after each distinct non-null ``id``.

        In the result, ``after`` is the requested id and ``slot`` is the card's 1-based offset from
        it. An id does not have to be in the list. The requested ids are sorted together with the
        card ids to count the cards preceding each, and only the subsequent positions are fetched.
        """
        requested_df = with_id_sort_key(
            ids_df.select("id").dropna().distinct()
        ).withColumn("asked", lit(True))
        combined_df = self._rows.select(
            "id", ID_KEY_COLUMN, lit(False).alias("asked")
        ).union(requested_df)
        sort_order = [asc_nulls_last(name) for name in (ID_KEY_COLUMN, "id", "asked")]
        numbered_df, _ = with_global_row_number(
            combined_df, sort_order, keep=["id", "asked"]
        )
        cursors_df = numbered_df.filter("asked").selectExpr(
            "id AS after", "position AS place"
        )
        positions_df = with_global_row_number(cursors_df, ["place"])[0].select(
            "after",
            explode(sequence(lit(1), lit(count), lit(1))).alias("slot"),
            (col("place") - col("position")).alias("before"),
        )
        positions_df = materialize(
            positions_df.selectExpr("after", "slot", "before + slot AS position")
        )
        cards_df = broadcast_or_salted_join(
            self.cards, positions_df.select("position").distinct(), ["position"]
        )
        return salted_join(positions_df, cards_df, ["position"]).select(
            "after", "slot", *self.cards.columns
        )
