"""Token counting and truncation to a token budget, using a table of per-prefix token counts.

A prefix can tokenize differently on its own than within the full text, so the truncation point for
a budget cannot be derived from the full text's tokens. The prefix table is computed once. All later
queries are lookups that run in the JVM and need no tokenizer.
"""

from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count_if,
    get,
    inline,
    least,
    left,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from cardloom.llm.arrays import apply_text_udf
from cardloom.llm.prefix_counts import PrefixCounter
from cardloom.llm.rows import pack_row, unpack_row

DEFAULT_MODEL = "piece_bpe_32k.model"
TABLE = "prefix_tokens"

_LIMITS_PER_PASS = 16


def with_prefix_table(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``prefix_tokens``, where entry n is the token count of the text's first n code points.

    Each count matches SentencePiece on that prefix alone, without BOS or EOS tokens. The model is
    read on the driver and serialized with the tasks; see ``PrefixCounter`` for supported models.

    A null or empty text gets the table ``[0]``, and invalid UTF-8 is treated as U+FFFD. Very long
    texts are counted in full, in linear time even without spaces, and the table takes four bytes
    per character. An existing ``prefix_tokens`` column is replaced. No shuffle is needed: null ids
    and duplicate rows are preserved, and empty input returns no rows.
    """
    model_bytes = Path(model_path).read_bytes()
    counter_cache = []
    PrefixCounter(model_bytes)

    def compute_prefix_tables(texts: pa.Array) -> pa.Array:
        if not counter_cache:
            counter_cache.append(PrefixCounter(model_bytes))
        return counter_cache[0].tables(texts)

    return unpack_row(
        pack_row(
            docs, table=apply_text_udf(compute_prefix_tables, "array<int>", col("text"))
        ),
        **{TABLE: col("table")},
    )


def write_prefix_tables(docs: DataFrame, model_path: str, output_dir: str) -> DataFrame:
    """Write the result of ``with_prefix_table`` to a new directory and read it back.

    Parquet v2 delta-encodes consecutive counts, so each takes only a few bits.
    """
    counted_docs = with_prefix_table(docs, model_path)
    options = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
    counted_docs.write.options(**options).parquet(output_dir)
    return docs.sparkSession.read.schema(counted_docs.schema).parquet(output_dir)


def token_count(prefix_table: Column, num_chars: Column | int | None = None) -> Column:
    """Return the token count of the full text, or of its first ``num_chars`` code points."""
    text_length = size(prefix_table) - 1
    return get(
        prefix_table,
        text_length if num_chars is None else least(text_length, lit(num_chars)),
    ).cast("bigint")


def fitting_chars(prefix_table: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within ``budget`` tokens, or 0.

    Adding a character can lower the token count, so this finds the last entry within the budget,
    which may come after the first entry that exceeds it.
    """
    valid_lengths = transform(
        prefix_table, lambda count, length: when(count <= budget, length).otherwise(0)
    )
    return when(token_count(prefix_table) <= budget, size(prefix_table) - 1).otherwise(
        array_max(valid_lengths)
    )


def truncate_to_budget(counted_docs: DataFrame, budget: int) -> DataFrame:
    """Truncate each ``text`` and its table to the longest prefix that fits. Nulls are preserved."""
    packed_rows = pack_row(counted_docs, chars=fitting_chars(col(TABLE), budget))
    num_chars = col("chars")
    text = make_valid_utf8("row.text")
    prefix_table = col("row")[TABLE]
    return unpack_row(
        packed_rows,
        text=left(text, num_chars),
        **{TABLE: F.slice(prefix_table, 1, num_chars + 1)},
    )


def budget_report(counted_docs: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Report the effect of truncating the corpus to each budget, in one pass over the tables.

    Each ``budget`` row has the number of ``documents``, the number ``truncated``, and the totals
    of ``tokens`` and ``chars`` before and after truncation. Empty input returns no rows.
    """
    prefix_table = col(TABLE)
    truncated_lengths = array(
        *(fitting_chars(prefix_table, budget) for budget in budgets)
    )
    budget_stats = zip_with(
        lit(list(budgets)),
        truncated_lengths,
        lambda budget, length: struct(
            budget.alias("budget"),
            length.alias("cut"),
            token_count(prefix_table, length).alias("left"),
        ),
    )
    size_cols = token_count(prefix_table).alias("tokens"), (
        size(prefix_table) - 1
    ).alias("chars")
    return (
        counted_docs.select(*size_cols, inline(array_distinct(budget_stats)))
        .groupBy("budget")
        .agg(
            F.count("*").alias("documents"),
            count_if(col("cut") < col("chars")).alias("truncated"),
            F.sum("tokens").alias("tokens"),
            F.sum("left").alias("tokens_kept"),
            F.sum("chars").alias("chars"),
            F.sum("cut").alias("chars_kept"),
        )
    )


def find_max_budget(counted_docs: DataFrame, max_total_tokens: int) -> int:
    """Find the largest ``truncate_to_budget`` budget that retains at most ``max_total_tokens``.

    Returns the largest per-document token count if no truncation is needed, and 0 for empty input.
    Retained tokens never decrease as the budget grows, so each pass over the tables narrows the
    search range by a factor of 16. Text lengths alone are not enough, because a multi-token
    character can leave a truncated text under its budget.
    """
    if max_total_tokens < 0:
        raise ValueError("no corpus has fewer than 0 tokens")
    low = 0
    high = counted_docs.agg(F.max(token_count(col(TABLE)))).first()[0] or 0
    while low < high:
        candidate_budgets = range(
            high, low, -((high - low - 1) // _LIMITS_PER_PASS + 1)
        )
        for row in budget_report(counted_docs, candidate_budgets).collect():
            if row.tokens_kept <= max_total_tokens:
                low = max(low, row.budget)
            else:
                high = min(high, row.budget - 1)
    return low
