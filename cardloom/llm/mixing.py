"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, those closest in relative
entropy to sampling every document once are ``min(cap, exp(tilt * size))``, with one tilt per source.
The tilts minimise a convex dual and are solved by Newton's method, one aggregation per iteration.

The rates are then rounded to integer copy counts. The fitted plan is a few parameters per source,
from which each row's count is computed independently, so document text is never shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    exp,
    floor,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from cardloom.llm.rows import pack_row, create_lookup_table, word_count
from cardloom.workspace import materialize

MAX_COPIES = 3
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

_TOLERANCE = 1e-4
_MAX_ITERATIONS = 60
_UNBOUNDED_TILT = 1e30
_DIGIT_BITS = 12
_TICKET_BITS = 36


@dataclass
class SourcePlan:
    """Sampling parameters for one source. Rates round up when the sampling key is below ``cut``."""

    source: str | None
    source_size: int
    target: float
    tilt: float = 0.0
    cut: int = 0


@dataclass(frozen=True)
class MixPlan:
    sources: list[SourcePlan]
    max_copies: int
    seed: int

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each row to its plan on ``source``, adding the plan's fields and index (``number``)."""
        types = pa.string(), pa.int64(), pa.float64(), pa.float64(), pa.int64()
        columns = {
            field.name: pa.array(
                [getattr(plan, field.name) for plan in self.sources], dtype
            )
            for field, dtype in zip(fields(SourcePlan), types, strict=True)
        }
        columns["planned"] = columns.pop("source")
        source_indices = pa.array(range(len(self.sources)), pa.int32())
        lookup = create_lookup_table(df.sparkSession, number=source_indices, **columns)
        return df.join(lookup, col("source").eqNullSafe(col("planned"))).drop("planned")

    def rate(self) -> Column:
        exponent = col("tilt") * col("size")
        is_capped = exponent >= math.log(self.max_copies)
        return when(is_capped, float(self.max_copies)).otherwise(exp(exponent))

    def ticket(self) -> Column:
        """Return the Pareto order sampling key used for rounding up, or null for an integer rate."""
        fraction = self.rate() - floor(self.rate())
        random_bits = shiftrightunsigned(xxhash64(lit(self.seed), "doc_id", "size"), 12)
        uniform = (random_bits + 0.5) / 2**52
        numerator = uniform * (1 - fraction)
        sampling_key = numerator / (numerator + (1 - uniform) * fraction)
        return when(fraction > 0, floor(sampling_key * (2**_TICKET_BITS - 1)))

    def copies(self) -> Column:
        round_up = coalesce(self.ticket() < col("cut"), lit(False))
        return (floor(self.rate()) + round_up.cast("int")).cast("int")


def allocate_targets(
    total: float, sizes: Sequence[int], weights: Sequence[float], max_copies: int
) -> list[float]:
    """Split ``total`` in proportion to the weights, redistributing any excess over a source's cap."""
    targets = [0.0] * len(sizes)
    remaining_weight = math.fsum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: sizes[i] / weights[i]):
        share = total * weights[i] / max(remaining_weight, weights[i])
        targets[i] = float(min(share, max_copies * sizes[i]))
        total = total - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def _solve_tilts(size_counts: DataFrame, plan: MixPlan) -> None:
    """Solve each source's tilt in place by applying Newton's method to the dual.

    The dual is separable by source, and its gradient is the expected word count minus the target.
    Steps are taken on the log of the expected count, falling back to bisection when a step would
    leave the bracketing interval.
    """
    brackets = {}
    for index, source in enumerate(plan.sources):
        if source.target <= 0:
            source.tilt = -_UNBOUNDED_TILT
        elif source.target >= plan.max_copies * source.source_size:
            source.tilt = _UNBOUNDED_TILT
        elif source.target < source.source_size:
            brackets[index] = [math.log(source.target / source.source_size) - 1, 0.0]
        else:
            brackets[index] = [0.0, math.log(plan.max_copies)]
    words = col("count") * col("size") * plan.rate()
    is_uncapped = col("tilt") * col("size") <= math.log(plan.max_copies)
    for _ in range(_MAX_ITERATIONS):
        if not brackets:
            return
        sums = plan.attach(size_counts).groupBy("number")
        sums = sums.agg(
            F.sum(words), F.sum(when(is_uncapped, words * col("size")))
        ).collect()
        for index, expected_words, curvature in (
            row for row in sums if row.number in brackets
        ):
            source = plan.sources[index]
            bracket = brackets[index]
            if abs(expected_words - source.target) <= _TOLERANCE * source.target:
                del brackets[index]
                continue
            bracket[expected_words > source.target] = source.tilt
            if expected_words and curvature:
                source.tilt += (
                    math.log(source.target / expected_words)
                    * expected_words
                    / curvature
                )
            if not bracket[0] < source.tilt < bracket[1]:
                source.tilt = sum(bracket) / 2


def _choose_cutoffs(doc_sizes: DataFrame, plan: MixPlan) -> None:
    """Set each source's sampling key cutoff so that its word count is closest to the target.

    The cutoff is a weighted quantile, computed a few bits at a time from histograms (radix
    selection), so no task has to sort or even read an entire source.
    """
    size = col("size")
    sampling_key = col("ticket")
    cutoff = col("cut")
    cumulative_window = Window.partitionBy("number").orderBy("digit")
    for shift in range(_TICKET_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        digit = least(shiftright(sampling_key - cutoff, shift), lit(2**_DIGIT_BITS))
        # Digit -1 accumulates the words from copies that are already selected.
        contributions = array(
            struct(lit(-1).alias("digit"), (plan.copies() * size).alias("words")),
            struct(
                when(sampling_key >= cutoff, digit.cast("int")).alias("digit"),
                size.alias("words"),
            ),
        )
        histogram = (
            plan.attach(doc_sizes)
            .withColumn("ticket", plan.ticket())
            .select("number", "target", inline(contributions))
            .filter(col("digit").isNotNull())
            .groupBy("number", "target", "digit")
            .agg(F.sum("words").alias("words"))
        )
        # On the last pass, include the document at the cutoff if that gives the smaller error.
        running_total = F.sum("words").over(cumulative_window) - (
            0 if shift else col("words") / 2
        )
        overshoot_digit = when(
            (col("digit") >= 0) & (running_total > col("target")), col("digit")
        )
        stop_digits = (
            histogram.select("number", overshoot_digit.alias("stop"))
            .groupBy("number")
            .min("stop")
        )
        for index, stop_digit in stop_digits.collect():
            plan.sources[index].cut += (
                2**_DIGIT_BITS if stop_digit is None else stop_digit
            ) << shift


def _size_columns() -> dict[str, Column]:
    size = word_count(col("text"))
    return {
        "doc_id": col("doc_id"),
        "source": col("source").cast("string"),
        "size": size,
    }


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and word count (``size``) for reuse in planning."""
    return materialize(pack_row(docs, **_size_columns()).drop("row"), "sizes")


def plan_mix(
    doc_sizes: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> MixPlan:
    """Build a sampling plan targeting ``total_share`` times the corpus word count.

    ``doc_sizes`` is the output of ``compute_document_sizes``. ``weights`` is either a mapping from
    source to weight (0 if missing) or a callable that receives all sources sorted by code point,
    null last. Null is treated as a regular source.

    No document is sampled more than ``max_copies`` times, and each source is within half a document
    of its target. Rows with the same id and size are rounded identically, so they count as one
    document in that bound. Documents with no words do not affect the target and are sampled once.
    The result is deterministic for a given input and ``seed``. More than ``MAX_SOURCES`` sources
    raises ``ValueError``, because one row per source is collected and broadcast.
    """
    size_counts = materialize(doc_sizes.groupBy("source", "size").count(), "lengths")
    totals = size_counts.groupBy("source").agg(F.sum(col("size") * col("count")))
    size_by_source = dict(totals.limit(MAX_SOURCES + 1).collect())
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if max_copies < 1 or any(weight < 0 for weight in source_weights):
        raise ValueError("max_copies must be at least 1, and no weight may be negative")
    source_sizes = [size_by_source[name] for name in names]
    targets = allocate_targets(
        total_share * sum(source_sizes), source_sizes, source_weights, max_copies
    )
    plan = MixPlan(
        list(map(SourcePlan, names, source_sizes, targets)), max_copies, seed
    )
    _solve_tilts(size_counts, plan)
    _choose_cutoffs(doc_sizes, plan)
    return plan


def assign_copies(doc_sizes: DataFrame, plan: MixPlan) -> DataFrame:
    """Add the ``source_size``, ``target``, ``rate`` and integer ``copies`` columns."""
    sampling_columns = plan.rate().alias("rate"), plan.copies().alias("copies")
    return plan.attach(doc_sizes).select(
        *doc_sizes.columns, "source_size", "target", *sampling_columns
    )


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample ``docs`` to the target weights, emitting each row unchanged once per planned copy.

    ``options`` are passed to ``plan_mix``. Empty input returns no rows.
    """
    plan = plan_mix(compute_document_sizes(docs), weights, **options)
    # The inline generator stops the optimiser from recomputing the word count at every reference.
    sized_docs = pack_row(docs, **_size_columns()).select(inline(array(struct("*"))))
    return assign_copies(sized_docs, plan).select(
        inline(array_repeat("row", col("copies")))
    )
