"""A toxicity classifier that compares how well two Zstandard dictionaries compress text windows.

Toxic text consists mostly of ordinary words, so dictionaries built from each class's most frequent
words would be nearly identical. Training is therefore contrastive. The toxic dictionary holds words
whose stems are far more common in toxic documents, and the ordinary dictionary holds similar words
from ordinary documents (hard negatives). The bytes saved are calibrated to a probability on
labelled rows that were not used to build the dictionaries.

Words are re-encoded before compression so that a match can only begin at the start of a word.
Otherwise, suffixes shared by toxic and harmless words would dominate the signal.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from cardloom.llm.arrays import (
    ALPHANUMERIC_BYTE_MAP,
    split_words,
    fold,
    apply_text_udf,
    mix_hash64,
    separate_long_texts,
    iter_text_chunks,
)
from cardloom.llm.tables import sample_labelled_documents, resolve_majority_labels
from cardloom.operators.joins import broadcast_or_salted_join
from cardloom.operators.ranking import top_k
from cardloom.session import get_shuffle_partitions
from cardloom.workspace import materialize

MAX_EXAMPLES = 2500
DICTIONARY_WORDS = 4000
NUM_LOOKALIKES = 100
MIN_RATIO = 25
NUM_SCORED_WINDOWS = 3
MAX_BYTES_SAVED = 60
TOXICITY_THRESHOLD = 0.3

WINDOW_BYTES = 256
_OVERLAP_BYTES = 16

_MIN_MATCH_BYTES = 6
_LETTER_CODES = bytes(np.argsort(mix_hash64(np.arange(256, dtype=np.uint64))).tolist())
_NON_ALPHANUMERIC_BYTES = bytes(b for b in range(256) if ALPHANUMERIC_BYTE_MAP[b] == 32)
_STEM_LENGTHS = range(4, 13)
# Minimum surprisal, in nats, for a stem's toxic count to be considered significant.
_SURPRISE_THRESHOLD = 10
# Zstandard stores a block raw unless compression saves enough bytes; this padding ensures it does.
_PADDING = b"\x03" * 32


def _tokenize(texts: pa.Array) -> list[list[bytes]]:
    encoded = fold(texts, pairs=True).cast(pa.large_binary()).to_pylist()
    return [text.translate(ALPHANUMERIC_BYTE_MAP).split() for text in encoded]


def _encode_words(texts: pa.Array) -> list[bytes]:
    """Encode each word as the cumulative sums of its letter codes, followed by the word's hash."""
    words = split_words(texts, ALPHANUMERIC_BYTE_MAP)
    lengths = words.ends - words.starts
    codes = np.frombuffer(
        words.data.tobytes().translate(_LETTER_CODES, _NON_ALPHANUMERIC_BYTES), np.uint8
    )
    prefix_sums = np.cumsum(codes, dtype=np.uint8)
    word_starts = np.cumsum(lengths) - lengths
    prefix_sums -= np.repeat(prefix_sums[word_starts] - codes[word_starts], lengths)
    run_lengths = np.column_stack([lengths, np.full_like(lengths, 8)]).ravel()
    is_letter = np.repeat(np.resize([True, False], len(run_lengths)), run_lengths)
    encoded = np.empty(len(is_letter), np.uint8)
    encoded[is_letter], encoded[~is_letter] = prefix_sums, words.hashes.astype(
        "<u8"
    ).view(np.uint8)
    first_word_indices = np.searchsorted(words.text, np.arange(len(texts) + 1))
    bounds = np.concatenate([[0], np.cumsum(lengths + 8)])[first_word_indices]
    return [encoded[start:end].tobytes() for start, end in pairwise(bounds)]


def _encode_text_chunks(texts: pa.Array) -> list[Iterable[bytes]]:
    """Normalize and encode each text. Long texts are processed lazily, in chunks."""
    normalize, (texts, long_texts) = partial(fold, pairs=True), separate_long_texts(
        texts
    )
    chunks: list[Iterable[bytes]] = [[text] for text in _encode_words(normalize(texts))]
    for row, text in long_texts.items():
        chunks[row] = (
            _encode_words(chunk)[0]
            for chunk in iter_text_chunks(text, ALPHANUMERIC_BYTE_MAP, normalize)
        )
    return chunks


def _iter_windows(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Yield a text's padded, overlapping windows. Chunk boundaries do not affect the result."""
    buffer, width = b"", WINDOW_BYTES + _OVERLAP_BYTES
    for chunk in chunks:
        buffer += chunk
        starts = range(0, len(buffer) - width + 1, WINDOW_BYTES)
        for start in starts:
            yield buffer[start : start + width] + _PADDING
        buffer = buffer[len(starts) * WINDOW_BYTES :]
    for start in range(0, len(buffer), WINDOW_BYTES):
        yield buffer[start:] + _PADDING


def _build_dictionary(words: list[bytes]) -> bytes:
    """Build raw dictionary content, with delimiters so that matches cannot span entries."""
    padding = b"\x02" * 16
    texts = pa.array(words, pa.binary())
    return padding + b"\x01".join(_encode_words(texts)) + padding


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    # The fast strategy with a target length disables literal compression, so only matches save bytes.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_MIN_MATCH_BYTES,
        hash_log=17,
        window_log=18,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries and a lookup table from bytes saved to toxicity probability."""

    toxic: bytes
    ordinary: bytes
    probability: tuple[float, ...] = ()
    windows_counted: int = NUM_SCORED_WINDOWS
    max_saving: int = MAX_BYTES_SAVED

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Sum the bytes saved by the toxic vs. ordinary dictionary over each text's top windows."""
        compress_toxic = _build_compressor(self.toxic).compress
        compress_ordinary = _build_compressor(self.ordinary).compress
        bytes_saved = []
        for chunks in _encode_text_chunks(texts):
            margins = (
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in _iter_windows(chunks)
            )
            # Ignore one-byte differences, which can come from offset encoding alone.
            significant_margins = (margin for margin in margins if margin > 1)
            bytes_saved.append(
                sum(heapq.nlargest(self.windows_counted, significant_margins))
            )
        return np.minimum(np.array(bytes_saved, np.int64), self.max_saving)


def _count_word_contexts(sample: DataFrame) -> DataFrame:
    """Count the distinct contexts (previous and next word) of each ``word`` in each class.

    ``toxic`` and ``ordinary`` cover the full sample; ``trial_*`` cover only the ``trial`` rows.

    Counting distinct contexts instead of occurrences prevents duplicates of a document from making
    all its words look typical of its class.
    """
    tokenized = apply_text_udf(
        lambda texts: pa.array(_tokenize(texts), pa.list_(pa.binary())),
        "array<binary>",
        col("text"),
    )
    words = col("words")
    is_toxic = col("label") == 1
    contexts = transform(
        words,
        lambda word, i: struct(
            word.alias("word"),
            xxhash64(get(words, i - 1), get(words, i + 1)).alias("neighbours"),
        ),
    )
    return (
        sample.select("label", "trial", tokenized.alias("words"))
        .select("label", "trial", inline(contexts))
        .groupBy("label", "word", "neighbours")
        .agg(bool_or("trial").alias("trial"))
        .groupBy("word")
        .agg(
            count_if(is_toxic).alias("toxic"),
            count_if(~is_toxic).alias("ordinary"),
            count_if(is_toxic & col("trial")).alias("trial_toxic"),
            count_if(~is_toxic & col("trial")).alias("trial_ordinary"),
        )
    )


def _train_dictionaries(
    context_counts: DataFrame, max_words: int, min_ratio: float, num_lookalikes: int
) -> ToxicityModel:
    toxic_count = col("toxic")
    ordinary_count = col("ordinary")
    total_toxic, total_ordinary = context_counts.agg(
        F.sum(toxic_count), F.sum(ordinary_count)
    ).first()
    if not total_toxic or not total_ordinary:
        return ToxicityModel(_build_dictionary([]), _build_dictionary([]))
    meets_min_ratio = (
        toxic_count / total_toxic >= min_ratio * ordinary_count / total_ordinary
    )
    min_toxic_count = _SURPRISE_THRESHOLD / math.log1p(total_ordinary / total_toxic)

    terminated_word = concat("word", lit(b" "))
    prefixes = array_distinct(
        array(*(substring(terminated_word, 1, n) for n in _STEM_LENGTHS))
    )
    word_stems = context_counts.withColumn("stem", explode(prefixes))
    toxic_stems = (
        word_stems.groupBy("stem")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(ordinary_count).alias("ordinary"))
        .filter(meets_min_ratio & (toxic_count >= min_toxic_count))
    )
    toxic_words = (
        word_stems.filter(meets_min_ratio)
        .join(toxic_stems, "stem", "left_semi")
        .select("word", "toxic")
    )
    toxic_words = materialize(
        toxic_words.distinct().orderBy(toxic_count.desc(), "word").limit(max_words),
        "marks",
    )

    prefix_key = substring(terminated_word, 1, _STEM_LENGTHS[0]).alias("start")
    lookalikes = context_counts.filter(~meets_min_ratio).select(
        "word", "ordinary", prefix_key
    )
    lookalikes = lookalikes.join(
        broadcast(toxic_words.select(prefix_key)), "start", "left_semi"
    )
    lookalikes = top_k(
        lookalikes, ["start"], [ordinary_count.desc(), "word"], num_lookalikes
    )
    lookalikes = lookalikes.orderBy("position", "word").limit(max_words)
    # Matches begin at the start of a word, so entries can be truncated to the window size.
    truncated_word = substring("word", 1, WINDOW_BYTES)
    word_lists = (
        [bytes(word) for (word,) in df.select(truncated_word).collect()]
        for df in (toxic_words, lookalikes)
    )
    return ToxicityModel(*(_build_dictionary(sorted(words)) for words in word_lists))


def _calibrate(
    counts: list[tuple[int, int, int]], max_saving: int
) -> tuple[float, ...]:
    """Fit isotonic regression to (saving, doc count, toxic count) and interpolate every saving."""
    pools: list[np.ndarray] = []
    for saving, doc_count, toxic_count in sorted(counts):
        pool = np.array([saving * doc_count, doc_count, toxic_count], float)
        while pools and pools[-1][2] / pools[-1][1] > pool[2] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    if not pools:
        return (0.0,) * (max_saving + 1)
    total_saving, doc_count, toxic_count = np.transpose(pools)
    curve = np.interp(
        np.arange(max_saving + 1), total_saving / doc_count, toxic_count / doc_count
    )
    return tuple(curve.tolist())


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dictionary_words: int = DICTIONARY_WORDS,
    min_ratio: float = MIN_RATIO,
    num_lookalikes: int = NUM_LOOKALIKES,
    num_scored_windows: int = NUM_SCORED_WINDOWS,
    max_saving: int = MAX_BYTES_SAVED,
) -> ToxicityModel:
    """Train on at most ``max_examples`` documents per ``label`` and calibrate on the rest.

    Words of any length are supported; scripts without spaces use character bigrams as words. A stem
    is toxic if it is at least ``min_ratio`` times as frequent in toxic text. Each dictionary holds
    at most ``dictionary_words`` words, and the ordinary one at most ``num_lookalikes`` per toxic
    prefix. A text is scored on its top ``num_scored_windows`` windows, with the bytes saved capped
    at ``max_saving``.

    Calibration uses trial dictionaries that hold out a quarter of the sample, so unseen rows are
    available even with few labels. It falls back to all rows only if the unseen rows lack a class.

    Null labels and labels with no matching document are ignored. With only one class, every text
    gets that label as its score. With no labels or empty input, every text scores 0.
    """
    sample = sample_labelled_documents(docs, labels, max_examples, per_label=True)
    in_trial = pmod(xxhash64("doc_id", lit("trial")), 4) > 0
    sample = materialize(sample.withColumn("trial", in_trial), "sample")
    repartitioned_sample = sample.repartition(get_shuffle_partitions(docs.sparkSession))
    context_counts = materialize(_count_word_contexts(repartitioned_sample), "words")

    def train_model(*count_cols: str) -> ToxicityModel:
        selected_counts = context_counts.select("word", *count_cols).toDF(
            "word", "toxic", "ordinary"
        )
        model = _train_dictionaries(
            selected_counts, dictionary_words, min_ratio, num_lookalikes
        )
        return replace(model, windows_counted=num_scored_windows, max_saving=max_saving)

    def count_labels_by_saving(
        model: ToxicityModel, labels: DataFrame
    ) -> list[tuple[int, int, int]]:
        labelled_docs = broadcast_or_salted_join(
            docs.select("doc_id", "text"), labels, ["doc_id"]
        )
        saving = apply_text_udf(
            lambda texts: pa.array(model.savings(texts)), "bigint", col("text")
        )
        by_saving = labelled_docs.select("label", saving.alias("saving")).groupBy(
            "saving"
        )
        return list(map(tuple, by_saving.agg(count("*"), F.sum("label")).collect()))

    model = train_model("toxic", "ordinary")
    majority_labels = resolve_majority_labels(labels)
    trial_doc_ids = broadcast(sample.filter("trial").select("doc_id"))
    calibration_labels = majority_labels.join(trial_doc_ids, "doc_id", "left_anti")
    counts = count_labels_by_saving(
        train_model("trial_toxic", "trial_ordinary"), calibration_labels
    )
    if not 0 < sum(row[2] for row in counts) < sum(row[1] for row in counts):
        counts = count_labels_by_saving(model, majority_labels)
    return replace(model, probability=_calibrate(counts, max_saving))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that the text is toxic. Null and empty texts get the minimum score.

    Identical texts get identical scores. Very long texts are scored in full, in one-megabyte
    chunks, so memory overhead grows only with the longest word.
    """
    probability = np.array(model.probability)
    return apply_text_udf(
        lambda texts: pa.array(probability[model.savings(texts)]), "double", text
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged and including duplicates."""
    return docs.filter(toxicity_score(model, col("text")) < threshold)
