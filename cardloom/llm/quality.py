"""Document quality classifier using k-nearest neighbours in a latent semantic (LSA) space.

Each text is encoded as a TF-IDF vector of hashed word, word shape and repetition features. A
truncated SVD of the labelled examples defines the latent space. The examples are broadcast, and
each task scores blocks of its documents against all of them by matrix multiplication.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cardloom.llm.arrays import (
    WordBatch,
    split_words,
    apply_text_udf,
    mix_hash64,
    separate_long_texts,
    iter_text_chunks,
)
from cardloom.llm.tables import sample_labelled_documents

MAX_EXAMPLES = 6000
DIMENSIONS = 48
NEIGHBOURS = 15

_NUM_WORD_TERMS = 256
_NUM_SHAPE_TERMS = 768
_NUM_TERMS = _NUM_WORD_TERMS + _NUM_SHAPE_TERMS
# Down-weight word features, which are a weaker quality signal than word shape features.
_WORD_WEIGHT = 0.1
_BLOCK_ROWS = 256

_LOWERCASE_BYTE_MAP = bytes(32 if 9 <= b <= 13 else b for b in range(256)).lower()
_BYTE_CLASS_PREDICATES = (
    bytes.islower,
    bytes.isupper,
    bytes.isdigit,
    b".,;:?'\"()-".count,
)


def _build_byte_class_table() -> np.ndarray:
    """Map bytes to class bit flags. Non-ASCII bytes count as letters, unmatched ones as symbols."""
    class_flags = np.zeros(256, np.uint8)
    for value in range(33, 127):
        matches = (
            n
            for n, predicate in enumerate(_BYTE_CLASS_PREDICATES)
            if predicate(bytes([value]))
        )
        class_flags[value] = 1 << next(matches, len(_BYTE_CLASS_PREDICATES))
    class_flags[128:] = 1
    return class_flags


_BYTE_CLASS_TABLE = _build_byte_class_table()


class _ChunkState:
    """State carried across a text's chunks: the last word's hash and shape and all bigrams seen."""

    def __init__(self):
        self.word = self.shape = np.uint64(0)
        self._pairs = np.zeros(0, np.uint64)

    def first_uses(self, pairs: np.ndarray) -> np.ndarray:
        """Record the bigram hashes and return the index of each new bigram's first occurrence."""
        pairs, indices = np.unique(pairs, return_index=True)
        if len(self._pairs):
            insert_pos = np.searchsorted(self._pairs, pairs)
            is_new = self._pairs.take(insert_pos, mode="clip") != pairs
            pairs = np.insert(self._pairs, insert_pos[is_new], pairs[is_new])
            indices = indices[is_new]
        self._pairs = pairs
        return indices


def _lag_values(values: np.ndarray, words: WordBatch, default: np.uint64) -> np.ndarray:
    """Return the previous word's value for each word, or ``default`` at the start of a text."""
    return np.where(np.diff(words.text, prepend=-1) == 0, np.roll(values, 1), default)


def _word_shape_terms(words: WordBatch, state: _ChunkState) -> list[np.ndarray]:
    """Hash each word's shape with three features: previous shape, length and repetition type."""
    shape = np.bitwise_or.reduceat(_BYTE_CLASS_TABLE[words.data], words.starts).astype(
        np.uint64
    )
    prev_hashes = _lag_values(words.hashes, words, state.word)
    bigrams = mix_hash64(
        mix_hash64(prev_hashes + words.text.astype(np.uint64)) + words.hashes
    )
    repeat_type = np.ones(len(bigrams), np.uint64)
    repeat_type[state.first_uses(bigrams)] = 0
    repeat_type[prev_hashes == words.hashes] = 2
    log_length = np.log2(words.ends - words.starts).astype(np.uint64)
    features = _lag_values(shape, words, state.shape), log_length, repeat_type
    state.word, state.shape = words.hashes[-1], shape[-1]
    return [
        mix_hash64((feature << 8 | shape) << 2 | i)
        for i, feature in enumerate(features)
    ]


def _count_terms(texts: pa.Array, state: _ChunkState) -> np.ndarray:
    words = split_words(texts, _LOWERCASE_BYTE_MAP)
    counts = np.zeros(len(texts) * _NUM_TERMS)
    if len(words.text):
        shape_terms = (
            _NUM_WORD_TERMS + hashes % _NUM_SHAPE_TERMS
            for hashes in _word_shape_terms(words, state)
        )
        for terms in (words.hashes % _NUM_WORD_TERMS, *shape_terms):
            flat_indices = words.text * _NUM_TERMS + terms.astype(np.int64)
            counts += np.bincount(flat_indices, minlength=len(counts))
    return counts.reshape(-1, _NUM_TERMS)


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return the square root of each hashed term's count, with one row per text."""
    texts, long_texts = separate_long_texts(texts)
    counts = _count_terms(texts, _ChunkState())
    for row, text in long_texts.items():
        state = _ChunkState()
        counts[row] = sum(
            _count_terms(chunk, state)[0]
            for chunk in iter_text_chunks(text, _LOWERCASE_BYTE_MAP)
        )
    return np.sqrt(counts).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model: the LSA projection matrix and the examples' unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the similarity-weighted fraction of each text's nearest neighbours labelled 1."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = _l2_normalize(compute_term_vectors(texts) @ self.projection)
        k = min(self.neighbours, len(self.labels))
        scores = []
        first_seen = {}
        keys = (example.tobytes() for example in self.examples)
        canonical_idx = np.array(
            [first_seen.setdefault(key, i) for i, key in enumerate(keys)]
        )
        duplicate_idx = np.flatnonzero(canonical_idx != np.arange(len(canonical_idx)))
        for start in range(0, len(vectors), _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.examples.T
            # The matrix product may round duplicate examples differently and break their tie.
            similarities[:, duplicate_idx] = similarities[
                :, canonical_idx[duplicate_idx]
            ]
            kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
            weights = similarities * (similarities >= np.maximum(kth_similarity, 0))
            positive = weights @ self.labels
            total = weights.sum(axis=1)
            scores.append(
                np.where(
                    total > 0, positive / np.maximum(total, 1e-12), self.labels.mean()
                )
            )
        return np.concatenate(scores).astype(float).round(5).clip(0, 1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents with a ``label`` of 0 or 1.

    This limit bounds the data collected to the driver (4 KB per example) and broadcast (4 bytes per
    example per dimension). Null labels and labels with no matching document are ignored. Examples
    are deduplicated by id, and empty input produces a model with no examples.
    """
    terms = apply_text_udf(
        lambda texts: pa.array(
            [row.tobytes() for row in compute_term_vectors(texts)], pa.binary()
        ),
        "binary",
        col("text"),
    )
    sample = sample_labelled_documents(docs, labels, max_examples)
    sample = (
        sample.select("doc_id", "label", terms.alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float32).reshape(
        -1, _NUM_TERMS
    )

    idf_weights = 1 + np.log(
        (1 + len(vectors)) / (1 + np.count_nonzero(vectors, axis=0))
    )
    idf_weights[:_NUM_WORD_TERMS] *= _WORD_WEIGHT
    tfidf = _l2_normalize(vectors * idf_weights.astype(np.float32))
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    components = eigenvectors[:, -dimensions:][:, eigenvalues[-dimensions:] > 1e-4]
    projection = (idf_weights[:, None] * components).astype(np.float32)
    sample_labels = np.array(sample["label"].to_pylist(), np.float32)
    return QualityModel(
        projection, _l2_normalize(vectors @ projection), sample_labels, neighbours
    )


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Score the full text from 0 to 1 by its similarity to the examples labelled 1.

    All examples tied with the k-th neighbour vote. Null texts, texts with no words and texts with
    no similar example get the fraction of positive examples; a model with no examples returns 0.5.
    Duplicate rows get the same score. Very long texts are scored in full, in 1 MB chunks, and also
    need 17 bytes per distinct bigram plus a few copies of their longest word.
    """
    broadcast_model = spark.sparkContext.broadcast(vars(model))
    return apply_text_udf(
        lambda texts: pa.array(QualityModel(**broadcast_model.value).vote(texts)),
        "double",
        text,
    )
