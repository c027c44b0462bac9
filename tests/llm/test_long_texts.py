"""Tests that processing long texts in chunks gives the same results with less memory."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from cardloom.llm import arrays, decontamination, quality, toxicity
from tests.llm.corpus import generate_text

# Synthetic benchmark items and toxic words.
BENCHMARK_ITEMS = [
    " ".join(f"item{n}" for n in range(24)),
    "龘龖龓龔龕龙龚",
    "three short words",
    "lone",
]
TOXIC_WORDS = ["grobnik", "dunderwit"]


def quality_terms(texts):
    return quality.compute_term_vectors(texts).tolist()


def toxic_savings(texts):
    word_lists = [word.encode() for word in TOXIC_WORDS], [b"grobe"]
    model = toxicity.ToxicityModel(
        *map(toxicity._build_dictionary, word_lists), (), 1000, 10**6
    )
    return model.savings(texts).tolist()


def leaks(texts):
    index = decontamination._build_index(
        pa.table({"item_id": range(4), "text": BENCHMARK_ITEMS}), 4
    )
    return sorted(
        decontamination._iter_matches(index, texts, decontamination.ContaminationRule())
    )


def generate_mixed_text(rng, run_length):
    words = BENCHMARK_ITEMS[0].split()
    parts = [
        " ".join(words[start : start + rng.randint(2, 12)])
        for start in rng.choices(range(20), k=9)
    ]
    parts += [
        generate_text(rng, 9),
        generate_text(rng, 3),
        "X" * run_length,
        " " * run_length,
        "İ😀",
        *BENCHMARK_ITEMS[1:],
        *TOXIC_WORDS,
    ]
    separators = [" ", " ", ",", "\n", "　", ""]
    return "".join(
        part + rng.choice(separators)
        for part in rng.choices(parts, k=rng.randrange(30))
    )


@pytest.mark.parametrize("kernel", [quality_terms, toxic_savings, leaks])
@pytest.mark.parametrize("piece", [3, 37, 400])
def test_results_are_independent_of_chunk_size(monkeypatch, kernel, piece):
    rng, run_length = random.Random(piece), 3 * piece
    texts = pa.array(
        [generate_mixed_text(rng, run_length) for _ in range(30)]
        + ["", " " * run_length, "x" * run_length]
    )[1:]
    expected = kernel(texts)
    monkeypatch.setattr(arrays, "PIECE_BYTES", piece)
    assert kernel(texts) == expected and sum(map(bool, expected)) > 10


@pytest.mark.parametrize(
    "kernel, share", [(quality_terms, 4), (toxic_savings, 0.5), (leaks, 0.5)]
)
def test_peak_memory_overhead_is_bounded_for_long_text(monkeypatch, kernel, share):
    monkeypatch.setattr(arrays, "PIECE_BYTES", 1 << 14)
    texts = pa.array(
        [
            f"{generate_text(random.Random(0), 400_000)} {BENCHMARK_ITEMS[0]} {TOXIC_WORDS[0]}"
        ]
    )
    kernel(pa.array(BENCHMARK_ITEMS))
    tracemalloc.start()
    try:
        assert kernel(texts)[0]
        assert tracemalloc.get_traced_memory()[1] < share * texts.nbytes
    finally:
        tracemalloc.stop()
