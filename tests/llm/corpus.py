"""Small test corpora. All texts, including the toxic ones, are synthetic."""

import random
from itertools import combinations, product

from tests.helpers import create_dataframe

SYLLABLES = "ba ke li mo nu ra se ti vo zu é".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = ("row", "key", "size", "place", "words", "count", "number", "a.b")
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, duplicate rows and ids, and a null id."""
    rng = random.Random("odd documents")
    duplicate_text = generate_text(rng, 30)
    texts = [
        None,
        "",
        " \t\n\x0b",
        "one",
        "Two  WORDS",
        "ÉÀ ß 😀 x\r\n",
        generate_text(rng, 250_000),
    ]
    rows = [(first_id + i, text, None, None) for i, text in enumerate(texts)]
    rows += [(first_id + 50, duplicate_text, "en", "")] * 2 + [
        (first_id + 50, generate_text(rng, 20), "de", "b")
    ]
    return rows + [(None, generate_text(rng, 25), "en", "a")]


def padded(rows: list[tuple]) -> list[tuple]:
    """Pad (id, text) or (id, text, lang, source) rows with defaults to match ``DOCUMENTS_SCHEMA``."""
    return [(*row, *("en", "a")[len(row) - 2 :], *CONFLICTING_COLUMNS) for row in rows]


def documents(spark, rows: list[tuple]):
    return create_dataframe(spark, DOCUMENTS_SCHEMA, padded(rows)).repartition(3)


def groups(items, is_linked) -> list[int]:
    """Label each item with the lowest index in its connected component under ``is_linked``."""
    component_ids = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if component_ids[i] != component_ids[j] and is_linked(items[i], items[j]):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids
