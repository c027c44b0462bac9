"""Tests for line deduplication, decontamination and HTML extraction."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import Broadcast
from pyspark.sql.functions import xxhash64

from cardloom.llm import arrays, decontamination
from cardloom.llm.bloom import find_duplicate_candidates
from cardloom.llm.decontamination import drop_contaminated, find_contamination
from cardloom.llm.html_text import extract_pages, extract_main_text
from cardloom.llm.line_dedup import dedup_lines
from cardloom.llm.tiling import compute_tile_lengths
from tests.helpers import assert_rows_equal, create_dataframe
from tests.llm.corpus import documents, edge_case_documents, padded, generate_text


def reference_line_dedup(rows, choose):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    owner_by_line = {
        k: choose(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 40 and len(ids) >= 5
    }
    for doc_id, text, *rest in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), *rest, len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize(
    "keep, choose, filter_bytes", [("first", min, 1 << 20), ("last", max, 8)]
)
def test_duplicate_lines_are_kept_in_one_document(spark, keep, choose, filter_bytes):
    rng = random.Random(0)
    shared_lines = ["a" * 40, "é" * 39, "é" * 40, "É" * 40, "the Same " * 6]
    transforms = [
        str,
        lambda line: f" \x0b{line}\r",
        lambda line: line.replace("a", "A"),
    ]
    lines = [
        rng.choice(transforms)(rng.choice([*shared_lines, generate_text(rng, 12), ""]))
        for _ in range(200)
    ]
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    rows += [
        (100 + n, "in four documents only, however often " * 2)
        for n in [0, 1, 2, 3, 3, 3]
    ]
    rows += [(None, shared_lines[0]), rows[3], rows[-1], *edge_case_documents()]
    result = dedup_lines(documents(spark, rows), keep=keep, filter_bytes=filter_bytes)
    assert_rows_equal(result, reference_line_dedup(padded(rows), choose))


def test_existing_line_count_columns_are_overwritten(spark):
    schema = "doc_id bigint, text string, n_lines string, n_dropped int"
    docs = create_dataframe(spark, schema, [(1, "a", "x", 9)])
    assert_rows_equal(dedup_lines(docs), [(1, "a", 1, 0)])


def test_bloom_filters_find_all_duplicates_with_few_false_positives(spark):
    values = spark.range(0, 200_000, 1, 5).union(spark.range(0, 200_000, 100, 3))
    candidates = [
        row.id for row in find_duplicate_candidates(values, xxhash64("id")).collect()
    ]
    assert sum(value % 100 == 0 for value in candidates) == 4000
    assert len(candidates) < 6000


def reference_tile_lengths(item, text, min_length):
    item, text, lengths = list(item), list(text), []
    for length in range(len(item), min_length - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(text) - length + 1):
                if item[i : i + length] == text[j : j + length]:
                    item[i : i + length], text[j : j + length] = [-1] * length, [
                        -2
                    ] * length
                    lengths.append(length)
    return lengths


@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_tiling_is_greedy(item, text, min_length):
    actual = compute_tile_lengths(
        np.array(item, np.uint64), np.array(text, np.uint64), min_length
    )
    assert actual == reference_tile_lengths(item, text, min_length)


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_detects_reordered_and_reformatted_items(spark, block_bytes):
    rng = random.Random(1)
    first_words = generate_text(rng, 40).split()
    second_words = generate_text(rng, 30).split()
    items = [
        (1, " ".join(first_words)),
        (2, " ".join(second_words)),
        (3, None),
        (4, ""),
        (5, "ba ke"),
    ]
    items += [(6, " ".join(second_words)), (None, generate_text(rng, 20)), items[0]]
    benchmark = create_dataframe(spark, "item_id bigint, text string", items)
    contaminated = {
        (10, generate_text(rng, 200_000) + " " + " ".join(first_words)): (1.0, 1, 1),
        (11, " x ".join(" ".join(first_words[n : n + 10]) for n in (30, 10, 20, 0))): (
            1.0,
            4,
            1,
        ),
        (12, "”,\n“".join(second_words).upper()): (1.0, 1, 2),
        (13, " ".join(first_words[:20])): (0.5, 1, 1),
    }
    clean = [
        (20, " ".join(first_words[:19] * 3)),
        (21, " ".join(first_words[::-1])),
        *edge_case_documents(),
    ]
    docs = documents(spark, [*contaminated, *clean])
    expected = [(doc_id, True, *match) for (doc_id, _), match in contaminated.items()]
    expected += [(row[0], False, 0.0, 0, None) for row in clean]
    assert_rows_equal(
        find_contamination(docs, benchmark, block_bytes=block_bytes), expected
    )
    assert_rows_equal(
        drop_contaminated(docs, benchmark, block_bytes=block_bytes), padded(clean)
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_contamination_matches_brute_force_tiling(spark):
    def generate_tokens(limit):
        return rng.choices("abcd", k=rng.randrange(limit))

    def find_best_match(text):
        matches = []
        for item_id, item in enumerate(items):
            tiles = (
                reference_tile_lengths(item, text, min(4, len(item))) if item else []
            )
            if tiles and sum(tiles) >= max(len(item) / 2, min(10, len(item))):
                matches.append((True, sum(tiles) / len(item), len(tiles), item_id))
        return max(matches, key=lambda match: match[1], default=(False, 0.0, 0, None))

    rng = random.Random(3)
    items = [["e"], list("ff"), list("aaa"), list("aaa"), []]
    items += [generate_tokens(20) + list("abcdab") for _ in range(6)]
    texts = [generate_tokens(60) + rng.choices("efgggggg", k=2) for _ in range(60)]
    benchmark = create_dataframe(
        spark, "item_id bigint, text string", enumerate(map(" ".join, items))
    )
    result = find_contamination(
        documents(spark, list(enumerate(map(" ".join, texts)))), benchmark
    )
    assert_rows_equal(
        result, [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    )


def test_detects_short_items_and_items_without_spaces(spark):
    item = "".join(map(chr, range(0x4E00, 0x4E00 + 42)))
    rows = [(1, f"龘{item[20:]}。{item[:20]}"), (2, item[::-1])]
    rows += [(3, "x Ba, ke LI"), (4, "ba ke")]
    for text, contaminated_id in (item, 1), ("ba ke li", 3):
        benchmark = create_dataframe(spark, "item_id bigint, text string", [(1, text)])
        result = find_contamination(documents(spark, rows), benchmark).filter(
            "contaminated"
        )
        assert_rows_equal(result.select("doc_id", "coverage"), [(contaminated_id, 1.0)])


def test_chunked_hashing_matches_unchunked_hashing(monkeypatch):
    texts = pa.array([generate_text(random.Random(5), 500), "", "x" * 100 + " y"])
    expected = arrays.split_words(texts, arrays.ALPHANUMERIC_BYTE_MAP).hashes
    monkeypatch.setattr(arrays, "PIECE_BYTES", 16)
    assert (
        arrays.split_words(texts, arrays.ALPHANUMERIC_BYTE_MAP).hashes == expected
    ).all()


def test_large_benchmark_is_broadcast_one_block_at_a_time(spark, monkeypatch):
    events = []
    broadcast = decontamination._broadcast_index
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        decontamination,
        "_broadcast_index",
        lambda *args: events.append(1) or broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda index: events.append(-1) or destroy(index)
    )
    rng = random.Random(2)
    items = [(n, generate_text(rng, 40)) for n in range(3)]
    half_item = " ".join(items[0][1].split()[:20])
    docs = documents(
        spark,
        [(7, f"{half_item} x {items[2][1]}"), (7, half_item), (None, items[1][1])] * 2,
    )
    benchmark = create_dataframe(spark, "item_id bigint, text string", items)
    result = find_contamination(docs, benchmark, block_bytes=300).select(
        "doc_id", "coverage", "item_id"
    )
    assert_rows_equal(result, [(7, 1.0, 2), (7, 0.5, 0), (None, 1.0, 1)] * 2)
    assert events == [1, -1] * 3


ARTICLE_TEXT = "A long sentence of the story goes on and on. " * 5
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a>b'>About us</a></ul>"


@pytest.mark.parametrize(
    "page, text",
    [
        (
            f"<title>T</title><script>var t='</p>'</script><header>Site</header><nav>{MENU_HTML}</nav>"
            "<!-- <p>no --><div class='ad'>Buy</div><article><header><h1>Head</h1></header>"
            "<p><b>a &amp;\n b<br><p>un<i>brok</i>en &lt;p&gt; 1 < 2</p><div class=promo>Buy</div>"
            f"<p>End.</p><section id=comments><p>{ARTICLE_TEXT}</section></article><footer>c</footer>",
            "Head a & b unbroken <p> 1 < 2 End.",
        ),
        (
            f"<div><div>{MENU_HTML}</div></div><div><div><h1>Head</h1><p>{ARTICLE_TEXT}<p>Ok.</div></div>"
            "<div><div>Short unmarked small print</div></div>",
            f"Head {ARTICLE_TEXT}Ok.",
        ),
        (
            f"<div>Unmarked notice</div><div><div><h1>Head</h1></div><div><p>{ARTICLE_TEXT}<p>More</div>"
            f"<div><p>Last<p>part</div></div><div><p>A reader<p>{ARTICLE_TEXT}</div><div>Small print",
            f"Head {ARTICLE_TEXT}More Last part",
        ),
        (
            f"<article><h1>Head</h1><p>{ARTICLE_TEXT}</article><article>{ARTICLE_TEXT}",
            f"Head {ARTICLE_TEXT.strip()}",
        ),
        (
            f"<form><div class='with-sidebar'><main><p>Hi</main></div></form><p>{ARTICLE_TEXT}",
            "Hi",
        ),
        (
            f"<p class=cookie-notice>We use cookies<p>{ARTICLE_TEXT}<aside>{ARTICLE_TEXT}</aside>",
            ARTICLE_TEXT.strip(),
        ),
        (f"<body>{MENU_HTML}</body>", ""),
        ("plain text", "plain text"),
        ("<p>cut off<a href='", "cut off"),
        pytest.param("<p>x" + "<a <b '" * 100_000, "x", id="broken tags"),
        pytest.param("<div>" * 50_000 + "deep", "deep", id="deep nesting"),
    ],
)
def test_extract_main_text(page, text):
    assert extract_main_text(page) == text


@pytest.mark.parametrize("heading", ["", "<h1>Head</h1>"])
@pytest.mark.parametrize(
    "layout",
    [
        f"<form><nav>{MENU_HTML}</nav><div>%s</div><footer>Small print</footer></form>",
        "<div class='content-sidebar-wrap'><div>%s</div><div class=sidebar>Our offers</div></div>",
        "<div class='sidebar-right'><div>%s</div></div>",
        "<article class='post comments-open'>%s</article>",
        "<article class='post topic-social-policy'>%s</article>",
    ],
)
def test_article_is_kept_inside_containers_with_boilerplate_names(layout, heading):
    page = (
        f"<div>{MENU_HTML}</div>"
        + layout % f"{heading}<p>{ARTICLE_TEXT}<p>End."
        + "<div>Imprint</div>"
    )
    assert extract_main_text(page) == f"{heading and 'Head '}{ARTICLE_TEXT}End."


def test_keeps_headings_and_drops_menus_inside_article():
    page = (
        f"<article><h1><a href=/>Head</a></h1>{MENU_HTML}<section id=side-effects><p>{ARTICLE_TEXT}</section>"
        "<h2 id=search>Search</h2><div class=binary-search><p><a href=/>One source</a><p>End.</div>"
        "<div><a href=/1>Previous story</a> | <a href=/2>Next story</a></div></article>"
    )
    assert extract_main_text(page) == f"Head {ARTICLE_TEXT}Search One source End."


def test_unmarked_boilerplate_is_removed_only_by_window_threshold():
    page = f"<div><p>Sign in<p>Today</div><div><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div><div><p>Ours<p>2024</div>"
    assert extract_main_text(page) == (ARTICLE_TEXT * 2).strip()
    assert (
        extract_main_text(page, surge_share=1e-9)
        == f"Sign in Today {ARTICLE_TEXT * 2}Ours 2024"
    )


TEASER_HTML = "<article><h2>Read next</h2><p>A few words on another story.</article>"


@pytest.mark.parametrize("box", ["main", "div"])
@pytest.mark.parametrize("heading", ["", "Head "])
@pytest.mark.parametrize(
    "teaser", [TEASER_HTML, f"<div class=sidebar>{TEASER_HTML}</div>"]
)
def test_prefers_main_content_over_article_teaser(box, heading, teaser):
    content = (
        f"<{box}><h1>{heading}</h1><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}<p>End.</{box}>"
    )
    assert (
        extract_main_text(content + teaser)
        == extract_main_text(teaser + content)
        == f"{heading}{ARTICLE_TEXT * 2}End."
    )


def test_prefers_main_content_over_teaser_in_page_wide_form():
    page = f"<form><div><h1>Head</h1><p>{ARTICLE_TEXT}<p>End.</div>{TEASER_HTML}</form>"
    assert extract_main_text(page) == f"Head {ARTICLE_TEXT}End."


@given(st.randoms(use_true_random=True))
def test_extracts_main_content_from_generated_pages(rng):
    def wrap_in_tag(tags, inner_html):
        tag = rng.choice(tags)
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    def generate_boilerplate(tags):
        return wrap_in_tag(
            tags,
            rng.choice(
                [
                    MENU_HTML,
                    f"<p>{generate_text(rng, 5)}</p><p>{generate_text(rng, 4)}</p>",
                ]
            ),
        )

    boilerplate_tags = [
        "nav",
        "aside",
        "footer",
        "form",
        "div class=ad-slot",
        "div id=comments",
    ]
    heading, *blocks = [
        generate_text(rng, 5),
        *(generate_text(rng, rng.randint(30, 80)) for _ in range(3)),
    ]
    inner_html = "".join(
        f"<p>{block}</p>" + generate_boilerplate(boilerplate_tags) * rng.randrange(2)
        for block in blocks
    )
    content = wrap_in_tag(
        ["article", "main", "div", "div class=story"], f"<h1>{heading}</h1>{inner_html}"
    )
    parts = [
        content,
        *(generate_boilerplate([*boilerplate_tags, "header", "div"]) for _ in range(4)),
    ]
    rng.shuffle(parts)
    page = wrap_in_tag(["body", "form", "div class=sidebar-wrap"], "".join(parts))
    assert extract_main_text(page) == " ".join([heading, *blocks])


def test_extract_pages_handles_edge_case_rows(spark):
    long_html = "<article>" + "<p>many words</p>" * 100_000
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "<p>x", "old"),
        (3, long_html, None),
        (2, "", None),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "x"),
        (3, " ".join(["many words"] * 100_000)),
        (2, ""),
    ]
    pages = create_dataframe(spark, "page_id int, html string, text string", rows)
    assert_rows_equal(extract_pages(pages), expected)
