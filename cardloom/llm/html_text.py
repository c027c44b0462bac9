"""Extract the main text of a web page using line-based text density.

Stripping the markup yields one line per text block, plus blank lines at layout boundaries. Line
lengths are summed over a sliding window. The sum rises sharply (a surge) where the article begins
and drops to zero where it ends; the text between those points is kept.

Tags and class names only flag text as suspected boilerplate, which lowers its weight and excludes
it from the selected range. The flag is cleared for a container that holds most of the page's text.
"""

import html
import re
from collections import Counter
from itertools import compress, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cardloom.llm.arrays import apply_text_udf

WINDOW_LINES = 4
# Minimum fraction of the page's highest window sum that counts as a surge.
SURGE_RATIO = 0.35
# Weight multiplier for text in the container that holds the page's heading and other text.
HEADING_DISTANCE_SCALE = 5
# Weight multiplier for text inside an article or main element.
CONTENT_MARKUP_WEIGHT = 2
# Weights for text in elements named as boilerplate, and in those whose name only partly matches.
SUSPECT_WEIGHT = 1 / 64
HINTED_WEIGHT = 1 / 2

# Matches comments, raw-text elements, tags and declarations. Each may extend to the end of the
# page, so unterminated markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
    |<[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML elements grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_LINE_BREAK_TAGS = set(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details div footer form header main menu nav section".split()
)
_CONTROL_TAGS = set("button select svg template".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_IMPLICITLY_CLOSED_TAGS = set("dd dt li td th tr".split())

# Keywords in a class, id or role that indicate reader comments or other boilerplate.
_COMMENT_HINTS = set(
    "comment commentlist comments discussion disqus replies reply".split()
)
_BOILERPLATE_HINTS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs complementary consent contentinfo cookie cookies copyright dialog foot footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Generic layout words that are often combined with those keywords but carry no signal themselves.
_LAYOUT_WORDS = set(
    "area articles bar block bottom box btn buttons col column container form global icons inline "
    "inner item items left links list main mobile outer page panel post posts primary right row "
    "secondary section site slot sticky thread top unit wrap wrapper".split()
)
_HINTS = _COMMENT_HINTS | _BOILERPLATE_HINTS
_LAYOUT_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_PAGE, _MAIN, _ARTICLE = range(3)
# Minimum text length for a boilerplate-named container without a heading to count as an article.
_MIN_ARTICLE_CHARS = 150


class _Element(NamedTuple):
    """An open HTML element. A ``suspect`` one may still contain an article, unless it is ``banned``."""

    tag: str = ""
    zone: int = _PAGE
    suspect: bool = False
    banned: bool = False
    hinted: bool = False
    hidden: bool = False
    link: bool = False
    number: int = 0
    first_line: int = 0
    blocks_before: int = 0
    chars_before: int = 0
    headings_before: int = 0


class _Line(NamedTuple):
    text: str = ""
    zone: int = _PAGE
    unlinked: int = 0
    links: int = 0
    suspect: bool = False
    hinted: bool = False
    with_heading: bool = False


def _parse_attributes(tag: str, attributes: str) -> tuple[list[set[str]], bool]:
    """Return the word set of each class name, id and role, and whether the element is hidden."""
    names, hidden = [], tag in _CONTROL_TAGS
    for attribute, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        attribute, value = attribute.lower(), "".join(values)
        is_display_none = attribute == "style" and "display:none" in value.replace(
            " ", ""
        )
        if is_display_none or attribute == "hidden":
            hidden = True
        # Ignore heading and section ids: they usually repeat the title, which can contain any word.
        has_title = tag in _HEADING_TAGS or tag == "section" and value != "comments"
        is_title = attribute == "id" and has_title
        if attribute in ("class", "id", "role") and not is_title:
            parts = (
                part for part in value.split() if not part.startswith(_LAYOUT_PREFIXES)
            )
            words = (re.findall("[A-Z]?[a-z]+|[A-Z]+", part) for part in parts)
            names += [set(map(str.lower, name)) for name in words]
    return names, hidden


def _open_element(
    parent: _Element, tag: str, attributes: str, is_wrapper: bool
) -> _Element:
    names, hidden = _parse_attributes(
        tag, "" if tag in ("html", "body", "main") else attributes
    )
    hints = [name - _LAYOUT_WORDS for name in names if name & _HINTS and not is_wrapper]
    markers = set().union(*(name for name in hints if name <= _HINTS))
    if tag in _BOILERPLATE_TAGS and not is_wrapper:
        markers.add(tag)
    banned = (
        parent.banned
        or tag in ("aside", "footer", "nav")
        or bool(markers & _COMMENT_HINTS)
    )
    hidden = hidden or parent.hidden
    if tag in ("article", "main"):
        banned = banned or bool(markers) or parent.suspect and parent.zone == _ARTICLE
        return _Element(
            tag, _ARTICLE if tag == "article" else _MAIN, banned, banned, False, hidden
        )
    if parent.zone == _ARTICLE:
        markers.discard("header")
    suspect = banned or parent.suspect or bool(markers)
    hinted = parent.hinted or bool(hints)
    return _Element(
        tag, parent.zone, suspect, banned, hinted, hidden, parent.link or tag == "a"
    )


class _PageParser:
    """Build a page's lines from a stream of tag and text events, tolerating unclosed tags.

    Container boundaries emit blank lines. ``_wide`` holds the indices of those that are expanded to
    a full window, and ``_home`` is the line range of the innermost container with both the first
    heading and other text. Elements are numbered in opening order, and those listed in ``wrappers``
    are treated as plain containers regardless of their names.
    """

    def __init__(self, wrappers: set[int]):
        self._lines: list[_Line] = []
        self._open = [_Element()]
        self._depths = Counter()
        self._wide = set()
        self._parts: list[str] = []
        self._unlinked = self._links = 0
        self._opened = self._blocks = self._chars = self._headings = 0
        self._heading = -1
        self._home = range(0)
        self._owner = None
        self._wrappers, self._suspects = wrappers, []

    def text(self, raw: str) -> None:
        element = self._open[-1]
        if raw and not element.hidden:
            self._parts.append(html.unescape(raw))
            chars = 0 if element.link else len(raw.strip())
            self._unlinked, self._chars = self._unlinked + chars, self._chars + chars
            if not raw.isspace() and (self._owner is None or self._owner.suspect):
                self._owner = element

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _LINE_BREAK_TAGS or tag in _CONTAINER_TAGS
        if self._depths["p"] and is_block and tag != "br":
            self.end("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.end(tag)
        self._opened += 1
        element = _open_element(
            self._open[-1], tag, attributes, self._opened in self._wrappers
        )
        if is_block:
            self._end_line()
            counts = (
                self._opened,
                len(self._lines),
                self._blocks,
                self._chars,
                self._headings,
            )
            element = _Element(*element[: -len(counts)], *counts)
        self._headings += tag == "h1"
        self._links += tag == "a" and not any(
            self._depths[heading] for heading in _HEADING_TAGS
        )
        if self._leaves_blank(element):
            self._lines.append(_Line())
        if tag not in _VOID_TAGS and (
            is_block or tag == "a" or not attributes.endswith("/")
        ):
            self._open.append(element)
            self._depths[tag] += 1

    def end(self, tag: str) -> None:
        depth = self._depths[tag]
        if not depth and tag in _LINE_BREAK_TAGS:
            self._end_line()
        while depth and self._depths[tag] == depth:
            self._close()

    def finish(self, window: int) -> list[_Line]:
        """Close open elements and return all lines, padding ``_wide`` boundaries to a full window."""
        while len(self._open) > 1:
            self._close()
        self._end_line()
        lines, heading_range = [], self._home[1:-1]
        for index, line in enumerate(self._lines):
            if index in heading_range:
                lines.append(line._replace(with_heading=True))
            else:
                lines += [line] * (window if index in self._wide else 1)
        return lines

    def wrappers(self) -> set[int]:
        """Return the numbers of suspected boilerplate containers that actually wrap the article.

        A container qualifies if it holds the only main heading and a third of the text, or two
        thirds of the text when no article was detected.
        """
        has_content_markup = any(
            line.zone != _PAGE and not line.suspect for line in self._lines
        )
        article_found = has_content_markup or bool(self._home)

        def contains_article(chars: int, has_heading: bool, banned: bool) -> bool:
            if has_heading and 3 * chars >= self._chars:
                return not article_found or self._heading < 0 and not banned
            return not (banned or article_found) and chars >= max(
                2 * self._chars / 3, _MIN_ARTICLE_CHARS
            )

        return {
            number
            for number, *features in self._suspects
            if contains_article(*features)
        }

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            owner = self._owner
            if (
                self._heading < 0
                and self._depths["h1"]
                and self._unlinked
                and not owner.suspect
            ):
                self._heading = len(self._lines)
            features = (
                owner.zone,
                self._unlinked,
                self._links,
                owner.suspect,
                owner.hinted,
            )
            self._lines.append(_Line(text, *features))
            self._blocks += not owner.suspect
        self._parts, self._unlinked, self._links, self._owner = [], 0, 0, None

    def _leaves_blank(self, element: _Element) -> bool:
        return (
            element.tag in _CONTAINER_TAGS
            and self._open[-1].zone != _ARTICLE
            and not element.suspect
        )

    def _close(self) -> None:
        if (
            self._open[-1].tag in _LINE_BREAK_TAGS
            or self._open[-1].tag in _CONTAINER_TAGS
        ):
            self._end_line()
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if (
            element.number
            and element.suspect
            and element.tag not in _BOILERPLATE_TAGS - {"form"}
        ):
            chars = self._chars - element.chars_before
            has_heading = self._headings > element.headings_before
            self._suspects.append((element.number, chars, has_heading, element.banned))
        if not self._leaves_blank(element):
            return
        self._lines.append(_Line())
        span = range(element.first_line, len(self._lines))
        block_count = self._blocks - element.blocks_before
        is_multi_block = block_count > 1 and element.tag not in ("body", "section")
        if is_multi_block or element.tag in ("article", "main"):
            self._wide.update((span[0], span[-1]))
        if is_multi_block and self._heading in span and not self._home:
            self._home = span


def _strip_markup(
    page: str, window: int, wrappers: set[int] = frozenset()
) -> list[_Line]:
    parser, offset = _PageParser(wrappers), 0
    for match in _MARKUP_PATTERN.finditer(page):
        parser.text(page[offset : match.start()])
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(page[offset:])
    lines = parser.finish(window)
    if not wrappers and (wrappers := parser.wrappers()):
        return _strip_markup(page, window, wrappers)
    return lines


def _flag_link_menus(lines: list[_Line]) -> list[_Line]:
    """Flag runs of two or more links with little other text as menus, regardless of their markup."""
    result = []
    for only_links, run in groupby(
        lines, lambda line: 5 * line.unlinked < len(line.text)
    ):
        run = list(run)
        is_menu = only_links and sum(line.links for line in run if not line.suspect) > 1
        result += [
            line._replace(suspect=True) if is_menu and line.links else line
            for line in run
        ]
    return result


def _compute_line_weights(lines: list[_Line]) -> np.ndarray:
    """Weight each line by its length, boosted near the heading and inside content markup.

    Outside articles, a line has zero weight if it is mostly links or lies outside the page's main
    element, when there is one.
    """
    has_main = any(line.zone == _MAIN and not line.suspect for line in lines)

    def compute_weight(line: _Line) -> float:
        if line.suspect:
            return len(line.text) * SUSPECT_WEIGHT
        mostly_links = 2 * line.unlinked < len(line.text)
        if line.zone != _ARTICLE and mostly_links or line.zone == _PAGE and has_main:
            return 0
        markup_boost = 1 if line.zone == _PAGE else CONTENT_MARKUP_WEIGHT
        heading_boost = HEADING_DISTANCE_SCALE if line.with_heading else 1
        return (
            len(line.text)
            * markup_boost
            * heading_boost
            * (HINTED_WEIGHT if line.hinted else 1)
        )

    return np.array(list(map(compute_weight, lines)))


def _select_content_lines(
    weights: np.ndarray, candidate_mask: np.ndarray, window: int, surge_share: float
) -> np.ndarray:
    """Return a mask of the lines in each run whose peak window sum reaches the surge threshold.

    Suspected boilerplate can bridge a gap within a run but does not count towards the threshold.
    """
    # Entry n is the sum of the window ending at line n.
    sums, candidate_sums = (
        np.convolve(values, np.ones(window))
        for values in (weights, weights * candidate_mask)
    )
    mask = np.zeros(len(weights), bool)
    threshold = surge_share * candidate_sums.max()
    for start, end in np.flatnonzero(
        np.diff(sums > 0, prepend=False, append=False)
    ).reshape(-1, 2):
        mask[start : end - window + 1] = (
            candidate_sums[start:end].max() >= threshold > 0
        )
    return mask


def extract_main_text(
    page: str, window: int = WINDOW_LINES, surge_share: float = SURGE_RATIO
) -> str:
    """Return the text blocks in the high-density regions of one page, joined by spaces."""
    lines = _flag_link_menus(_strip_markup(page, window))
    candidate_mask = np.array([bool(line.text) and not line.suspect for line in lines])
    if not candidate_mask.any():
        return ""
    mask = (
        _select_content_lines(
            _compute_line_weights(lines), candidate_mask, window, surge_share
        )
        & candidate_mask
    )
    return " ".join(line.text for line in compress(lines, mask))


def page_text(
    page: Column, window: int = WINDOW_LINES, surge_share: float = SURGE_RATIO
) -> Column:
    """Extract a page's main text, decoding character references and collapsing whitespace.

    Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed based
    on text density, links, tag or name. Null and boilerplate-only pages yield an empty string.
    Malformed markup is tolerated, and there is no limit on page length.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = [
            extract_main_text(page_html, window, surge_share)
            for page_html in pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return apply_text_udf(extract_batch, "string", page)


def extract_pages(pages: DataFrame, **options) -> DataFrame:
    """Replace ``html`` with a ``text`` column from ``page_text``, overwriting any existing one.

    Duplicate rows are preserved, and empty input returns no rows.
    """
    return pages.withColumn("text", page_text(col("html"), **options)).drop("html")
