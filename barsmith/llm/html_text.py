"""Main-content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Parser events are grouped into lines, one per text block, without building a DOM tree. Each line's text-to-tag ratio
is smoothed with a Gaussian kernel, and two-means clustering sets the threshold between content and boilerplate.
The content lines then determine which page region is returned, so an article keeps its one-word paragraphs.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barsmith.llm.batches import map_each_text

SMOOTHING_SIGMA = 1.0
# Weight multiplier for text that the page explicitly marks as its article.
ARTICLE_WEIGHT = 4
# The content region is the smallest container with at least this fraction of the content lines' non-link text.
REGION_SHARE = 0.8
# A line above this link density is treated as a menu entry, unless it is surrounded by prose.
MENU_LINK_SHARE = 0.6
# Comments and teasers appear as repeated cards of a few lines, each starting with a short label such as a name.
CARD_LINES = 6
LABEL_CHARS = 80

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_METADATA_TAGS = frozenset(
    "base link meta noscript script style template title".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist head iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"blockquote", "p", "pre"}
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | _PARAGRAPH_TAGS
    | frozenset(
        "address body br caption dd details dl dt fieldset figcaption figure hr html legend li ol summary table tbody "
        "tfoot th thead tr ul".split()
    )
)
# Maps a start tag to the open blocks that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Words in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`: the article in `html`, one line per block, with entities decoded and whitespace collapsed.

    Every row is kept and processed independently, regardless of length. Null, empty or article-less HTML yields an
    empty string, and malformed markup is parsed on a best-effort basis. An existing `text` column is overwritten.
    """
    return pages.withColumn("text", map_each_text("html", main_text, pa.string()))


def main_text(html: str) -> str:
    page = _LineParser()
    page.feed(html)
    page.close()
    boilerplate = _flag_boilerplate_lines(page)
    weights = (
        np.array(
            [
                line.prose * (ARTICLE_WEIGHT if line.in_article else 1)
                for line in page.lines
            ]
        )
        * ~boilerplate
    )
    if not weights.any():
        return ""
    ratios = gaussian_smooth(weights / [max(line.tags, 1) for line in page.lines])
    is_content = (weights > 0) & (
        ratios >= min(two_means_threshold(ratios), ratios[weights > 0].max())
    )
    region = [
        page.lines[i]
        for i in _find_content_region(page, weights * is_content)
        if not boilerplate[i]
    ]
    return "\n".join(line.text for line in _drop_menu_lines(region))


def gaussian_smooth(ratios: np.ndarray) -> np.ndarray:
    radius = int(3 * SMOOTHING_SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / SMOOTHING_SIGMA) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster. In one dimension, trying every split finds the optimal two clusters."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[separation.argmax() + 1]


class _Line(NamedTuple):
    text: str
    block: str
    tags: int
    prose: int
    in_article: bool


@dataclass(slots=True)
class _Element:
    """An HTML element, with its line range `[start, end)` and the state inherited by its children."""

    tag: str
    css_class: str | None = None
    block: str = ""
    start: int = 0
    end: int = 0
    is_article: bool = False
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    unseen: bool = False


class _LineParser(HTMLParser):
    """Collects `lines`, `cards` grouped by structure, and `containers` and boilerplate (`furniture`) in post-order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.containers: list[_Element] = []
        self.furniture: list[_Element] = []
        self.cards: dict[tuple, list[_Element]] = defaultdict(list)
        self._open = [_Element("")]
        self._open_counts = Counter()
        self._pieces = []
        self._link_chars = 0
        self._tags = 0

    def handle_starttag(self, tag, attrs):
        if self._open[-1].tag == "head" and tag not in _METADATA_TAGS:
            self._close("head")
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._end_line()
        if tag in _BLOCK_TAGS and tag != "br":
            while self._open[-1].block == "p" or self._open[
                -1
            ].block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block)
        self._tags += not self._open[-1].unseen
        if tag not in _VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag):
        self._tags += not self._open[-1].unseen
        if self._open_counts[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            if self._open[-1].in_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start, report=True):
        """Skip `<![...>` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self):
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)

    def _element(self, tag: str, attrs: dict) -> _Element:
        parent = self._open[-1]
        is_block = tag in _BLOCK_TAGS
        is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            tag not in ("html", "body", "main") and _has_boilerplate_name(attrs)
        )
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        # Drop inline boilerplate, except in code blocks, where syntax highlighters use classes such as "comment".
        is_inline_boilerplate = (
            is_boilerplate and not is_block and parent.block != "pre"
        )
        return _Element(
            tag,
            attrs.get("class"),
            block=tag if is_block or tag in _IGNORED_TAGS else parent.block,
            start=len(self.lines),
            is_article=is_article,
            is_furniture=is_boilerplate and is_block,
            in_article=parent.in_article
            or is_article
            or tag == "main"
            or attrs.get("role") == "main",
            in_link=parent.in_link or (tag == "a" and "href" in attrs),
            unseen=parent.unseen
            or is_hidden
            or tag in _IGNORED_TAGS
            or is_inline_boilerplate,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements inside it."""
        while True:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self._end_line()
            element = self._open.pop()
            self._open_counts[element.tag] -= 1
            element.end = len(self.lines)
            if element.is_furniture:
                self.furniture.append(element)
            if element.tag in _CONTAINER_TAGS:
                self.containers.append(element)
                self._note_card(element)
            if element.tag == tag:
                return

    def _note_card(self, element: _Element) -> None:
        if 1 < element.end - element.start <= CARD_LINES and element.tag != "td":
            label = self.lines[element.start]
            parent = self._open[-1]
            if len(label.text) < LABEL_CHARS and (
                label.block not in _PARAGRAPH_TAGS or not label.prose
            ):
                self.cards[
                    len(self._open),
                    parent.start,
                    element.tag,
                    element.css_class,
                    label.block,
                ].append(element)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            prose_chars = (
                0
                if self._link_chars > MENU_LINK_SHARE * len(text)
                else len(text) - self._link_chars
            )
            self.lines.append(
                _Line(
                    text,
                    self._open[-1].block,
                    self._tags,
                    prose_chars,
                    self._open[-1].in_article,
                )
            )
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _has_boilerplate_name(attrs: dict) -> bool:
    if not attrs:
        return False
    names = _STATE_CLASS.sub(
        "", " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    )
    return any(word.lower() in _BOILERPLATE_NAMES for word in _NAME_WORD.findall(names))


def _flag_boilerplate_lines(page: _LineParser) -> np.ndarray:
    """Return a mask of lines to treat as markup: menus, notices and similar, plus cards after the article starts.

    The article's headline is never flagged, nor is any non-header element containing it, such as a page-wide form.
    """
    headline_indices = (
        i for i, line in enumerate(page.lines) if line.block == "h1" and line.in_article
    )
    headline_index = next(headline_indices, -1)
    mask = np.zeros(len(page.lines), bool)
    for element in page.furniture:
        if element.tag == "header" or not element.start <= headline_index < element.end:
            mask[element.start : element.end] = True
    if headline_index >= 0:
        mask[headline_index] = False
    start_flags = (
        line.block == "h1" or line.prose >= LABEL_CHARS for line in page.lines
    )
    article_start = next(
        (i for i, is_start in enumerate(start_flags) if is_start and not mask[i]),
        len(mask),
    )
    for cards in page.cards.values():
        if len(cards) > 1 and cards[0].start > article_start:
            for card in cards:
                mask[card.start : card.end] = True
    return mask


def _find_content_region(page: _LineParser, weights: np.ndarray) -> range:
    """Return the line range of the article enclosing the content, falling back to the smallest enclosing container."""
    cumsum = [0, *np.cumsum(weights).tolist()]
    enclosing = [
        el
        for el in page.containers
        if cumsum[el.end] - cumsum[el.start] >= REGION_SHARE * cumsum[-1]
    ]
    for el in enclosing:
        if el.is_article:
            return range(el.start, el.end)
    # Skip containers that only wrap a single line of bare text, since they are effectively paragraphs.
    enclosing = [
        el
        for el in enclosing
        if el.end - el.start > 1 or page.lines[el.start].block not in _CONTAINER_TAGS
    ]
    if enclosing:
        start, end = enclosing[0].start, enclosing[0].end
        return range(start - (start > 0 and page.lines[start - 1].block == "h1"), end)
    start, last = np.flatnonzero(weights)[[0, -1]]
    while start > 0 and page.lines[start - 1].block in _PARAGRAPH_TAGS:
        start -= 1
    while last + 1 < len(page.lines) and page.lines[last + 1].block in _PARAGRAPH_TAGS:
        last += 1
    return range(start, last + 1)


def _drop_menu_lines(lines: list[_Line]) -> list[_Line]:
    """Drop link-heavy lines, except for headlines and paragraphs with prose both before and after them."""
    prose_indices = [i for i, line in enumerate(lines) if line.prose]
    return [
        line
        for i, line in enumerate(lines)
        if line.prose
        or line.block == "h1"
        or (line.block in _PARAGRAPH_TAGS and prose_indices[0] < i < prose_indices[-1])
    ]
