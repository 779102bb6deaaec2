"""Extract the main text of web pages using line-block text density.

Stripping the markup turns a page into a list of lines: one per text block, plus a blank line per layout tag. The
rolling sum of line lengths rises sharply where an article begins and drops to zero where it ends.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Text block tags end a line, layout tags also emit a blank line, and void elements have no end tag.
_TEXT_BLOCK_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr td th pre blockquote caption figcaption hr".split()
)
_LAYOUT_TAGS = set(
    "html body main article section div table figure header footer nav aside form address center".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_OPTIONAL_END_TAGS = set("li dt dd tr td th option".split())

# Tags, and keywords in class, id and role attributes, that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "script style noscript template title svg iframe object nav menu footer aside form button select textarea "
    "dialog".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share side sidebar social sponsor sponsored subscribe widget".split()
)
# Classes such as 'has-sidebar' or 'tag-social' describe an element's surroundings or topic, not the element itself.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category|\S*?\b(?:has|with|no))-\S*"
)


@dataclass(frozen=True)
class TextDensityConfig:
    """Thresholds for detecting dense text regions.

    A region is dense if ``window`` consecutive lines have at least ``surge`` characters, or reach the page's maximum
    if that is lower. Dense regions are kept if they have at least ``min_share`` of the text of the largest one.
    """

    window: int = 5
    surge: int = 80
    min_share: float = 0.25


class _ElementContext(NamedTuple):
    tag: str = ""
    furniture: bool = False
    in_article: bool = False
    in_link: bool = False


class _Line(NamedTuple):
    text: str = ""
    length: int = 0
    in_article: bool = False


def _is_boilerplate(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    ).lower()
    words = set(re.findall("[a-z]+", _MODIFIER_CLASS_PATTERN.sub("", attribute_text)))
    is_hidden = "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", "")
    return (
        is_hidden
        or bool(words & _BOILERPLATE_KEYWORDS)
        or ("header" in words and not in_article)
    )


class _MarkupStripper(HTMLParser):
    """Parse HTML into plain-text ``lines``. Link text outside an article element does not count toward line length."""

    def __init__(self):
        super().__init__()
        self.lines: list[_Line] = []
        self._places = [_ElementContext()]
        self._open = Counter()
        self._parts, self._length = [], 0

    def handle_starttag(self, tag, attrs):
        current_tag = self._places[-1].tag
        ends_paragraph = current_tag == "p" and (
            tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS
        )
        if ends_paragraph or (tag == current_tag and tag in _OPTIONAL_END_TAGS):
            self.handle_endtag(current_tag)
        self._separate(tag)
        if tag not in _VOID_TAGS:
            parent = self._places[-1]
            in_boilerplate = (parent.furniture and tag != "main") or _is_boilerplate(
                tag, dict(attrs), parent.in_article
            )
            in_article = parent.in_article or tag == "article"
            self._places.append(
                _ElementContext(
                    tag, in_boilerplate, in_article, parent.in_link or tag == "a"
                )
            )
            self._open[tag] += 1

    def handle_endtag(self, tag):
        self._separate(tag)
        while self._open[tag]:
            closed_tag = self._places.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data):
        context = self._places[-1]
        if not context.furniture:
            self._parts.append(data)
            self._length += (
                len(data.strip()) if context.in_article or not context.in_link else 0
            )

    def close(self):
        super().close()
        self._separate("html")

    def _separate(self, tag: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag in _TEXT_BLOCK_TAGS or tag in _LAYOUT_TAGS:
            in_article = self._places[-1].in_article
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(_Line(text, self._length, in_article))
            if tag in _LAYOUT_TAGS and not in_article:
                self.lines.append(_Line())
            self._parts, self._length = [], 0


def find_dense_regions(lengths: np.ndarray, config: TextDensityConfig) -> list[slice]:
    """Return the line range of each dense text region.

    A region ends at the first empty window. It extends back to where its text starts, which preserves short headings.
    """
    if not lengths.any():
        return []
    # Entry i is the sum of the window ending at line i.
    window_sums = np.convolve(lengths, np.ones(config.window, int))
    starts, ends = (
        np.flatnonzero(np.diff(window_sums > 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_dense = np.maximum.reduceat(window_sums, starts) >= min(
        config.surge, window_sums.max()
    )
    region_lengths = np.add.reduceat(lengths, starts) * is_dense
    keep_mask = is_dense & (region_lengths >= config.min_share * region_lengths.max())
    return [
        slice(start, end - config.window + 1)
        for start, end in zip(starts[keep_mask], ends[keep_mask])
    ]


def extract_main_text(
    html: str, config: TextDensityConfig = TextDensityConfig()
) -> str:
    """Extract the main text of one page. If an article element contains text, lines outside it are treated as blank."""
    stripper = _MarkupStripper()
    # The standard library parser fails on unknown marked sections and on very long numeric character references.
    # Browsers treat the former as comments and the latter as the replacement character.
    stripper.feed(re.sub(r"&#[0-9]{100,};?", "�", html.replace("<![", "<!(")))
    stripper.close()
    lines = stripper.lines
    if any(line.in_article for line in lines):
        lines = [line if line.in_article else _Line() for line in lines]
    regions = find_dense_regions(np.array([line.length for line in lines], int), config)
    return "\n\n".join(
        line.text for region in regions for line in lines[region] if line.length
    )


def with_main_text(
    pages: DataFrame, config: TextDensityConfig = TextDensityConfig()
) -> DataFrame:
    """Add or replace the ``text`` column of ``pages`` with the main text extracted from ``html``.

    Scripts, styles, menus, headers, footers, sidebars, notices, ads, forms and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in page order with
    a blank line. Null or empty HTML, or HTML without main text, yields an empty string. Long or malformed HTML is
    parsed in full, and regions of equal size are all kept. Rows are processed independently, so there is no shuffle,
    duplicate rows are preserved, and an empty input gives an empty result.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py() or "", config) for html in html_batch),
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(make_valid_utf8("html")))
