"""Main-text extraction from web pages by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass decides the
clear blocks from stop-word density, length and link density; blocks in places
that never hold the article (menus, forms, adverts, reader comments ...) are
decided by that place.  The second pass gives every ambiguous block the label
of its nearest decided neighbour in the same part of the page.

Defined results: a null, empty or text-less page gives an empty text; markup
that is cut off or never closed is read as far as it goes; every page gives one
row, also when rows repeat.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Frequent function words of English, French, German, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    "a an and are as at be by for from had has have he her his i in is it its not of on or she that the their they "
    "this to was we were which with you "
    "au aux avec ce dans de des du elle en est et il la le les leur mais ne nous ou par pas pour qui que se son sur un une "
    "auch auf aus bei das dem den der des die ein eine er es ich im ist mit nicht sich sie sind und von war wie zu zum "
    "al como con del el ella ellos esta la las lo los más no para pero por que se su un una y "
    "che di e gli il nel non per sono della da do em mas na nos o os uma het een van niet zijn".split()
)

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
HIDDEN_TAGS = frozenset("script style template noscript iframe object svg math canvas audio video head title".split())
OUTSIDE_TAGS = frozenset("nav footer aside form menu dialog button select textarea".split())
ARTICLE_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_CONTAINERS = frozenset(("button", "select", "textarea", "span"))
# A class, id or role names such a place if it is one of these words, alone or with some that only say where or what it is.
OUTSIDE_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
)
PLAIN_WORDS = (
    r"(?:area|articles?|bar|block|bottom|box|buttons?|container|form|global|inner|left|links?|list|main|outer|page|posts?|primary|right|"
    r"secondary|section|site|slot|thread|top|wrap|wrapper|\d+)"
)
OUTSIDE_NAMES = re.compile(rf"(?:^|\s)(?:{PLAIN_WORDS}[_-]+)*{OUTSIDE_WORDS}(?:[_-]+(?:{OUTSIDE_WORDS}|{PLAIN_WORDS}))*(?:$|\s)", re.I)
COMMENT_NAMES = re.compile(r"comments?|disqus|replies", re.I)
WORD = re.compile(r"[^\W\d_]+")
CUT_OFF = re.compile(r"<[a-zA-Z/!?]")

LONG_BLOCK = 200  # characters from which a text-like block is surely content
SHORT_BLOCK = 70  # characters below which a block alone says nothing
STOP_DENSITY = 0.2  # share of stop words from which a block reads as running text
LINK_DENSITY = 0.33  # share of characters in links from which a block is a menu
GOOD, BAD, UNSURE = 1, 0, -1


class BlockParser(HTMLParser):
    """Collects ``(text, link characters, place)`` for each block; see ``place`` in ``_classify``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, str]] = []
        self._open: list[tuple[str, str]] = []
        self._place = "page"
        self._parts: list[str] = []
        self._link_chars = 0
        self._links = 0

    def _flush(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.blocks.append((text, self._link_chars, self._place))
        self._parts, self._link_chars = [], 0

    def _place_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        if self._place in ("hidden", "outside") or (self._place == "named" and tag not in ARTICLE_TAGS):
            return self._place
        named = dict(attrs)
        if tag in HIDDEN_TAGS or "hidden" in named or named.get("aria-hidden") == "true":
            return "hidden"
        if tag in OUTSIDE_TAGS or (tag == "header" and self._place != "article"):
            return "outside"
        names = f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}"
        if tag not in ("html", "body") and names != "  " and OUTSIDE_NAMES.search(names):
            # only a container named for comments may hold articles that are none
            return "outside" if COMMENT_NAMES.search(names) else "named"
        return "article" if tag in ARTICLE_TAGS else self._place

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self._links = 1
        elif tag in VOID_TAGS:
            self._parts.append(" ")
            if tag == "hr":
                self._flush()
        elif tag == "body" or tag in BLOCK_TAGS or tag in HIDDEN_TAGS or tag in INLINE_CONTAINERS:
            if tag == "body":  # a head that was never closed ends here
                self._open, self._place = [], "page"
            place = self._place_of(tag, attrs)
            if tag in BLOCK_TAGS or place != self._place:
                self._flush()
                self._links = 0
            if tag not in ("p", "li", "dd", "dt", "td", "th", "tr") or place != self._place:
                self._open.append((tag, self._place))
                self._place = place

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = 0
            return
        if tag in BLOCK_TAGS:
            self._flush()
            self._links = 0
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                if self._place != self._open[i][1]:
                    self._flush()
                self._place = self._open[i][1]
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if self._place != "hidden":
            self._parts.append(data)
            if self._links:
                self._link_chars += len(data.strip())

    def close(self) -> None:
        super().close()
        self._flush()


def _stop_share(text: str) -> float:
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / len(words) if words else 0.0


def _classify(text: str, link_chars: int, place: str, use_stop_words: bool) -> int:
    """First pass.  Places: ``article`` (in article or main), ``page`` (elsewhere), ``outside`` and ``named`` (never content)."""
    if place in ("outside", "named"):
        return BAD
    if link_chars > LINK_DENSITY * len(text):
        return UNSURE if place == "article" and link_chars < len(text) * 0.9 else BAD
    if len(text) < SHORT_BLOCK:
        return UNSURE
    if use_stop_words and _stop_share(text) < STOP_DENSITY:
        return UNSURE if len(text) < LONG_BLOCK or place == "article" else BAD
    return GOOD


def _inherit(labels: list[int], places: list[str]) -> list[int]:
    """Second pass: ambiguous blocks take the label of the nearest decided block of the same place.

    Content wins a tie.  In a place without decided blocks nothing speaks
    against the text, so it is kept.
    """
    nearest: list[list[tuple[int, int]]] = [[] for _ in labels]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last: dict[str, int] = {}
        for i in order:
            if labels[i] != UNSURE:
                last[places[i]] = i
            elif places[i] in last:
                j = last[places[i]]
                nearest[i].append((abs(i - j), -labels[j]))
    return [
        label if label != UNSURE else -min(near)[1] if near else GOOD
        for label, near in zip(labels, nearest, strict=True)
    ]


def extract_main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, joined by newlines."""
    if not html:
        return ""
    parser = BlockParser()
    last = html.rfind(">") + 1  # behind it a tag can only be cut off, and looking for its end would take long
    parser.feed(html[:last] + CUT_OFF.split(html[last:], maxsplit=1)[0])
    parser.close()
    blocks = parser.blocks
    loose = " ".join(text for text, _, place in blocks if place == "page")
    use_stop_words = _stop_share(loose) >= STOP_DENSITY / 2  # else the language has no list here
    labels = _inherit([_classify(*b, use_stop_words) for b in blocks], [b[2] for b in blocks])
    return "\n".join(b[0] for b, label in zip(blocks, labels, strict=True) if label == GOOD)


@F.pandas_udf(StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(extract_main_text)


def main_text(html: Column) -> Column:
    """Column form of :func:`extract_main_text`."""
    return _main_text(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``."""
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
