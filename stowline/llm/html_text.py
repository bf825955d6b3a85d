"""Main text of web pages.

The standard library's parser streams a page as events, which are gathered into
lines: one per block of text, with the tags that it took.  Lines with much text
per tag are content.  The ratios are smoothed with a Gaussian, so that a short
paragraph between long ones counts with them, and a threshold splits them into
content and the rest.  If the innermost element that holds nearly all content
lies in an article or main element, all lines of such elements with content are
the main text; otherwise those of the smallest element that holds all content.
Text in links doesn't count as content when the place is looked for, so menus
beside the text stay out.  Also left out are parts that say what they are: menus,
page headers and footers, sidebars, notices, adverts, forms, comments.  A form, or
a part that only a class, id or role calls so, stays if it holds most of the
content, unless an article stands beside it.  Reader comments go however long they
are, if there is other text."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that start and end a line of text.
BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody tfoot"
    " thead title tr ul".split()
)
#: Blocks that can hold other blocks; the main text is looked for in them.
CONTAINERS = BLOCKS - set("dd dt h1 h2 h3 h4 h5 h6 hr li p summary legend".split())
#: Elements whose text is never content.
ASIDES = set(
    "aside button dialog footer head header iframe label legend menu nav noscript object script select style svg"
    " template textarea".split()
)
#: The same, said by a class, id or role, alone or joined with PART_WORDS.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer form header menu modal nav navbar navigation newsletter notice popup"
    " promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = {"comment", "comments", "disqus", "replies"}
#: Names that tell even beside words that are not listed here, as in ``user-comments``.
SURE_NAMES = COMMENT_NAMES | set("ad ads adsbygoogle advert adverts advertisement newsletter sponsor sponsored".split())
#: Words of names that say what an element has or does, not what it is.
STATE_WORDS = set("closed disabled enabled has hide no open show with without".split())
PART_WORDS = set(
    "area articles bar block body bottom box button buttons container desktop fixed form global google icons inner"
    " item items left link links list main media mobile outer page posts primary right secondary section signup site"
    " slot sticky stories tabs text thread top trail unit widgets wrap wrapper".split()
)
#: Elements that may lack an end tag, and what encloses them so that no tag within ends them.
UNENDED = {
    "head": {"template"},
    "p": {"table", "template", "button", "object"},
    "li": {"ul", "ol", "menu", "table", "template", "object"},
    **dict.fromkeys(("dd", "dt"), {"dl", "table", "template", "object"}),
    **dict.fromkeys(("caption", "td", "th", "tr", "tbody", "tfoot", "thead"), {"table", "template"}),
}
#: The elements that a start tag ends, inner ones first.
ENDS = {
    **dict.fromkeys(BLOCKS - set("body head html legend tbody tfoot thead title tr".split()), ("p",)),
    "body": ("head",),
    "li": ("p", "li"),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("caption", "td", "th")),
    "tr": ("caption", "td", "th", "tr"),
    **dict.fromkeys(("tbody", "tfoot", "thead"), ("caption", "td", "th", "tr", "tbody", "tfoot", "thead")),
}
#: Blocks that keep an item around them open when another item starts inside.
ITEM_WALLS = (CONTAINERS - {"address", "div"}) | {"template", "button", "object"}
#: Elements that a page's head can hold; any other ends it.
HEAD_PARTS = set("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
SIGMA = 1.5
REGION_SHARE = 0.9
LINK_SHARE = 0.8  # from which a line is a line of links


def names_aside(name: str) -> bool:
    """Whether a class, id or role such as ``sidebar`` or ``site-footer`` names
    an aside; ``has-sidebar`` and ``search-methods`` name something else."""
    words = _name_words(name)
    known = not ASIDE_NAMES.isdisjoint(words) and ASIDE_NAMES | PART_WORDS >= set(words)
    return known or _main_word(words) in SURE_NAMES


def names_comments(name: str) -> bool:
    """Whether a name such as ``reader-comments`` or ``comment-thread`` calls an element reader comments."""
    return _main_word(_name_words(name)) in COMMENT_NAMES


def _name_words(name: str) -> list[str]:
    return [word for word in re.split(r"[_-]+", name.lower()) if word and not word[0].isdigit()]


def _main_word(words: list[str]) -> str | None:
    """The last word that doesn't merely call the element a part of something."""
    telling = [word for word in words if word not in PART_WORDS]
    return telling[-1] if telling and STATE_WORDS.isdisjoint(words) else None


class _Lines(HTMLParser):
    """Gathers ``lines``: (text, tags, innermost container, characters in links)
    outside of ASIDES.

    Containers are numbered as they open, from 1; ``parents`` has the container
    around each, 0 for none; ``articles`` are the article and main elements,
    ``named`` forms and the elements that a name calls an aside, ``comments`` those
    that it calls reader comments; they count as containers."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, number, inside an aside
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag stands in ``open``
        self.parents = [0]
        self.articles: set[int] = set()
        self.named: set[int] = set()
        self.comments: set[int] = set()
        self.in_link = False
        self.linked = 0
        self.words: list[str] = []
        self.tags = 0

    def container(self) -> int:
        return self.open[-1][1] if self.open else 0

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.lines.append((text, self.tags, self.container(), self.linked))
            self.tags = 0
        self.words = []
        self.linked = 0

    def end(self, tag: str, walls: Iterable[str] = ()) -> None:
        """End the innermost open ``tag`` and all inside of it, unless one of
        ``walls`` stands between."""
        places = self.places[tag]
        if places and not any(self.places[wall] and self.places[wall][-1] > places[-1] for wall in walls):
            if self.container() != (self.open[places[-1] - 1][1] if places[-1] else 0):
                self.end_line()
            for _ in range(len(self.open) - places[-1]):
                self.places[self.open.pop()[0]].pop()

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.end("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        self.tags += 1
        if tag not in HEAD_PARTS:
            self.end_head()
        for ended in ENDS.get(tag, ()):
            self.end(ended, ITEM_WALLS if ended in ("li", "dd", "dt") else UNENDED[ended])
        # Ids of headings, terms and inline elements are anchors, made from their text.
        telling = ("class", "id", "role") if tag in CONTAINERS or tag == "td" else ("class", "role")
        names = [name for kind, value in attrs if kind in telling and value for name in value.split()]
        named = tag == "form" or (tag not in ("html", "body") and any(map(names_aside, names)))
        self.in_link = tag == "a" or self.in_link
        aside = tag in ASIDES
        if tag in VOID or not (aside or named or tag in BLOCKS or tag in UNENDED):
            return
        if aside or named:
            self.end_line()
        number = self.container()
        if tag in CONTAINERS or named:
            self.parents.append(number)
            number = len(self.parents) - 1
            if tag in ("article", "main"):
                if not named:
                    self.articles.add(number)
            elif named:
                self.named.add(number)
            if named and any(map(names_comments, names)):
                self.comments.add(number)
        self.places[tag].append(len(self.open))
        self.open.append((tag, number, aside or self.hidden()))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        self.in_link = self.in_link and tag != "a"
        self.end(tag, UNENDED.get(tag, ()))

    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if not self.hidden():
            self.words.append(data)
            self.linked += len(data.strip()) if self.in_link else 0


def _find_content(page: _Lines) -> tuple[np.ndarray, list[float]]:
    """Which lines are content, and how much of it each container holds.  Lines
    made of links count only if there are no others."""
    texts, tags, containers, linked = zip(*page.lines)
    sizes = np.array([len(text) for text in texts], dtype=float)
    ratios = sizes / np.maximum(1, tags)
    reach = int(3 * SIGMA)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    weights = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]  # less at the page's ends
    smooth = np.convolve(ratios, kernel)[reach:-reach] / weights
    content = smooth >= min(smooth.std(), smooth.max())
    own = np.where(content & (np.array(linked) < LINK_SHARE * sizes), sizes, 0)
    held = np.bincount(containers, own if own.any() else np.where(content, sizes, 0), len(page.parents)).tolist()
    for element in range(len(held) - 1, 0, -1):  # inner containers have larger numbers
        held[page.parents[element]] += held[element]
    return content, held


def _drop_named(page: _Lines) -> None:
    """Drop the lines of forms and of elements that a name calls an aside, but for
    those that hold most of the content and have no article beside them.  Reader
    comments stay only if they hold all articles or all content."""
    held = _find_content(page)[1]
    around = [int(element in page.articles) for element in range(len(held))]
    within = around.copy()
    for element in range(1, len(held)):
        around[element] += around[page.parents[element]]
    for element in range(len(held) - 1, 0, -1):
        within[page.parents[element]] += within[element]
    dropped = [False] * len(held)
    for element in range(1, len(held)):
        beside = not within[element] and around[element] < within[0]
        small = held[element] <= held[0] / 2
        if element in page.comments:
            goes = within[element] < within[0] or (not within[0] and held[element] < held[0])
        else:
            goes = element in page.named and (small or beside)
        dropped[element] = dropped[page.parents[element]] or goes
    page.lines = [line for line in page.lines if not dropped[line[2]]]


def main_text(html: str | None) -> str:
    """The content blocks of a page, each on a line of its own; empty for null,
    empty or text-free input."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if page.lines and page.named | page.comments:
        _drop_named(page)
    if not page.lines:
        return ""
    content, held = _find_content(page)
    texts, _, containers, _ = zip(*page.lines)
    located = max(element for element, size in enumerate(held) if size >= REGION_SHARE * held[0])
    whole = [0] * len(held)  # the outermost article or main element around each, 0 for none
    for element in range(1, len(held)):
        whole[element] = whole[page.parents[element]] or (element if element in page.articles else 0)
    if whole[located]:
        kept = {whole[container] for container, marked in zip(containers, content) if marked} - {0}
        inside = [element in kept for element in whole]
    else:
        region = max(element for element, size in enumerate(held) if size == held[0])
        inside = [element == region for element in range(len(held))]
        for element in range(region + 1, len(held)):
            inside[element] = inside[page.parents[element]]
    return "\n".join(text for text, element in zip(texts, containers) if inside[element])


def extract_text(html: Column) -> Column:
    """``main_text`` as a column."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return extract(html)
