"""Main text of web pages by boosted trees over DOM nodes.

Every element gets features of itself, its subtree, its attributes and its siblings,
and boosted trees score how likely it belongs to the article. The choice is then made
from the root down: a page is outside the article until a subtree enters it, and a
part that leaves the article takes everything below it along, so a node and its
ancestors never contradict each other.

The trees are trained on pages composed from texts of the corpus in many layouts,
where the article is known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.boosting import Boosted, boost

# Pages whose texts the training layouts are composed of, and layouts per page.
FIT_PAGES = 300
FIT_LENGTH = 200_000
LAYOUTS = 3
# What it costs to enter and to leave the article, in weighted log-odds.
ENTER, LEAVE = 2.0, 1.0

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object select textarea button".split())
# Elements that can stand in a head; any other, or text, ends a head that is still open.
HEAD_PARTS = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that an opening tag of the same group closes if their end tag is missing.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
# Words in class, id and role attributes, by what they usually mark.
ARTICLE_WORDS = frozenset("article articlebody body content entry main post story text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement author banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies copyright disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promoted related reply replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe tags toolbar widget".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
OTHER_TAGS = frozenset({"nav", "footer", "aside", "header", "form", "menu", "dialog"})
_TOKEN = re.compile(r"[a-z]+")
# Paragraph, heading, list, link, usual article element, usual other element.
_PLAIN = (0, 0, 0, 0, 0, 0)
_KINDS = (
    {"p": (1, 0, 0, 0, 0, 0), "a": (0, 0, 0, 1, 0, 0)}
    | {f"h{i}": (0, 1, 0, 0, 0, 0) for i in range(1, 7)}
    | {t: (0, 0, 1, 0, 0, 0) for t in ("ul", "ol", "li")}
    | {t: (0, 0, 0, 0, 1, 0) for t in ARTICLE_TAGS}
    | {t: (0, 0, 0, 0, 0, 1) for t in OTHER_TAGS}
)


class Page(HTMLParser):
    """A page as parallel lists of elements, and its visible text in blocks."""

    def __init__(self, html: str, labelled: bool = False):
        """``labelled`` pages mark the article for training; other pages may use any attribute."""
        super().__init__(convert_charrefs=True)
        self._labelled = labelled
        self.tags, self.parents, self.marks, self.labels = ["#root"], [-1], [(0, 0)], [0]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.block = 0
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._hidden = 0
        self.feed(html)
        self.close()

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in HEAD_PARTS and self._in_head():
            self.handle_endtag("head")
        if tag in BLOCKS:
            self.block += 1
            self._close_implied({"p"}, BLOCKS - {"p"})
        if tag in CLOSES:
            self._close_implied(CLOSES[tag], {"ul", "ol", "dl", "table", "select"})
        found: list[str] = []
        label = self.labels[self._open[-1]]
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                found += _TOKEN.findall(value.lower())
            elif self._labelled and name == "data-article":
                label = int(value)
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.marks.append((sum(w in ARTICLE_WORDS for w in found), sum(w in OTHER_WORDS for w in found)))
        self.labels.append(label)
        if tag not in VOID:
            self._open.append(len(self.tags) - 1)
            self._open_tags[tag] += 1
            self._hidden += tag in HIDDEN
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self.handle_endtag("head")
        if not self._hidden:
            self.texts.append((self._open[-1], self.block, data))

    def _in_head(self) -> bool:
        return self.tags[self._open[-1]] == "head"

    def _pop(self) -> str:
        tag = self.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        self._hidden -= tag in HIDDEN
        return tag

    def _close_implied(self, closed: set[str], barriers: frozenset[str] | set[str]) -> None:
        if not any(self._open_tags[tag] for tag in closed):
            return
        for at in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[at]]
            if tag in closed:
                while len(self._open) > at:
                    self._pop()
                return
            if tag in barriers:
                return

    def features(self) -> np.ndarray:
        """One row of numbers per element."""
        n = len(self.tags)
        tags, parents = self.tags, self.parents
        own, stops = [0] * n, [0] * n
        for element, _, text in self.texts:
            own[element] += len(text.strip())
            stops[element] += text.count(".") + text.count(",")
        links = [size if tag == "a" else 0 for size, tag in zip(own, tags)]
        good = [m[0] + 2 * (t in ARTICLE_TAGS) for m, t in zip(self.marks, tags)]
        poor = [m[1] + 2 * (t in OTHER_TAGS) for m, t in zip(self.marks, tags)]
        whole, all_stops, nodes = own.copy(), stops, [1] * n
        children, order, depth, nearest = [0] * n, [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            p = parents[i]
            depth[i] = depth[p] + 1
            order[i] = children[p]
            children[p] += 1
            here = good[i] - poor[i]
            nearest[i] = (here > 0) - (here < 0) if here else nearest[p]
            good[i] += good[p]
            poor[i] += poor[p]
        for i in range(n - 1, 0, -1):
            p = parents[i]
            whole[p] += whole[i]
            all_stops[p] += all_stops[i]
            nodes[p] += nodes[i]
            links[p] += links[i]
        own, whole, all_stops, nodes, links, children, order, depth = np.array(
            [own, whole, all_stops, nodes, links, children, order, depth], float
        )
        up = np.maximum(parents, 0)
        kinds = np.array([_KINDS.get(t, _PLAIN) for t in tags], float)
        return np.column_stack(
            [
                depth, np.log1p(own), np.log1p(whole), whole / nodes, links / (whole + 1), all_stops / (whole + 1),
                nodes, children[up], order / (children[up] + 1), whole / (whole[up] + 1), whole[up] / (whole[0] + 1),
                np.log1p(whole[up]), links[up] / (whole[up] + 1), self.marks, good, poor, nearest, kinds,
            ]
        )

    def choose(self, logits: np.ndarray) -> np.ndarray:
        """Whether each element's own text is in the article, decided from the root down."""
        n = len(self.tags)
        size = np.zeros(n)
        for element, _, text in self.texts:
            size[element] += len(text.strip())
        inside = (np.clip(logits, -4, 4) * np.log1p(size)).tolist()
        outside = [0.0] * n
        for i in range(n - 1, 0, -1):
            p = self.parents[i]
            outside[p] += max(outside[i], inside[i] - ENTER)
            inside[p] += max(inside[i], -LEAVE)
        state = np.zeros(n, np.int8)  # 0 outside, 1 inside, 2 left
        for i in range(1, n):
            before = state[self.parents[i]]
            if before == 0:
                state[i] = inside[i] - ENTER > outside[i]
            elif before == 1:
                state[i] = 1 if inside[i] >= -LEAVE else 2
            else:
                state[i] = 2
        return state == 1

    def text(self, chosen: np.ndarray) -> str:
        """Text of the chosen elements: white space as one space, blocks two newlines apart."""
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.texts:
            if chosen[element]:
                blocks.setdefault(block, []).append(text)
        joined = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n\n".join(b for b in joined if b)


def compose(rng: random.Random, paragraphs: list[str], phrases: list[str]) -> str:
    """A training page: paragraphs as its article, phrases and other parts around it."""

    def escape(t):
        return t.replace("&", "&amp;").replace("<", "&lt;")

    def some():
        return escape(rng.choice(phrases))

    def other(kinds: list[str]) -> str:
        kind = rng.choice(kinds)
        tag = kind if kind in OTHER_TAGS and rng.random() < 0.6 else "div"
        mark = f' class="{kind}{rng.choice(["", "-box", " block", "-inner"])}"' if tag == "div" or rng.random() < 0.3 else ""
        style = rng.random()
        if kind in ("comments", "reply", "related") or style < 0.2:
            inner = "".join(f"<p>{escape(rng.choice(paragraphs))[: rng.randint(20, 400)]}</p>" for _ in range(rng.randint(1, 4)))
        elif style < 0.6:
            inner = "<ul>" + "".join(f'<li><a href="/x">{some()[:30]}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"
        else:
            inner = some()
        return f'<{tag}{mark} data-article="0">{inner}</{tag}>'

    before = ["nav", "menu", "header", "banner", "cookie notice", "ad", "breadcrumb", "search", "form", "sidebar", "aside"]
    after = ["footer", "comments", "related", "share", "sidebar", "aside", "newsletter", "ad", "form", "copyright", "promo"]
    tag, mark = rng.choice(
        [("article", ""), ("main", ""), ("article", ' class="post"'), ("div", ' class="post-content"'), ("div", ' id="content"'),
         ("section", ' class="entry"'), ("div", ' class="article-body"'), ("div", ' class="story"'), ("div", "")]
    )
    title, *rest = paragraphs
    body = [f"<h1>{escape(title)[:60]}</h1>"] + [f"<p>{escape(p)}</p>" for p in (rest or [title])]
    if rng.random() < 0.3:
        body.insert(rng.randint(1, len(body)), other(["ad", "share", "related", "newsletter", "promo"]))
    if rng.random() < 0.2:
        body.append(other(["comments", "share", "footer"]))
    main = f'<{tag}{mark} data-article="1">{"".join(body)}</{tag}>'
    if rng.random() < 0.3:
        main = f"<div>{main}{other(after)}</div>"
    head = "".join(other(before) for _ in range(rng.randint(0, 4)))
    tail = "".join(other(after) for _ in range(rng.randint(0, 4)))
    return f"<html><body>{head}{main}{tail}</body></html>"


def fit(pages: list[str], seed: int = 3) -> Boosted:
    """Train on layouts composed from the texts of some pages."""
    rng = random.Random(seed)
    long_texts, phrases = [], ["Home", "Contact", "All rights reserved."]
    for html in pages:
        page = Page(html)
        blocks = page.text(np.ones(len(page.tags), bool)).split("\n\n")
        long_texts.append([b for b in blocks if len(b) > 40])
        phrases += [b[:120] for b in blocks if 0 < len(b) <= 120]
    rows, labels = [], []
    for paragraphs in [p for p in long_texts if p] or [["A short text, for lack of any other."]]:
        for _ in range(LAYOUTS):
            page = Page(compose(rng, paragraphs[: rng.randint(1, 12)], phrases), labelled=True)
            rows.append(page.features())
            labels += page.labels
    return boost(np.concatenate(rows), np.array(labels, float))


def fit_on(pages: DataFrame, max_pages: int = FIT_PAGES) -> Boosted:
    """Fit on the texts of at most ``max_pages`` pages, chosen by a hash of the page.

    Pages above ``FIT_LENGTH`` characters are not used for fitting.
    """
    known = pages.where(F.length("html") <= FIT_LENGTH).select("html")
    rows = known.orderBy(F.xxhash64("html"), "html").limit(max_pages).toLocalIterator()
    return fit(sorted(r.html for r in rows))


def extract(pages: list[str | None], model: Boosted) -> list[str]:
    """Main text of each page; empty for a null or empty page."""
    parsed = [Page(html or "") for html in pages]
    logits = model.logits(np.concatenate([page.features() for page in parsed]))
    ends = np.cumsum([len(page.tags) for page in parsed])
    return [page.text(page.choose(part)) for page, part in zip(parsed, np.split(logits, ends[:-1]))]


def main_text(html: str | Column, model: Boosted) -> Column:
    """Main text of every page, whole pages in one narrow pass."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            html = batch.tolist()
            parts = (extract(html[at : at + 100], model) for at in range(0, len(html), 100))
            yield pd.Series([text for part in parts for text in part], dtype=object)

    return texts(html)
