"""Main text of web pages by consensus paths of their host.

A page is parsed into its block containers. Each container has a generalised
path: the tags and classes from the body down, with digits in class names
removed so that generated names agree between pages. On every page the
containers are scored by the text they hold, less links; the best one casts a
vote for its path, weighted by its text. Spark sums the votes per host. The
pages are then read again, and the text comes from the host's winning path.
Pages without that path fall back on their own best container. Where an article
or main element encloses the container, all of that element is taken, so that
headline and lead stay with the body. Elsewhere the headline before the container is added.

Navigation, headers, footers, asides, forms, adverts, notices and reader
comments are left out wherever they lie. A name that only mentions furniture, such as
``with-sidebar``, and a form may also wrap the page: these are left out unless they hold an
article or most of the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import beside, join_lookup, read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
SKIPPED = {
    "head", "script", "style", "noscript", "template", "nav", "footer", "aside", "button", "select", "textarea",
    "iframe", "svg", "object", "dialog", "menu",
}
# Anything else ends the head, whose end tag may be missing.
IN_HEAD = {"title", "meta", "link", "base", "style", "script", "noscript", "template"}
SKIPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu"}
# Words in class names and ids that mark page furniture, with their plurals.
FURNITURE = re.compile(
    r"(?:^|[-_\s])(?:ad|advert|advertisement|sponsor|sponsored|promo|banner|cookie|consent|notice|popup|modal|newsletter|"
    r"subscribe|nav|navbar|navigation|menu|breadcrumb|sidebar|aside|widget|related|recommended|share|social|footer|"
    r"masthead|site-header|comment|comments-area|disqus|replies|reply|login|search)s?(?:$|[-_\s])",
    re.IGNORECASE,
)
# Words that go with furniture: "share-buttons" names nothing else, "related-work" does.
PART = re.compile(
    r"(?:area|bar|block|box|button|card|container|form|group|icon|inner|item|link|list|panel|post|article|signup|slot|"
    r"story|storie|toggle|wrap|wrapper|site|header|\d+)?s?",
    re.IGNORECASE,
)
# Elements whose ids are made from titles or terms.
TITLED = INLINE | {"h1", "h2", "h3", "h4", "h5", "h6", "p", "li", "dt", "dd"}
CLOSED_BY = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
WHITE = re.compile(r"\s+")


def names_furniture(tag: str, classes: str, name: str) -> bool | None:
    """Whether an element's classes or id mark page furniture: True if one names nothing else, None if one mentions it."""
    if not FURNITURE.search(f"{classes} {name}"):
        return False
    whole = [*classes.split(), *([] if tag in TITLED else [name])]
    named = any(
        FURNITURE.search(n) and all(FURNITURE.search(w) or PART.fullmatch(w) for w in re.split(r"[-_\s]+", n)) for n in whole
    )
    return named or None


class PageBlocks(HTMLParser):
    """Collects text blocks, each with the containers it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: tag, whether text below is skipped, container path so far, container number, doubtful wrappers.
        self.open: list[tuple[str, bool, str, int, tuple[int, ...]]] = [("", False, "", -1, ())]
        self.containers: list[tuple[str, int]] = []
        self.tags: list[str] = []
        self.blocks: list[tuple[int, str, int]] = []
        self.wrappers: list[tuple[int, ...]] = []  # of each block
        self.headlines: set[int] = set()  # places of blocks in an h1 element
        self.with_article: set[int] = set()  # wrappers around an article
        self.text: list[str] = []
        self.doubts = 0
        self.linked = 0
        self.in_link = 0

    def article_around(self, number: int) -> int:
        """The nearest article or main element from container ``number`` outwards, or -1."""
        while number >= 0 and self.tags[number] not in ("article", "main"):
            number = self.containers[number][1]
        return number

    def end_block(self) -> None:
        if self.text:
            text = WHITE.sub(" ", "".join(self.text)).strip()
            if text:
                if any(tag == "h1" for tag, *_ in self.open):
                    self.headlines.add(len(self.blocks))
                self.blocks.append((self.open[-1][3], text, self.linked))
                self.wrappers.append(self.open[-1][4])
            self.text, self.linked = [], 0

    def without_furniture(self) -> PageBlocks:
        """Drop the blocks in doubtful wrappers that hold neither an article nor most of the text."""
        sizes = [len(text) for _, text, _ in self.blocks]
        held: dict[int, int] = {}
        for size, wrappers in zip(sizes, self.wrappers):
            for w in wrappers:
                held[w] = held.get(w, 0) + size
        dropped = {w for w, size in held.items() if w not in self.with_article and 2 * size <= sum(sizes)}
        if dropped:
            kept = [i for i, wrappers in enumerate(self.wrappers) if dropped.isdisjoint(wrappers)]
            self.headlines = {new for new, old in enumerate(kept) if old in self.headlines}
            self.blocks = [self.blocks[i] for i in kept]
        return self

    def close_to(self, depth: int) -> None:
        if any(tag not in INLINE for tag, *_ in self.open[depth:]):
            self.end_block()
        self.in_link -= sum(tag == "a" for tag, *_ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
            return
        if len(self.open) < 4 and tag not in IN_HEAD:
            for depth in range(1, len(self.open)):
                if self.open[depth][0] == "head":
                    self.close_to(depth)
                    break
        if tag not in INLINE:
            for depth in range(len(self.open) - 1, 0, -1):
                name = self.open[depth][0]
                if name in CLOSED_BY.get(tag, {"p"} if tag not in VOID else ()):
                    self.close_to(depth)
                    break
                if name in CONTAINERS or name in ("ul", "ol", "dl", "table"):
                    break
            self.end_block()
        if tag in VOID:
            return
        _, skipped, path, number, wrappers = self.open[-1]
        given = dict(attrs)
        classes, name = given.get("class") or "", given.get("id") or ""
        around = self.article_around(number)
        furniture = tag not in ("html", "body") and bool(classes or name) and names_furniture(tag, classes, name)
        doubtful = furniture is None or tag == "form"
        in_article = around >= 0 or tag in ("article", "main")
        skipped = (
            skipped
            or tag in SKIPPED
            or (tag == "header" and not in_article)
            # An article in an article is a comment on it, or another story.
            or (tag == "article" and around >= 0 and self.tags[around] == "article")
            or "hidden" in given
            or (given.get("role") or "").lower() in SKIPPED_ROLES
            or furniture is True
            or (tag == "form" and in_article)
        )
        if doubtful and not in_article:
            self.doubts += 1
            wrappers = (*wrappers, self.doubts)
        if tag in ("article", "main") and not skipped:
            self.with_article.update(wrappers)
        if tag in CONTAINERS and not skipped:
            kinds = sorted(set(re.sub(r"\d+", "", given.get("class") or "").split()))
            path = f"{path}/{'.'.join([tag, *kinds])}"
            self.containers.append((path, number))
            self.tags.append(tag)
            number = len(self.containers) - 1
        self.open.append((tag, skipped, path, number, wrappers))
        self.in_link += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self.close_to(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][1]:
            self.text.append(data)
            self.linked += len(data) if self.in_link else 0


def parse_page(html: str) -> PageBlocks:
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page.without_furniture()


def container_scores(page: PageBlocks) -> list[float]:
    """Characters of text each container holds outside links; text of a container inside it counts for nine tenths."""
    scores = [0.0] * len(page.containers)
    for number, text, linked in page.blocks:
        worth = float(max(len(text) - 2 * linked, 0))
        while number >= 0:
            scores[number] += worth
            worth *= 0.9
            number = page.containers[number][1]
    return scores


def best_path(html: str) -> tuple[str | None, float]:
    """Path and score of the page's best container (the first of equals), or None without text."""
    page = parse_page(html)
    scores = container_scores(page)
    top = max(range(len(scores)), key=scores.__getitem__, default=None)
    return (page.containers[top][0], scores[top]) if top is not None and scores[top] > 0 else (None, 0.0)


def main_text(html: str, path: str | None) -> str:
    """Blocks of the articles around the containers with ``path`` (else the page's best container), one per line.

    Containers outside any article or main element stand for themselves.
    """
    page = parse_page(html)
    chosen = {i for i, (p, _) in enumerate(page.containers) if p == path}
    if not chosen:
        scores = container_scores(page)
        chosen = {max(range(len(scores)), key=scores.__getitem__)} if scores else set()
    chosen = {around if (around := page.article_around(i)) >= 0 else i for i in chosen}
    for i, (_, parent) in enumerate(page.containers):
        if parent in chosen:
            chosen.add(i)
    if not page.containers:
        return "\n".join(text for _, text, _ in page.blocks)
    places = [place for place, (number, _, _) in enumerate(page.blocks) if number in chosen]
    if places and not any(page.article_around(number) >= 0 for number in chosen) and page.headlines.isdisjoint(places):
        places = [*[h for h in sorted(page.headlines) if h < places[0]][-1:], *places]
    return "\n".join(page.blocks[place][1] for place in places)


def extract_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text of ``html`` to every page; other columns stay, but one named ``column`` is replaced.

    NULL or empty html gives the empty text. Hosts come from ``url``; pages with a
    NULL or unreadable one vote together. Of paths with equal votes the first in
    alphabetical order wins.
    """

    @F.pandas_udf("struct<path: string, score: double>")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for htmls in batches:
            yield pd.DataFrame([best_path(h) for h in htmls], columns=["path", "score"])

    @F.pandas_udf("string")
    def read(htmls: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(htmls, paths)], dtype="object")

    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    votes = (
        pages.select(host.alias("_host"), vote(html).alias("v"))
        .groupBy("_host", "v.path")
        .agg(F.sum("v.score").alias("votes"))
    )
    # Pages without text vote for no path, with nothing. Filtering them out here would parse every page twice.
    winners = votes.groupBy("_host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("_path")).checkpoint()
    rows = pages.select(F.struct("*").alias("row"), host.alias("_host"), html.alias("_html"))
    return join_lookup(rows, winners, ["_host"], "left").select(*beside(pages, column), read("_html", "_path").alias(column))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page in ``folder``."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
