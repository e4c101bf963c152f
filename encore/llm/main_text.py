"""The main text of web pages.

The standard library's parser streams a page's tags and text into lines, one for each
block of the page.  Menus, notices, adverts, forms and comments are left out.  What else
stands in the page's articles is its main text.  Where no article is marked, the ratio of
text to tags of each line, smoothed over its neighbours, tells which regions of the page
hold its content; every line of such a region stays, however short.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split()
)
HIDDEN = frozenset("script style noscript template head title svg iframe object select textarea button form".split())
APART = frozenset("nav footer aside menu dialog".split())
ARTICLES = frozenset("article main".split())
REGIONS = frozenset("html body div section center fieldset td article main".split())
# Elements that end an open one of the second set when they start, up to the nearest of the third.
IMPLIED_ENDS = (
    (frozenset("li".split()), frozenset("li".split()), frozenset("ul ol menu".split())),
    (frozenset("dt dd".split()), frozenset("dt dd".split()), frozenset("dl".split())),
    (frozenset("td th tr tbody tfoot".split()), frozenset("td th".split()), frozenset("table".split())),
    (frozenset("tr tbody tfoot".split()), frozenset("tr".split()), frozenset("table".split())),
)
APART_NAMES = re.compile(
    r"(?:(?:site|page|main|post|article|top|bottom|left|right|global|cookie|social|user)[_-])?"
    r"(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promos?|banner|sidebar|side-bar|aside|nav|navbar|navigation|menu|breadcrumbs?|"
    r"footer|masthead|site-header|page-header|comments?|disqus|replies|cookies?|consent|gdpr|notices?|popup|modal|overlay|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|subscription|signup|login|widgets?|toolbar|pagination|pager)"
    r"(?:[_-](?:bar|box|block|area|section|wrap|wrapper|container|inner|list|links|items?|buttons?|form|widget|thread|\d+))*",
    re.IGNORECASE,
)
APART_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())
MENU_LINKS = 3
MENU_RATIO = 10.0  # characters per tag; titles of works in a list of sources have more
SMOOTHING = np.exp(-0.5 * np.arange(-3, 4) ** 2)  # a Gaussian over three lines to each side
RICH = 0.5  # of the page's typical smoothed ratio


@dataclass(frozen=True)
class Element:
    tag: str = ""
    hidden: bool = False
    apart: bool = False
    named: bool = False  # set apart by its name only, which an article inside may belie
    article: int = 0
    region: int = 0


@dataclass(frozen=True)
class Line:
    text: str
    tags: int
    of: Element
    links: frozenset[int]  # empty if the line has words outside links

    @property
    def ratio(self) -> float:
        return len(self.text) / self.tags


class Lines(HTMLParser):
    """Collects a page's lines.  Only blocks are kept open, so each tag costs the same on any page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element()]
        self.count: Counter[str] = Counter()
        self.articles = self.regions = self.anchors = self.link = 0
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = 1
        self.links: set[int] = set()
        self.plain = False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.open[-1], frozenset(() if self.plain else self.links)))
        if self.parts:
            self.parts, self.tags, self.links, self.plain = [], 1, set(), False

    def end_element(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the innermost open element of ``tags`` unless one of ``within`` is further in."""
        if not any(self.count[tag] for tag in tags):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                self.count.subtract(e.tag for e in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        names = dict(attrs)
        if tag in INLINE:
            if tag == "a":
                self.anchors += "href" in names
                self.link = self.anchors if "href" in names else 0
            return
        self.end_line()
        if tag in VOID:
            return
        if self.open[-1].tag == "p":
            self.end_element(frozenset("p"), frozenset())
        for starts, ended, within in IMPLIED_ENDS:
            if tag in starts:
                self.end_element(ended, within)
        outer = self.open[-1]
        apart, named, article, region = outer.apart, outer.named, outer.article, outer.region
        if tag in ARTICLES or tag == "body":
            # A page's article does not belong to a menu that was never closed.
            apart = apart and outer.tag not in ("nav", "ul", "li", "header")
            self.articles += tag in ARTICLES and not article
            article = article or (self.articles if tag in ARTICLES else 0)
        if tag in REGIONS:
            self.regions += 1
            region = self.regions
        apart = apart or tag in APART or (tag == "header" and not article) or names.get("role") in APART_ROLES or "hidden" in names
        if tag not in ("html", "body"):
            named = named or any(map(APART_NAMES.fullmatch, f"{names.get('class') or ''} {names.get('id') or ''}".split()))
        self.open.append(Element(tag, outer.hidden or tag in HIDDEN, apart, named, article, region))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.link = 0
        if tag not in INLINE:
            self.end_line()
            self.end_element(frozenset((tag,)), frozenset())

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden and not self.open[-1].apart:
            self.parts.append(data)
            if self.link:
                self.links.add(self.link)
            else:
                self.plain = self.plain or any(map(str.isalnum, data))


def _without_menus(lines: list[Line]) -> Iterator[Line]:
    """Leave out runs of links with little text."""
    for linked, run in groupby(lines, lambda line: bool(line.links)):
        run = list(run)
        links = frozenset().union(*(line.links for line in run))
        high = sum(len(line.text) for line in run) >= MENU_RATIO * sum(line.tags for line in run)
        if not linked or high or len(links) < MENU_LINKS:
            yield from run


def _rich_regions(lines: list[Line]) -> list[Line]:
    """All lines of the regions in which some line's smoothed ratio comes near the page's typical one.

    Ratios count by their logarithm, so that one long paragraph does not make others look poor.
    """
    if not lines:
        return []
    ratios = np.log1p([line.ratio for line in lines])
    weights = np.convolve(np.ones(len(lines)), SMOOTHING)[3:-3]
    smooth = np.convolve(ratios, SMOOTHING)[3:-3] / weights
    typical = np.average(smooth, weights=[len(line.text) for line in lines])
    rich = {line.of.region for line, s in zip(lines, smooth, strict=True) if s >= RICH * typical}
    return [line for line in lines if line.of.region in rich]


def main_text(html: str) -> str:
    """The page's main text, its blocks joined by spaces; empty if it has none."""
    reader = Lines()
    reader.feed(html)
    reader.close()
    reader.end_line()
    plain = [line for line in reader.lines if not line.of.named]
    # Names are hints: what they set apart counts where the page has nothing else.
    for lines in (plain, reader.lines):
        marked = [line for line in lines if line.of.article]
        if marked:
            return " ".join(line.text for line in marked)
    return " ".join(line.text for line in _rich_regions(list(_without_menus(plain or reader.lines))))


def extract(pages: DataFrame) -> DataFrame:
    """Replace the column ``html`` by ``text``, the page's main text; a null page has an empty one."""
    pages = pages.drop("text")
    own = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields if f.name != "html")

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = pa.array([main_text(h.as_py() or "") for h in part.column(part.schema.get_field_index("html"))], pa.string())
                rest = part.drop_columns(["html"])
                yield pa.RecordBatch.from_arrays([*rest.columns, texts], [*rest.schema.names, "text"])

    return pages.mapInArrow(extracted, f"{own}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = extract(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
