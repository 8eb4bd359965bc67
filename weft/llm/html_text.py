"""Main-text extraction from web pages by text-to-tag ratio.

The parser's events cut a page into lines at block elements. Each line has a
ratio of text to tags; the ratios are smoothed with a Gaussian, and lines above
the spread of the smoothed values are content. The element that holds content
lines is a content region, so its short paragraphs and headings stay too. An
article or main element is one region with all that stands in it, but for articles
inside a main element: if they hold most of its text, they are the content.

Elements whose end tags are left out end where HTML says they do.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import read_table, ship_package

#: Elements whose text is never shown.
HIDDEN = frozenset("head title script style noscript template svg iframe object select textarea button".split())
#: Elements that hold page furniture.
FURNITURE = frozenset("nav footer aside form menu dialog".split())
#: Elements that run inside a line; every other element ends it.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that can be a content region.
REGIONS = frozenset("html body main article section div".split())
#: Regions that are not divided any further.
WHOLE = frozenset("main article".split())
#: Elements that only their own end tag or that of another of them closes.
ENCLOSING = REGIONS | {"td", "blockquote"}
#: Elements that may stand in a head; any other ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that end an open paragraph.
BLOCKS = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
#: Which open elements a start tag ends, and the elements beyond which it ends none.
ENDS = {
    **{tag: (frozenset({"p"}), frozenset({"table", "td", "th", "caption"})) for tag in BLOCKS},
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    **{tag: (frozenset({"dt", "dd"}), frozenset({"dl"})) for tag in ("dt", "dd")},
    **{tag: (frozenset({"td", "th"}), frozenset({"tr", "table"})) for tag in ("td", "th")},
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    **{tag: (frozenset({"thead", "tbody", "tfoot", "caption"}), frozenset({"table"})) for tag in ("thead", "tbody", "tfoot")},
}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in class, id or role that mark furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|menu|modal|nav|navbar"
    r"|navigation|newsletter|notices?|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
SMOOTHING = 1.0
_KERNEL = np.exp(-0.5 * (np.arange(-2, 3) / SMOOTHING) ** 2)


class _Lines(HTMLParser):
    """Collects the lines of a page: text, number of tags, region."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        # element, whether its text is left out, region, the article or main element that it is in
        self.open: list[tuple[str, bool, int, str]] = []
        self.names: Counter[str] = Counter()
        #: regions of articles in a main element, and that element's region
        self.inside: dict[int, int] = {}
        self.text: list[str] = []
        self.tags = 0
        self.regions = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][2] if self.open else 0))
        self.text, self.tags = [], 0

    def _close(self, at: int) -> None:
        self.names.subtract(name for name, *_ in self.open[at:])
        del self.open[at:]

    def _close_for(self, tag: str) -> None:
        """Ends the elements that a start tag ends without their end tags."""
        if self.names["head"] and tag not in HEAD:
            self._close(next(i for i, o in enumerate(self.open) if o[0] == "head"))
        ended, limits = ENDS.get(tag, (frozenset(), frozenset()))
        if any(self.names[name] for name in ended):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in ended:
                    self._close(i)
                    break
                if self.open[i][0] in limits:
                    break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self._end_line()
        self.tags += 1
        self._close_for(tag)
        if tag in VOID:
            return
        _, out, region, whole = self.open[-1] if self.open else ("", False, 0, "")
        # a page's header is furniture, an article's own header is not
        article = tag != "header" or self.names["article"] > 0
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        out = out or tag in HIDDEN or tag in FURNITURE or not article
        out = out or bool(names and tag not in ("html", "body", "article", "main") and FURNITURE_NAMES.search(names))
        if tag in REGIONS and (not whole or (whole, tag) == ("main", "article")):
            self.regions += 1
            if whole:
                self.inside[self.regions] = region
            region, whole = self.regions, tag if tag in WHOLE else ""
        self.names[tag] += 1
        self.open.append((tag, out, region, whole))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == tag:
                self._close(i)
                break
            if name in ENCLOSING and tag not in ENCLOSING:
                break  # a stray end tag closes nothing outside its region

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][1]:
            self.text.append(data)


def main_text(html: str | None) -> str:
    """The article text of a page: lines in page order, joined by one space.

    White space inside a line becomes one space and character references are
    decoded. A null or empty page, or one without text, gives an empty string.
    """
    page = _Lines()
    page.feed(html or "")
    page.close()
    page._end_line()
    if not page.lines:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in page.lines])
    near = np.convolve(np.ones(len(ratios)), _KERNEL)[2:-2]
    smooth = np.convolve(ratios, _KERNEL)[2:-2] / near
    content = {region for (_, _, region), value in zip(page.lines, smooth) if value >= smooth.std()}
    sizes: Counter[int] = Counter()
    for text, _, region in page.lines:
        sizes[region] += len(text)
    for main in set(page.inside.values()):
        if sum(sizes[article] for article, outer in page.inside.items() if outer == main) > sizes[main]:
            content.discard(main)
    return " ".join(text for text, _, region in page.lines if region in content)


def extract_main_text(html: Column) -> Column:
    """The :func:`main_text` of each page."""

    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return F.pandas_udf(extract, "string")(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    ship_package(spark)
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
