"""Main text of web pages, from the container that a host's pages agree on.

Pages of a host share a template, so their article sits in the same kind of
container. Each page scores its containers by the running text in them and votes
for the best one by its path of tags and classes, with numbers taken out. Spark
adds up the votes of each host. Every page is then read again and its text taken
from the winning path; a page without such a container uses its own best.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import read_pages, stored

PAGES_AT_ONCE = 256

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never article text.
SKIPPED = set("script style noscript template head title nav header footer aside button select textarea iframe svg object canvas menu dialog".split())
#: Elements that run within a line of text; all others start a new block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an open paragraph or list item ends at.
CLOSES_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
#: Elements that may hold an article.
CONTAINERS = set("article body div main section td".split())
#: Words in a class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|contentinfo|cookies?|consent|copyright|disqus|footer|header|masthead|menu|modal|nav\w*"
    r"|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])"
)
#: Names of readers' comments, which are never the page's own text, however long.
COMMENTS = re.compile(r"(?:^|[_-])(?:comments?|commentlist|disqus|replies|respond)(?:$|[_-])")
#: Elements of running text; only a mark that is a furniture word as a whole, such as "ad" but not "share-price", tells what they are.
PROSE = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
#: Addresses of a site's start page, where a headline's link never leads.
START_PAGE = re.compile(r"(?:[a-z]+:)?(?://[^/]*)?/?(?:[?#].*)?", re.IGNORECASE)
#: Class names that tell what a page has or allows, not what the element is.
STATE = re.compile(r"^(?:has|no|with|without)[_-]|[_-](?:open|closed|enabled|disabled)$")
#: How many times the text outside it an element must hold to count as text in spite of its mark.
OUTWEIGHS = 10
FORM_OUTWEIGHS = 1


def furniture_mark(tag: str, marks: str) -> str | None:
    """What marks an element as furniture: the first such name in its class, id or role, or that it is a form."""
    if FURNITURE.search(marks):
        for name in marks.split():
            found = FURNITURE.search(name)
            if found and not STATE.search(name) and (tag not in PROSE or found[0] == name):
                return name
    return "<form>" if tag == "form" else None


@dataclass
class Block:
    """A piece of running text and the containers round it, outermost first, as (number on the page, path, tag)."""

    containers: tuple[tuple[int, str, str], ...]
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


class _Blocks(HTMLParser):
    """Collects the blocks of a page outside its furniture, forgiving unclosed and stray tags.

    ``hidden`` counts the running text under each chain of furniture marks,
    outermost first, and ``headed`` holds the chains over a main headline. Marks in
    ``ignored`` hide nothing. A headline's link to its own page is running text.
    """

    def __init__(self, ignored: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.ignored = ignored
        self.hidden: dict[tuple[str, ...], int] = defaultdict(int)
        self.headed: set[tuple[str, ...]] = set()
        # tag, path, whether skipped, furniture marks, address of the link round it, whether in a main headline
        self.open: list[tuple[str, str, bool, tuple[str, ...], str | None, bool]] = []
        self.containers: list[tuple[int, int, str, str]] = []  # depth, number, path, tag
        self.blocks: list[Block] = []
        self.count = 0
        self.new_block = True

    def updatepos(self, i, j):
        """Skip the count of lines, which nothing here asks for."""
        return j

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.new_block = True
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        if tag in CLOSES_PARAGRAPH:
            self._close("p", CONTAINERS)
        elif tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            self._close(tag, CONTAINERS | {"ul", "ol", "dl", "table"} - {tag})
        elif tag == "a":
            self._close("a", CONTAINERS)
        _, path, skipped, marked, link, headline = self.open[-1] if self.open else ("", "", False, (), None, False)
        if tag == "a":
            link = dict(attrs).get("href") or link
        path = f"{path}/{tag}"
        if tag in SKIPPED and not (tag == "header" and any(opened == "article" for opened, *_ in self.open)):
            skipped = True
        marks = ""
        if attrs and not skipped:
            known = {name: value or "" for name, value in attrs if name in ("class", "id", "role", "hidden")}
            if known:
                marks = " ".join(known.get(name, "") for name in ("class", "id", "role")).lower()
                skipped = "hidden" in known
                if classes := ".".join(sorted(re.sub(r"\d+", "", known.get("class", "")).split())):
                    path = f"{path}.{classes}"
        if (marks or tag == "form") and tag not in ("html", "body", "main"):
            mark = furniture_mark(tag, marks)
            if mark and mark not in self.ignored:
                marked = (*marked, mark)
        self.open.append((tag, path, skipped, marked, link, headline or tag == "h1"))
        if tag in CONTAINERS:
            self.count += 1
            self.containers.append((len(self.open), self.count, path, tag))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.new_block = True
        self._close(tag, set())

    def _close(self, tag, barriers):
        """Close the innermost open ``tag`` and what it holds, unless one of ``barriers`` lies within."""
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                while self.containers and self.containers[-1][0] > depth:
                    self.containers.pop()
                return
            if self.open[depth][0] in barriers:
                return

    def handle_data(self, data):
        _, _, skipped, marked, link, headline = self.open[-1] if self.open else ("", "", False, (), None, False)
        if skipped:
            return
        linked = link is not None and not (headline and not START_PAGE.fullmatch(link))
        if marked:
            self.hidden[marked] += len(data.strip()) * (-1 if linked else 1)
            if headline:
                self.headed.add(marked)
            return
        if self.new_block or not self.blocks:
            self.blocks.append(Block(tuple(container[1:] for container in self.containers)))
            self.new_block = False
        self.blocks[-1].parts.append(data)
        if linked:
            self.blocks[-1].linked += len(data.strip())


def _misleading_marks(shown: int, hidden: dict[tuple[str, ...], int], headed: set[tuple[str, ...]]) -> frozenset[str]:
    """Furniture marks that hide the page's own text, found from the outermost inward.

    ``shown`` is the running text outside all marks. A mark misleads if what it
    hides outweighs that; of several, those with far less text than the largest still hide theirs.
    A mark of readers' comments misleads only if the page's headline is under it, and not under a further one.
    """
    headlines = {next((mark for mark in reversed(marks) if COMMENTS.search(mark)), None) for marks in headed}
    ignored: set[str] = set()
    while True:
        outside, inside = shown, defaultdict(int)
        for marks, size in hidden.items():
            outermost = next((mark for mark in marks if mark not in ignored), None)
            if outermost is None:
                outside += size
            else:
                inside[outermost] += size
        inside = {mark: size for mark, size in inside.items() if mark in headlines or not COMMENTS.search(mark)}
        largest = max(inside.values(), default=0)
        found = {mark for mark, size in inside.items() if size > max(0, outside) * (FORM_OUTWEIGHS if mark == "<form>" else OUTWEIGHS) and size * OUTWEIGHS >= largest}
        if not found:
            return frozenset(ignored)
        ignored |= found


def page_blocks(html: str | None) -> list[Block]:
    """The blocks of a page that have text, in page order; none for a null or empty page.

    Elements marked as furniture are left out, unless they hold nearly all of the page's running text.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    if parser.hidden:
        shown = sum(len(block.text()) - 2 * block.linked for block in parser.blocks)
        if ignored := _misleading_marks(shown, parser.hidden, parser.headed):
            parser = _Blocks(ignored)
            parser.feed(html or "")
            parser.close()
    return [block for block in parser.blocks if block.text()]


def best_container(blocks: list[Block]) -> tuple[int, str, str] | None:
    """The innermost container with all of the page's running text; None if there is no such text or container.

    Text in links counts against its block. What lies outside an ``article`` or
    ``main`` with nine tenths of the running text is not asked for. An article is
    taken whole, as other pages of the host may have text in parts of it that are empty here.
    """
    running: dict[tuple[int, str, str], int] = defaultdict(int)
    total = 0
    for block in blocks:
        score = max(0, len(block.text()) - 2 * block.linked)
        total += score
        for container in block.containers:
            running[container] += score
    if not total:
        return None
    named = [container for container, score in running.items() if container[2] in ("article", "main") and score >= 0.9 * total]
    enough = running[min(named)] if named else total
    whole = [container for container, score in running.items() if score >= enough]
    articles = [container for container in whole if container[2] == "article"]
    return min(articles) if articles else max(whole, default=None)


def main_text(blocks: list[Block], path: str | None) -> str:
    """Text under the host's ``path``, or the page's own best container, one block a line."""
    inside = [block for block in blocks if any(found == path for _, found, _ in block.containers)]
    if not inside:
        own = best_container(blocks)
        inside = [block for block in blocks if own is None or own in block.containers]
    return "\n".join(block.text() for block in inside)


def host_of(url: str = "url") -> Column:
    """Host name of an address in lower case; null without one."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the container path with most votes for each host; ties go to the first path in order.

    Votes are counted before the shuffle, so a host with very many pages is one row for each task and path.
    """

    @F.pandas_udf("string")
    def vote(pages: pd.Series) -> pd.Series:
        return pd.Series([(best_container(page_blocks(html)) or (0, None))[1] for html in pages], dtype=object)

    votes = pages.select(host_of().alias("host"), vote("html").alias("path")).where("host is not null and path is not null")
    counted = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    first = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "path"))
    return counted.withColumn("rank", first).where("rank = 1").select("host", "path")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line feed. A null or empty page has an
    empty text; a page without a host is read by its own best container.
    """
    paths = stored(host_paths(pages), "host-paths")

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.iloc[start : start + PAGES_AT_ONCE]
                found = [main_text(page_blocks(html), path) for html, path in zip(part["html"], part["path"])]
                yield pd.DataFrame({"page_id": part["page_id"].astype("Int64"), "url": part["url"], "text": found, "n_chars": [len(text) for text in found]})

    placed = pages.select("page_id", "url", "html", host_of().alias("host")).join(paths, "host", "left").select("page_id", "url", "html", "path")
    return placed.mapInPandas(texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page of the whole ``pages`` table."""
    return extract_text(read_pages(spark, tables_dir))
