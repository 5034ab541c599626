"""Extract the main text of web pages where the pages of each host agree that it lies.

Pages of one host are built alike. Every page scores its containers by the
running text they hold, widens the best one to take in the text and headings
around it, and votes for its generalised path: its tags and classes without
numbers. The votes are added up per host, and every page is then read again at
its host's winning path. A page that lacks it keeps its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronolake.llm.batches import map_rows, sent_if_small
from chronolake.llm.tables import read_corpus
from chronolake.session import materialize

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # A drawing can end in its own start tag. Tags of other names may begin like these.
    r"|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# The part of a class word that tells what a page or element has or lacks, not what it is.
STATE = re.compile(r"(?:^|[^a-z])(?:has|hide|no|with|without)[^a-z].*")
BLANKS = re.compile(r"\s+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article body center div main section td".split())
# Elements whose text is running text or a heading at any length; elsewhere it must be so many characters long.
TEXT_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
LEAST_TEXT = 60
# Tags, and words in classes, ids and roles, whose contents are not the page's own text.
ASIDE_TAGS = frozenset("aside button dialog footer form head header menu nav title".split())
ASIDE_WORDS = frozenset(
    "ads advert advertisement breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu nav navbar navigation newsletter popup promo replies respond "
    "sidebar sponsor sponsored subscribe toolbar".split()
)
# Words that can also name a subject. In a longer class word they count only beside names of parts of a page.
SUBJECT_WORDS = frozenset("ad banner header notice related share sharing social".split())
PART_WORDS = frozenset(
    "area bar bars block bottom box button buttons container content group icon icons inner item items left link links "
    "list media module outer page post posts right row section site slot top unit widget wrap wrapper".split()
)
# What tells that a form or header holds an article, or its title.
ARTICLE_START = {"form": re.compile(r"<(?:article|main|h1)(?=[\s/>])", re.IGNORECASE), "header": re.compile(r"<h[1-6](?=[\s/>])", re.IGNORECASE)}
# Start tags that end an open element of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# The path of the container around a whole page, for text outside all others.
ROOT = "/"
# Winning paths are sent to every task up to this many hosts; beyond, they are joined by shuffling.
BROADCAST_HOSTS = 200_000


@dataclass
class Container:
    """An element that may hold the main text: its generalised path, blocks and score."""

    path: str
    depth: int
    first: int
    parent: Container | None = None
    last: int = 0
    score: float = 0.0


@dataclass
class Page:
    """The text blocks of a page in order, and the containers around them."""

    blocks: list[str] = field(default_factory=list)
    # Per block its characters outside links, those in links, and whether it is running text or a heading.
    kinds: list[tuple[int, int, bool]] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)

    def text(self, chosen: list[Container]) -> str:
        inside = sorted({i for c in chosen for i in range(c.first, c.last)})
        return "\n".join(self.blocks[i] for i in inside)

    def best(self) -> Container | None:
        """The highest-scoring container; of equal ones the innermost, then the first."""
        scored = [c for c in self.containers if c.score > 0]
        return max(scored, key=lambda c: (c.score, c.depth, -c.first), default=None)

    def widened(self, container: Container) -> Container:
        """The outermost container around this one that adds text or headings rather than links.

        Whatever else stands in an article belongs to it, so there any text will do.
        """
        wide, outer = container, container.parent
        while outer is not None:
            added = self.kinds[outer.first : wide.first] + self.kinds[wide.last : outer.last]
            if outer.path.rpartition("/")[2].partition(".")[0] == "article":
                wanted = any(plain for plain, _, _ in added)
            else:
                wanted = sum(plain for plain, _, running in added if running) > sum(linked for _, linked, _ in added)
            if wanted:
                wide = outer
            outer = outer.parent
        return wide


def generalised(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """A tag with its class words but no numbers, and whether its contents lie beside the page's text.

    Class words never put the whole page, its main part or an article there. An
    article inside another can be a comment or an advertisement, so they do there.
    """
    named = [word for m in CLASS.finditer(attributes) for word in (m[1] or m[2] or m[3] or "").lower().split()]
    whole = tag in ("html", "body", "main") or (tag == "article" and not in_article)
    kept = sorted({re.sub(r"\d+", "", word) for word in named} - {""})
    return ".".join([tag, *kept]), tag in ASIDE_TAGS or (not whole and any(map(names_aside, named)))


def names_aside(word: str) -> bool:
    """Whether a class word names something beside the page's text."""
    parts = set(re.split(r"[^a-z]+", STATE.sub("", word))) - {""}
    subjects = parts & SUBJECT_WORDS
    return not ASIDE_WORDS.isdisjoint(parts) or bool(subjects and parts - subjects <= PART_WORDS)


def holds_article(tag: str, source: str, start: int, in_article: bool) -> bool:
    """Whether a form around an article, or a header inside one, begins at ``start``."""
    if tag not in ARTICLE_START or (tag == "header" and not in_article):
        return False
    end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(source, start)
    return ARTICLE_START[tag].search(source, start, end.start() if end else len(source)) is not None


def read_page(source: str) -> Page:
    """Split a page into blocks of text, leaving out menus, notices, forms, scripts and the like.

    Unclosed elements end with the one around them, and a head with the first
    element that cannot be in it. Blocks in a container's own
    paragraphs count in full for it and half for the container around it, less
    what is link text.
    """
    root = Container(ROOT, 0, 0)
    page = Page(containers=[root])
    # Open elements: tag, whether it or one around it is beside the text, its container if it is one.
    stack: list[tuple[str, bool, Container | None]] = []
    around = [root]
    path: list[str] = []
    pieces: list[str] = []
    links, linked = 0, 0

    def end_block() -> None:
        nonlocal linked
        text = BLANKS.sub(" ", html.unescape("".join(pieces))).strip()
        pieces.clear()
        if text:
            page.blocks.append(text)
            worth = max(0, len(text) - linked)
            running = len(text) >= LEAST_TEXT or bool(stack and stack[-1][0] in TEXT_TAGS)
            page.kinds.append((worth, len(text) - worth, running))
            for container, part in zip(reversed(around), (1.0, 0.5), strict=False):
                container.score += part * worth
        linked = 0

    def close(to: int) -> None:
        while len(stack) > to:
            _, _, container = stack.pop()
            path.pop()
            if container is not None:
                container.last = len(page.blocks)
                around.pop()

    def add(text: str) -> None:
        nonlocal linked
        if text and not (stack and stack[-1][1]):
            pieces.append(text)
            linked += len(text.strip()) * bool(links)

    at = 0
    for m in MARKUP.finditer(source):
        add(source[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            add(" ")
        if tag not in INLINE:
            end_block()
            links = 0
        if tag == "a":
            links = 0 if m[2] else 1
        if tag in VOID or tag in INLINE:
            continue
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
            continue
        if stack and stack[-1][0] == "head" and tag != "title":
            close(len(stack) - 1)
        ends = CLOSES.get(tag, {"p"})
        if stack and (stack[-1][0] in ends or stack[-1][0] == "p"):
            close(len(stack) - 1)
        in_article = any(open_tag == "article" for open_tag, _, _ in stack) if tag in ("article", "header") else False
        name, beside = generalised(tag, m[4], in_article)
        beside = beside and not holds_article(tag, source, at, in_article)
        path.append(name)
        container = None
        if tag in CONTAINERS:
            container = Container("/".join(path), len(path), len(page.blocks), around[-1])
            page.containers.append(container)
            around.append(container)
        stack.append((tag, beside or bool(stack and stack[-1][1]), container))
    add(source[at:])
    end_block()
    close(0)
    root.last = len(page.blocks)
    return page


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^/?#]*//([^/?#]+)", 1), F.lit("")))


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of each host: (host, path). Ties go to the path that sorts first."""

    def vote(rows: Iterator[tuple]) -> Iterable[tuple]:
        votes: Counter[tuple[str, str]] = Counter()
        for host, source in rows:
            page = read_page(source or "")
            if best := page.best():
                votes[host, page.widened(best).path] += 1
        return ((host, path, n) for (host, path), n in votes.items())

    counted = (
        map_rows(pages.select(host_of(F.col("url")), "html"), vote, "host string, path string, n long")
        .groupBy("host", "path")
        .agg(F.sum("n").alias("n"))
    )
    first = Window.partitionBy("host").orderBy(F.desc("n"), "path")
    return counted.withColumn("place", F.row_number().over(first)).where("place = 1").select("host", "path")


def extract_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Every page with its main text, taken where its host's pages agree that it lies.

    Blocks of text are joined by line ends. White space inside a block becomes
    one blank, a line break counts as white space. A null or empty page, and one
    without text of its own, gives an empty text.
    """
    winners = materialize(spark, vote_on_paths(pages), "host-paths").withColumnRenamed("host", "_host")
    joined = pages.select("page_id", "url", "html").join(sent_if_small(winners, BROADCAST_HOSTS), host_of(F.col("url")) == F.col("_host"), "left")

    def extract(rows: Iterator[tuple]) -> Iterable[tuple]:
        for page_id, url, source, path in rows:
            page = read_page(source or "")
            chosen = [c for c in page.containers if c.path == path and any(plain for plain, _, _ in page.kinds[c.first : c.last])]
            if not chosen and (best := page.best()):
                chosen = [best]
            text = page.text([page.widened(c) for c in chosen])
            yield page_id, url, text, len(text), path

    return map_rows(
        joined.select("page_id", "url", "html", "path"),
        extract,
        "page_id long, url string, text string, n_chars long, host_path string",
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_pages(spark, read_corpus(spark, root, "pages"))
