"""Main text of web pages, with each site's template removed.

Every page is cut into blocks of text under a tree of elements. Elements whose tag, class, id or
role names a menu, notice, advert, form or the like go first. What is left of a template shows in
the numbers: each element's subtree is hashed, Spark counts per host on how many different pages
the hash occurs, and subtrees found on many of them are deleted.

For each subtree, pages count as different by the longest block outside it, so copies of one article
do not turn its text into a template, and a long notice does not make short pages look the same.

Inside an ``article`` or ``main`` element, text is an article's unless nearly every page of the site's
section has it: sentences that articles share by chance, such as a licence line, stay. So does a heading,
list item or table cell alone, and a very short paragraph. A form around the whole page is layout. A NULL
or empty page gives an empty text; pages without a URL form a host of their own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import stored
from tidemark.sources.tables import read_table

# A subtree is part of the template from so many different pages on, however many the host has, so
# that more pages never bring a template back.
MIN_PAGES = 5

# Inside an article, text must also stand on this share of the pages of its section.
SECTION_SHARE = 0.8

# Inside an article, a paragraph of fewer characters, such as "Yes, of course.", repeats by chance.
SHORT = 20

MARKUP = re.compile(
    r"""<!--|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^<>]*)>"""
)
RAW = {t: re.compile(rf"</{t}\b[^>]*>?", re.I) for t in ("script", "style", "noscript", "template", "textarea", "svg", "iframe", "title")}

# Elements that stand in a line of text; all others end the block before them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LABELS = frozenset("h1 h2 h3 h4 h5 h6 li dd dt td th figcaption".split())
DROPPED = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
CONTENT = frozenset(("article", "main"))

# An open element of the key's kind ends where one of these starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LISTS = frozenset("ul ol dl table".split())

NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
JUNK = (
    r"ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav[a-z]*|menu[a-z]*|breadcrumbs?|side-?bar|footer|masthead|"
    r"complementary|contentinfo|search|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|"
    r"subscription|sign-?up|log-?in|social|share|sharing|comments?|replies|respond|disqus|related|recommended|"
    r"widget|pagination|pager|skip-link"
)
# Words that may stand beside those in a name. Any other word, as in "has-sidebar", makes it another name.
BESIDE = (
    r"site|page|main|global|top|bottom|left|right|upper|lower|header|section|container|wrapper|wrap|inner|outer|box|block|"
    r"bar|area|list|links?|items?|buttons?|icons?|slot|unit|form|text|content|posts?|articles?|stories|entry|"
    r"primary|secondary|mobile|desktop|sticky|fixed|[0-9]+"
)


def _named(words: str) -> re.Pattern:
    """Names made of ``words`` and those that may stand beside them."""
    return re.compile(rf"(?:(?:{BESIDE})[-_]+)*(?:{words})(?:[-_]+(?:{words}|{BESIDE}))*", re.I)


JUNK_NAME, HEADER_NAME = _named(JUNK), _named("header")


@dataclass
class Node:
    tag: str
    parent: int
    first: int  # number of blocks before it
    dropped: bool
    content: bool  # is or lies in an article
    form: bool = False  # dropped only because it is a form
    last: int = -1
    nested: int = 0  # open elements of the same tag inside a named inline one


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=lambda: [Node("", -1, 0, False, False)])
    blocks: list[str] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)

    def settle(self) -> None:
        """Leave out the text of dropped elements.

        A form that holds an article, or all that is left of the page, is layout and stays.
        """
        nodes = self.nodes
        for n in reversed(nodes):
            if n.tag in CONTENT:
                while n.parent >= 0:
                    n = nodes[n.parent]
                    n.dropped &= not n.form
        if all(self._dropped()[o] for o in self.owners):
            for n in nodes:
                n.dropped &= not n.form
        dropped = self._dropped()
        place, kept = [0], []
        for i, owner in enumerate(self.owners):
            kept += [] if dropped[owner] else [i]
            place.append(len(kept))
        self.blocks, self.owners = [self.blocks[i] for i in kept], [self.owners[i] for i in kept]
        for n, gone in zip(nodes, dropped):
            n.first, n.last, n.dropped = place[n.first], place[n.last], gone

    def _dropped(self) -> list[bool]:
        out: list[bool] = []
        for n in self.nodes:
            out.append(n.dropped or (n.parent >= 0 and out[n.parent]))
        return out

    def hashes(self) -> dict[int, int]:
        """Node to the hash of its tag and text, for all subtrees that a template may hold.

        Hashes inside an article are odd, others even.
        """
        out = {}
        for i, n in enumerate(self.nodes[1:], 1):
            text = self.blocks[n.first : n.last]
            brief = n.tag in LABELS or (n.tag == "p" and sum(map(len, text)) < SHORT)
            kept = n.dropped or n.tag in CONTENT or (n.content and brief)
            if not kept and text:
                hashed = xxhash.xxh64_intdigest("\0".join((n.tag, *text)).encode("utf-8", "replace")) - (1 << 63)
                out[i] = hashed & ~1 | n.content
        return out

    def marks(self) -> dict[int, int | None]:
        """Hash of each subtree to what tells this page from others that hold it, None if the page does not count.

        That is the longest block outside the subtree; for one inside an article, the article's longest.
        An element of several blocks that holds most of a page may be its article, so the page does not
        count for it. It still goes from this page if enough others show that it is a template.
        """
        out = {}
        most = sum(map(len, self.blocks)) / 2
        longest = sorted(zip(self.blocks, self.owners), key=lambda b: -len(b[0]))
        inside = [b for b in longest if self.nodes[b[1]].content]
        for i, h in self.hashes().items():
            n = self.nodes[i]
            own = self.blocks[n.first : n.last]
            if len(own) > 1 and sum(map(len, own)) > most:
                out.setdefault(h, None)
                continue
            own = set(own)
            mark = next((b for b, _ in (inside if n.content else longest) if b not in own), "")
            out[h] = xxhash.xxh64_intdigest(mark.encode("utf-8", "replace")) - (1 << 63)
        return out

    def text(self, templates: frozenset[int] = frozenset()) -> str:
        """The blocks of the page's articles, or of the whole page if it has none."""
        gone = {i for i, h in self.hashes().items() if h in templates} if templates else set()
        bad = [n.dropped for n in self.nodes]
        for i, n in enumerate(self.nodes[1:], 1):
            bad[i] = n.dropped or i in gone or bad[n.parent]
        left = [(b, self.nodes[o].content) for b, o in zip(self.blocks, self.owners) if not bad[o]]
        articles = any(content for _, content in left)
        return " ".join(b for b, content in left if content or not articles)


def parse(html: str | None) -> Page:
    """Blocks of text and the elements that hold them; broken markup never fails."""
    page, html = Page(), html or ""
    stack, buffer, at = [0], [], 0
    nodes = page.nodes

    def flush() -> None:
        text = " ".join(unescape("".join(buffer)).split())
        buffer.clear()
        if text:
            page.blocks.append(text)
            page.owners.append(stack[-1])

    def close(depth: int) -> None:
        for i in stack[depth:]:
            nodes[i].last = len(page.blocks)
        del stack[depth:]

    while m := MARKUP.search(html, at):
        buffer.append(html[at : m.start()])
        at = m.end()
        if m[0] == "<!--":
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
            continue
        if not m[2]:
            continue
        tag = m[2].lower()
        if not m[1] and tag in RAW and not m[3].endswith("/"):
            end = RAW[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        named = tag in INLINE and m[3] and not m[1] and junk(tag, m[3], True)
        above = nodes[stack[-1]]
        if tag in INLINE and not named:
            # Of equal inline elements in each other, only the outermost may be open here.
            if above.tag != tag or not m[1] or above.nested:
                above.nested += (above.tag == tag) * (-1 if m[1] else 1)
                continue
        flush()
        if tag in VOID:
            continue
        if m[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag == tag:
                    close(depth)
                    break
            continue
        top = nodes[stack[-1]].tag
        if top == "p":
            close(len(stack) - 1)
        for depth in range(len(stack) - 1, 0, -1) if tag in ENDS else ():
            open_tag = nodes[stack[depth]].tag
            if open_tag in ENDS[tag]:
                close(depth)
                break
            if open_tag in LISTS:
                break
        above = nodes[stack[-1]]
        content = above.content or tag in CONTENT
        named = junk(tag, m[3], content)
        dropped = named or tag in DROPPED or (tag == "header" and not content)
        nodes.append(Node(tag, stack[-1], len(page.blocks), dropped, content, tag == "form" and not named))
        stack.append(len(nodes) - 1)
    buffer.append(html[at:])
    flush()
    close(0)
    page.settle()
    return page


def junk(tag: str, attributes: str, content: bool) -> bool:
    """Whether an element's names or style say that it is not part of the text."""
    if not attributes or tag in ("html", "body", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    names = " ".join(n.strip("\"'") for n in NAMED.findall(attributes)).split()
    return any(JUNK_NAME.fullmatch(n) or (not content and HEADER_NAME.fullmatch(n)) for n in names)


SURVEY = T.StructType().add("nodes", T.ArrayType(T.LongType())).add("marks", T.ArrayType(T.LongType()))


@F.pandas_udf(SURVEY)
def _survey(pages: pd.Series) -> pd.DataFrame:
    """The hashes of a page's subtrees, and the page's mark for each."""
    rows = []
    for html in pages:
        marks = parse(html).marks()
        rows.append((list(marks), list(marks.values())))
    return pd.DataFrame(rows, columns=SURVEY.names)


@F.pandas_udf(T.StringType())
def _text(pages: pd.Series, templates: pd.Series) -> pd.Series:
    none = frozenset()
    return pd.Series([parse(h).text(none if t is None else frozenset(t.tolist())) for h, t in zip(pages, templates)], dtype=object)


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def section_of(url: Column) -> Column:
    """The first folder of a page's path, empty for pages that lie in none."""
    return F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^/?#]+/)", 1), F.lit(""))


def templates(pages: DataFrame) -> DataFrame:
    """``page`` (a key of URL and page) and ``nodes``, its subtrees that belong to the host's template."""
    host = host_of(F.col("url"))
    section = F.concat(host, section_of(F.col("url")))
    seen = pages.select(_page_key().alias("page"), host.alias("host"), section.alias("section"), _survey("html").alias("s"))
    seen = stored(seen.select("page", "host", "section", "s.*"), "page-subtrees")
    each = seen.select("page", "host", "section", F.explode(F.arrays_zip("nodes", "marks")).alias("s"))
    inside = F.col("s.nodes").bitwiseAND(1) == 1
    place = F.when(inside, F.col("section")).otherwise(F.col("host"))
    each = each.select("page", place.alias("place"), F.col("s.nodes").alias("node"), F.col("s.marks").alias("mark"))
    often = each.groupBy("place", "node").agg(F.count_distinct("mark").alias("n"), F.count("*").alias("held"))
    often = stored(often.filter(F.col("n") >= MIN_PAGES), "repeated-subtrees")
    sizes = seen.groupBy(F.col("section").alias("place")).agg(F.count("*").alias("pages"))
    outside = often.filter("node & 1 = 0").select("place", "node")
    within = often.filter("node & 1 = 1").join(sizes, "place").filter(F.col("held") >= SECTION_SHARE * F.col("pages"))
    often = stored(outside.union(within.select("place", "node")), "site-templates")
    return each.join(often, ["place", "node"]).groupBy("page").agg(F.collect_set("node").alias("nodes"))


def _page_key() -> Column:
    return F.xxhash64("url", "html")


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (``url``, ``html``) with the column ``text``, which replaces one of that name."""
    found = stored(templates(pages), "page-templates")
    joined = pages.join(found, _page_key() == found["page"], "left")
    own = [pages[c] for c in pages.columns if c != "text"]
    return joined.select(*own, _text(pages["html"], found["nodes"]).alias("text"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
