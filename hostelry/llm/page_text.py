"""The main text of web pages, without the template of their site.

Each element of a page is hashed with all it contains.  An element that recurs on
different pages of a host is part of the site's template and is deleted there; within
articles it has to be in most of them, since some may well quote the same paragraph.
Elements whose tag, role or class says that they are no article text (menus, adverts,
forms, comments) go as well, which also serves hosts with few pages.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostelry.llm.common import map_texts, materialize, read_table

#: An element is template from so many different pages, or articles, of its host on.
LEAST_PAGES = 3
#: Shorter elements of an article may be headings or table cells that different articles have in common.
LEAST_WORDS = 4

#: Within articles it also has to be in so many hundredths of the host's different articles.
LEAST_ARTICLES_PERCENT = 50

#: Templates with at most so many elements go to every executor; with more, pages are shuffled to meet theirs.
BROADCAST_ELEMENTS = 500_000

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLES = frozenset(("article", "main"))
#: What these hold is never text of the page.
RAW = frozenset("script style noscript template iframe object svg math head title textarea select".split())
CHROME = frozenset("nav aside header footer form button dialog menu fieldset datalist".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
CHROME_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|"
    r"site-header|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul aside".split())
#: A start tag of one of the second kind ends an open element of the first.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}


class Node:
    """An element: its tag, attributes that name its part of the page, and texts and elements in order.

    ``holds_article`` says whether there is an article in it, and ``leads`` whether
    it is or holds the page's own one.
    """

    __slots__ = ("tag", "names", "role", "inner", "digest", "size", "holds_article", "leads")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]] = ()) -> None:
        given = dict(attrs)
        self.tag, self.role = tag, (given.get("role") or "").lower()
        self.names = f"{given.get('class') or ''} {given.get('id') or ''}".strip()
        self.inner: list[Node | str] = []
        self.digest = self.size = 0
        self.holds_article = self.leads = False

    @property
    def is_article(self) -> bool:
        return self.tag in ARTICLES or self.role in ARTICLES


class _Builder(HTMLParser):
    """Builds the tree as browsers do: a missing end tag ends with its parent, a stray one is passed over."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if tag in CLOSED_BY.get(self.open[i].tag, ()):
                del self.open[i:]
                break
            if self.open[i].tag in BLOCKS:
                break
        node = Node(tag, attrs)
        self.open[-1].inner.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].inner.append(data)


def parse(html: str) -> Node:
    """The tree of a page, each element with a digest of its tag, names and content."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    order, stack = [], [builder.root]
    while stack:
        order.append(node := stack.pop())
        stack.extend(x for x in node.inner if isinstance(x, Node))
    for node in reversed(order):
        content = "\0".join(x if isinstance(x, str) else str(x.digest) for x in node.inner)
        node.digest = xxhash.xxh3_64_intdigest(f"{node.tag}\1{node.names}\1{content}".encode("utf-8", "replace")) - 2**63
        inner = [x for x in node.inner if isinstance(x, Node)]
        node.size = 0 if node.tag in RAW else sum(len(x) if isinstance(x, str) else x.size for x in node.inner)
        node.holds_article = any(x.is_article or x.holds_article for x in inner)
    _mark_own_article(order)
    return builder.root


def _mark_own_article(order: list[Node]) -> None:
    """Mark the way to each ``main`` and to the longest article that is not named as a comment, teaser or the like."""
    found = [n for n in order if n.is_article]
    for n in found:
        n.leads = "main" in (n.tag, n.role)
    if named := [n for n in found if not n.leads and not CHROME_WORDS.search(n.names)]:
        max(named, key=lambda n: n.size).leads = True
    for node in reversed(order):
        node.leads = node.leads or node.holds_article and any(isinstance(x, Node) and x.leads for x in node.inner)


def _is_chrome(node: Node, in_main: bool) -> bool:
    """Whether an element is named as something other than article text; an article's own header belongs to it.

    Classes of the whole page, or of what holds its article, tell of the layout ("has-sidebar").
    """
    if node.tag == "header" and in_main:
        return False
    return node.tag in CHROME or node.role in CHROME_ROLES or bool(
        node.names and not node.leads and node.tag not in ("html", "body") and CHROME_WORDS.search(node.names))


def page_blocks(html: str) -> list[tuple[str, bool, list[int], int | None]]:
    """The blocks of a page in order: text, whether in an article, elements around it, and the digest of its article.

    Blocks in parts that are named as something else are left out.  Whole
    articles, and elements that hold one, are not listed: an article that is
    published twice is no template.  One within another article is.
    """
    blocks: list[tuple[str, bool, list[int], int | None]] = []
    held: list[str] = []
    where: tuple[bool, bool, tuple[int, ...], int | None] = (False, False, (), None)

    def close() -> None:
        if (text := " ".join("".join(held).split())) and not where[1]:
            blocks.append((text, where[0], list(where[2]), where[3]))
        held.clear()

    stack: list[tuple] = [(parse(html), (*where, False))]
    while stack:
        item, inside = stack.pop()
        if isinstance(item, str):
            held.append(item)
            where = inside[:4]
        elif item is None:
            close()
        elif item.tag == "br":
            held.append(" ")
        elif item.tag not in RAW:
            main, chrome, around, article, nested = inside
            chrome = chrome or _is_chrome(item, main)
            if item.tag in BLOCKS:
                whole = not chrome and item.is_article and not nested
                if whole:
                    main, article, nested = True, item.digest, "main" not in (item.tag, item.role)
                elif item.tag not in ("html", "body") and (nested or not item.holds_article):
                    around = (*around, item.digest)
                close()
                stack.append((None, inside))
            elif chrome and not inside[1]:
                continue  # a button or badge within a line of text
            state = (main, chrome, around, article, nested)
            stack.extend((x, state) for x in reversed(item.inner))
    close()
    return blocks


def _digest(html: str) -> int:
    return xxhash.xxh3_64_intdigest(html.encode("utf-8", "replace")) - 2**63


def page_elements(html: str) -> list[tuple[int, int, bool]]:
    """The elements around a page's own text that may be template: digest, context, and whether that is an article.

    The context stands for the article that an element is in, or for the page.  For an article it is the digest
    of its longest block, which edited copies mostly share.
    """
    words: dict[tuple[int, int | None], int] = {}
    longest: dict[int | None, str] = {}
    for text, _, around, article in _own_blocks(html):
        longest[article] = max(longest.get(article, ""), text, key=len)
        for element in around:
            words[element, article] = words.get((element, article), 0) + len(text.split())
    digests = {a: _digest(html if a is None else text) for a, text in longest.items()}
    return [(e, digests[a], a is not None) for (e, a), n in words.items() if a is None or n >= LEAST_WORDS]


def _own_blocks(html: str) -> list[tuple[str, bool, list[int], int | None]]:
    """The blocks to choose from: those in an article if there are any, else all."""
    blocks = page_blocks(html)
    inside = any(b[1] for b in blocks)
    return [b for b in blocks if b[1] or not inside]


def site_templates(elements: DataFrame) -> DataFrame:
    """(host, element): the elements that recur on different pages, or in most of the different articles, of each host.

    ``elements`` has host, element, context (the digest of the page or article) and inside (whether it is
    an article).  Copies of one count once.
    """
    each = elements.select("host", "element", "context", "inside").distinct()
    counts = each.groupBy("host", "element", "inside").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    articles = each.where("inside").select("host", "context").distinct().groupBy("host").agg(F.count("*").alias("articles"))
    enough = ~F.col("inside") | (100 * F.col("n") >= LEAST_ARTICLES_PERCENT * F.col("articles"))
    return counts.join(articles, "host", "left").where(enough).select("host", "element").distinct()


def extract_text(pages: DataFrame, keep: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """The columns ``keep`` of ``pages`` with text, the article of each page, and n_chars.

    Blocks are joined by line breaks, and white space inside one becomes a
    single blank.  A page with an ``article`` or ``main`` element gives only the
    text in it; any other gives what is left of its body.  Null, empty and
    text-less pages give an empty text.  A page without a readable host has no
    site template.  Repeated pages are each returned.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.col(f"`{url}`"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]+)", 1)), F.lit(""))
    source = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), host.alias("host"), F.col(f"`{html}`").alias("html"))
    # Pages are parsed once for the templates and once for their text, which costs less than keeping all blocks between.
    listed = map_texts(source.where("host is not null"), lambda texts: [[page_elements(t) for t in texts], [_digest(t) for t in texts]],
                       "elements array<struct<element: long, context: long, inside: boolean>>, page long", ["host"], "html")
    site, page = F.xxhash64("host").alias("site"), F.xxhash64("host", "page").alias("page")
    elements = materialize(listed.select(site.alias("host"), page, F.inline("elements")).distinct())
    templates = materialize(site_templates(elements))

    blocks = map_texts(source, lambda texts: [[[(b[0], b[2]) for b in _own_blocks(t)] for t in texts], [_digest(t) for t in texts]],
                       "blocks array<struct<text: string, around: array<long>>>, page long", ["row", "host"], "html")
    blocks = blocks.select("row", "blocks", site, page)
    if templates.count() <= BROADCAST_ELEMENTS:
        by_site = templates.groupBy(F.col("host").alias("site")).agg(F.collect_list("element").alias("template"))
        placed = blocks.join(F.broadcast(by_site), "site", "left")
    else:
        found = elements.join(templates, ["host", "element"]).groupBy("page").agg(F.collect_set("element").alias("template"))
        placed = blocks.join(materialize(found), "page", "left")
    template = F.coalesce("template", F.array().cast("array<long>"))
    own = F.filter("blocks", lambda b: ~F.arrays_overlap(b["around"], template))
    text = F.array_join(F.transform(own, lambda b: b["text"]), "\n")
    return placed.select("row.*", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, base_dir, "pages"), ["page_id", "url"])
