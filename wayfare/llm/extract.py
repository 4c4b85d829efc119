"""Main text of web pages, found with a style tree of each site.

The pages of a host are merged into one tree: a node is a path of tags with
their classes, and keeps how often each content stood there.  A node whose
pages mostly repeat the same content has low entropy and hence low importance:
menus, notices and footers are such, also within articles.  Each page then
keeps its important blocks only.  What a tag or class states outright (a form,
a footer, comments) counts as presentation of no importance on any site, unless
it encloses the page's main part: a class such as "no-sidebar" often describes
a whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.storage import stored

#: Pages of a host that must show a node before its entropy counts.
LEAST_PAGES = 8
#: Entropy of a node's contents, as a share of its maximum, below which it is unimportant.
LEAST_IMPORTANCE = 0.5

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.S)
_LABELS = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements whose content is no text of the page.
_RAW = {"script", "style", "noscript", "template", "svg", "title", "textarea", "iframe", "object", "math"}
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "head"}
_ASIDE_LABELS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies disqus footer header menu nav navbar navigation newsletter notice popup promo related search share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that hold the whole page, whatever their labels say.
_WHOLE = {"html", "body"}
#: Elements in which a header is part of the text, and only whole labels such as "share" mark what is not.
_MAIN = {"article", "main"}
_HEADING = re.compile(r"/h[1-6][^/]*\Z")
_MAIN_ROLE = re.compile(r"\brole\s*=\s*[\"']?main\b", re.I)
# An opening tag of the first kind ends an open element of the second.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}}
_ENDS |= {"th": _ENDS["td"], "option": {"option"}}
_ENDS |= dict.fromkeys("div ul ol table h1 h2 h3 h4 h5 h6 section article blockquote pre".split(), {"p"})
_SPACES = re.compile(r"\s+")
_DIGIT = re.compile(r"\d")


class _Elements:
    """The elements of a page by number, each with its parent and what it states about itself."""

    def __init__(self) -> None:
        self.parents = [-1]
        self.by_tag = [False]
        self.by_label = [False]
        self.mains: list[int] = []
        self.articles: list[int] = []

    def add(self, parent: int, by_tag: bool, by_label: bool) -> int:
        self.parents.append(parent)
        self.by_tag.append(by_tag)
        self.by_label.append(by_label)
        return len(self.parents) - 1

    def upwards(self, element: int) -> Iterator[int]:
        """The element and all that enclose it."""
        while element >= 0:
            yield element
            element = self.parents[element]

    def asides(self, element: int) -> int:
        return sum(self.by_tag[e] or self.by_label[e] for e in self.upwards(element))

    def clear_main_part(self, sizes: list[tuple[int, int]]) -> None:
        """Let nothing that encloses the page's main part count as unimportant.

        ``sizes`` has the element and length of every block.  The main part is
        the longest ``main`` element, or else the longest article, or else the
        longest block that no tag makes unimportant.  An article deep inside
        unimportant elements (a reader's comment, say) or a block is only taken
        for it if no more text lies outside such elements.
        """
        marked = self.mains or self.articles
        within = dict.fromkeys(marked, 0)
        outside = 0
        for element, size in sizes:
            outside += 0 if self.asides(element) else size
            for e in self.upwards(element):
                if e in within:
                    within[e] += size
        blocks = [] if marked else [found for found in sizes if not any(self.by_tag[e] for e in self.upwards(found[0]))]
        part, size = max([*within.items(), *blocks], key=lambda found: found[1], default=(0, 0))
        if not self.mains and outside > size and (not marked or self.asides(part) > 1):
            return
        for e in self.upwards(part):
            self.by_tag[e] = self.by_label[e] = False


def page_blocks(source: str) -> list[tuple[str, bool, bool, str]]:
    """The text blocks of a page, in order: path, stated unimportance, whether in an article, and text.

    A block is the text between two tags that are not inline, with character
    references decoded and white space turned into single spaces.
    """
    blocks: list[tuple[str, int, bool, str]] = []
    elements = _Elements()
    # Open elements: tag, path, number, in an article.
    stack: list[tuple[str, str, int, bool]] = [("", "", 0, False)]
    text: list[str] = []
    at = 0

    def close() -> None:
        if text:
            found = _SPACES.sub(" ", html.unescape("".join(text))).strip()
            if found:
                blocks.append((*stack[-1][1:], found))
            text.clear()

    while match := _MARKUP.search(source, at):
        text.append(source[at : match.start()])
        at = match.end()
        ending, tag, rest = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        close()
        if ending:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        if tag in _RAW:
            if not rest.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            continue
        if tag in _VOID or rest.endswith("/"):
            continue
        while len(stack) > 1 and stack[-1][0] in _ENDS.get(tag, ()):
            stack.pop()
        found = [(name.lower(), "".join(values).lower()) for name, *values in _LABELS.findall(rest)] if "=" in rest else []
        labels = " ".join(value for _, value in found)
        _, path, parent, main = stack[-1]
        # An article's own header is text, and its sections may be labelled "related-work".
        words = labels.split() if main else re.split(r"[^a-z]+", labels)
        by_label = tag not in _WHOLE and bool(labels) and not _ASIDE_LABELS.isdisjoint(words)
        element = elements.add(parent, tag in _ASIDE and not (main and tag == "header"), by_label)
        if tag == "main" or labels and _MAIN_ROLE.search(rest):
            elements.mains.append(element)
        elif tag == "article":
            elements.articles.append(element)
        # Ids and numbered classes name single pages, whose branches would never merge.
        shared = " ".join(word for name, value in found if name != "id" for word in value.split() if not _DIGIT.search(word))
        stack.append((tag, f"{path}/{tag}{'.' + shared if shared else ''}", element, main or tag in _MAIN))
    text.append(source[at:])
    close()
    marked = elements.mains or elements.articles
    if blocks and (not marked or any(map(elements.asides, marked))):
        elements.clear_main_part([(element, len(found)) for _, element, _, found in blocks])
    return [(path, elements.asides(element) > 0, main, found) for path, element, main, found in blocks]


def host_of(url: Column) -> Column:
    """The host in lower case; empty if the address is null or has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))


def site_contents(pages: DataFrame) -> DataFrame:
    """``host``, ``path`` and ``content`` of all blocks.

    ``page`` is the same for pages with the same blocks, and ``n`` counts equal
    blocks of a page.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                blocks = page_blocks(source or "")
                found = Counter((path, xxhash.xxh3_64_intdigest(text) >> 1) for path, _, _, text in blocks)
                if found:
                    page = xxhash.xxh3_64_intdigest("\n".join(f"{path}\n{text}" for path, *_, text in blocks)) >> 1
                    rows += [(host, page, path, content, n) for (path, content), n in found.items()]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            names = ["host", "page", "path", "content", "n"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(
        split, "host string, page long, path string, content long, n long"
    )


def unimportant_nodes(contents: DataFrame) -> DataFrame:
    """Per host, the ``paths`` of the nodes whose contents repeat from page to page.

    Importance is the entropy of a node's contents, divided by its maximum for
    as many blocks.  Copies of a page count once, or else the text of a page
    with many copies would look like a menu.
    """
    distinct = contents.dropDuplicates(["host", "page", "path", "content"])
    counts = distinct.groupBy("host", "path", "content").agg(F.sum("n").alias("n"))
    entropy = F.log2(F.sum("n")) - F.sum(F.col("n") * F.log2("n")) / F.sum("n")
    nodes = counts.groupBy("host", "path").agg(F.sum("n").alias("shown"), entropy.alias("entropy"))
    low = (F.col("shown") >= LEAST_PAGES) & (F.col("entropy") < LEAST_IMPORTANCE * F.log2("shown"))
    return nodes.filter(low).groupBy("host").agg(F.collect_list("path").alias("paths"))


def main_text(source: str, unimportant: set[str]) -> str:
    """The important blocks of a page, joined by line ends.

    Near copies repeat an article on many pages.  So its headings stay, and
    all of it does where half of its text or more stands in unimportant nodes.
    """
    blocks = [(path, main, text) for path, aside, main, text in page_blocks(source) if not aside]
    repeated = sum(len(text) for path, main, text in blocks if main and path in unimportant)
    copied = 2 * repeated >= sum(len(text) for _, main, text in blocks if main)
    return "\n".join(
        text for path, main, text in blocks if path not in unimportant or main and (copied or _HEADING.search(path))
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages(page_id, url, html)``.

    ``text`` joins the main blocks by line ends; it is empty for a null or
    empty page.  Pages without a host form a site of their own.  Rows that
    repeat a ``page_id`` are handled one by one; other columns are not used.
    """
    trees = stored(unimportant_nodes(site_contents(pages)), "style-trees")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist())
            texts = [main_text(source or "", set(paths or ())) for source, paths in sources]
            columns = batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())
            sizes = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, sizes], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (
        pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
        .join(trees, "host", "left")
        .select("page_id", "url", "html", "paths")
        .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")
    )
