"""Main text of web pages by a style tree per site.

The elements of all pages of a host are merged by their path of tags, classes and ids.  A branch
matters as far as its pages differ: in presentation (the sequence of child elements) and, weighing
more, in content.  Menus, notices and other furniture repeat over a site and have low entropy.
Branches of low importance are removed from every page, as are branches whose markup names them as
furniture, which also covers sites with too few pages to compare.  What an article repeats, such as
a subheading, is still its text: nothing in or around an article or main element goes for its entropy.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import stored, table
from sluice.session import ship_package

#: Pages of a host that must share a branch before its entropy is believed.
LEAST_PAGES = 8
LEAST_IMPORTANCE = 0.3
CONTENT_WEIGHT = 0.9

#: A quote only opens a value right after the equals sign.
TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|$)", re.S)
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.S)
WORD = re.compile(r"[a-z]+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text for the browser and not markup.
RAW = set("script style textarea title noscript iframe template xmp".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Furniture by element, by role, and by words in class or id.
FURNITURE = set("head nav footer aside form button select dialog menu svg canvas object audio video".split()) | RAW
ROLES = set("navigation banner contentinfo complementary search dialog alert menu form".split())
NAMES = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar aside widget footer header masthead cookie cookies consent gdpr notice notices alert popup modal newsletter subscribe "
    "signup login share sharing social related recommended comment comments discussion replies respond disqus toolbar pagination pager".split()
)
#: Words that may stand beside those in a class or id; with any other word it means something else ("share-price").
PLAIN = set(
    "box block area section wrapper wrap container list item items link links text bar top bottom left right site page global inner outer "
    "body content primary secondary unit slot zone js wp".split()
).union(NAMES)
#: What readers or the site add to an article; dropped inside one even if marked up as articles themselves.
ADDED = set("related recommended comment comments discussion replies respond disqus".split())
#: Words that may stand beside those.
ADDED_TO = PLAIN | set("post entry article user reader".split())
MAIN = set("article main".split())
#: Classes and ids of these describe the page or the article ("has-sidebar", "comments-open").
NEVER_NAMED = set("html body".split()) | MAIN
#: Opening one of these closes an open paragraph; a list item or cell closes its like.
CLOSES = {"li": "li", "tr": "tr", "td": "td", "th": "td", "dt": "dd", "dd": "dt", "option": "option"}


@dataclass(slots=True)
class Node:
    """An element with its path and its parts in order.

    It is furniture by element or role, or else ``named`` so by class or id, which does not count if it
    ``holds`` an article or main element.  ``path`` is a hash of the tags and names down to it.  ``main`` is 0 outside those, 1 inside one that lies in a
    named element, else 2; ``grade`` is what ``main`` becomes for an article opened here.
    """

    tag: str
    path: int
    furniture: bool = False
    named: bool = False
    main: int = 0
    grade: int = 2
    holds: bool = False
    parts: list = field(default_factory=list)

    def dropped(self) -> bool:
        return self.furniture or self.named and not self.holds


def parse(page: str) -> Node:
    """The element tree of a page; forgiving about unclosed, misnested and cut-off markup."""
    root = Node("", 0)
    stack, at = [root], 0
    while match := TAG.search(page, at):
        if match.start() > at:
            stack[-1].parts.append(page[at : match.start()])
        at = match.end()
        closing, tag, rest = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag not in INLINE:
            # A block ends an open paragraph and the inline elements left open in it.
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p" or stack[depth].tag in (tag, CLOSES.get(tag)) and tag in CLOSES:
                    del stack[depth:]
                    break
                if stack[depth].tag not in INLINE:
                    break
        node = _element(tag, rest or "", stack[-1])
        stack[-1].parts.append(node)
        if tag in MAIN:
            for outer in reversed(stack):
                if outer.holds:
                    break
                outer.holds = True
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>|$", re.I).search(page, at)
            at = end.end()
        elif tag not in VOID and not rest.endswith("/"):
            stack.append(node)
    # A last "<" without a ">" is cut-off markup, unless it is a plain less-than sign.
    stack[-1].parts.append(re.sub(r"<[/!?a-zA-Z][^>]*$", "", page[at:]))
    return root


def _element(tag: str, rest: str, parent: Node) -> Node:
    # A header inside the article is its headline, elsewhere it is the site's.
    headline = tag == "header" and parent.main
    marks, named, furniture = "", False, tag in FURNITURE or (tag == "header" and not headline)
    if "=" in rest:
        values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(rest)}
        names = f"{values.get('class', '')} {values.get('id', '')}".lower().split()
        words = [set(WORD.findall(name)) for name in names]
        marks = " ".join(sorted(set().union(*words)))
        if tag not in NEVER_NAMED:
            added = any(w & ADDED and w <= ADDED_TO for w in words)
            furniture = furniture or bool(added and parent.main)
            if not headline:
                named = added or any(w & NAMES and w <= PLAIN and not (parent.main and w & NAMES == {"header"}) for w in words)
        furniture = furniture or values.get("role", "").lower() in ROLES or values.get("aria-hidden") == "true"
    path = parent.path if tag in INLINE else digest(f"{parent.path}/{tag}.{marks}")
    return Node(tag, path, furniture, named, parent.main or (parent.grade if tag in MAIN else 0), 1 if named else parent.grade)


def blocks(node: Node, removed: set[int]) -> list[tuple[int, bool, str]]:
    """(main, is a headline, text) of the blocks outside removed branches, white space folded, in page order."""
    out: list[tuple[int, bool, str]] = []
    text: list[str] = []

    def flush(block: Node) -> None:
        if line := " ".join(html.unescape("".join(text)).split()):
            out.append((block.main, block.tag == "h1", line))
        text.clear()

    stack = [iter(node.parts)]
    nodes = [node]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            last = nodes.pop()
            if last.tag not in INLINE:
                flush(last)
        elif isinstance(part, str):
            text.append(part)
        else:
            if part.tag not in INLINE:
                flush(nodes[-1])
            elif part.tag == "br":
                text.append(" ")
            repeats = removed and not part.main and not part.holds and part.path in removed
            if not part.dropped() and not repeats:
                stack.append(iter(part.parts))
                nodes.append(part)
    return out


def main_text(page: str, removed: set[int]) -> str:
    """The text of a page's article and main elements, or else of the whole page, a line per block.

    Articles that all lie in elements named as furniture may be teasers beside the text: they must
    hold at least half of the page's text to stand for it, and else go.  A headline right before the first
    article belongs to it if it has none of its own.
    """
    found = blocks(parse(page), removed)
    grade = max((main for main, _, _ in found), default=0)
    if grade == 1 and 2 * sum(len(line) for main, _, line in found if main) < sum(len(line) for _, _, line in found):
        grade = 0
    chosen = [(headline, line) for main, headline, line in found if main == grade]
    first = next((i for i, block in enumerate(found) if block[0] == grade), 0)
    if grade and not any(headline for headline, _ in chosen):
        chosen[:0] = [(True, line) for main, headline, line in found[:first] if headline and not main][-1:]
    return "\n".join(line for _, line in chosen)


def digest(text: str) -> int:
    """A signed 64-bit hash."""
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def branches(root: Node) -> list[tuple[int, int, int]]:
    """(path, presentation, content) hashes of every block element that has text, outside known furniture.

    Articles are hashed as a whole, as nothing is removed from them.
    """
    out = []
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        order.append(node)
        stack.extend(p for p in node.parts if not isinstance(p, str) and not p.dropped())
    content: dict[int, str] = {}
    for node in reversed(order):
        texts = [p if isinstance(p, str) else content.get(id(p), "") for p in node.parts]
        joined = "".join(texts)
        # Large branches are passed upwards as digests, so that depth does not multiply their size.
        content[id(node)] = joined if node.tag in INLINE or len(joined) < 64 else f" {digest(joined)} "
        if node.path and node.tag not in INLINE and (not node.main or node.tag in MAIN) and joined.strip():
            shape = " ".join(str(p.path) for p in node.parts if not isinstance(p, str))
            out.append((node.path, digest(shape), digest(" ".join(joined.split()))))
    return out


def unimportant_branches(elements: DataFrame, least: float = LEAST_IMPORTANCE) -> DataFrame:
    """(host, path) of an importance below ``least``, from (host, path, shape, content, page) rows.

    Presentation and content entropy are relative to the pages that hold the branch: 1 when all
    differ, 0 when all agree.  Copies of one page count once.
    """
    distinct = elements.distinct()

    def entropy(column: str) -> DataFrame:
        counts = distinct.groupBy("host", "path", column).agg(F.count("*").alias("n"))
        sums = counts.groupBy("host", "path").agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("s"))
        return sums.select("host", "path", "m", (1 - F.col("s") / (F.col("m") * F.log(F.greatest("m", F.lit(2))))).alias(f"{column}_entropy"))

    found = entropy("shape").join(entropy("content").drop("m"), ["host", "path"]).where(F.col("m") >= LEAST_PAGES)
    importance = (1 - CONTENT_WEIGHT) * F.col("shape_entropy") + CONTENT_WEIGHT * F.col("content_entropy")
    return found.where(importance < least).select("host", "path")


def main_texts(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) per row: the page's main text, one line per block.

    Character references are decoded and white space inside a block is one blank.  Where a page has an
    article or main element with text, only that counts, with the headline before it, unless class or id
    name what is around it as furniture and most text is elsewhere.  A null or empty page, or one of furniture
    only, has an empty text.  Pages without a host are compared with each other.  Repeated rows each
    get their row; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).cast("string").alias("html"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                # Elements that share a path on one page are one branch; their union is its content.
                found: dict[int, list[int]] = {}
                for path, shape, content in branches(parse(page or "")):
                    sums = found.setdefault(path, [0, 0])
                    sums[0], sums[1] = sums[0] ^ shape, (sums[1] * 31 + content) % (1 << 61)
                whole = digest(str(sorted(found.items())))
                rows += [(name, path, shape, content, whole) for path, (shape, content) in found.items()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["host", "path", "shape", "content", "page"]
            )

    elements = pages.select("host", "html").mapInArrow(measure, "host string, path long, shape long, content long, page long")
    low = stored(unimportant_branches(elements).groupBy("host").agg(F.collect_list("path").alias("removed")), "branches")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch.column("html").to_pylist(), batch.column("removed").to_pylist())
            texts = [main_text(page or "", set(removed or ())) for page, removed in pages]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    return pages.join(low, "host", "left").select("id", "url", "html", "removed").mapInArrow(extract, "id long, url string, text string").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page, with its length in characters."""
    return main_texts(table(spark, data_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
