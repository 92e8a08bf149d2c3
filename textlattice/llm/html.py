"""Main text of web pages, without the templates of their sites.

Containers are hashed with all they hold.  One that recurs on many pages of a
host belongs to the site's template and is deleted, such as a menu or share
box.  Headings, list items and cells are never deleted for being on many pages;
inside an article, neither are paragraphs and containers of them.
Menus, headers, footers, adverts, notices, forms and comments are also known
by their tags and names.  What is left is read block by block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..operators.skew import split_by_hash
from ..session import work_path

# A container recurs if it is on this many pages of a host.
TEMPLATE_PAGES = 5
# Unless it is made up of links, a container with a longer piece of text is no template.
PROSE_WORDS = 20
PROSE = set("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
CONTAINERS = set("address aside center details div dl fieldset footer header menu nav ol section table ul".split())
# Elements nested deeper are read as part of those around them.
INLINE_DEPTH, DEPTH = 200, 500

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = RAW | set("head nav header footer aside form button select svg canvas object audio video dialog menu".split())
BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead
tr ul""".split())
# An opening tag of the key ends an open element of the values, up to the next
# element that can hold both.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table", "tr"},
          "th": {"table", "tr"}, "option": {"select"}}
# Names in class, id or role that mark an element as something else than text.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|"
    r"nav\w*|menu\w*|breadcrumbs?|sidebar|side-bar|widget|footer|masthead|site-?header|page-?header|toolbar|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|pagination|pager|"
    r"comments?|comment-?list|disqus|replies|respond|complementary|contentinfo|alert|skip-?link)(?:$|[\s_-])", re.I)

# A quote opens a value only behind an equals sign.  What isn't closed reaches to
# the end of the page, so no part of it is looked at twice.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)
    ((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""", re.S | re.X)
_NAMES = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_BLANKS = re.compile(r"\s+")


@dataclass
class Element:
    """An element with its children: elements and pieces of text."""

    tag: str
    dropped: bool = False
    main: bool = False
    children: list = field(default_factory=list)


def parse(page: str) -> Element:
    """The element tree of a page, as far as its text needs it."""
    root = Element("html")
    stack, at = [root], 0
    while match := _TOKEN.search(page, at):
        if match.start() > at:
            stack[-1].children.append(page[at:match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if match[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag in BLOCKS:  # a block ends an open paragraph
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p":
                    del stack[depth:]
                    break
                if stack[depth].tag in BLOCKS:
                    break
        if tag in CLOSES:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in CLOSES[tag]:
                    del stack[depth:]
                    break
                if stack[depth].tag in SCOPES[tag]:
                    break
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(match[3])} if match[3] else {}
        element = Element(tag, main=tag in ("article", "main") or names.get("role", "") in ("main", "article"))
        element.dropped = tag in DROPPED or "hidden" in names or names.get("aria-hidden") == "true" or any(
            BOILERPLATE.search(names[k]) for k in ("class", "id", "role") if k in names)
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not match[3].endswith("/") and len(stack) < (
                DEPTH if tag in BLOCKS or element.dropped else INLINE_DEPTH):
            stack.append(element)
    if at < len(page):
        stack[-1].children.append(page[at:])
    return root


def _main_parts(element: Element) -> list[Element]:
    """The outermost article elements that aren't boilerplate."""
    parts = []
    for child in element.children:
        if isinstance(child, Element) and not (child.dropped and child.tag != "header"):
            parts += [child] if child.main else _main_parts(child)
    return parts


@dataclass
class _Content:
    """What an element holds: a hash, letters, letters in links, words of the longest piece of text."""

    digest: bytes
    letters: int = 0
    linked: int = 0
    longest: int = 0
    prose: bool = False


def template_hashes(element: Element, out: dict[int, int], inside: bool = False, prose: bool = False) -> _Content:
    """Hash the containers below an element that a template can have.

    ``out`` maps ``id()`` to hash.  ``inside`` tells whether the element is part
    of an article, ``prose`` whether it is part of a paragraph, heading or cell.
    """
    prose = prose or element.tag in PROSE
    digest, content = blake2b(element.tag.encode("utf-8", "surrogatepass"), digest_size=8), _Content(b"")
    for child in element.children:
        if isinstance(child, str):
            text = _BLANKS.sub(" ", child)
            digest.update(text.encode("utf-8", "surrogatepass"))
            content.letters += len(text.strip())
            content.longest = max(content.longest, text.count(" ") + 1)
            continue
        found = template_hashes(child, out, inside or child.main, prose)
        digest.update(found.digest)
        content.letters += found.letters
        content.linked += found.linked
        content.longest = max(content.longest, found.longest)
        content.prose = content.prose or found.prose or child.tag in PROSE
        short = found.longest < PROSE_WORDS and not prose and not (inside and found.prose)
        # Outside articles, a footer is often just a paragraph.
        counts = child.tag in CONTAINERS or child.tag == "p" and not inside
        if found.letters and counts and not child.main and (short or 2 * found.linked >= found.letters):
            out[id(child)] = int.from_bytes(found.digest, "little", signed=True)
    if element.tag == "a":
        content.linked = content.letters
    content.digest = digest.digest()
    return content


def _read(element: Element, template: set[int], hashes: dict[int, int], inside: bool, blocks: list[list[str]],
          seen: set[int]) -> None:
    """Add the text of an element to ``blocks``, and the hashes of what was read to ``seen``."""
    for child in element.children:
        if isinstance(child, str):
            blocks[-1].append(child)
            continue
        # A header inside the article holds its title.
        if child.dropped and not (inside and child.tag == "header"):
            continue
        if (known := hashes.get(id(child))) is not None:
            if known in template:
                # What stood around a deleted block doesn't become one line.
                if child.tag in BLOCKS:
                    blocks.append([])
                continue
            seen.add(known)
        if child.tag == "br":
            blocks[-1].append(" ")
        elif child.tag in BLOCKS:
            blocks.append([])
            _read(child, template, hashes, inside or child.main, blocks, seen)
            blocks.append([])
        else:
            _read(child, template, hashes, inside or child.main, blocks, seen)


def _text(root: Element, template: set[int], hashes: dict[int, int]) -> tuple[str, set[int]]:
    """The text of a parsed page, and the hashes of the elements it was read from."""
    def read(parts: list[Element], inside: bool, template: set[int]) -> tuple[str, set[int]]:
        blocks: list[list[str]] = [[]]
        seen: set[int] = set()
        for part in parts:
            if (known := hashes.get(id(part))) is not None:
                if known in template:
                    continue
                seen.add(known)
            _read(part, template, hashes, inside, blocks, seen)
            blocks.append([])
        lines = (_BLANKS.sub(" ", html.unescape("".join(b))).strip() for b in blocks)
        return "\n".join(line for line in lines if line), seen

    parts = _main_parts(root)
    found = read(parts, True, frozenset())
    # An article that is all template has no text; the page around it isn't read instead.
    if not found[0]:
        return read([root], False, template)
    return read(parts, True, template) if template else found


def main_text(page: str | None, template: set[int] = frozenset()) -> str:
    """The text of a page's articles, or of its body if it has none, without the template."""
    if not page:
        return ""
    root, hashes = parse(page), {}
    if template:
        template_hashes(root, hashes)
    return _text(root, template, hashes)[0]


def _page_elements(pages: DataFrame) -> DataFrame:
    """``page, text, element, read`` once for each page and container with text.

    ``element`` is the element's hash mixed with that of the host, ``text``
    the hash of the page's text, and ``read`` tells whether the element is
    part of that text.
    """
    names = ["page", "text", "element", "read"]
    # Texts are only told apart among the pages with one element: 32 bits do.
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for number, site, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                root, hashes = parse(page.as_py()), {}
                template_hashes(root, hashes)
                text, seen = _text(root, frozenset(), hashes)
                digest = blake2b(text.encode("utf-8", "surrogatepass"), digest_size=4).digest()
                found = set(hashes.values())
                columns[0] += [number] * len(found)
                columns[1] += [int.from_bytes(digest, "little", signed=True)] * len(found)
                columns[2] += [element ^ site for element in found]
                columns[3] += [element in seen for element in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)
    return pages.where("site is not null and html is not null").select("page", "site", "html").mapInArrow(
        run, "page long, text int, element long, read boolean")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Main text of every page: ``id_col, url_col, text``.

    Character references are decoded and white space inside a block becomes
    one blank; blocks are joined by line feeds.  Containers are deleted if they
    are on TEMPLATE_PAGES pages of the host or more.  Pages with the same text
    count once, so that copies of a page don't delete each other.  A page
    without an address has no host, and keeps what its tags don't rule out;
    NULL or empty HTML gives an empty text.  Rows aren't combined.

    Only pages that have something to delete are shuffled.
    """
    spark, path = pages.sparkSession, work_path(pages.sparkSession, "page-templates")
    host = F.lower(F.nullif(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.when(host.isNotNull(), F.xxhash64(host)).alias("site"),
                        F.xxhash64(id_col, url_col, html_col).alias("page"))
    _page_elements(rows).write.parquet(f"{path}/elements")
    elements = spark.read.parquet(f"{path}/elements")
    often = elements.groupBy("element").agg(F.count_distinct("text").alias("uses")).where(
        F.col("uses") >= TEMPLATE_PAGES).select("element")
    # Each page gets those of its own elements that recur, so no list grows with a host.
    elements.where("read").select("page", "element").join(often, "element").groupBy(
        "page").agg(F.collect_set("element").alias("template")).write.parquet(f"{path}/templates")
    templates = spark.read.parquet(f"{path}/templates")
    changed, others = split_by_hash(rows, F.col("page"), templates, "page")
    changed, others = changed.join(templates, "page", "left"), others.withColumn("template", F.lit(None).cast("array<bigint>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, site, elements in zip(*(batch.column(c) for c in ("html", "site", "template"))):
                template = {e ^ site.as_py() for e in elements.as_py()} if elements.is_valid else frozenset()
                texts.append(main_text(page.as_py(), template))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    columns = ["id", "url", "html", "site", "template"]
    return changed.select(columns).unionByName(others.select(columns)).mapInArrow(run, f"id {kind}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
