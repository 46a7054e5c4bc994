"""The main text of web pages, without what surrounds it.

The element trees of all pages of a host are merged into a site style tree.
For every branch of it Spark counts on how many different pages it occurs, how
its presentation varies and on how many pages it holds the same text. Branches
that look and read alike on most pages carry little information and are
removed from each page, together with elements that declare themselves as
menus, notices, forms and the like. Inside a declared article only whole lists,
tables and sections can be removed that way, since headings and closing lines
of real articles recur too.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from people_profiler.llm.storage import stored
from people_profiler.runtime import BROADCAST_ROW_LIMIT

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([a-zA-Z][\w:-]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Names that tell what an element has beside its text, not what it is.
LAYOUT_NAME = re.compile(r"(?<!\S)(?:has|with|without|no)[-_]\S+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noembed noframes".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What an article can lose as a whole if the site repeats it.
CONTAINERS = frozenset("div section ul ol dl table".split())
# Elements, roles and words in class names or ids that mark what is not text.
NOISE = frozenset(
    "nav footer aside form script style noscript template iframe button select textarea svg dialog head menu "
    "object canvas audio video title annotation annotation-xml".split()
)
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr newsletter subscribe subscription signup login popup modal overlay sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs pagination pager footer masthead comment comments disqus respond replies reply related "
    "recommended recommendations share sharing social widget toolbar notice notices alert notification disclaimer".split()
)
# Which open element a new one ends.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div article section main body html td th aside nav footer header form blockquote".split())

# A branch text goes if its importance is below this, on hosts with enough pages:
# if four fifths of the pages hold it, or more where presentation varies.
LEAST_IMPORTANCE, ENOUGH_PAGES, CONTENT_WEIGHT = 0.6, 8, 0.9


class Element:
    __slots__ = ("containers", "doubts", "heading_only", "named", "noise", "path", "region", "start", "tag")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        self.tag = tag
        names = role = ""
        hidden = False
        if attributes and not attributes.isspace():
            for m in ATTRIBUTE.finditer(attributes):
                name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
                if name in ("class", "id"):
                    names += f" {value}"
                elif name == "role":
                    role = value.lower()
                elif name == "hidden" or name == "aria-hidden" and value == "true":
                    hidden = True
                elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                    hidden = True
        words = {w.lower() for w in NAME_WORD.findall(LAYOUT_NAME.sub("", names))} if names else set()
        starts = tag in ("article", "main") or role == "main"
        self.region = "main" if starts and tag != "article" else (parent.region if parent else "") or (tag if starts else "")
        named_header = "header" in words and not starts and tag not in ("html", "body")
        self.noise = bool(parent and parent.noise) or tag in NOISE or role in NOISE_ROLES or hidden or tag == "header" and not self.region
        # Names can mislead: a wrapper may be called after the sidebar that it
        # holds next to the article. These elements are judged by their text.
        if tag in ("html", "body") or starts and tag != "article":
            doubtful = False
        elif tag == "article":
            doubtful = bool(words & {"comment", "ad", "promo", "related"})
        else:
            doubtful = bool(words & NOISE_WORDS) or named_header and not self.region
        # Words of a sentence can be named like anything.
        self.named = bool(parent and parent.named and tag not in BLOCKS) or doubtful and tag not in BLOCKS
        doubtful = doubtful and tag in BLOCKS
        around = parent.doubts if parent else ()
        self.doubts = (*around, self) if doubtful else around
        # The innermost article or main part, with the doubts around it.
        self.start = (self, around) if starts else parent.start if parent else (None, ())
        outer = parent.containers if parent and not starts else ()
        self.containers = (*outer, self) if tag in CONTAINERS and not starts else outer
        # A header inside the article holds its title, but also bylines and tools.
        self.heading_only = bool(parent and parent.heading_only and not starts) or tag == "header" or named_header
        self.path = xxhash.xxh3_64_intdigest(f"{tag} {names}", parent.path if parent else 0)


def page_blocks(page: str) -> list[tuple[Element, Element, str]]:
    """Text blocks of a page in order, as ``(element, block, text)``, without
    those in elements that declare themselves as something else. The region of
    ``element`` is main, article (outside of main) or empty; ``block`` is the
    block element around the text.

    An element that only its class or id calls something else still counts if
    it holds the page's main part, or the article with the most text. Inline
    elements named so count if other words stand next to them."""
    found: list[tuple[Element, Element, str]] = []
    stack = [Element("html", "", None)]
    pieces: list[str] = []
    plain = False
    at, size = 0, len(page)

    def flush() -> None:
        nonlocal plain
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text and plain:
                found.append((holder, block, text))
            plain = False

    block = holder = stack[-1]
    while at < size:
        m = TOKEN.search(page, at)
        end = m.start() if m else size
        top = stack[-1]
        if end > at and not top.noise and (not top.heading_only or any(e.tag in HEADINGS for e in stack)):
            if not pieces or top.doubts != holder.doubts:
                flush()
                holder = top
            pieces.append(page[at:end])
            plain = plain or not top.named and not page[at:end].isspace()
        if not m:
            break
        at = m.end()
        tag = (m[2] or m[5] or "").lower()
        if not tag:
            continue
        if tag == "br":
            if pieces:
                pieces.append(" ")
            continue
        closing = bool(m[1] or m[4])
        if tag in BLOCKS or tag in RAW:
            flush()
        if closing:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            over = {"p"} if tag in BLOCKS and tag not in ("html", "body") else set()
            over = over | ENDS.get(tag, set())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in over:
                    del stack[i:]
                    break
                if stack[i].tag in SCOPES and stack[i].tag not in over:
                    break
            attributes = m[3] if m[2] else m[6]
            if tag in RAW:
                close = re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE).search(page, at)
                at = close.end() if close.end() > at else size
                continue
            if not (attributes.endswith("/") and tag not in BLOCKS):
                stack.append(Element(tag, attributes, stack[-1]))
        if tag in BLOCKS:
            block = next(e for e in reversed(stack) if e.tag in BLOCKS or e is stack[0])
    flush()
    return _undoubted(found)


def _undoubted(found: list[tuple[Element, Element, str]]) -> list[tuple[Element, Element, str]]:
    if any(e.doubts for e, _, _ in found):
        sizes: dict[tuple[Element | None, tuple[Element, ...]], int] = {}
        for e, _, text in found:
            if e.doubts == e.start[1]:
                sizes[e.start] = sizes.get(e.start, 0) + len(text)
        cleared = {d for start, around in sizes if start and start.tag != "article" for d in around}
        if sizes:
            cleared.update(max(sizes, key=sizes.__getitem__)[1])
        found = [x for x in found if cleared.issuperset(x[0].doubts)]
    return found


def main_blocks(page: str) -> list[tuple[list[tuple[int, int]], str]]:
    """``(branches, text)`` of the blocks in the page's main part, articles in
    it included, else in its articles, else of all. ``branches`` has the path
    and a key of the whole text of every branch that the block can go with:
    the containers of several blocks around it, and outside of main parts and
    articles the block itself.

    Teasers are marked up as articles too. So the main part gives way only to
    a longer article outside of it, which joins it, and articles stand alone
    only if one of them is longer than all text around them.
    """
    blocks = page_blocks(page)
    main = around = 0
    articles: dict[Element | None, int] = {}
    for e, _, text in blocks:
        if e.region == "main":
            main += len(text)
        elif e.region:
            articles[e.start[0]] = articles.get(e.start[0], 0) + len(text)
        else:
            around += len(text)
    longest = max(articles.values(), default=0)
    if main and main >= longest:
        chosen = {"main"}
    elif main or longest > around:
        chosen = {"main", "article"}
    else:
        chosen = {"main", "article", ""}
    blocks = [b for b in blocks if b[0].region in chosen]
    held: dict[Element, list[str]] = {}
    for _, block, text in blocks:
        for container in block.containers:
            held.setdefault(container, []).append(text)
    # A container's own text and all text in it are different branches.
    whole = {c: (_signed(c.path ^ 1), _key(c.path ^ 1, "\n".join(texts))) for c, texts in held.items() if len(texts) > 1}
    return [
        (
            [whole[c] for c in block.containers if c in whole]
            + ([] if e.region else [(_signed(block.path), _key(block.path, text))]),
            text,
        )
        for e, block, text in blocks
    ]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _key(path: int, text: str) -> int:
    return _signed(xxhash.xxh3_64_intdigest(text, path))


def common_branches(pages: DataFrame) -> DataFrame:
    """The site style trees' unimportant texts: ``host, key`` of those that
    are to go from the host's pages.

    Pages of a host that read the same count as one, so copies of an article
    do not make it common. For a text on most of a branch's pages, H is the
    entropy of whether a page holds it, and ``e ** H - 1`` its content
    importance: 0 if all do, 1 if half do. The presentation importance is
    ``1 - 1 / e ** H`` with the entropy H of how many texts the branch has per
    page. Neither moves with the size of the host. The weighted sum decides.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, branches = [], []
            for page in batch.column(1):
                blocks = main_blocks(page.as_py() or "")
                per_path: dict[int, set[int]] = {}
                for nodes, _ in blocks:
                    for path, key in nodes:
                        per_path.setdefault(path, set()).add(key)
                contents.append(_key(0, "\n".join(text for _, text in blocks)))
                branches.append([(path, len(keys), key) for path, keys in sorted(per_path.items()) for key in sorted(keys)])
            fields = pa.struct([("path", pa.int64()), ("style", pa.int64()), ("key", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(contents, pa.int64()), pa.array(branches, pa.list_(fields))],
                ["host", "content", "branches"],
            )

    texts = stored(
        pages.where("host is not null").select("host", "html").mapInArrow(features, "host string, content long, branches array<struct<path: long, style: long, key: long>>")
        .groupBy("host", "content")
        .agg(F.min("branches").alias("branches"))
        .select("host", F.inline("branches"))
        .groupBy("host", "path", "style", "key")
        .agg(F.count("*").alias("n")),
        "style-trees",
    )
    # Each page adds `style` texts to a branch, so n / style counts pages.
    styles = texts.groupBy("host", "path", "style").agg((F.sum("n") / F.col("style")).alias("n"))
    branches = styles.groupBy("host", "path").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("n_log_n")
    ).where(F.col("pages") >= ENOUGH_PAGES)
    presentation = 1 - F.exp(F.col("n_log_n") / F.col("pages")) / F.col("pages")
    share = F.col("k") / F.col("pages")
    content = F.exp(-share * F.log(share) - F.when(share < 1, (1 - share) * F.log(1 - share)).otherwise(0)) - 1
    return (
        texts.groupBy("host", "path", "key")
        .agg(F.sum("n").alias("k"))
        .where("k > 1")
        .join(branches, ["host", "path"])
        .where(share > 0.5)
        .where((1 - CONTENT_WEIGHT) * presentation + CONTENT_WEIGHT * content < LEAST_IMPORTANCE)
        .select("host", "key")
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Blocks keep their order and are joined by a line break; white space inside
    a block, character references decoded, becomes one space. Null html gives
    an empty text. Pages without a URL belong to no site and only lose what
    declares itself. Repeated rows are extracted each for itself; further
    columns are ignored; an empty table gives no rows.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url"),
        F.nullif(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1)), F.lit("")).alias("host"),
        "html",
    )
    keys = stored(common_branches(rows), "common-branches")
    common = keys.groupBy("host").agg(F.collect_list("key").alias("common"))
    if keys.count() <= BROADCAST_ROW_LIMIT:
        common = F.broadcast(common)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, gone in zip(batch.column(2), batch.column(3), strict=True):
                known = set(gone.as_py() or ())
                texts.append("\n".join(t for nodes, t in main_blocks(page.as_py() or "") if known.isdisjoint(key for _, key in nodes)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return (
        rows.join(common, "host", "left")
        .select("page_id", "url", "html", "common")
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
    )
