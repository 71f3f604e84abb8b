"""Main text of web pages, found from what pages of one host have in common.

Tokens of a page are its tags and the texts between them.  Pages made from one
template repeat its tokens in the same numbers: tokens of a host that share
their vector of occurrences over its pages form an equivalence class.  Classes
whose tokens stand once on nearly every page are the host's template.  On a
page its tags nest as elements; one that is closed again is a valid slot.  The
article lies in the innermost slot that holds most of the text that the
template leaves open, and structure refines it from there.

A vector is kept as the sum of one random number per page and occurrence, so
hosts of any size are counted with partial sums.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.scratch import Scratch, read

LEAST_PAGES = 10
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|\Z)|<[/!?a-z](?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+(?:>|\Z)|[^<]+|<""", re.S | re.I)
TAG = re.compile(r"</?([a-z][a-z0-9]*)", re.I)
NAMED = re.compile(r"\s(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")

#: Elements that never hold article text.
ASIDE_TAGS = frozenset("head title nav header footer aside form button menu dialog".split())
#: Classes, ids and roles that mark such parts, whole or with a word before or after them.
ASIDE_NAMES = re.compile(r"""(?:.*[_-])?(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|popup|modal|nav\w*|menu|breadcrumbs?|sidebar|
    footer|header|masthead|comments?|replies|disqus|newsletter|subscribe)(?:[_-].*)?|
    (?:readers?|users?|visitors?)[_-](?:posts?|letters|opinions|reactions|responses)|
    (?:.*[_-])?notices?|(?:related|share|social|side|search|login)(?:[_-](?:articles?|bar|box|buttons?|column|form|icons?|links?|list|media|posts?|stories|widget))?""",
                         re.I | re.X)
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main
                      ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _names(tag: str) -> list[str]:
    """Classes, id and role of a tag; an id with spaces is one name."""
    found = [(kind.lower(), "".join(values)) for kind, *values in NAMED.findall(tag)]
    return [name for kind, value in found for name in (value.split() if kind == "class" else ["\xa0".join(value.split())]) if name]


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, key) of each tag and text: kind is open, close or text; for
    tags the key is the name with its class, id and role."""
    for match in TOKEN.finditer(page):
        token = match[0]
        tag = TAG.match(token)
        if tag and not match[1]:
            name = tag[1].lower()
            if token[1] == "/":
                yield "close", name, name
            else:
                yield "open", name, " ".join([name, *_names(token)])
        elif not match[1] and (token[0] != "<" or token == "<"):
            yield "text", token, token


def _key(kind: str, key: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{kind} {key.strip()}") - (1 << 63)


def host_of(url: str | None) -> str:
    return re.sub(r"^[a-z][a-z0-9+.-]*://", "", url or "", flags=re.I).split("/")[0].split("?")[0].lower()


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token: its pages, its occurrences, and the sum that stands for its vector."""
    for batch in batches:
        found: dict[tuple[str, int], list[int]] = {}
        for url, page in zip(*(batch.column(c).to_pylist() for c in ("url", "html"))):
            host, page = host_of(url), page or ""
            mark, counts = xxhash.xxh3_64_intdigest(page), {}
            for kind, _, key in tokens(page):
                if key.strip():
                    counts[_key(kind, key)] = counts.get(_key(kind, key), 0) + 1
            found.setdefault((host, 0), [0, 0, 0])[0] += 1
            for key, n in counts.items():
                row = found.setdefault((host, key), [0, 0, 0])
                row[0] += 1
                row[1] += n
                row[2] = (row[2] + n * mark) & 0x7FFFFFFFFFFF
        hosts, keys = zip(*found) if found else ((), ())
        yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(keys, pa.int64()),
                               *(pa.array([r[k] for r in found.values()], pa.int64()) for k in range(3))], ["host", "token", "pages", "n", "vector"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): tokens of the host's valid classes that nearly all its pages have."""
    vector = F.sum(F.col("vector").cast("decimal(38,0)")).alias("vector")
    seen = pages.select("url", "html").mapInArrow(_occurrences, "host string, token long, pages long, n long, vector long").groupBy("host", "token").agg(
        F.sum("pages").alias("pages"), F.sum("n").alias("n"), vector)
    hosts = seen.filter("token = 0").select("host", F.col("pages").alias("all"))
    # Once on each page and on nearly every page: few tokens for each host.
    fixed = seen.filter("token != 0 and n = pages").join(hosts, "host").filter(
        (F.col("all") >= LEAST_PAGES) & (F.col("pages") >= 0.9 * F.col("all")))
    classes = fixed.groupBy("host", "vector").agg(F.collect_set("token").alias("tokens")).filter(F.size("tokens") > 1)
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


class Element:
    """An element of a page, or the page itself."""

    def __init__(self, name: str = "", names: list[str] = (), fixed: bool = False, parent: Element | None = None) -> None:
        self.name, self.fixed, self.parent = name, fixed, parent
        self.closed, self.size, self.titled = False, 0, name == "h1"
        self.whole = name in ("article", "main")
        self.in_article = self.whole or bool(parent and parent.in_article)
        self.named_aside = name not in ("html", "body") and any(ASIDE_NAMES.fullmatch(n) for n in names)
        # A header inside the article holds its title.
        self.side = self.named_aside or name in ASIDE_TAGS and not (name == "header" and self.in_article)
        self.aside = not self.whole and (self.side or bool(parent and parent.aside))

    def path(self) -> Iterator[Element]:
        """The element and those around it, from the inside."""
        at: Element | None = self
        while at:
            yield at
            at = at.parent


def _article(page: Element, elements: list[Element]) -> Element:
    """The element that holds the article; sizes count the open text outside side parts."""
    slots = [e for e in elements if e.fixed and e.closed and 2 * e.size > page.size]
    if slots:
        slot = slots[-1]  # two that hold most of the text lie in each other, the inner one later
        around = next((e for e in slot.path() if e.name == "article" and not e.side), None)
        if around:
            return around
    else:
        slot = page
    for name in ("article", "main"):
        inside = [e for e in elements if e.name == name and not e.parent.aside]
        if inside:
            return max(inside, key=lambda e: (not e.named_aside, e.size))
    if slot.parent and slot.parent.titled and not slot.titled and slot.parent.name not in ("", "html", "body"):
        return slot.parent
    return slot


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks, one per line.

    The template's slots tell where the article lies; an ``article`` or ``main``
    element marks its bounds, and its text stays whole even where other pages
    repeat it.  Of several such elements the one with most text counts.  Pages
    without one give what their slot holds apart from the template and side
    parts.  Unclosed elements end with the one around them.
    """
    top = at = Element()
    elements: list[Element] = []
    pieces: list[tuple[Element, str, bool]] = []  # element, text or "" where a block ends, whether the template has it
    for kind, name, key in tokens(page):
        if kind == "text":
            fixed = bool(template and key.strip()) and _key(kind, key) in template
            pieces.append((at, name, fixed))
            if not fixed and not at.aside:
                at.size += len(name.strip())
            continue
        if name in BLOCKS or name in ASIDE_TAGS:
            pieces.append((at, "", False))
        elif name == "br":
            pieces.append((at, " ", False))
        if kind == "open" and name not in VOID:
            if name == "p" and at.name == "p":
                at = at.parent
            at = Element(name, key.split(" ")[1:], bool(template) and _key(kind, key) in template, at)
            elements.append(at)
        elif kind == "close":
            ended = next((e for e in at.path() if e.name == name), None)
            if ended:
                ended.closed, at = True, ended.parent
    for element in reversed(elements):  # those inside come before those around them
        element.parent.size += element.size
        element.parent.titled |= element.titled
    root = _article(top, elements)
    inside = {top: root is top}
    for element in elements:
        inside[element] = element is root or inside[element.parent] and not element.side
    blocks, now = [], []
    for element, text, fixed in [*pieces, (top, "", False)]:
        if not text:
            blocks.append("".join(now))
            now = []
        elif inside[element] and (root.whole or not fixed):
            now.append(text)
    blocks = [SPACE.sub(" ", html.unescape(block)).strip() for block in blocks]
    return "\n".join(block for block in blocks if block)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "", frozenset(template or ())) for page, template in
                 zip(*(batch.column(c).to_pylist() for c in ("html", "template")))]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page.

    Takes page_id, url and html; other columns are not read.  A null html, or a
    page without an article, has an empty text.  Hosts of fewer than ten pages,
    and pages without a url, which count as one host, may have no template and
    are read by their structure alone.  Repeated rows are extracted one by one.
    """
    templates = Scratch(pages.sparkSession, "page-text").save(host_templates(pages), "templates")
    host = F.lower(F.regexp_extract(F.regexp_replace(F.coalesce("url", F.lit("")), "(?i)^[a-z][a-z0-9+.-]*://", ""), "^[^/?]*", 0))
    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", "html", host.alias("host")).join(templates, "host", "left")
            .select("page_id", "url", "html", "template").mapInArrow(_extract, f"page_id {kind}, url string, text string"))


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_pages(read(spark, root, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
