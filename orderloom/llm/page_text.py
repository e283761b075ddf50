"""Main text of web pages by deducing the template that the pages of a host share.

Tags that occur equally often on every page of a host form an equivalence class. The tags found
once on most pages are the outer template; classes of repeated tags, such as the parts of a list
of teasers, are nested in its slots. What lies between template tags fills the slots. A slot
that says the same on the host's pages belongs to the template, and so do menus, headers,
footers, sidebars, forms, adverts, notices and comments.

Occurrence vectors are summed up by host as digests, and so is what the slots say. So the pages
themselves are never gathered or shuffled, and a page's text does not depend on how they are
spread over partitions.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.llm.rows import SLICE_ROWS, arrow_batch, schema_of, staged

BROADCAST_CHARS = 50_000_000

# A tag holds no "<" outside quotes, so that reading broken pages takes time in proportion to their length.
HIDDEN = re.compile(r"<(script|style|noscript|template|svg|iframe|textarea|select)\b[^<>]*+>.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[!?][^<>]*+>",
                    re.S | re.I)
TAG = re.compile(r"""<(/?[a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""")
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
FURNITURE_TAGS = {"head", "title", "nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar",
}
# First parts of names that tell what a page has or lacks, and elements that are kept whatever their names.
MODIFIERS = {"has", "no", "with", "without"}
UNNAMED = {"html", "body", "h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
ARTICLE_TAGS = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def tokens_of(page: str) -> list[tuple[str, str, str]]:
    """Tags of a page as (kind, name, following text); kind names the tag with its class.
    The first entry stands for the text before any tag."""
    page = HIDDEN.sub("", page)
    found, last, kind, name = [], 0, "", ""
    for tag in TAG.finditer(page):
        found.append((kind, name, page[last:tag.start()]))
        last, name = tag.end(), tag[1].lower()
        marks = " ".join(a or b or c for a, b, c in MARKS.findall(tag[2])).lower() if tag[2] else ""
        kind = f"{name} {marks}" if marks else name
    found.append((kind, name, page[last:]))
    return found


def is_furniture(kind: str, name: str) -> bool:
    """Whether a tag or one of its names marks a part that is not main text. Names such as
    ``with-sidebar`` tell what else the page has."""
    if name in FURNITURE_TAGS:
        return True
    if name in UNNAMED or name in INLINE:
        return False
    names = [re.split("[_-]", n) for n in kind[len(name):].split()]
    return any(n[0] not in MODIFIERS and not FURNITURE_NAMES.isdisjoint(n) for n in names)


def element_ends(tokens: list[tuple[str, str, str]]) -> list[int]:
    """For each opening tag, the number of the tag that ends its element: its own closing tag, or
    that of an element around it."""
    ends, waiting, held = [len(tokens)] * len(tokens), [], Counter()
    for i, (_, name, _) in enumerate(tokens):
        if name[:1] == "/":
            while held[name[1:]]:
                opened = waiting.pop()
                held[tokens[opened][1]] -= 1
                ends[opened] = i
                if tokens[opened][1] == name[1:]:
                    break
        elif name and name not in VOID:
            waiting.append(i)
            held[name] += 1
    return ends


def skipped_parts(tokens: list[tuple[str, str, str]]) -> list[int]:
    """For each tag that opens template furniture, the number of the tag that ends it, else 0.
    A part that holds the article is none, and on a page without one, neither is a named part
    with most of the text, unless it holds comments."""
    ends = element_ends(tokens)
    texts, articles = [0], [0]
    for _, name, text in tokens:
        texts.append(texts[-1] + len(text))
        articles.append(articles[-1] + (name in ARTICLE_TAGS))
    found = [0] * len(tokens)
    for i, (kind, name, _) in enumerate(tokens):
        if name and name[0] != "/" and name not in VOID and is_furniture(kind, name):
            most = not articles[-1] and name not in FURNITURE_TAGS and "comment" not in kind and 2 * (texts[ends[i]] - texts[i]) > texts[-1]
            if articles[ends[i]] == articles[i] and not most:
                found[i] = ends[i]
    return found


def page_blocks(page: str, outer: set[str], nested: set[str]) -> list[tuple[str, bool, str]]:
    """Blocks of text of a page outside furniture: the slot it lies in, whether it lies in an article, and the text.
    A slot is named by the template tags before it, the outer and the nested one."""
    tokens = tokens_of(page)
    skips = skipped_parts(tokens)
    blocks: list[tuple[str, bool, str]] = []
    held: list[str] = []
    slot, inner, articles, until = "", "", 0, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((f"{slot}|{inner}", articles > 0, text))

    for i, (kind, name, text) in enumerate(tokens):
        if i < until:
            continue
        bare = name.removeprefix("/")
        if skips[i]:
            if bare not in INLINE:
                close()
            until = skips[i]
            continue
        if bare and bare not in INLINE:
            close()
            if bare in ARTICLE_TAGS:
                articles = max(0, articles + (-1 if name[0] == "/" else 1))
            if kind in outer:
                slot, inner = kind, ""
            elif kind in nested:
                inner = kind
        held.append(" " + text if bare == "br" else text)
    close()
    return blocks


def main_text(blocks: list[tuple[str, bool, str]], fixed: set[str]) -> str:
    """The article's blocks where a page marks one, else those of all slots that are not ``fixed``."""
    marked = any(inside for _, inside, _ in blocks)
    return "\n".join(text for slot, inside, text in blocks if (inside if marked else slot not in fixed))


def digest(*values) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, values)).encode("utf-8", "replace")) - (1 << 63)


def gather(pages: DataFrame, columns: dict[str, str], describe: Callable[[dict], Iterator[tuple]]) -> DataFrame:
    """The rows that ``describe`` gives for each page."""

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                rows = [row for page in batch.slice(at, SLICE_ROWS).to_pylist() for row in describe(page)]
                yield arrow_batch(columns, list(zip(*rows, strict=True)) or [[] for _ in columns])

    return pages.mapInArrow(run, schema_of(columns))


def find_templates(pages: DataFrame) -> DataFrame:
    """Outer and nested template tags of each host."""

    def describe(page):
        counts = Counter(kind for kind, _, _ in tokens_of(page["page"])[1:])
        if counts:
            counts[""] = 1  # stands for the page
        for kind, n in counts.items():
            yield page["host"], kind, int(n == 1), digest(page["key"], page["url"], n)

    tags = gather(pages, {"host": "string", "kind": "string", "once": "int", "page": "long"}, describe)
    vectors = tags.groupBy("host", "kind").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("once").alias("once"), F.bit_xor("page").alias("vector")).where("pages > 1 OR kind = ''")
    everything = vectors.where("kind = ''").select("host", F.col("pages").alias("all"))
    usual = vectors.where("kind != ''").join(everything, "host").where(2 * F.col("pages") > F.col("all"))
    # A class is valid if its tags come with another, such as their closing tags.
    classes = usual.groupBy("host", "vector", "all").agg(
        F.collect_list("kind").alias("kinds"), F.collect_list(F.when(2 * F.col("once") > F.col("all"), F.col("kind"))).alias("outer"))
    nested = F.when(F.size("kinds") > 1, F.array_except("kinds", "outer")).otherwise(F.array().cast("array<string>"))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("outer")).alias("outer"), F.flatten(F.collect_list(nested)).alias("nested"))


def find_fixed_slots(pages: DataFrame) -> DataFrame:
    """Slots of each host that say the same on most of its pages, where its pages differ at all."""

    def describe(page):
        said: dict[str, list[str]] = {"": []}
        for slot, _, text in page_blocks(page["page"], set(page["outer"] or ()), set(page["nested"] or ())):
            said.setdefault(slot, []).append(text)
            said[""].append(text)
        for slot, texts in said.items():
            yield page["host"], slot, digest(*texts)

    slots = gather(pages, {"host": "string", "slot": "string", "text": "long"}, describe).groupBy("host", "slot").agg(
        F.count(F.lit(1)).alias("pages"), F.min("text").alias("least"), F.max("text").alias("most"))
    differ = slots.where("slot = '' AND least != most AND pages > 2").select("host", F.col("pages").alias("all"))
    fixed = slots.where("slot != '' AND least = most").join(differ, "host").where(2 * F.col("pages") > F.col("all"))
    return fixed.groupBy("host").agg(F.collect_list("slot").alias("fixed"))


def beside_pages(pages: DataFrame, by_host: DataFrame, name: str) -> DataFrame:
    """``pages`` with the columns that ``by_host`` has for their host. It is sent to all tasks
    while it is small; beyond that, the join picks its own way."""
    known = staged(by_host, name)
    lists = [F.sum(F.length(F.array_join(c, " "))) for c in known.columns if c != "host"]
    size = sum(n or 0 for n in known.agg(F.count(F.lit(1)) * 100, *lists).first())
    return pages.join(F.broadcast(known) if size <= BROADCAST_CHARS else known, "host", "left")


def extract_page_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url``, main ``text`` and its length ``n_chars`` in code points, per page.

    All pages of a host are compared. A host's only page is read by its own tags. Null or empty
    pages have an empty text; a null URL is a host of its own. Character references are decoded,
    and white space inside a block becomes one space; blocks stand in page order, one a line.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(page, F.lit("")).alias("page"), host.alias("host"))
    templated = beside_pages(rows, find_templates(rows), "page-templates")
    known = beside_pages(templated, find_fixed_slots(templated), "fixed-slots")
    columns = {"key": "long", "url": "string", "text": "string", "n_chars": "long"}

    def describe(page):
        text = main_text(page_blocks(page["page"], set(page["outer"] or ()), set(page["nested"] or ())), set(page["fixed"] or ()))
        yield page["key"], page["url"], text, len(text)

    found = gather(known.withColumn("key", F.col("key").cast("long")), columns, describe)
    return found.select(F.col("key").cast(rows.schema["key"].dataType).alias(key), F.col("url").alias(url), "text", "n_chars")
