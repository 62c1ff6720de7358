"""Main text of web pages by site style trees.

The pages of a host are merged into one tree: its branches are element paths,
and each branch knows in how many pages it occurs, how its children are laid
out, and which texts it holds. A branch that looks alike and says the same on
most pages has little importance and is removed from every page; that a page
marks a branch as its article is one more sign of importance. Branches that name
their purpose, such as ``nav`` or ``class="comments"``, are removed as well unless
a class, id or role alone would take the article or most of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.base import read, slices

#: Pages of a host that a branch must occur in before it is judged, and the importance below which it goes.
LEAST_PAGES, LEAST_IMPORTANCE = 10, 0.3
#: Importance that a branch outside the article needs, and the share of a branch's pages from which a single text goes.
OUTSIDE_IMPORTANCE, NEARLY_ALL = 0.6, 0.9
#: Characters from which text can be the main one although its element's name and an article elsewhere speak against it.
LEAST_STORY = 200

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-zA-Z/!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
RAW = frozenset("script style title textarea xmp iframe noembed".split())
DROPPED = frozenset("head nav footer aside form script style title textarea iframe noscript template svg math select button dialog menu object canvas audio video".split())
#: Words in a class, id or role that say that a branch is not the article.
PURPOSE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion related respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADER = frozenset(["header"])
#: Those that say it of an article element.
NO_ARTICLE = frozenset("ad ads comment comments promo related sponsored".split())
#: Open elements that a new one of the same group closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_P = frozenset("address article aside blockquote center details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())


def purpose(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool, str]:
    """Whether an element is dropped for its tag, whether its names speak against it, and its name in a path."""
    words = {w.lower() for m in NAMED.finditer(attributes) for w in WORD.findall(m[1] or m[2] or m[3] or "")} if attributes else set()
    against = {"article": NO_ARTICLE, "main": frozenset(), "html": frozenset(), "body": frozenset()}.get(tag, PURPOSE if in_article else PURPOSE | HEADER)
    return tag in DROPPED or tag == "header" and not in_article, not words.isdisjoint(against), ".".join([tag, *sorted(words)[:4]])


def blocks(html: str | None) -> tuple[list[tuple[str, str, bool]], dict[str, list[str]]]:
    """Text blocks outside dropped branches (path, text, in an article), and the children of each path.

    An element whose names speak against it is dropped, unless it holds the longest article or main element, or most
    of the text of the page or of that element: ``has-sidebar`` may name what surrounds the article.
    """
    html = html or ""
    # Elements with a telling name and article or main elements: length of text, those around it, named, an article.
    noted: list[list] = []
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]  # tag, path, dropped, noted elements around
    read: list[tuple[str, bool, list[tuple[str, tuple[int, ...]]]]] = []
    layout: dict[str, list[str]] = {}
    parts: list[tuple[str, tuple[int, ...]]] = []
    total = 0

    def close_block() -> None:
        if parts:
            k = len(stack) - 1
            while stack[k][0] in INLINE:
                k -= 1
            read.append((stack[k][1], any(noted[e][3] for e in stack[k][3]), parts.copy()))
        parts.clear()

    def pop_to(k: int) -> None:
        if any(x[0] not in INLINE for x in stack[k:]):
            close_block()
        del stack[k:]

    at, end = 0, len(html)
    while at < end:
        m = TAG.search(html, at)
        stop = m.start() if m else end
        if stop > at and not stack[-1][2]:
            text, around = unescape(html[at:stop]), stack[-1][3]
            parts.append((text, around))
            length = len(text.strip())
            total += length
            for e in around:
                noted[e][0] += length
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            k = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if k:
                pop_to(k)
            continue
        if tag in CLOSES or tag in ENDS_P:
            closes = CLOSES.get(tag, {"p"})
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in closes:
                    pop_to(k)
                    break
                if stack[k][0] not in INLINE and stack[k][0] != "p":
                    break
        if tag in VOID:
            if tag in ("br", "hr"):
                parts.append((" ", ()))
            continue
        if tag not in INLINE:
            close_block()
        _, path, dropped, around = stack[-1]
        drop, named, name = purpose(tag, m[3], any(noted[e][3] for e in around))
        if not dropped and tag not in INLINE:
            layout.setdefault(path, []).append(name)
        if tag in RAW:
            close = re.compile(f"</{tag}", re.I).search(html, at)
            at = close.start() if close else end
        if not m[3].endswith("/") or tag not in ("svg", "path"):
            dropped = dropped or drop
            if not dropped and (named or tag in ("article", "main")):
                noted.append([0, around, named, tag in ("article", "main")])
                around = (*around, len(noted) - 1)
            stack.append((tag, path if tag in INLINE else f"{path}/{name}", dropped, around))
    close_block()

    longest = max((e for e, x in enumerate(noted) if x[3] and x[0]), key=lambda e: noted[e][0], default=None)
    holding = () if longest is None else (longest, *noted[longest][1])

    def most(length: int, around: tuple[int, ...]) -> bool:
        if longest is None or longest in around:
            return 2 * length > (total if longest is None else noted[longest][0])
        return 2 * length > total and length >= LEAST_STORY

    gone = {e for e, (length, around, named, _) in enumerate(noted) if named and e not in holding and not most(length, around)}
    found = []
    for path, in_article, pieces in read:
        text = " ".join("".join(t for t, around in pieces if gone.isdisjoint(around)).split())
        if text:
            found.append((path, text, in_article))
    return found, layout


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), signed=True)


def text_hash(path: str, text: str) -> int:
    """A hash of a text at its place."""
    return _hash(f"{path}\0{text}")


def host(url: str) -> Column:
    """The host part of a URL, in lower case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def judged_branches(pages: DataFrame) -> DataFrame:
    """``host, low, high, said``: what the pages of each host show about its branches, those inside articles too.

    Pages with equal html count once. The texts of a branch matter as far as they are rare: one found on n of m
    pages has entropy log n / log m. Its layout matters as far as pages differ in it. ``low`` and ``high`` are the
    paths of little and of great importance, ``said`` the hashes of single texts that nearly all pages of a branch have.
    """

    feature = pa.struct([("path", pa.string()), ("is_text", pa.bool_()), ("hash", pa.int64())])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = []
            for html in batch["html"].to_pylist():
                found, layout = blocks(html)
                texts = {(path, True, text_hash(path, text)) for path, text, _ in found}
                rows.append(sorted(texts | {(path, False, _hash(" ".join(layout.get(path, ())))) for path, _, _ in texts}))
            yield pa.RecordBatch.from_arrays([batch["copy"], batch["host"], pa.array(rows, pa.list_(feature))], ["copy", "host", "features"])

    numbered = pages.select(F.xxhash64("host", "html").alias("copy"), "host", "html")
    rows = numbered.mapInArrow(features, "copy long, host string, features array<struct<path:string,is_text:boolean,hash:long>>")
    rows = rows.dropDuplicates(["copy"]).select("host", F.inline("features"))
    seen = rows.groupBy("host", "path", "is_text", "hash").agg(F.count(F.lit(1)).alias("n"))
    on = F.sum(F.when(~F.col("is_text"), F.col("n")))  # one layout a page
    branch = seen.groupBy("host", "path").agg(
        on.alias("m"),
        F.avg(F.when(F.col("is_text"), F.log("n"))).alias("text"),
        F.sum(F.when(~F.col("is_text"), F.col("n") * F.log("n"))).alias("layout"),
        F.collect_list(F.when(F.col("is_text") & (F.col("n") >= LEAST_PAGES * NEARLY_ALL), F.struct("n", "hash"))).alias("common"),
    )
    branch = branch.where(F.col("m") >= LEAST_PAGES)
    text = 1 - F.col("text") / F.log("m")
    layout = 1 - F.col("layout") / (F.col("m") * F.log("m"))
    said = F.transform(F.filter("common", lambda t: t["n"] >= F.col("m") * NEARLY_ALL), lambda t: t["hash"])
    branch = branch.select("host", "path", F.greatest(text, layout).alias("importance"), said.alias("said"))
    return branch.groupBy("host").agg(
        F.collect_list(F.when(F.col("importance") < LEAST_IMPORTANCE, F.col("path"))).alias("low"),
        F.collect_list(F.when(F.col("importance") >= OUTSIDE_IMPORTANCE, F.col("path"))).alias("high"),
        F.flatten(F.collect_list("said")).alias("said"),
    )


def main_blocks(found: list[tuple[str, str, bool]], low: set[str], high: set[str], said: set[int]) -> list[str]:
    """The texts of a page's blocks that belong to its main text.

    Where most of the text is in an article or main element, blocks outside it must be of great importance.
    If nothing is left, the host's pages are copies of each other, and the text of the article stays.
    """
    inside = sum(len(text) for _, text, in_article in found if in_article)
    marked = 2 * inside > sum(len(text) for _, text, _ in found)
    kept = [text for path, text, in_article in found if (path in high if marked and not in_article else path not in low) and not (said and text_hash(path, text) in said)]
    return kept or [text for _, text, in_article in found if in_article]


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of ``page_id, url, html``: the blocks of the main text, joined by blanks.

    The pages of a host decide which branches and texts are important; an article or main element
    is one more sign of it. Null and empty html give empty text.
    """
    pages = pages.select("page_id", "url", host("url").alias("host"), F.col("html").cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            judged = zip(*(batch[c].to_pylist() for c in ("low", "high", "said")), strict=True)
            texts = [" ".join(main_blocks(blocks(html)[0], *(set(j or ()) for j in js))) for html, js in zip(batch["html"].to_pylist(), judged, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    placed = pages.join(judged_branches(pages), "host", "left").select("page_id", "url", "html", "low", "high", "said")
    kind = dict(pages.dtypes)
    return placed.mapInArrow(run, f"page_id {kind['page_id']}, url {kind['url']}, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages with its length in characters."""
    return extract_text(read(spark, sf_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
