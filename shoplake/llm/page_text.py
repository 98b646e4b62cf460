"""Main text of web pages, by differencing with the page of the nearest URL, checked by markup.

Pages of a host are sorted by URL path, so neighbours tend to share a template.
The lines of every page are aligned with those of its neighbour by longest common
subsequence: shared lines belong to the template and go, and the page's own lines
stay.  Equal pages have no template to tell apart and count as one, so that each
is compared with the nearest page that differs from it.  Markup then corrects the
comparison where it says what a line is: an article's text stays even if another
page holds it too, and menus, adverts and so on go even if no other page has them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import bound_batches, stored

#: Elements whose content is never text, and elements that hold something other than the main text.
RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "title"}
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu"}
MAIN = {"article", "main"}
#: Words that, in a class, id or role, name such a part wherever they stand: ``site-footer``, ``footer-left``.
ASIDE_WORDS = {
    "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comments", "cookie", "cookies", "disqus", "footer", "gdpr",
    "masthead", "navbar", "navigation", "newsletter", "popup", "sidebar", "sponsored",
}
#: Words that do so only as the last word that says anything: ``top-ad`` and ``ad-slot``, but not ``ad-hoc`` or ``share-price``.
ASIDE_LAST = {
    "ad", "ads", "banner", "comment", "consent", "menu", "nav", "notice", "promo", "related", "search", "share", "social", "sponsor",
    "subscribe", "widget",
}
#: Words that only say what shape a part has or where it stands.
SHAPES = set("area bar block body bottom box button buttons card container content form header icons inner item items left link links list "
             "outer panel posts right section slot text top unit widgets wrap wrapper".split())
#: Elements within a line; every other one starts a new line.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
             "time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)


def _names_aside(name: str) -> bool:
    words = [w for w in re.split(r"[_-]+", name.lower()) if w]
    if ASIDE_WORDS.intersection(words):
        return True
    while len(words) > 1 and (words[-1] in SHAPES or words[-1][0].isdigit()):
        words.pop()
    return bool(words) and words[-1] in ASIDE_LAST


def _set_aside(name: str, attributes: str, in_main: bool) -> bool:
    if name in ASIDE and not (in_main and name == "header"):  # an article's own header holds its title
        return True
    if not attributes:
        return False
    if _HIDDEN.search(attributes):
        return True
    named = [one for found in _NAMED.findall(attributes) for one in "".join(found).split()]
    aside = [one for one in named if _names_aside(one)]
    if name in MAIN:  # an article has names for its subject too; it is set aside if it has no others, or is a comment
        return bool(aside) and (len(aside) == len(named) or any(one.lower().startswith("comment") for one in aside))
    return bool(aside)


def marked_lines(html: str) -> list[tuple[str, bool]]:
    """The lines of a page that markup does not set aside, in page order, and whether each stands in an article."""
    lines: list[tuple[str, bool]] = []
    line: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # element, set aside, in an article
    aside = in_main = False

    def end_line() -> None:
        if line:
            text = " ".join(unescape("".join(line)).split())
            line.clear()
            if text:
                lines.append((text, in_main))

    at, raw = 0, None
    while at < len(html):
        if raw:
            close = re.compile(rf"</{re.escape(raw)}(?=[\s/>])", re.I).search(html, at)
            if not close:
                break
            at, raw = close.start(), None
        tag = _TAG.search(html, at)
        if not aside:
            line.append(html[at : tag.start() if tag else len(html)])
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name == "br":
            line.append(" ")
            continue
        if name not in INLINE:
            end_line()
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    end_line()
                    del stack[k:]
                    aside, in_main = stack[-1][1:] if stack else (False, False)
                    break
            continue
        if name in VOID or attributes.endswith("/"):
            continue
        if name in RAW:
            raw = name
            continue
        if stack and stack[-1][0] == "p" and name not in INLINE:  # a paragraph ends where another block starts
            stack.pop()
            aside, in_main = stack[-1][1:] if stack else (False, False)
        away = _set_aside(name, attributes, in_main)
        if away or name not in INLINE and name not in ("p", "li"):
            if away:
                end_line()
            aside, in_main = aside or away, in_main or name in MAIN
            stack.append((name, aside, in_main))
    end_line()
    return lines


def page_lines(html: str) -> tuple[list[str], list[str]]:
    """The lines of a page's articles, and the lines that markup says nothing about."""
    lines = marked_lines(html)
    return [text for text, in_main in lines if in_main], [text for text, in_main in lines if not in_main]


def shared_lines(one: list, other: list) -> set[int]:
    """Places in ``one`` of a longest common subsequence of two lists of lines."""
    places = defaultdict(list)
    for j, text in enumerate(other):
        places[text].append(j)
    ends: list[int] = []  # least end of a common subsequence of each length
    tails: list[tuple] = []
    for i, text in enumerate(one):
        for j in reversed(places.get(text, ())):
            k = bisect_left(ends, j)
            ends[k : k + 1] = [j]
            tails[k : k + 1] = [(i, tails[k - 1] if k else None)]
    found, step = set(), tails[-1] if tails else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def url_place(url: str | None) -> tuple[str, str]:
    """Host and path of a URL, without scheme, port, query and fragment."""
    rest = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", url or "").lstrip("/")
    host, _, path = re.split(r"[?#]", rest, maxsplit=1)[0].partition("/")
    return host.rpartition("@")[2].partition(":")[0].lower(), unquote(path).rstrip("/")


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            lines = [marked_lines(h or "") for h in part["html"].to_pylist()]
            hosts, paths = zip(*map(url_place, part["url"].to_pylist()), strict=True)
            texts = pa.array([[text for text, _ in page] for page in lines], pa.list_(pa.string()))
            in_article = pa.array([[in_main for _, in_main in page] for page in lines], pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([part["id"], part["url"], pa.array(hosts), pa.array(paths), texts, in_article],
                                             ["id", "url", "host", "path", "lines", "in_article"])


def _differenced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = []
        for lines, near in zip(batch["hashes"].to_pylist(), batch["near"].to_pylist(), strict=True):
            shared = shared_lines(lines, near) if near is not None else ()
            own.append(None if near is None else [k not in shared for k in range(len(lines))])
        yield pa.RecordBatch.from_arrays([batch["host"], batch["mark"], pa.array(own, pa.list_(pa.bool_()))], ["host", "mark", "own"])


def _with_nearest(contents: DataFrame) -> DataFrame:
    """Each row with the ``hashes`` of the row before it in order of host and path, as ``near``.

    The first row of a host gets those of the row after it, and the only row of
    a host gets null.  The order holds across partitions: their sizes, one
    number each, turn places within a partition into places in the whole table.
    """
    in_order = contents.repartitionByRange("host", "path", "mark").sortWithinPartitions("host", "path", "mark")
    rows = stored(in_order.select("host", "mark", "hashes", F.monotonically_increasing_id().alias("at")), "page-order")
    rows = rows.select("*", F.shiftright("at", 33).alias("part"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)
    rows = rows.join(F.broadcast(starts), "part").select("host", "mark", "hashes", place.alias("place"))
    before, after = (rows.select((F.col("place") + step).alias("place"), F.struct("host", "hashes").alias(name))
                     for step, name in ((1, "before"), (-1, "after")))
    near = F.when(F.col("before.host") == F.col("host"), F.col("before.hashes")).when(F.col("after.host") == F.col("host"), F.col("after.hashes"))
    return rows.join(before, "place", "left").join(after, "place", "left").select("host", "mark", "hashes", near.alias("near"))


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``id_col``, ``url_col`` and ``text``, which is empty if there is none.

    Character references are decoded, white space within a line becomes one
    space, and lines are joined by one space in page order.  Lines outside of
    articles stay if they are the page's own; where a host has no other page to
    compare with, they stay only on a page without an article.  A null page
    counts as empty; pages without a URL are neighbours of each other.  Equal
    pages of a host get equal texts, and a repeated row gives a row each time.
    The result does not depend on how the pages are partitioned.
    """
    bound_batches(pages.sparkSession)
    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    # The lines are parsed once to compare them and once for their text, since storing all texts would take more than the time saved.
    schema = f"id {kind}, url string, host string, path string, lines array<string>, in_article array<boolean>"
    pages = rows.mapInArrow(_parsed, schema).withColumn("mark", F.sha2(F.to_json("lines"), 256))
    hashed = pages.select("host", "mark", "path", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"))
    contents = hashed.groupBy("host", "mark").agg(F.min("path").alias("path"), F.first("hashes").alias("hashes"))
    compared = _with_nearest(contents).mapInArrow(_differenced, "host string, mark string, own array<boolean>")
    no_article = ~F.exists("in_article", lambda inside: inside)
    kept = F.filter("lines", lambda _, k: F.get("in_article", k) | F.coalesce(F.get("own", k), no_article))
    return pages.join(compared, ["host", "mark"]).select("id", "url", F.array_join(kept, " ").alias("text")).toDF(id_col, url_col, "text")
