"""Main text of web pages, by differencing each page with its nearest URL.

A page's markup gives its text blocks without those of menus, forms, adverts
and the like.  Pages of a host that stand next to each other by URL path are
made from one template, so their blocks are aligned by longest common
subsequence, and those they share are deleted.  Paragraphs, headings, list items,
table cells and captions inside an article element stay: two articles may well
quote the same passage.

Only hashes of the blocks are sorted and compared; texts are moved once.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.llm.storage import stored
from wordcast.session import new_run_root
from wordcast.sources.sinks import read_with_positions

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|$)"
                    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|([^<]+|<)", re.S | re.I)
# Elements that begin and end a block of text.
_BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td th thead tr ul".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is kept inside an article, even if the next page has it too.
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li td th dt dd figcaption".split())
# Elements, and words in class, id and role, that mark what is not main text.
_ASIDE = frozenset("aside button dialog footer form head iframe menu nav select".split())
_MARKS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
                   "contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice "
                   "popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe "
                   "toolbar widget".split())
# Words that class names within articles may add to such a mark, as in "share-buttons".
_PARTS = frozenset("area bar block box button buttons container icons inner items links list panel section slot unit "
                   "wrap wrapper".split())
# Cells of the table that aligns two pages: 32 MB.
_CELLS = 1 << 28
_ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    for m in _ATTRIBUTE.finditer(attributes):
        for name in "".join(m.groups("")[1:]).lower().split():
            words = set(re.findall(r"[a-z]+", name))
            # An article's own parts may be called "related-work" or "search-algorithms".
            if words & _MARKS and (not in_article or m[1].lower() != "id" and words <= _MARKS | _PARTS):
                return True
    return False


def blocks(page: str) -> list[tuple[str, bool]]:
    """(text, protected) of the page's blocks outside menus, adverts and the
    like; only those inside article or main elements, where there are any."""
    out: list[tuple[str, bool, bool]] = []
    text: list[str] = []
    skipped, depth, inside, prose = "", 0, 0, False

    def flush():
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            out.append((block, inside > 0, prose))
        text.clear()

    for raw, closing, tag, attributes, words in (m.groups("") for m in _TOKEN.finditer(page)):
        tag = tag.lower()
        if skipped == "p" and tag in _BLOCKS:
            skipped = ""
        if skipped == "form" and tag in ("article", "main"):
            # Some sites put the whole page into one form.
            skipped = ""
        if skipped:
            if tag == skipped:
                depth += -1 if closing else 1
                if not depth:
                    skipped = ""
        elif words:
            text.append(words)
        elif tag in _VOID and tag != "hr":
            text.append(" ")
        elif not closing and tag and _is_aside(tag, attributes, inside > 0):
            flush()
            skipped, depth = tag, 1
        elif tag in _BLOCKS:
            flush()
            prose = not closing and tag in _PROSE
            if tag in ("article", "main"):
                inside = max(0, inside + (-1 if closing else 1))
    flush()
    main = [b for b in out if b[1]]
    return [(block, within and is_prose) for block, within, is_prose in main or out]


def _rows(a: list[int], b: list[int]) -> Iterator[int]:
    """Rows of the usual table of common subsequences, each as one integer, whose bit j
    is 0 where the length grows from column j to j + 1."""
    where: dict[int, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    row = full = (1 << len(b)) - 1
    yield row
    for line in a:
        match = row & where.get(line, 0)
        row = (row + match | row - match) & full
        yield row


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each start of ``b``."""
    for row in _rows(a, b):
        pass
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(b)]
    return np.append(0, np.cumsum(1 - bits.astype(np.int64)))


def common_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    if len(a) > 1 and len(a) * len(b) > _CELLS:
        # Too large a table: find where the longest one passes the middle of a.
        half = len(a) // 2
        cut = int(np.argmax(_lengths(a[:half], b) + _lengths(a[:half - 1:-1], b[::-1])[::-1]))
        return common_lines(a[:half], b[:cut]) + [half + i for i in common_lines(a[half:], b[cut:])]
    rows = list(_rows(a, b))
    i, j, found = len(a), len(b), []
    while i and j:
        if a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            found.append(i)
        elif rows[i] >> (j - 1) & 1:
            j -= 1
        else:
            i -= 1
    return found[::-1]


def _place(url: Column) -> tuple[Column, Column]:
    """Host, and path without what only names another view of the page."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    return host, F.regexp_replace(path, r"(?:/|\.html?)$", "")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``: the main text's blocks,
    joined by an empty line; empty for a null or empty page.

    A page is compared with the page before it in path order, or with the one
    after it where that is of another host or the same page under another URL;
    pages without a neighbour lose nothing.  Rows with a null URL are compared
    with each other, like pages of one host.
    """
    @F.pandas_udf("array<struct<text:string,protected:boolean>>")
    def parsed(page: pd.Series) -> pd.Series:
        return pd.Series([[{"text": t, "protected": p} for t, p in blocks(h)] for h in page], dtype=object)

    @F.pandas_udf("array<int>")
    def shared(mine: pd.Series, protected: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([[i for i in common_lines(a.tolist(), b.tolist()) if not p[i]]
                          for a, p, b in zip(mine, protected, other)], dtype=object)

    read = pages.select("page_id", "url", F.xxhash64("url", "html").alias("row"),
                        parsed(F.coalesce("html", F.lit(""))).alias("blocks"))
    host, path = _place(F.coalesce("url", F.lit("")))
    hashes = read.select(
        "row", host.alias("host"), path.alias("path"),
        F.transform("blocks", lambda b: F.xxhash64(b["text"])).alias("lines"), F.col("blocks.protected").alias("protected"))
    root = new_run_root(pages.sparkSession, "page-lines")
    hashes.orderBy("host", "path", "row").write.parquet(root)
    placed = stored(read_with_positions(pages.sparkSession, root, hashes.schema), "page-order")

    def neighbour(step: int, name: str) -> DataFrame:
        return placed.select((F.col("position") - step).alias("position"), F.struct("host", "path", "lines").alias(name))

    def fits(name: str) -> Column:
        return (F.col(f"{name}.host") == F.col("host")) & (F.col(f"{name}.path") != F.col("path"))

    other = F.when(fits("before"), F.col("before.lines")).when(fits("after"), F.col("after.lines"))
    deleted = (placed.join(neighbour(-1, "before"), "position", "left").join(neighbour(1, "after"), "position", "left")
               .select("row", "lines", "protected", other.alias("other")).where("other IS NOT NULL")
               .select("row", shared("lines", "protected", "other").alias("deleted")).where(F.size("deleted") > 0)
               .groupBy("row").agg(F.first("deleted").alias("deleted")))
    kept = F.filter("blocks.text", lambda _, i: ~F.coalesce(F.array_contains("deleted", i), F.lit(False)))
    return read.join(deleted, "row", "left").select("page_id", "url", F.array_join(kept, "\n\n").alias("text"))
