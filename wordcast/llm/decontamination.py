"""Find and remove benchmark passages in documents, with an FM-index.

About ``SHARD_BYTES`` of whole documents are a shard with an index of its own,
so that a task's memory does not depend on how many documents it reads: the
suffixes of the shard's words are sorted, the words before them form the
Burrows-Wheeler transform, and a wavelet matrix counts any word in a prefix of
it.  Benchmark phrases are searched backwards, all at once; their places come
from sampled suffix positions.  Words that no benchmark item holds end a
suffix, and runs of benchmark words too short for any phrase are left out of the
index, so it stays small for clean shards.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.llm.storage import stored

SHARD_BYTES = 4_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LOWER_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """A-Z lower-cased words: runs of letters, digits and non-ASCII characters."""
    return text.translate(_LOWER_WORDS).split()


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` in order, by prefix
    doubling.  Each 0 ends the suffixes before it; equal ones keep their
    order.  The last symbol must be 0."""
    order = np.argsort(text, kind="stable")
    at = np.arange(len(text))
    first = np.diff(text[order], prepend=-1) != 0
    first |= text[order] == 0
    rank = np.empty_like(at)
    rank[order] = np.maximum.accumulate(np.where(first, at, 0))
    open_, depth = order[~(first & np.append(first[1:], True))], 1
    while len(open_):
        key = rank[open_] * len(text) + rank[open_ + depth]
        by_key = np.argsort(key, kind="stable")
        open_, key = open_[by_key], key[by_key]
        group, at = rank[open_], np.arange(len(open_))
        slot = group + at - np.maximum.accumulate(np.where(np.diff(group, prepend=-1) != 0, at, 0))
        first = np.diff(key, prepend=-1) != 0
        order[slot] = open_
        rank[open_] = slot[np.maximum.accumulate(np.where(first, at, 0))]
        open_, depth = open_[~(first & np.append(first[1:], True))], 2 * depth
    return order


class FmIndex:
    """Finds phrases of positive integers in a text whose 0s are barriers."""

    def __init__(self, text: np.ndarray, symbols: int, sample: int = 16):
        suffixes = suffix_array(text)
        before = text[suffixes - 1]
        self.size = len(text)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        # A walk back ends at a sampled position at the latest where a run begins.
        sampled = (suffixes % sample == 0) | (before == 0)
        self.sampled, self.position = sampled, np.where(sampled, suffixes, 0)
        self.before, self.levels = before, []
        for bit in reversed(range(symbols.bit_length())):
            ones = before >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(before) - int(ones.sum())))
            before = np.concatenate([before[ones == 0], before[ones == 1]])

    def _count(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before ``end``."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            high = symbol >> bit & 1 == 1
            start = np.where(high, zeros + ones[start], start - ones[start])
            end = np.where(high, zeros + ones[end], end - ones[end])
        return end - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence; phrases are rows, filled
        with 0 at the left."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            symbol = column[which]
            new_low, new_high = (self.starts[symbol] + self._count(symbol, x) for x in (low, high))
            low, high = np.where(symbol > 0, new_low, low), np.where(symbol > 0, new_high, high)
            which, low, high = which[low < high], low[low < high], high[low < high]
        n = high - low
        phrase = np.repeat(which, n)
        row = np.repeat(low, n) + np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
        steps = np.zeros_like(row)
        while len(walk := np.flatnonzero(~self.sampled[row])):
            symbol = self.before[row[walk]]
            row[walk] = self.starts[symbol] + self._count(symbol, row[walk])
            steps[walk] += 1
        return phrase, self.position[row] + steps


class Phrases:
    """The windows of a block of benchmark items, as numbered words."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in words_of(text)]
            for i in range(max(len(ids) - window, 0) + 1 if ids else 0):
                owners.setdefault(tuple(ids[i:i + window]), set()).add(item)
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], dtype=np.int64)
        self.table = np.zeros((len(owners), window), dtype=np.int64)
        for row, phrase in zip(self.table, owners):
            row[window - len(phrase):] = phrase

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """(words, spans of words hit, items found) for each text."""
        ids = [np.fromiter((self.words.get(w, 0) for w in (*words_of(t), b"")), dtype=np.int64) for t in texts]
        ends = np.cumsum([len(i) for i in ids])
        spans, items = [[] for _ in texts], [set() for _ in texts]
        known = np.concatenate(ids) if ids else np.zeros(0, dtype=np.int64)
        edges = np.diff((known > 0).astype(np.int8), prepend=0)
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = end - begin >= self.lengths.min(initial=len(known) + 1)
        if long.any():
            mark = np.zeros(len(known) + 1, dtype=np.int64)
            mark[begin[long]] += 1
            mark[end[long] + 1] -= 1
            place = np.flatnonzero(np.cumsum(mark))
            phrase, at = FmIndex(known[place], len(self.words)).find(self.table)
            at = place[at]
            doc = np.searchsorted(ends, at, side="right")
            for d, p in np.unique(np.stack([doc, phrase], axis=1), axis=0):
                items[d] |= self.owners[p]
            start = at - (ends[doc] - [len(ids[d]) for d in doc])
            for d, a, b in zip(doc.tolist(), start.tolist(), (start + self.lengths[phrase]).tolist()):
                spans[d].append((a, b))
        return ((len(i) - 1, s, found - {None}) for i, s, found in zip(ids, spans, items))


def shards(texts: Iterable[bytes], size: int = SHARD_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists that end once they hold ``size`` bytes."""
    shard, held = [], 0
    for text in texts:
        shard.append(text)
        held += len(text)
        if held >= size:
            yield shard
            shard, held = [], 0
    if shard:
        yield shard


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def places(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The code points (start, end) that spans of words take up in ``text``."""
    if not spans:
        return []
    words = [m.span() for m in WORD.finditer(text.decode(errors="replace").translate(_LOWER))]
    return [(words[a][0], words[b - 1][1]) for a, b in spans]


def mark_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 2_000_000) -> DataFrame:
    """``docs`` with ``found``: ``n_words``, the merged ``spans`` of words (from
    0, end exclusive) inside any benchmark window, their ``places`` in code points,
    and the ``items`` they are from.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  Null and wordless texts and items match nothing.  Passages of
    items without an id are found, but name no item.  The benchmark is searched
    in blocks of about ``block_words`` words, so that tasks hold a bounded part
    of it whatever its size.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text")) \
        .where("text IS NOT NULL").distinct()
    blocks = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) / 6 / block_words) + 1
    kind = ("struct<n_words:bigint,spans:array<struct<start:int,end:int>>,places:array<struct<start:int,end:int>>,"
            "items:array<string>>")
    marked = docs.withColumn("found", F.lit(None).cast(kind))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        phrases = docs.sparkSession.sparkContext.broadcast(
            Phrases([(r.item, bytes(r.text)) for r in part.collect()], window))

        @F.pandas_udf(kind)
        def search(text: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
            def listed(pairs):
                return [{"start": a, "end": b} for a, b in pairs]

            rows = []
            results = (result for shard in shards(text) for result in phrases.value.search(shard))
            for t, (n, spans, names), old, known in zip(text, results, found["spans"], found["items"]):
                spans = merged(spans + ([] if old is None else [(s["start"], s["end"]) for s in old]))
                names |= set() if known is None else set(known)
                rows.append((n, listed(spans), listed(places(t, spans)), sorted(names)))
            return pd.DataFrame(rows, columns=["n_words", "spans", "places", "items"])

        marked = marked.withColumn("found", search(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), "found"))
        if block < blocks - 1:
            marked = stored(marked, "benchmark-block")
    return marked


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the words that lie inside any benchmark window; all
    rows stay, and texts without such words stay as they are."""
    marked = mark_benchmark(docs.drop("found"), benchmark, window)
    starts = F.concat(F.array(F.lit(0)), F.col("found.places.end"))
    ends = F.concat(F.col("found.places.start"), F.array(F.length("text")))
    kept = F.zip_with(starts, ends, lambda start, end: F.substring("text", start + 1, end - start))
    return marked.withColumn("text", F.when(F.size("found.places") > 0, F.array_join(kept, "")).otherwise(F.col("text"))) \
        .drop("found")
