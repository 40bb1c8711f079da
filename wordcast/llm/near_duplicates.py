"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

Every bit position gets a non-zero vector of r + 1 bits.  Each non-zero
vector v makes a mask of the positions whose vector is not orthogonal to v.  Any r
positions leave some v orthogonal to all of them, so two fingerprints that
differ in at most r bits agree on at least one of the 2^(r+1) - 1 masks: no
pair within the radius is missed.

Buckets of more than ``HEAVY_ROWS`` fingerprints are split by the same rule on
the bits their mask leaves free; for a radius of 3, at most 16 bits then vary.
Within a bucket only a spanning forest of links is emitted, never all pairs;
components are then joined by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.llm.storage import stored

SEED = 42
BITS = 64
# Buckets above this many fingerprints are split further inside a task.
BLOCK = 4096
# Buckets above this many fingerprints are split further before they are gathered.
HEAVY_ROWS = 20_000


def simhash(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of the word shingles of a UTF-8 text."""
    words = text.lower().split()
    if not words:
        return 0
    grams = [b" ".join(g) for g in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(g, SEED) for g in grams], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(free: int, radius: int) -> list[int]:
    """Masks over the set bits of ``free``, of which any two values that
    differ there in at most ``radius`` bits agree on one."""
    places = [i for i in range(BITS) if free >> i & 1]
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << p for k, p in enumerate(places) if (k % vectors + 1 & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - 2**BITS if mask >> (BITS - 1) else mask


def links(prints: np.ndarray, radius: int, free: int = 2**BITS - 1) -> Iterator[tuple[np.ndarray, int]]:
    """Stars (members, centre) that connect what lies within ``radius``;
    ``prints`` are different and agree outside the bits of ``free``."""
    if len(prints) <= BLOCK or free.bit_count() <= radius:
        left = prints
        while len(left):
            centre, left, queue = left[0], left[1:], [left[0]]
            while queue and len(left):
                near = np.bitwise_count(left ^ queue.pop()) <= radius
                if near.any():
                    yield left[near], centre
                    queue.extend(left[near])
                    left = left[~near]
        return
    for mask in covering_masks(free, radius):
        keys = prints & np.uint64(mask)
        order = np.argsort(keys, kind="stable")
        for group in np.split(prints[order], np.flatnonzero(np.diff(keys[order])) + 1):
            if len(group) > 1:
                yield from links(group, radius, free & ~mask)


def _bucket_links(radius: int):
    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def of(buckets: pd.Series) -> pd.Series:
        def stars(bucket):
            prints = np.unique(np.asarray(bucket, dtype=np.int64)).view(np.uint64)
            return [{"a": max(m, c), "b": min(m, c)} for members, centre in links(prints, radius)
                    for c in [int(centre.view(np.int64))] for m in members.view(np.int64).tolist()]
        return pd.Series([stars(b) for b in buckets], dtype=object)
    return of


def _masked(masks: list[tuple[int, int]]) -> Column:
    """One (table, key) for each mask."""
    return F.explode(F.array(*(F.struct(F.lit(t).alias("table"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
                               for t, m in masks))).alias("k")


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b), a > b, that connect the different fingerprints
    ``print`` lying within ``radius`` bits of each other."""
    masks = covering_masks(2**BITS - 1, radius)
    keyed = prints.select("print", _masked(list(enumerate(masks)))).select("print", "k.*")
    heavy = stored(keyed.groupBy("table", "key").count().where(F.col("count") > HEAVY_ROWS)
                   .select("table", "key"), "heavy-buckets")
    light = keyed.join(heavy, ["table", "key"], "left_anti")
    hot = keyed.join(heavy, ["table", "key"], "left_semi")
    split = [hot.where(F.col("table") == t).select(
        "print", _masked([((t + 1) * len(masks) + i, mask | more)
                          for i, more in enumerate(covering_masks((2**BITS - 1) & ~mask, radius))]))
        for t, mask in enumerate(masks)] if heavy.take(1) else []
    rows = reduce(DataFrame.unionByName, (s.select("print", "k.*") for s in split), light.select("print", "table", "key"))
    buckets = rows.groupBy("table", "key").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return buckets.select(F.explode(_bucket_links(radius)("prints")).alias("l")).select("l.*").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b), a > b; the root is
    the smallest node of the component.

    Smallest neighbours are stored before they are joined back, so that
    adaptive execution can split the rows of a node with very many links.
    """
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .distinct(), "large-star")
        least = stored(large.groupBy("a").agg(F.min("b").alias("least")), "least")
        small = large.join(least, "a")
        edges = stored(small.select("a", F.col("least").alias("b"))
                       .unionByName(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct(), "small-star")


def _grouped(docs: DataFrame, shingle: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """(``doc_id, print`` of every row, ``print, first`` of every fingerprint);
    ``first`` is the component's first (no_id, doc_id, text hash)."""
    @F.pandas_udf("bigint")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in text], dtype="int64")

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    name = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    marked = stored(docs.select("doc_id", name.alias("name"), fingerprint(text).alias("print")), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("name").alias("first")), "prints")
    roots = components(near_links(prints, radius))
    rooted = stored(prints.join(roots, F.col("print") == F.col("node"), "left")
                    .select("print", "first", F.coalesce("root", "print").alias("root")), "rooted")
    firsts = stored(rooted.groupBy("root").agg(F.min("first").alias("first")), "components")
    return marked, stored(rooted.drop("first").join(firsts, "root").select("print", "first"), "grouped")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null and
    wordless texts have fingerprint zero and are linked like any other.  Rows
    with a null ``doc_id`` are linked too; ``component_id`` is null only where no
    row reachable has an id.
    """
    marked, grouped = _grouped(docs, shingle, radius)
    return marked.join(grouped, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the
    smallest ``doc_id``, rows without an id last.  Of rows equal in id and text
    one stays."""
    _, grouped = _grouped(docs, shingle, radius)
    key = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.xxhash64("text").alias("text_hash")]
    keep = grouped.select("first.*").select(key[0], F.col("text").alias("text_hash")).distinct()
    return (docs.select(F.struct("*").alias("document"), *key).join(keep, ["id", "text_hash"], "left_semi")
            .dropDuplicates(["id", "text_hash"]).select("document.*"))
