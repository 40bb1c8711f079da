"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a few hundred pivots,
nearest first.  Every pivot has an inverted file: the place it takes in the order
of each vector.  A query reads the files of its own nearest pivots and sums
up how far places differ (Spearman's footrule).  The vectors with the least sums
are then ranked by their inner product with the query.

The index is cut into shards of bounded size, as search engines do.  Queries are
a stated set; they are sent to all shards in blocks of bounded size, and every
shard answers with its best ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.llm.storage import stored
from wordcast.llm.vectors import dimensions, is_finite

# Pivots are a bounded sample; their places fit one byte.
PIVOTS = 255
SHARD_ROWS = 8192
# Queries sent to the shards at once: 8 MB for vectors of 64 entries.
QUERY_ROWS = 1 << 15


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


@dataclass(frozen=True)
class Shard:
    """Some vectors and the inverted files of all pivots over them."""

    ids: np.ndarray
    vectors: np.ndarray
    pivots: np.ndarray

    @staticmethod
    def order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")

    def files(self) -> np.ndarray:
        """``files[p, i]`` is the place of pivot p in the order of vector i."""
        order = self.order(self.vectors, self.pivots)
        files = np.empty((len(self.pivots), len(self.ids)), dtype=np.uint8)
        files[order.T, np.arange(len(self.ids))] = np.arange(len(self.pivots), dtype=np.uint8)[:, None]
        return files

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, prefix: int, share: float) -> Iterator[tuple]:
        """(query, its best vectors here, their inner products), nearest first."""
        files = self.files()
        reranked = min(len(self.ids), max(int(share * len(self.ids)), 4 * k + 1))
        for query, vector, nearest in zip(ids, queries, self.order(queries, self.pivots)[:, :prefix]):
            footrule = np.zeros(len(self.ids), dtype=np.uint16)
            for place, pivot in enumerate(nearest):
                file = files[pivot]
                footrule += np.maximum(file, place) - np.minimum(file, place)
            best = np.flatnonzero(footrule <= np.partition(footrule, reranked - 1)[reranked - 1])
            best = best[self.ids[best] != query]
            # Row by row, so that equal vectors get equal products.
            products = np.einsum("ij,j->i", self.vectors[best], vector)
            if len(best) > k:
                near = products >= -np.partition(-products, k - 1)[k - 1]
                best, products = best[near], products[near]
            first = np.lexsort((self.ids[best], -products))[:k]
            yield query, self.ids[best[first]], products[first]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, prefix: int = 64,
                       share: float = 0.25) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row of ``vectors`` (``vec_id,
    embedding``) that meets ``is_query``, its ``k`` nearest other rows found.

    Nearness is the inner product in double precision; ties go to the smaller
    ``vec_id``.  A query compares ``prefix`` pivots and reranks the ``share`` of
    vectors with the least footrule, but never fewer than 4 * ``k`` of a shard; small
    tables are therefore searched completely.

    Rows without an id, and vectors that are null, empty or zero or hold null or non-finite
    entries, take no part.  Of rows with equal ids the least vector does.  Vectors
    of different lengths raise ValueError.
    """
    spark = vectors.sparkSession
    embedding = F.col("embedding")
    usable = vectors.where(is_finite(embedding) & F.exists(embedding, lambda c: c != 0) & F.col("vec_id").isNotNull())
    usable = stored(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id"), is_query.alias("is_query")).agg(
        F.min(embedding).alias("embedding")), "vectors")
    width = dimensions(usable, "embedding")
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # Of equal vectors only the k + 1 with the smallest ids can be among the k nearest of another.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    indexed = usable.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    rows, queries = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    indexed = stored(indexed.select("vec_id", "embedding", "copy").repartition(-(-rows // SHARD_ROWS), "vec_id"), "vector-shards")
    pivots = _matrix(indexed.where("copy = 1").orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("embedding")
                     .toArrow()["embedding"], width)
    blocks = -(-queries // QUERY_ROWS)
    answers = [_answers(indexed, usable.where(F.col("is_query") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b)),
                        pivots, k, prefix, share) for b in range(blocks)]
    if not answers:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found


def _answers(indexed: DataFrame, queries: DataFrame, pivots: np.ndarray, k: int, prefix: int, share: float) -> DataFrame:
    """The nearest neighbours of one block of queries."""
    block = queries.select("vec_id", "embedding").toArrow()
    width = pivots.shape[1]
    shared = indexed.sparkSession.sparkContext.broadcast(
        (block["vec_id"].to_numpy(), _matrix(block["embedding"], width), pivots))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, pivots = shared.value
        for batch in batches:
            if not len(batch):
                continue
            shard = Shard(batch["vec_id"].to_numpy(), _matrix(batch["embedding"], width), pivots)
            found = list(shard.search(ids, vectors, k, prefix, share))
            ends = np.cumsum([0, *(len(near) for _, near, _ in found)]).astype(np.int32)
            near = pa.StructArray.from_arrays([pa.array(-np.concatenate([p for *_, p in found])),
                                               pa.array(np.concatenate([near for _, near, _ in found]))], ["far", "vec_id"])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(ends, near)], ["query_id", "near"])

    best = F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k)
    return (indexed.select("vec_id", "embedding")
            .mapInArrow(search, "query_id long, near array<struct<far:double,vec_id:long>>")
            .groupBy("query_id").agg(best.alias("near")).select("query_id", F.posexplode("near").alias("at", "near"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score")))
