"""Score texts with a class-based n-gram model (Brown clustering).

The ``CORE_WORDS`` most frequent words are sorted into classes by the exchange
algorithm: each word moves to the class that raises the likelihood of class bigrams
most, until none moves.  Every other word seen ``MIN_COUNT`` times or more then gets
the class that fits its neighbours best.  Words seen less often form one class with
unseen words, whose place they show.  A token's probability is that of its class after
the class of the token before it, times that of the word within its class, smoothed
with add-one word frequencies.

Only the core and the ``SHARED_WORDS`` most frequent words are sent to tasks; counts and
classes of all others are joined to blocks of texts, once for each word of a
block.  Words are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.llm.storage import stored

CORE_WORDS = 4096
SHARED_WORDS = 1 << 17
MIN_COUNT = 2
# Tokens of a block of texts; a longer text is a block of its own.
BLOCK_TOKENS = 1 << 19
# Ids of the class of rare words and of the end of a text, before the others.
RARE, END = 0, 1
END_HASH = np.uint64(xxhash.xxh64_intdigest(b"")).astype(np.int64)


def token_hashes(text: bytes) -> np.ndarray:
    """Hashes of the A-Z lower-cased words and of the end."""
    words = text.lower().split()
    words.append(b"")
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words)).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Some words in the order of their hashes, with counts and classes."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    @staticmethod
    def of(table: pd.DataFrame) -> Words:
        table = table.sort_values("word")
        return Words(*(table[c].to_numpy(np.int64) for c in ("word", "n", "class")))

    def places(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token's word, -1 for others."""
        place = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        return np.where(self.hashes[place] == tokens, place, -1)

    def classes_of(self, tokens: np.ndarray) -> np.ndarray:
        place = self.places(tokens)
        return np.where(place < 0, RARE, self.classes[place])


def _f(x: np.ndarray | float) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def likelihood(table: np.ndarray) -> float:
    """What of the log likelihood of class bigrams depends on the classes."""
    return float(_f(table).sum() - _f(table.sum(axis=0)).sum() - _f(table.sum(axis=1)).sum())


def class_table(classes: int, word_class: np.ndarray, context: np.ndarray, word: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``table[a, b]`` counts words of class b after words of class a."""
    pairs = word_class[context] * classes + word_class[word]
    return np.bincount(pairs, n, classes * classes).reshape(classes, classes)


def exchange(classes: int, word_class: np.ndarray, context: np.ndarray, word: np.ndarray, n: np.ndarray,
             sweeps: int = 10) -> Iterator[np.ndarray]:
    """Classes of words after each sweep, until no word moves.

    ``n`` counts each pair of a ``context`` and the ``word`` after it.  A sweep moves every
    word once to its best class, by counts that hold for the classes of that moment, so
    the likelihood never falls.  The first two classes and the words in them stay.
    """
    word_class, words = word_class.copy(), len(word_class)
    table = class_table(classes, word_class, context, word, n)
    itself = np.bincount(word[context == word], n[context == word], words)
    others = context != word
    context, word, n = context[others], word[others], n[others]
    sides = []
    for own, neighbour in ((context, word), (word, context)):
        order = np.argsort(own, kind="stable")
        sides.append((np.searchsorted(own[order], np.arange(words + 1)), neighbour[order], n[order]))
    frequency = np.bincount(word, n, words) + itself
    every = np.arange(classes)
    for _ in range(sweeps):
        moved = False
        for w in np.argsort(-frequency, kind="stable"):
            old = word_class[w]
            if old <= END:
                continue
            right, left = (np.bincount(word_class[near[at[w]:at[w + 1]]], count[at[w]:at[w + 1]], classes)
                           for at, near, count in sides)
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= itself[w]
            row, column = table + right, table + left[:, None]
            rows, columns, own = table.sum(axis=1), table.sum(axis=0), table[every, every]
            gain = ((_f(row) - _f(table)).sum(axis=1) + (_f(column) - _f(table)).sum(axis=0)
                    + _f(own + right + left + itself[w]) + _f(own) - _f(row[every, every]) - _f(column[every, every])
                    - _f(rows + right.sum() + itself[w]) + _f(rows) - _f(columns + left.sum() + itself[w]) + _f(columns))
            new = END + 1 + int(np.argmax(gain[END + 1:]))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            moved |= new != old
            word_class[w] = new
            table[new] += right
            table[:, new] += left
            table[new, new] += itself[w]
        yield word_class.copy()
        if not moved:
            return


def _texts(docs: DataFrame, *columns: str | Column) -> DataFrame:
    return docs.select(*columns, F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for the hash of every word and of the end of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                word, n = np.unique(np.concatenate([token_hashes(t) for t in batch["text"]]), return_counts=True)
                yield pd.DataFrame({"word": word, "n": n})

    return (_texts(docs)
            .mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def cluster_core(docs: DataFrame, counts: DataFrame, classes: int) -> tuple[Words, np.ndarray]:
    """The most frequent words with their classes, and the counts of class bigrams,
    in which all other words are rare."""
    core = counts.where(F.col("word") != int(END_HASH)).orderBy(F.desc("n"), "word").limit(CORE_WORDS).toPandas()
    end = counts.where(F.col("word") == int(END_HASH)).toPandas()
    core = pd.concat([end if len(end) else pd.DataFrame({"word": [END_HASH], "n": [0]}), core], ignore_index=True)
    core["class"] = np.append(END, END + 1 + np.arange(len(core) - 1) % (classes - END - 1))
    words = Words.of(core)
    shared, size = docs.sparkSession.sparkContext.broadcast(words), len(core) + 1

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                # A text ends with an end, which also stands before the first word of the next one.
                ids = 1 + shared.value.places(np.concatenate([token_hashes(t) for t in batch["text"]]))
                pair, n = np.unique(np.roll(ids, 1) * size + ids, return_counts=True)
                yield pd.DataFrame({"pair": pair, "n": n})

    # At most one row for each pair of core words.
    pairs = (_texts(docs).mapInPandas(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
             .toArrow())
    pair, n = (pairs[c].to_numpy() for c in ("pair", "n"))
    context, word = np.divmod(pair, size)
    word_class = np.append(RARE, words.classes)
    for word_class in exchange(classes, word_class, context, word, n):
        pass
    return Words(words.hashes, words.counts, word_class[1:]), class_table(classes, word_class, context, word, n)


def _binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def classify_others(docs: DataFrame, core: Words, table: np.ndarray) -> DataFrame:
    """``word, n, class`` for every word of ``docs`` outside the core.

    A word's neighbours are counted by class while its rows stream by, so that a task
    holds a few dozen numbers for it, whatever its frequency.
    """
    classes = len(table)
    shared = docs.sparkSession.sparkContext.broadcast(core)
    # What one more neighbour adds to the log likelihood of a word in each class.
    log, rows, columns = np.log(table + 1), np.log(table.sum(axis=1) + classes), np.log(table.sum(axis=0) + classes)
    gain = np.concatenate([log - columns, (log - rows[:, None]).T])[:, END + 1:]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            tokens = np.concatenate([token_hashes(t) for t in batch["text"].to_pylist()])
            place = shared.value.places(tokens)
            own = np.where(place < 0, RARE, shared.value.classes[place]).astype(np.uint8)
            at = np.flatnonzero(place < 0)
            at = at[np.argsort(tokens[at], kind="stable")]
            word, start = np.unique(tokens[at], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word), _binary(2 * np.append(start, len(at)), np.column_stack([own[at - 1], own[at + 1]]))],
                ["word", "near"])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(words, counts):
            n = counts.sum(axis=1) // 2
            best = np.where(n >= MIN_COUNT, END + 1 + (counts @ gain).argmax(axis=1), RARE)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array(best)], ["word", "n", "class"])

        last, pending = np.empty(0, np.int64), np.empty((0, 2 * classes), np.int64)
        for batch in batches:
            sizes = np.array([len(near) for near in batch["near"].to_pylist()], dtype=np.int64)
            near = np.frombuffer(b"".join(batch["near"].to_pylist()), np.uint8).reshape(-1, 2) + np.array([0, classes])
            words, of = np.unique(np.concatenate([last, batch["word"].to_numpy()]), return_inverse=True)
            cell = np.repeat(of[len(last):], sizes // 2)[:, None] * 2 * classes + near
            counts = np.bincount(cell.ravel(), minlength=len(words) * 2 * classes).reshape(-1, 2 * classes)
            counts[of[:len(last)]] += pending
            # More rows of the last word may follow.
            last, pending = words[-1:], counts[-1:]
            yield judged(words[:-1], counts[:-1])
        yield judged(last, pending)

    return (_texts(docs).mapInArrow(neighbours, "word long, near binary").repartition("word").sortWithinPartitions("word")
            .mapInArrow(classify, "word long, n long, class long"))


def _lists(offsets: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def encode_texts(docs: DataFrame, learn: Column, core: Words, others: DataFrame) -> DataFrame:
    """``doc_id, learn, counts, classes`` for every row of ``docs``, with the count and the class
    of each of its tokens."""
    most = others.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).toPandas()
    known = Words.of(pd.concat([most, pd.DataFrame({"word": core.hashes, "n": core.counts, "class": core.classes})]))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = shared.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = [token_hashes(t) for t in batch["text"].to_pylist()]
            ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // BLOCK_TOKENS, prepend=-1))
            for start, stop in zip(cuts, np.append(cuts[1:], len(texts))):
                tokens, rows = np.concatenate(texts[start:stop]), stop - start
                ids = known.places(tokens)
                words, place = np.unique(tokens[ids < 0], return_inverse=True)
                ids[ids < 0] = -1 - place
                # The block's first row has the words to look up.
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, rows), batch["learn"].slice(start, rows), pa.array(np.full(rows, block)),
                     _lists(np.append(0, np.cumsum([len(t) for t in texts[start:stop]])), ids, pa.int32()),
                     _lists(np.append(0, np.full(rows, len(words))), words, pa.int64())],
                    ["doc_id", "learn", "block", "ids", "words"])
                block += 1

    def look_up(texts: pa.Table, words: pa.Table) -> pa.Table:
        counts, classes = np.zeros((2, len(words)), dtype=np.int64)
        place = words["place"].to_numpy()
        counts[place], classes[place] = words["n"].to_numpy(), words["class"].to_numpy()
        ids = texts["ids"].combine_chunks()
        at, offsets = ids.flatten().to_numpy(), np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
        return pa.table([texts["doc_id"], texts["learn"],
                         _lists(offsets, np.append(shared.value.counts, counts[::-1])[at], pa.int64()),
                         _lists(offsets, np.append(shared.value.classes, classes[::-1])[at], pa.int16())],
                        names=["doc_id", "learn", "counts", "classes"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    blocks = stored(_texts(docs, "doc_id", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        encode, f"doc_id {doc_id}, learn boolean, block long, ids array<int>, words array<long>"), "text-blocks")
    words = (blocks.select(F.col("block").alias("of"), F.posexplode("words").alias("place", "word")).join(others, "word", "left")
             .select("of", "place", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("class", F.lit(RARE)).alias("class")))
    return (blocks.select("doc_id", "learn", "block", "ids").groupBy("block").cogroup(words.groupBy("of"))
            .applyInArrow(look_up, f"doc_id {doc_id}, learn boolean, counts array<long>, classes array<short>"))


def count_transitions(encoded: DataFrame, classes: int) -> np.ndarray:
    """``table[a, b]`` counts tokens of class b after tokens of class a."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(classes * classes, dtype=np.int64)
        for batch in batches:
            own = batch["classes"].flatten().to_numpy().astype(np.int64)
            table += np.bincount(np.roll(own, 1) * classes + own, minlength=len(table))
        pair = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(table[pair])], ["pair", "n"])

    found = encoded.select("classes").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(found["pair"].to_numpy(), found["n"].to_numpy(), classes * classes).reshape(classes, classes)


@dataclass(frozen=True)
class ClassModel:
    """Smoothed probabilities of class bigrams and of words within their class."""

    transitions: np.ndarray
    sizes: np.ndarray
    tokens: int
    types: int
    weight: float

    @staticmethod
    def of(table: np.ndarray, rare_types: int, tokens: int, types: int, weight: float) -> ClassModel:
        """The model for the counts ``table`` of class bigrams; ``rare_types`` words are in the rare class."""
        sizes = table.sum(axis=0)
        # They share it with one unknown word, each counted once more.
        sizes[RARE] += rare_types + 1
        return ClassModel((table + sizes / sizes.sum()) / (table.sum(axis=1, keepdims=True) + 1), sizes, tokens, types, weight)

    def probabilities(self, before: np.ndarray, own: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By word frequency alone and by the model, for tokens of class ``own`` after class ``before``."""
        base = (count + 1) / (self.tokens + self.types + 1)
        within = (count + (own == RARE)) / np.maximum(self.sizes[own], 1)
        return base, self.weight * self.transitions[before, own] * within + (1 - self.weight) * base


def score_texts(docs: DataFrame, learn: Column, classes: int = 32, weight: float = 0.95) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every
    row of ``docs``, by a model of those that meet ``learn``.

    Scores are log10 probabilities of the whole text with its end; perplexity is
    10 ** (-score / n_tokens).  ``base_score`` is by add-one word frequencies
    alone, which have a share of 1 - ``weight`` in ``score``.  Null texts are empty
    ones: just an end.
    """
    classes += END + 1
    training = docs.where(learn)
    counts = stored(count_words(training), "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    core, table = cluster_core(training, counts, classes)
    others = stored(classify_others(training, core, table), "other-words")
    encoded = stored(encode_texts(docs, learn, core, others), "encoded-texts")
    model = ClassModel.of(count_transitions(encoded.where("learn"), classes),
                          others.where(F.col("class") == RARE).count(), tokens, types, weight)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            starts = np.append(0, np.cumsum(batch["classes"].value_lengths().to_numpy())[:-1])
            count, own = batch["counts"].flatten().to_numpy(), batch["classes"].flatten().to_numpy()
            base, p = model.probabilities(np.roll(own, 1), own, count)
            sums = (np.add.reduceat(x, starts) for x in (
                np.ones(len(own), dtype=np.int64), (count > 0).astype(np.int64), np.log10(base), np.log10(p)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, sums)],
                                             ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (encoded.select("doc_id", "counts", "classes")
            .mapInArrow(score, f"doc_id {doc_id}, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))
