"""Exact token counts of a corpus for every context limit.

Documents are tokenized once and counted by encoded length.  That histogram is
exact and small, and suffix sums over it answer how many documents exceed any
limit, how many tokens stay when texts are truncated there, and every quantile.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this family split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern goes back over a run of white space character by character, for which
# its engine runs out of stack in very long ones.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Tokenizer:
    """Counts tokens of a byte-level BPE vocabulary, given as base64 tokens and their ranks."""

    def __init__(self, rank_lines: bytes):
        import tiktoken
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._words, self._whole = (
            tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={}, mergeable_ranks=ranks)
            for pattern in (PATTERN, "(?s:.+)"))

    def count(self, text: str) -> int:
        total, start = 0, 0
        for run in _LONG_SPACE.finditer(text):
            # The pattern takes a run as one piece, but leaves its last character to what follows.
            end = run.end() - (run.end() < len(text))
            total += len(self._words.encode_ordinary(text[start:run.start()]))
            total += len(self._whole.encode_ordinary(text[run.start():end]))
            start = end
        return total + len(self._words.encode_ordinary(text[start:]))


def length_histogram(docs: DataFrame, rank_file: str) -> DataFrame:
    """``length, docs``: how many documents encode to each number of tokens.

    ``rank_file`` holds one base64 token and its rank per line; the Spark
    driver reads it and sends it to the tasks.  Strings that look like special
    tokens are ordinary text.  Null and empty texts have length 0.
    """
    with open(rank_file, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    @F.pandas_udf("bigint")
    def encoded_length(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer(ranks.value)
        for batch in texts:
            yield pd.Series([tokenizer.count(t) if t else 0 for t in batch], dtype="int64")

    return docs.select(encoded_length("text").alias("length")).groupBy("length").agg(F.count(F.lit(1)).alias("docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row for each length that occurs, taken as a context limit.

    ``docs`` have exactly this length and ``docs_over`` a greater one;
    ``truncated_tokens`` is the corpus size when every text is cut at the limit,
    ``total_tokens`` the size without a cut, and ``quantile`` the share of
    documents no longer than the limit.  Between two neighbouring lengths the
    truncated size is linear.
    """
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    tokens = F.col("docs") * F.col("length")
    docs_over = F.coalesce(F.sum("docs").over(longer), F.lit(0))
    tokens_over = F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    total = F.sum(tokens).over(everything)
    return histogram.select(
        F.col("length").alias("context_limit"), "docs", docs_over.alias("docs_over"),
        (total - tokens_over + docs_over * F.col("length")).alias("truncated_tokens"), total.alias("total_tokens"),
        (1 - docs_over / F.sum("docs").over(everything)).alias("quantile"))
