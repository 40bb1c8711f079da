"""Toxicity as an ordinal severity, by a cumulative-link model.

The model has one weight per feature and one threshold per grade:
P(grade >= k) = sigmoid(score - threshold_k).  The grades share the weights.
Features are words and their beginnings, so that inflected and compound forms
count too; one is used when its presence is significantly tied to toxic
labels.  Labels only say whether a document is toxic.  Clean ones have grade 0, toxic
ones 1 to ``grades`` by how sure of it a model is that was fitted on other labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.llm.storage import stored

_WORD = re.compile(r"[^\W\d_]+")
# Letters of the beginnings that count beside the whole word.
_LENGTHS = range(4, 9)


def _beginnings(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return words.union(w[:n] for n in _LENGTHS for w in words)


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and rising thresholds of a fitted cumulative-link model."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def exceed(self, text: str) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..."""
        found = sorted(_beginnings(text) & self.weights.keys())
        return 1 / (1 + np.exp(np.array(self.thresholds) - sum(self.weights[w] for w in found)))


def fit_ordinal(x: np.ndarray, grade: np.ndarray, grades: int, ridge: float = 1e-5,
                steps: int = 2000, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model for the features
    present in each row (``x`` is 0 or 1), by Adam on the mean log-likelihood
    with a ridge penalty.  Thresholds stay in order since all but the first are
    sums of positive gaps."""
    rows, n = np.unique(np.column_stack([x, grade.astype(x.dtype)]), axis=0, return_counts=True)
    x, grade, share = rows[:, :-1], rows[:, -1].astype(int), n / n.sum()
    # Few features are present in a row, so products go over those alone.
    at, feature = np.nonzero(x)
    theta = np.concatenate([np.zeros(x.shape[1]), [1.0], np.zeros(grades - 1)])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        w, gaps = theta[:x.shape[1]], np.exp(theta[x.shape[1] + 1:])
        cuts = np.concatenate([[-np.inf], theta[x.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(at, w[feature], len(x))
        with np.errstate(over="ignore"):
            below, above = (1 / (1 + np.exp(score - cuts[grade + d])) for d in (0, 1))
        p = np.maximum(above - below, 1e-12)
        d_above, d_below = share * above * (1 - above) / p, share * below * (1 - below) / p
        by_cut = np.bincount(grade + 1, d_above, grades + 2) - np.bincount(grade, d_below, grades + 2)
        by_cut = by_cut[1:-1]
        by_feature = np.bincount(feature, (d_below - d_above)[at], x.shape[1])
        slope = np.concatenate([by_feature - ridge * w, [by_cut.sum()],
                                gaps * np.cumsum(by_cut[::-1])[::-1][1:]])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta = theta + rate * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    gaps = np.exp(theta[x.shape[1] + 1:])
    return theta[:x.shape[1]], theta[x.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)])


def grade_toxic(x: np.ndarray, toxic: np.ndarray, part: np.ndarray, grades: int) -> np.ndarray:
    """0 for clean rows, and for toxic ones 1 to ``grades`` in equal shares, by their log-odds of being toxic in a
    model fitted on the rows of the other ``part`` (0 or 1)."""
    odds = np.zeros(len(x))
    for p in (0, 1):
        weights, (threshold,) = fit_ordinal(x[part != p], toxic[part != p], 1)
        at, feature = np.nonzero(x[part == p])
        odds[part == p] = np.bincount(at, weights[feature], (part == p).sum()) - threshold
    steps = np.quantile(odds[toxic > 0], np.arange(1, grades) / grades)
    return np.where(toxic > 0, 1 + np.searchsorted(steps, odds, side="left"), 0)


def fit_severity(docs: DataFrame, labels: DataFrame, grades: int = 2, max_labelled: int = 10_000,
                 min_evidence: float = 15.0) -> SeverityModel:
    """Fit on at most ``max_labelled`` labelled documents, those with the
    smallest hashed ids.  ``min_evidence`` is the least G-test value of a
    feature.  Without any toxic document, any clean one or any feature, nothing
    is ever toxic.  Rows with a null id, label or text are not learned from.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    @F.pandas_udf("array<string>")
    def words(text: pd.Series) -> pd.Series:
        return pd.Series([sorted(_beginnings(t)) for t in text], dtype=object)

    rows = stored(docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
                  .select("toxic", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(2)).alias("part"), words("text").alias("words")),
                  "labelled-words")
    total, toxic = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    never = SeverityModel({}, tuple(50.0 + k for k in range(grades)))
    if not toxic or toxic == total:
        return never
    seen = (rows.select("toxic", F.explode("words").alias("word")).groupBy("word")
            .agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("toxic").cast("double").alias("k")))
    share = toxic / total

    def term(found, expected):
        return F.when(found > 0, found * F.log(found / expected)).otherwise(0.0)

    evidence = 2 * (term(F.col("k"), F.col("n") * share) + term(F.col("n") - F.col("k"), F.col("n") * (1 - share)))
    picked = [r.word for r in seen.where(F.col("k") > F.col("n") * share).withColumn("g", evidence)
              .where(F.col("g") >= min_evidence).orderBy("word").select("word").collect()]
    if not picked:
        return never
    index = F.array(*(F.lit(w) for w in picked))
    found = rows.select("toxic", "part", F.array_intersect("words", index).alias("words")).toPandas()
    at = {w: i for i, w in enumerate(picked)}
    # One byte for each feature of a labelled document.
    x = np.zeros((len(found), len(picked)), np.int8)
    for i, row in enumerate(found["words"]):
        x[i, [at[w] for w in row]] = 1
    # Beginnings of one word are often found in the same documents: they are fitted as one and share its weight.
    x, alike, n = np.unique(x, axis=1, return_inverse=True, return_counts=True)
    grade = grade_toxic(x, (found["toxic"].to_numpy() > 0).astype(int), found["part"].to_numpy(), grades)
    weights, thresholds = fit_ordinal(x, grade, grades)
    return SeverityModel(dict(zip(picked, (weights / n)[alike].tolist())), tuple(thresholds.tolist()))


def rate_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (the expected grade), ``p_toxic`` and
    ``toxic`` (more likely than not), which replace columns of these names.
    Null and empty texts hold no words and are rated like any other."""
    @F.pandas_udf("struct<severity:double,p_toxic:double>")
    def rated(text: pd.Series) -> pd.DataFrame:
        exceed = [model.exceed(t) for t in text]
        return pd.DataFrame({"severity": [float(e.sum()) for e in exceed], "p_toxic": [float(e[0]) for e in exceed]})

    return (docs.withColumn("_rated", rated(F.coalesce("text", F.lit(""))))
            .withColumn("severity", F.col("_rated.severity")).withColumn("p_toxic", F.col("_rated.p_toxic"))
            .withColumn("toxic", F.col("p_toxic") >= 0.5).drop("_rated"))
