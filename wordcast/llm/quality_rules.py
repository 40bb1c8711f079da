"""Quality rules whose thresholds follow the data.

Fixed rules drop texts that are too short or repeat themselves.  The others
compare a document with those of its language and source: mergeable quantile
sketches give each group's quartiles, and a document far above them, by the
outer fence of a box plot, is dropped.  Groups with few documents use the merged
sketch of their language, and small languages that of all documents.  Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Measures and the least distance from the upper quartile that can fail them,
# so that groups in which nearly all documents agree stay whole.
MEASURES = {"symbol_share": 0.1, "capital_share": 0.2, "duplicate_line_share": 0.5, "repeat_share": 0.25,
            "mean_word_length": 5.0}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, not for each element that
    a lambda inside ``use`` visits."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur more than once."""
    def covered(windows: Column) -> Column:
        # Equal windows stand side by side once sorted.
        by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            marked = F.transform(pairs, lambda p, k: F.when(
                F.coalesce(F.get(pairs, k - 1)["h"] == p["h"], F.lit(False))
                | F.coalesce(F.get(pairs, k + 1)["h"] == p["h"], F.lit(False)), p["i"]))
            return F.array_sort(F.array_compact(marked))

        none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        return F.aggregate(_let(by_hash, starts), none, lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")), lambda a: a["n"])

    def of(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - WINDOW + 1), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                    .otherwise(covered(h)))

    return F.when(F.size(words) > WINDOW, _let(words, of)).otherwise(F.lit(0).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` with counts of words, word characters, symbols,
    repeated lines and repeated words, and the shares that the rules compare.
    A null text has no words."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", "source", text.alias("text"), _words(text).alias("words"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = rows.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda kept: F.struct(F.size(kept).alias("all"), F.size(F.array_distinct(kept)).alias("different")))
        .alias("lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("capitals"))

    def share(part: Column, whole: str) -> Column:
        return F.coalesce(part / F.when(F.col(whole) > 0, F.col(whole)), F.lit(0.0))

    return counted.withColumn("n_dup_lines", (F.col("lines.all") - F.col("lines.different")).cast("long")).select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share(F.col("n_symbols"), "n_words").alias("symbol_share"),
        share(F.col("capitals"), "word_chars").alias("capital_share"),
        share(F.col("n_dup_lines"), "lines.all").alias("duplicate_line_share"),
        share(F.col("n_repeat_words"), "n_words").alias("repeat_share"),
        share(F.col("word_chars"), "n_words").alias("mean_word_length"))


def thresholds(measured: DataFrame, min_docs: int = 200, fence: float = 3.0, k: int = 1000) -> DataFrame:
    """The greatest value that passes, ``max_<measure>``, by ``lang, source``."""
    sketches = stored(measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m, F.lit(k)).alias(m) for m in MEASURES)), "sketches")

    def merged(*by: str) -> DataFrame:
        return sketches.groupBy(*by).agg(F.sum("n").alias("n"),
                                         *(F.kll_merge_agg_double(m, F.lit(k)).alias(m) for m in MEASURES))

    by_lang = merged("lang").select(F.col("lang").alias("lang_"), F.col("n").alias("lang_n"),
                                    *(F.col(m).alias(f"lang_{m}") for m in MEASURES))
    overall = merged().select(*(F.col(m).alias(f"all_{m}") for m in MEASURES))
    groups = sketches.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_"))).join(F.broadcast(overall))

    def limit(m: str) -> Column:
        sketch = (F.when(F.col("n") >= min_docs, F.col(m)).when(F.col("lang_n") >= min_docs, F.col(f"lang_{m}"))
                  .otherwise(F.col(f"all_{m}")))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return (high + F.greatest(fence * (high - low), F.lit(MEASURES[m]))).alias(f"max_{m}")

    return groups.select("lang", "source", *(limit(m) for m in MEASURES))


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, min_docs: int = 200) -> DataFrame:
    """The measures of every row of ``docs`` with ``base_failed`` (a fixed rule
    drops it) and ``kept`` (no rule does).  Null languages and sources are groups
    like any other."""
    measured = stored(measure(docs), "measures")
    limits = stored(thresholds(measured, min_docs), "thresholds").withColumnsRenamed(
        {"lang": "lang_", "source": "source_"})
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m) <= F.col(f"max_{m}")
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_")))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & within)
            .select(*measured.columns, "base_failed", "kept"))
