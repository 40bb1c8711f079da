"""What a typing client gets from the knowledge bases: chosen lookups, whole
phrases, a fallback for unseen contexts, and how much typing it all saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.functions.text import utf16_key
from wordcast.operators import ranking as R
from wordcast.operators import requests as Q
from wordcast.operators.joins import hot_key_join
from wordcast.plans import common, serving, steps
from wordcast.sources import tables

# Contexts with published results, looked up by default.
PUBLISHED_CONTEXTS = ("אולי את", "אולי בעוד", "הוא הלך", "לפי התפיסה", "לפני מלחמת", "לקראת סיום", "לשוב לארץ",
                      "לשכנע את", "מטעם ממשלת", "שנים לפני")


def look_up_chosen_contexts(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS, k: int = 5,
                            contexts: tuple[str, ...] = ()) -> DataFrame:
    """The k most probable next words of each of the given contexts, two words
    joined by a space, in the order given; empty arrays for unseen ones.

    By default these are the contexts with published results and the ten with
    the most occurrences in the corpus.
    """
    if contexts:
        chosen = [tuple(c.split(" ", 1)) for c in contexts]
    else:
        top = steps.top_contexts_by_occurrences(spark, tables_dir, corpus, k=10).orderBy("rank").collect()
        chosen = [tuple(c.split(" ")) for c in PUBLISHED_CONTEXTS] + [(r.w1, r.w2) for r in top]
    wanted = F.broadcast(spark.createDataFrame([(i + 1, *c) for i, c in enumerate(chosen)], "position int, w1 string, w2 string"))
    kb = common.corpus_kb(spark, tables_dir, corpus).join(wanted, ["w1", "w2"], "left_semi")
    lists = R.prediction_lists(kb, k).drop("corpus")
    return wanted.join(lists, ["w1", "w2"], "left").select(
        "position", "w1", "w2", F.coalesce("words", F.array().cast("array<string>")).alias("words"),
        F.coalesce("probs", F.array().cast("array<double>")).alias("probs"))


def complete_phrases(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For every known context, the up to n words a user gets by always
    accepting the first prediction.

    All phrases grow by one word per step; those whose context has no entry are
    set aside.  Many phrases can reach the same context, so each step is a
    join that splits hot keys.
    """
    first = common.materialize(R.top_next_words(common.all_kbs(spark, tables_dir), 1).select("corpus", "w1", "w2", "w3"))
    following = first.select("corpus", F.col("w1").alias("last"), F.col("w2").alias("next"), F.col("w3").alias("then"))
    growing = first.select("corpus", "w1", "w2", F.array("w3").alias("phrase"), F.col("w2").alias("last"),
                           F.col("w3").alias("next"))
    done = []
    for _ in range(n - 1):
        step = common.materialize(hot_key_join(growing, following, ["corpus", "last", "next"], "left"))
        done.append(step.where("then IS NULL").select("corpus", "w1", "w2", "phrase"))
        growing = step.where("then IS NOT NULL").select(
            "corpus", "w1", "w2", F.array_append("phrase", F.col("then")).alias("phrase"), F.col("next").alias("last"),
            F.col("then").alias("next"))
    phrases = growing.select("corpus", "w1", "w2", "phrase")
    for part in done:
        phrases = phrases.unionByName(part)
    return phrases


def last_word_lists(counts: DataFrame, k: int = 5) -> DataFrame:
    """``corpus, w2, likely``: the k words seen most often after w2, whatever
    stood before it, ties by word."""
    seen = R.split_words(counts.where(F.col("r0") + F.col("r1") > 0).withColumn("p", F.col("r0") + F.col("r1")))
    after = seen.groupBy("corpus", "w2", "w3").agg(F.sum("p").alias("n"))
    order = Window.partitionBy("corpus", "w2").orderBy(F.desc("n"), utf16_key("w3"))
    return (after.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .groupBy("corpus", "w2").agg(F.sort_array(F.collect_list(F.struct("rank", "w3"))).alias("top"))
            .select("corpus", "w2", F.col("top.w3").alias("likely")))


def predict_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request answered from its two-word context, else from its last
    word alone; ``basis`` says which: context, last_word or none."""
    counts = common.materialize(common.counts_of(tables.read_lines(spark, tables_dir),
                                                 common.enabled_letters(spark, tables_dir)))
    lists = common.materialize(R.prediction_lists(R.split_words(common.scored(counts, materialized=True)), 5))
    answered = common.materialize(Q.attach_predictions(serving.dedupe_requests(spark, tables_dir), lists)
                                  .select("request_id", "corpus", "w2", "predictions"))
    known = F.size("predictions") > 0
    columns = ["request_id", "corpus", "predictions", "basis"]
    by_word = hot_key_join(answered.where(~known & F.col("w2").isNotNull()), common.materialize(last_word_lists(counts)),
                           ["corpus", "w2"], "left")
    return (answered.where(known | F.col("w2").isNull())
            .withColumn("basis", F.when(known, "context").otherwise("none")).select(*columns)
            .unionByName(by_word.withColumn("basis", F.when(F.col("likely").isNull(), "none").otherwise("last_word"))
                         .withColumn("predictions", F.coalesce("likely", "predictions")).select(*columns)))


def predictions_by_session_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit rate by the place of a request within its typing session."""
    place = F.row_number().over(Window.partitionBy("session_id").orderBy("requested_at", "request_id"))
    answered = serving.answered_requests(spark, tables_dir)
    # Every request takes a place, also those without a next word.
    placed = answered.select("session_id", "requested_at", "request_id", "next_word", "predictions").withColumn(
        "position", place.cast("int"))
    return Q.hit_rates(Q.scored_requests(placed), "position")


def letters_needed(kb: DataFrame, asked: DataFrame) -> DataFrame:
    """``corpus, w1, w2, w3, needed`` for the ``asked`` words: after how many
    typed letters w3 is among the five best entries of its context that begin
    with them; words that never are have no row.

    Letters are typed one at a time.  Only asked words that don't show yet, and the
    entries that begin like them, go on to the next letter.
    """
    context = ["corpus", "w1", "w2"]
    words = asked.select(*context, "w3").distinct().withColumn("hidden", F.lit(True))
    entries = kb.join(words, [*context, "w3"], "left").withColumn("hidden", F.coalesce("hidden", F.lit(False)))
    needed, typed = None, 0
    while needed is None or entries.take(1):
        order = Window.partitionBy(*context, F.left("w3", F.lit(typed))).orderBy(F.desc("p"), utf16_key("w3"))
        next_letter = Window.partitionBy(*context, F.left("w3", F.lit(typed + 1)))
        ranked = (entries.withColumn("shown", F.col("hidden") & (F.row_number().over(order) <= 5))
                  .withColumn("hidden", F.col("hidden") & ~F.col("shown") & (F.length("w3") > typed + 1))
                  .withColumn("goes_on", F.max("hidden").over(next_letter)))
        step = common.materialize(ranked.where("shown OR goes_on"))
        shown = step.where("shown").select(*context, "w3", F.lit(typed).alias("needed"))
        needed = shown if needed is None else needed.unionByName(shown)
        entries, typed = step.where("goes_on").select(*context, "w3", "p", "hidden"), typed + 1
    return needed


def keystroke_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, the share of letters users need not type because the word
    they want already shows among five predictions."""
    asked = common.materialize(serving.dedupe_requests(spark, tables_dir).where("next_word IS NOT NULL")
                               .select("corpus", "w1", "w2", F.col("next_word").alias("w3")))
    needed = letters_needed(common.all_kbs(spark, tables_dir), asked)
    found = hot_key_join(asked, needed, ["corpus", "w1", "w2", "w3"], "left")
    n = F.length("w3")
    return (found.groupBy("corpus").agg(F.count(F.lit(1)).alias("requests"), F.sum(n).cast("bigint").alias("letters"),
                                        F.sum(F.coalesce("needed", n)).cast("bigint").alias("typed"))
            .where("letters > 0").withColumn("saved", (F.col("letters") - F.col("typed")) / F.col("letters")))
