"""A served table that narrows predictions while a word is typed.

Clients show the five best words that begin with the letters typed so far. They can filter a
list themselves as long as it holds all such words, so a longer prefix has a row only
where the list of the prefix before it was cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.functions.text import utf16_key
from wordcast.plans import common
from wordcast.session import new_run_root
from wordcast.sources import sinks

CONTEXT = ["corpus", "w1", "w2"]


def shared_letters(a: Column, b: Column) -> Column:
    """With how many equal letters two different words begin."""
    # A word that ends first differs from the other by a null.
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    return F.array_position(same, False) - 1


def begun_words(kb: DataFrame, k: int) -> DataFrame:
    """``kb`` with one row for each ``prefix`` of a word that can have a row of its own.

    In alphabetical order, words that begin alike stand together: more than k words begin with a prefix if
    a word and the k-th one after it do. Longer prefixes than those and the next letter are not needed,
    however long the word is. Words are compared among those with the same first two letters, which
    splits contexts with very many words.
    """
    alike = Window.partitionBy(*CONTEXT, F.left("w3", F.lit(2))).orderBy("w3")
    following = F.lead("w3", k).over(alike)
    shared = kb.withColumn("shared", F.when(following.isNotNull(), shared_letters(F.col("w3"), following)))
    deepest = F.coalesce(F.max("shared").over(alike.rowsBetween(-k, 0)), F.lit(1))
    lengths = F.sequence(F.lit(0), F.least(F.length("w3"), F.greatest(deepest, F.lit(1)) + 1).cast("int"))
    return (shared.withColumn("letters", lengths).select(*CONTEXT, "w3", "p", F.explode("letters").alias("n"))
            .select(*CONTEXT, "w3", "p", "n", F.expr("left(w3, n)").alias("prefix")))


def completion_lists(kb: DataFrame, k: int = 5) -> DataFrame:
    """``corpus, w1, w2, prefix, words``: the k best words of each context for the letters typed so far."""
    order = Window.partitionBy(*CONTEXT, "prefix").orderBy(F.desc("p"), utf16_key("w3"))
    # One word more than is shown tells whether a list was cut.
    best = begun_words(kb, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
    lists = common.materialize(
        best.groupBy(*CONTEXT, "prefix", "n").agg(F.sort_array(F.collect_list(F.struct("rank", "w3"))).alias("best"))
        .select(*CONTEXT, "prefix", "n", F.col("best.w3").alias("best")))
    cut = lists.where(F.size("best") > k).select(*CONTEXT, F.col("prefix").alias("before"))
    longer = lists.where("n > 0").withColumn("before", F.expr("left(prefix, n - 1)")).join(cut, [*CONTEXT, "before"], "left_semi")
    return lists.where("n = 0").unionByName(longer.drop("before")).select(
        *CONTEXT, "prefix", F.slice("best", 1, k).alias("words"))


def publish_completion_table(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish the completion lists of every enabled corpus as the next whole version of the served table."""
    root = output_root or new_run_root(spark, "completions")
    lists = completion_lists(common.all_kbs(spark, tables_dir))
    sinks.publish_table(lists, root, "completions", sinks.next_version(spark, root, "completions"))
    return sinks.read_published(spark, root, "completions", schemas.COMPLETIONS)
