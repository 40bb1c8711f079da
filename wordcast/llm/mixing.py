"""Mix sources to target weights by weighted fair queueing.

Every source's documents queue in a shuffled order.  A document's virtual
finish time is the words its source has served up to and including it,
divided by the source's target.  Sorted by finish time, the sources' queues
interleave in proportion to their targets; the order is cut where the total
budget is used up.  A source whose target exceeds its size queues again, up to
``max_repeats`` times.

Running totals never pass through one task: each source's queue is cut into
``SLOTS`` stretches of the shuffled order, and the global order into its sorted
files, whose totals give the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.llm.storage import stored

SLOT_BITS = 12
# Parts into which equal rows are divided at most; the parts queue at different places.
PARTS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code point order, null last, take the weights in turn and
    share the sum of all sizes by them.  No target exceeds ``max_repeats``
    times its source's size; what is cut off is shared among the others by
    weight.  So target = min(cap, level * weight), where the level is the
    largest one that fits when sources fill up in order of cap / weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (rank % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source"))
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
             / F.sum("weight").over(rest))
    return (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_repeats)
            .withColumn("level", level)
            .select("source", "source_size", F.least(F.col("cap").cast("double"),
                                                     F.col("weight") * F.max("level").over(everything)).alias("target")))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, text_hash,
    rows, size, source_size, target, copies, finish``.

    There is one row for each different (doc_id, source, text), with ``rows`` = 1.  Where
    ``docs`` repeats it, there is one for each repetition, or ``PARTS`` rows that stand for
    as many equal ``rows`` each as it takes.  ``size``
    is the words of one of them, 0 for a null text; ``finish`` is the finish time
    of the first copy.  Documents of a source without any words are not taken.
    The result depends on the documents only, not on their order.
    """
    entries = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                 F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                     .groupBy("doc_id", "source", "text_hash", "size").agg(F.count(F.lit(1)).alias("rows"))
                     .withColumn("parts", F.least("rows", F.lit(PARTS)))
                     .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                     .withColumn("rows", F.floor((F.col("rows") + F.col("part")) / F.col("parts")))
                     .withColumn("at", F.xxhash64("doc_id", "text_hash", "part", F.lit("mix")))
                     .withColumn("slot", F.shiftrightunsigned("at", 64 - SLOT_BITS)), "mix-entries")
    words = F.col("size") * F.col("rows")
    slots = entries.groupBy("source", "slot").agg(F.sum(words).alias("words"))
    targets = source_targets(slots.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.select("source", "slot", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    starts = stored(starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
                    .select("s.source", "slot", "start", "source_size", "target"), "mix-slots")
    queue = Window.partitionBy("source", "slot").orderBy("at", "doc_id", "text_hash", "part").rowsBetween(
        Window.unboundedPreceding, 0)
    served = stored(entries.withColumn("served", F.sum(words).over(queue)).alias("e").join(
        starts.alias("s"), F.col("e.source").eqNullSafe(F.col("s.source")) & (F.col("e.slot") == F.col("s.slot")))
        .select("e.doc_id", "e.source", "text_hash", "parts", "rows", "size", "at", "source_size", "target",
                (F.col("start") + F.col("served")).alias("served")), "mix-served")

    def finish(copy):
        return (F.col("served") + copy * F.col("source_size")) / F.when(F.col("target") > 0, F.col("target"))

    copies = served.where("target > 0").select(
        words.alias("words"), "at", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("copy"), "*")
    order = stored(copies.select(F.struct(finish(F.col("copy")).alias("finish"), "at").alias("place"), "words")
                   .orderBy("place"), "mix-order")
    order = order.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = order.groupBy("file").agg(F.sum("words").alias("words"))
    ahead = files.select("file", F.coalesce(F.sum("words").over(
        Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ahead"))
    total = F.sum("words").over(Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, 0))
    budget = slots.agg(F.sum("words")).first()[0] or 0
    # One row per sorted file, as many as there were write tasks.
    cut = (order.withColumn("total", total).join(F.broadcast(ahead), "file")
           .where(F.col("ahead") + F.col("total") <= budget).agg(F.max("place").alias("cut")).first().cut)
    if cut is None:
        taken = F.lit(0)
    else:
        taken = sum(F.when(F.struct(finish(F.lit(c)), "at") <= F.struct(F.lit(cut.finish), F.lit(cut["at"])), 1)
                    .otherwise(0) for c in range(max_repeats))
    return served.select("doc_id", "source", "text_hash", "parts", "rows", "size", "source_size", "target",
                         F.when(F.col("target") > 0, taken).otherwise(0).alias("copies"), finish(F.lit(0)).alias("finish"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it,
    with ``finish``, by which a reader can put them in training order and which
    replaces a column of this name."""
    key = ["doc_id", "source", "text_hash"]
    plan = plan_mix(docs, weights, max_repeats)
    repeated = not plan.where("parts > 1").isEmpty()
    taken = F.col("copies") * F.col("rows")
    plan = plan.groupBy(*key).agg(F.sum("rows").alias("rows"), F.sum(taken).alias("taken"), F.min("finish").alias("finish"))
    columns = [c for c in docs.columns if c != "finish"]
    rows = docs.select(F.struct(*columns).alias("document"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
    # Which of several equal rows are taken once more than the others doesn't matter.
    number = F.row_number().over(Window.partitionBy(*key).orderBy("text_hash")) if repeated else F.lit(1)
    rows = rows.withColumn("number", number).alias("r").join(plan.where("taken > 0").alias("p"), (
        F.col("r.doc_id").eqNullSafe(F.col("p.doc_id")) & F.col("r.source").eqNullSafe(F.col("p.source"))
        & (F.col("r.text_hash") == F.col("p.text_hash"))))
    copies = F.floor((F.col("taken") + F.col("rows") - F.col("number")) / F.col("rows")).cast("int")
    return (rows.where(copies > 0).select("document", "finish", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
            .select("document.*", "finish"))
