"""Deleted (held-out) estimation over trigram counts.

For half h and count r > 0, ``n_r(h, r)`` is the number of trigrams seen r
times in half h and ``t_r(h, r)`` their total count in the other half.  A
trigram with counts (r0, r1) gets

    p = (t_r(0, r0) + t_r(1, r1)) / (N * (n_r(0, r0) + n_r(1, r1)))

leaving out the terms of a half where its count is 0.

Size of the statistics: within one half the distinct counts r satisfy
sum(r) <= N, so there are fewer than sqrt(2N) of them.  The statistics with
r <= ``BROADCAST_MAX_R`` are therefore at most 2 * BROADCAST_MAX_R rows per
corpus whatever the data size, and are broadcast.  Counts above it are rare
(at most N / BROADCAST_MAX_R trigrams per half), so they use an ordinary
shuffle join on a handful of rows, with no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_R = 1 << 16

_KEYS = ["corpus", "half", "r"]


def unpivot_halves(counts: DataFrame) -> DataFrame:
    """One row per half in which a trigram occurs: its count there (``r``)
    and its count in the other half (``r_other``)."""
    return (counts
            .select("corpus", "trigram",
                    F.expr("stack(2, 0, r0, r1, 1, r1, r0) AS (half, r, r_other)"))
            .where(F.col("r") > 0)
            .select("corpus", "trigram", F.col("half").cast("int").alias("half"),
                    F.col("r").cast("bigint").alias("r"),
                    F.col("r_other").cast("bigint").alias("r_other")))


def held_out_stats(halves: DataFrame, *by: Column) -> DataFrame:
    """``t_r`` and ``n_r`` per (corpus, half, r), and per ``by`` where given;
    there is no r = 0 row."""
    return (halves.groupBy(*_KEYS, *by)
            .agg(F.sum("r_other").cast("bigint").alias("t_r"),
                 F.count(F.lit(1)).cast("bigint").alias("n_r")))


def merge_held_out_stats(*parts: DataFrame) -> DataFrame:
    """Add statistics of shards that each hold complete trigrams."""
    rows = parts[0].select(*_KEYS, "t_r", "n_r")
    for p in parts[1:]:
        rows = rows.unionByName(p.select(*_KEYS, "t_r", "n_r"))
    return (rows.groupBy(*_KEYS)
            .agg(F.sum("t_r").cast("bigint").alias("t_r"),
                 F.sum("n_r").cast("bigint").alias("n_r")))


def total_from_stats(stats: DataFrame) -> DataFrame:
    """N per corpus from the statistics: the sum of r * n_r over both halves."""
    return (stats.groupBy("corpus")
            .agg(F.sum(F.col("r") * F.col("n_r")).cast("bigint").alias("n")))


def _bounded(stats: DataFrame) -> DataFrame:
    return F.broadcast(stats.where(F.col("r") <= BROADCAST_MAX_R))


def has_large_counts(stats: DataFrame) -> bool:
    """Whether any statistics row has r above the broadcast bound; cheap on
    a stored statistics table."""
    return bool(stats.where(F.col("r") > BROADCAST_MAX_R).take(1))


def attach_stats(halves: DataFrame, stats: DataFrame, large_counts: bool = True) -> DataFrame:
    """Inner join of trigram-half rows with their (t_r, n_r) on (corpus, half, r).

    Small counts, where nearly all rows and every hot key live, join a
    bounded broadcast without moving the trigram rows; large counts join by
    shuffle.  ``large_counts=False`` (known from stored statistics) leaves
    the large-count path out of the plan.
    """
    cols = ["corpus", "trigram", "half", "r", "t_r", "n_r"]
    low = (halves.where(F.col("r") <= BROADCAST_MAX_R)
           .join(_bounded(stats), _KEYS, "inner").select(*cols))
    if not large_counts:
        return low
    high = (halves.where(F.col("r") > BROADCAST_MAX_R)
            .join(stats.where(F.col("r") > BROADCAST_MAX_R), _KEYS, "inner").select(*cols))
    return low.unionByName(high)


def check_stats(halves: DataFrame, stats: DataFrame) -> DataFrame:
    """Keys of ``halves`` with no statistics row ('missing') or with several
    ('duplicate'); sound statistics give no rows."""
    keys = halves.select(*_KEYS).distinct()
    present = stats.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    missing = (keys.join(present.select(*_KEYS), _KEYS, "left_anti")
               .withColumn("problem", F.lit("missing")))
    duplicate = (present.where(F.col("_rows") > 1).join(keys, _KEYS, "left_semi")
                 .select(*_KEYS).withColumn("problem", F.lit("duplicate")))
    return missing.unionByName(duplicate)


def require_sound_stats(problems: DataFrame) -> None:
    """Strict mode: fail the build when ``check_stats`` found any row."""
    found = problems.limit(5).collect()
    if found:
        shown = ", ".join(f"({r.corpus}, {r.half}, {r.r}): {r.problem}" for r in found)
        raise RuntimeError(f"held-out statistics do not match the trigram halves: {shown}")


def pool_stats(joined: DataFrame) -> DataFrame:
    """Per trigram, the sums of its one or two (t_r, n_r) pairs."""
    return (joined.groupBy("corpus", "trigram")
            .agg(F.sum("t_r").cast("bigint").alias("t_sum"),
                 F.sum("n_r").cast("bigint").alias("n_sum")))


def probability(t_sum, n, n_sum):
    """t_sum / (N * n_sum) with the product taken in double precision."""
    return F.col(t_sum).cast("double") / (F.col(n).cast("double") * F.col(n_sum).cast("double"))


def deleted_estimate(pooled: DataFrame, total: DataFrame) -> DataFrame:
    """``p`` of every pooled trigram; ``total`` has one row per corpus."""
    return (pooled.join(F.broadcast(total.select("corpus", "n")), "corpus", "inner")
            .select("corpus", "trigram", probability("t_sum", "n", "n_sum").alias("p")))


def stats_by_count(stats: DataFrame) -> DataFrame:
    """Statistics pivoted to one row per (corpus, r): ``t0, n0`` of half 0
    and ``t1, n1`` of half 1 (null where a half has no trigram with that
    count)."""
    h0, h1 = F.col("half") == 0, F.col("half") == 1
    return (stats.groupBy("corpus", "r")
            .agg(F.sum(F.when(h0, F.col("t_r"))).alias("t0"), F.sum(F.when(h0, F.col("n_r"))).alias("n0"),
                 F.sum(F.when(h1, F.col("t_r"))).alias("t1"), F.sum(F.when(h1, F.col("n_r"))).alias("n1")))


def pooled_counts(counts: DataFrame, stats: DataFrame, large_counts: bool = True) -> DataFrame:
    """``corpus, trigram, r0, r1, t_sum, n_sum`` for every trigram with
    r0 + r1 > 0, straight from its counts.

    Gives the sums of attach and pool without regrouping the trigrams.  Statistics are pivoted to one row per (corpus, r), so one
    bounded broadcast (r <= ``BROADCAST_MAX_R``) answers both lookups of a
    count row, at r0 for half 0 and at r1 for half 1.  The rare rows with
    a larger count also look up a shuffle-joined table of the large-r
    statistics; ``large_counts=False`` (known from stored statistics)
    leaves that path out.
    """
    pivot = stats_by_count(stats)
    small = pivot.where(F.col("r") <= BROADCAST_MAX_R)
    large = pivot.where(F.col("r") > BROADCAST_MAX_R)
    seen = counts.where(F.col("r0") + F.col("r1") > 0)

    def lookup(df: DataFrame, table: DataFrame, h: int, tag: str, hint: bool) -> DataFrame:
        side = table.select("corpus", F.col("r").alias(f"r{h}"),
                            F.col(f"t{h}").alias(f"t{h}{tag}"), F.col(f"n{h}").alias(f"n{h}{tag}"))
        return df.join(F.broadcast(side) if hint else side, ["corpus", f"r{h}"], "left")

    low = seen.where((F.col("r0") <= BROADCAST_MAX_R) & (F.col("r1") <= BROADCAST_MAX_R))
    low = lookup(lookup(low, small, 0, "", True), small, 1, "", True)
    both = low.select("corpus", "trigram", "r0", "r1", "t0", "n0", "t1", "n1")
    high = seen.where((F.col("r0") > BROADCAST_MAX_R) | (F.col("r1") > BROADCAST_MAX_R))
    high = lookup(lookup(high, small, 0, "s", True), large, 0, "b", False)
    high = lookup(lookup(high, small, 1, "s", True), large, 1, "b", False)
    high = high.select("corpus", "trigram", "r0", "r1",
                       *[F.coalesce(f"{c}{h}s", f"{c}{h}b").alias(f"{c}{h}") for h in (0, 1) for c in "tn"])
    if large_counts:
        both = both.unionByName(high.select("corpus", "trigram", "r0", "r1", "t0", "n0", "t1", "n1"))
    return both.select(
        "corpus", "trigram", "r0", "r1",
        (F.coalesce("t0", F.lit(0)) + F.coalesce("t1", F.lit(0))).cast("bigint").alias("t_sum"),
        (F.coalesce("n0", F.lit(0)) + F.coalesce("n1", F.lit(0))).cast("bigint").alias("n_sum"))


def score_counts(counts: DataFrame, stats: DataFrame, total: DataFrame | None = None,
                 large_counts: bool = True) -> DataFrame:
    """``p`` for every trigram with r0 + r1 > 0; N defaults to the sum of
    r * n_r over the statistics."""
    return deleted_estimate(pooled_counts(counts, stats, large_counts), total_from_stats(stats) if total is None else total)


def exact_quotient(t_sum: str = "t_sum", n_sum: str = "n_sum") -> Column:
    """The quotient t_sum / n_sum as its whole part and two groups of 18 decimals.

    Quotients compare by it exactly, without the rounding of doubles, as long as
    n_sum is below 10^18: different ones then differ by more than 10^-36.
    """
    digits, rest = [F.call_function("div", F.col(t_sum), F.col(n_sum))], F.col(t_sum) % F.col(n_sum)
    for _ in range(2):
        shifted = rest.cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)")
        digits.append(F.call_function("div", shifted, F.col(n_sum).cast("decimal(19,0)")))
        rest = (shifted % F.col(n_sum).cast("decimal(19,0)")).cast("bigint")
    return F.struct(*(d.alias(f"d{i}") for i, d in enumerate(digits)))
