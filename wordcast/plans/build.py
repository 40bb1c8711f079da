"""The staged build: raw lines to ordered knowledge base text.

Stages, each written under one output root as one folder per corpus
(``<root>/<stage>/corpus=<name>``) and read back with its declared schema
before the next one starts (so a lost executor only ever costs the
running stage):

1. ``counts``  valid lines parsed, split by key parity and summed per
   trigram; the one large shuffle, with partial aggregation before it.
2. ``stats``   held-out statistics per (corpus, half, r); tiny.
3. ``joined``  every trigram-half row with its statistics (bounded
   broadcast join, no trigram shuffle).
4. ``probs``   p per trigram, looked up from ``counts`` and ``stats``
   directly, again without moving the trigrams.
5. ``kb``      the ordered 'w1 w2 w3<TAB>p' text.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast import schemas
from wordcast.functions.lines import check_letter_regex, half_of, is_valid_for_corpus
from wordcast.functions.text import entry_line, tokens
from wordcast.operators import corpus as C
from wordcast.operators import estimation as E
from wordcast.operators import ranking as R
from wordcast.plans import common
from wordcast.session import new_run_root
from wordcast.sources import sinks, stages, tables


def _stage_plans(lines: DataFrame, letters: dict[str, str]):
    """Builders of every stage, each reading its inputs from earlier stages."""
    def counts(_read):
        return common.counts_of(lines, letters)

    def stats(read):
        return E.held_out_stats(E.unpivot_halves(read("counts")))

    def joined(read):
        stats = read("stats")
        return E.attach_stats(E.unpivot_halves(read("counts")), stats, E.has_large_counts(stats))

    def probs(read):
        stats = read("stats")
        return E.score_counts(read("counts"), stats, large_counts=E.has_large_counts(stats))

    return {"counts": counts, "stats": stats, "joined": joined, "probs": probs}


def run_build(spark: SparkSession, lines: DataFrame, letters: dict[str, str], root: str,
              single_file: bool = False, resume: bool = False, with_corpus: bool = False) -> DataFrame:
    """Run (or, with ``resume``, finish) a build under ``root``.

    Returns the knowledge base ``corpus, w1, w2, w3, p`` read from the
    ``probs`` stage.  Without ``resume`` every stage path must be new.
    With ``resume``, complete stages are reused, a partial stage is left
    unread and recomputed as a new attempt, and the final text is written
    once.  A stage is reused only if it was completed after the one before it
    and after the manifest of the present input, so whatever follows a
    recomputed stage is recomputed too.  ``with_corpus`` writes the text as one
    folder per corpus.
    """
    done = stages.marker_time(spark, stages.attempts(spark, root, "_manifest")[-1][1])

    def reusable(name):
        found = stages.stage_location(spark, root, name) if resume else None
        return found is not None and stages.marker_time(spark, f"{found}/_SUCCESS") >= done

    def read(name):
        return stages.read_stage(spark, root, name, schemas.STAGES[name])

    plans = _stage_plans(lines, letters)
    for name in ("counts", "stats", "joined", "probs"):
        if not reusable(name):
            stages.write_stage(plans[name](read), root, name, partition_by=("corpus",), retry=resume)
        done = stages.marker_time(spark, f"{stages.stage_location(spark, root, name)}/_SUCCESS")
        if name == "stats" and resume:
            # Statistics that may come from an earlier run are checked
            # against the counts before anything is joined to them.
            E.require_sound_stats(E.check_stats(E.unpivot_halves(read("counts")), read("stats")))
    kb = R.split_words(read("probs"))
    if not reusable("kb"):
        path = stages.next_attempt(spark, root, "kb") if resume else stages.stage_path(root, "kb")
        sinks.write_ordered_text(kb, path, single_file=single_file, with_corpus=with_corpus)
    return kb


def _manifest(spark: SparkSession, tables_dir: str, letters: dict[str, str]) -> dict:
    """The input of a build: its settings, and its files with size and time."""
    return {"tables_dir": tables_dir, "letters": json.dumps(letters, sort_keys=True),
            "files": stages.file_states(spark, tables.table_path(tables_dir, "ngram_lines"))}


def _check_manifest(spark: SparkSession, root: str, manifest: dict, resume: bool) -> None:
    """Tie a stage root to its input so stages of two inputs never mix.

    A resumed build whose files have changed gets a new manifest, which makes
    all stages written before it stale.
    """
    present = stages.attempts(spark, root, "_manifest")
    if not resume or not present:
        stages.write_json_marker(spark, stages.stage_path(root, "_manifest"), manifest)
        return
    found = stages.read_json_marker(spark, present[-1][1])
    if found is None:
        raise RuntimeError(f"{root} holds an unreadable manifest")
    if any(found[key] != manifest[key] for key in ("tables_dir", "letters")):
        raise RuntimeError(f"{root} holds stages of another input: {found['tables_dir']}, {found['letters']}")
    if found != manifest:
        stages.write_json_marker(spark, stages.next_attempt(spark, root, "_manifest"), manifest)


def build_knowledge_base(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS,
                         output_root: str | None = None, single_file: bool = False) -> DataFrame:
    """Flagship: one corpus's raw yearly trigram lines to its ordered
    knowledge base ``w1, w2, w3, p``, with every stage table written.

    The text is written as ordered part files (their name order is the
    global order), sorted and written in parallel; ``single_file=True``
    gives one file, written by one task.
    """
    root = output_root or new_run_root(spark, "build")
    letters = {corpus: tables.letter_for(tables.load_settings(spark, tables_dir), corpus)}
    lines = tables.read_lines(spark, tables_dir)
    _check_manifest(spark, root, _manifest(spark, tables_dir, letters), resume=False)
    return common.one_corpus(run_build(spark, lines, letters, root, single_file=single_file))


def resume_knowledge_base(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS,
                          output_root: str | None = None, single_file: bool = False) -> DataFrame:
    """Finish an interrupted build under ``output_root`` from its complete
    stages; running it again after success changes nothing."""
    root = output_root or new_run_root(spark, "build")
    letters = {corpus: tables.letter_for(tables.load_settings(spark, tables_dir), corpus)}
    lines = tables.read_lines(spark, tables_dir)
    _check_manifest(spark, root, _manifest(spark, tables_dir, letters), resume=True)
    return common.one_corpus(run_build(spark, lines, letters, root, single_file=single_file, resume=True))


def build_all_corpora(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Every enabled corpus of ``corpus_settings``, each with its own alphabet,
    halves, statistics and N, built in one plan; one ordered text output per
    corpus and stage tables under one root."""
    root = output_root or new_run_root(spark, "build-all")
    letters = common.enabled_letters(spark, tables_dir)
    lines = tables.read_lines(spark, tables_dir)
    _check_manifest(spark, root, _manifest(spark, tables_dir, letters), resume=False)
    return run_build(spark, lines, letters, root, single_file=False, with_corpus=True)


def merged_corpus_name(corpora: tuple[str, ...]) -> str:
    return "+".join(sorted(corpora))


def build_merged_corpus_knowledge_base(spark: SparkSession, tables_dir: str,
                                       corpora: tuple[str, ...] = common.DEFAULT_PAIR,
                                       output_root: str | None = None) -> DataFrame:
    """One knowledge base over several corpora that share an alphabet."""
    settings = tables.load_settings(spark, tables_dir)
    alphabets = {tables.letter_for(settings, c) for c in corpora}
    if len(alphabets) != 1:
        raise ValueError(f"corpora {sorted(corpora)} use different alphabets: {sorted(alphabets)}")
    name = merged_corpus_name(corpora)
    lines = (tables.read_lines(spark, tables_dir)
             .where(F.col("corpus").isin(list(corpora)))
             .withColumn("corpus", F.lit(name)))
    letters = {name: alphabets.pop()}
    root = output_root or new_run_root(spark, "build-merged")
    _check_manifest(spark, root, _manifest(spark, tables_dir, letters), resume=False)
    return common.one_corpus(run_build(spark, lines, letters, root))


def build_report(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS) -> DataFrame:
    """Row counts of every stage of one build, and N, as (metric, value).

    One pass over the lines and one over the counts, all as aggregates.
    """
    lines = tables.select_corpus(tables.read_lines(spark, tables_dir), corpus)
    letters = common.corpus_letters(spark, tables_dir, corpus)
    records = lines.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_valid_for_corpus(letters)).alias("parsed"))
    counts = common.materialize(common.counts_of(lines, letters))
    stats = E.held_out_stats(E.unpivot_halves(counts))
    per_counts = counts.agg(
        F.count(F.lit(1)).alias("counts"),
        F.coalesce(F.sum((F.col("r0") > 0).cast("long") + (F.col("r1") > 0).cast("long")), F.lit(0)).alias("halves"),
        F.count_if(F.col("r0") + F.col("r1") > 0).alias("probs"),
        F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).alias("n"))
    per_stats = stats.agg(F.count(F.lit(1)).alias("stats"),
                          F.coalesce(F.sum("n_r"), F.lit(0)).alias("joined"))
    one = records.crossJoin(per_counts).crossJoin(per_stats)
    metrics = ["records", "parsed", "counts", "halves", "stats", "joined", "probs", "n"]
    stack = "stack(8, " + ", ".join(f"'{m}', CAST({m} AS BIGINT)" for m in metrics) + ") AS (metric, value)"
    return one.select(F.expr(stack))


def persist_counts_stage(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS,
                         output_root: str | None = None) -> DataFrame:
    """Write the counts of a corpus as a stage table and read them back."""
    root = output_root or new_run_root(spark, "counts")
    counts = common.corpus_counts(spark, tables_dir, corpus)
    return common.one_corpus(stages.persist_stage(counts, root, "counts", schemas.COUNTS))


def write_knowledge_base(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS,
                         output_path: str | None = None, parts: int = 1) -> DataFrame:
    """Write one corpus's knowledge base as ordered text in ``parts`` files;
    returns ``line_no, line``.

    The knowledge base is sorted once by its string keys into a Parquet
    copy, numbered from the copy's file and row order, and the text is
    written from that numbering (a cheap sort on one long).  Every file is
    sorted by the task that writes it, whatever order its rows arrive in.
    Refuses an existing output path.
    """
    path = (output_path or new_run_root(spark, "kb-text")).rstrip("/")
    if stages.path_exists(spark, path):
        raise FileExistsError(f"output path {path} already exists")
    sorted_path = new_run_root(spark, "kb-sorted")
    sinks.write_sorted_stage(common.corpus_kb(spark, tables_dir, corpus), sorted_path)
    numbered = (sinks.read_with_positions(spark, sorted_path, schemas.KNOWLEDGE_BASE)
                .select(F.col("position").alias("line_no"), entry_line().alias("line")))
    dealt = numbered.repartition(1) if parts == 1 else numbered.repartitionByRange(parts, "line_no")
    dealt.sortWithinPartitions("line_no").select(F.col("line").alias("value")).write.mode("errorifexists").text(path)
    return numbered


def write_knowledge_base_parts(spark: SparkSession, tables_dir: str, corpus: str = common.DEFAULT_CORPUS,
                               output_path: str | None = None, parts: int = 8) -> DataFrame:
    """Ordered text in many part files whose name order is the global order."""
    return write_knowledge_base(spark, tables_dir, corpus, output_path, parts)


def build_knowledge_base_from_text(spark: SparkSession, tables_dir: str, language: str = "en",
                                   letter: str = "[a-zA-Z]", output_root: str | None = None) -> DataFrame:
    """The knowledge base ``w1, w2, w3, p`` of a user's own ``documents``.

    Every three consecutive words of a document, all made of ``letter`` only,
    are one occurrence; the parity of ``doc_id`` puts a document whole into one
    half.  Writes ordered text under ``output_root``, which must not exist.
    """
    root = output_root or new_run_root(spark, "kb-from-text")
    if stages.path_exists(spark, root):
        raise FileExistsError(f"output root {root} already exists")
    docs = spark.read.parquet(tables.table_path(tables_dir, "documents")).where(F.col("lang") == language)
    words = docs.select("doc_id", tokens("text").alias("words")).where(F.size("words") >= 3)
    grams = F.transform(F.sequence(F.lit(1), F.size("words") - 2), lambda i: F.array_join(F.slice("words", i, 3), " "))
    word = f"(?:{check_letter_regex(letter)})+"
    rows = (words.select(half_of("doc_id").alias("half"), F.explode(grams).alias("trigram"))
            .where(F.col("trigram").rlike(rf"\A{word} {word} {word}\z"))
            .select(F.lit(language).alias("corpus"), "trigram", "half", F.lit(1).cast("bigint").alias("occurrences")))
    kb = common.materialize(R.split_words(common.scored(C.count_trigrams(rows))))
    sinks.write_ordered_text(kb, stages.stage_path(root, "kb"), single_file=False)
    return common.one_corpus(kb)
