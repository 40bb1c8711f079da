"""Declared schemas of the input tables and of every stage table.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

NGRAM_LINES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CORPUS_SETTINGS = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("letter_regex", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("gram_size", T.IntegerType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("note", T.StringType()),
])

CONTEXT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("next_word", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

EVAL_SENTENCES = T.StructType([
    T.StructField("sentence_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("source", T.StringType()),
])

TABLES = {
    "ngram_lines": NGRAM_LINES,
    "corpus_settings": CORPUS_SETTINGS,
    "context_requests": CONTEXT_REQUESTS,
    "eval_sentences": EVAL_SENTENCES,
}

# Stage tables of one build.  Every stage carries the corpus it belongs to,
# so one plan can build several corpora at once, each estimated on its own.
COUNTS = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("trigram", T.StringType()),
    T.StructField("r0", T.LongType()),
    T.StructField("r1", T.LongType()),
])

STATS = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("half", T.IntegerType()),
    T.StructField("r", T.LongType()),
    T.StructField("t_r", T.LongType()),
    T.StructField("n_r", T.LongType()),
])

JOINED = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("trigram", T.StringType()),
    T.StructField("half", T.IntegerType()),
    T.StructField("r", T.LongType()),
    T.StructField("t_r", T.LongType()),
    T.StructField("n_r", T.LongType()),
])

PROBS = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("trigram", T.StringType()),
    T.StructField("p", T.DoubleType()),
])

HALF_TOTALS = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("trigram", T.StringType()),
    T.StructField("half", T.IntegerType()),
    T.StructField("occurrences", T.LongType()),
])

KNOWLEDGE_BASE = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("w3", T.StringType()),
    T.StructField("p", T.DoubleType()),
])

STAGES = {"counts": COUNTS, "stats": STATS, "joined": JOINED, "probs": PROBS}

PREDICTION_LISTS = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("words", T.ArrayType(T.StringType())),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
])

COMPLETIONS = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("w1", T.StringType()),
    T.StructField("w2", T.StringType()),
    T.StructField("prefix", T.StringType()),
    T.StructField("words", T.ArrayType(T.StringType())),
])

TRIGRAM_COUNTS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("trigram", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("occurrences", T.LongType()),
    T.StructField("corpus", T.StringType()),
])

QUARANTINE = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("corpus", T.StringType()),
])

QUARANTINE_ROWS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ANSWERS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("corpus", T.StringType()),
    T.StructField("predictions", T.ArrayType(T.StringType())),
])
