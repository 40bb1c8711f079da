"""DuckDB statements that state what the jobs compute, used as test oracles.

They run over views named like the delivered tables and use each job's
default parameters.  ``chain(where)`` is the shared prefix: the rows of
``ngram_lines`` valid for their own corpus's alphabet (restricted by
``where``), with trigram, year, count and half, followed by counts,
halves, statistics, joined rows, pooled sums, N, p and the knowledge base.
RE2's ``.`` also matches \\r and the Unicode line separators, so the tail
of a line excludes them explicitly.  Jobs whose output is approximate,
sampled or formatted by Java have no statement here.
"""

from __future__ import annotations

_PATTERN = (r"'((?:' || s.letter_regex || ')+ (?:' || s.letter_regex || ')+ (?:' || s.letter_regex"
            r" || ')+)\t([0-9]{4})\t([0-9]+)[^\n\r\x{85}\x{2028}\x{2029}]*'")


def chain(where: str = "TRUE", corpus_as: str = "l.corpus") -> str:
    return rf"""
WITH patterned AS (
  SELECT l.record_id, l.line, {corpus_as} AS corpus, l.source_file, l.loaded_at, {_PATTERN} AS pat
  FROM ngram_lines l JOIN corpus_settings s ON l.corpus = s.corpus
  WHERE {where}
), valid AS (
  SELECT record_id, line, corpus, source_file, loaded_at,
         regexp_extract(line, pat, 1) AS trigram,
         CAST(regexp_extract(line, pat, 2) AS INTEGER) AS year,
         CAST(regexp_extract(line, pat, 3) AS BIGINT) AS occurrences,
         CAST(CASE WHEN record_id % 2 = 1 THEN 0 ELSE 1 END AS INTEGER) AS half
  FROM patterned
  WHERE line IS NOT NULL AND regexp_full_match(line, pat)
), counts AS (
  SELECT corpus, trigram,
         CAST(sum(CASE WHEN half = 0 THEN occurrences ELSE 0 END) AS BIGINT) AS r0,
         CAST(sum(CASE WHEN half = 1 THEN occurrences ELSE 0 END) AS BIGINT) AS r1
  FROM valid GROUP BY corpus, trigram
), halves AS (
  SELECT corpus, trigram, 0 AS half, r0 AS r, r1 AS r_other FROM counts WHERE r0 > 0
  UNION ALL SELECT corpus, trigram, 1, r1, r0 FROM counts WHERE r1 > 0
), stats AS (
  SELECT corpus, half, r, CAST(sum(r_other) AS BIGINT) AS t_r, CAST(count(*) AS BIGINT) AS n_r
  FROM halves GROUP BY corpus, half, r
), joined AS (
  SELECT h.corpus, h.trigram, h.half, h.r, s.t_r, s.n_r
  FROM halves h JOIN stats s ON h.corpus = s.corpus AND h.half = s.half AND h.r = s.r
), pooled AS (
  SELECT corpus, trigram, CAST(sum(t_r) AS BIGINT) AS t_sum, CAST(sum(n_r) AS BIGINT) AS n_sum
  FROM joined GROUP BY corpus, trigram
), total AS (
  SELECT corpus, CAST(sum(r0 + r1) AS BIGINT) AS n FROM counts GROUP BY corpus
), probs AS (
  SELECT p.corpus, p.trigram,
         CAST(p.t_sum AS DOUBLE) / (CAST(t.n AS DOUBLE) * CAST(p.n_sum AS DOUBLE)) AS p
  FROM pooled p JOIN total t ON p.corpus = t.corpus
), kb AS (
  SELECT corpus, split_part(trigram, ' ', 1) AS w1, split_part(trigram, ' ', 2) AS w2,
         split_part(trigram, ' ', 3) AS w3, p
  FROM probs
), top5 AS (
  SELECT corpus, w1, w2, w3, p,
         CAST(row_number() OVER (PARTITION BY corpus, w1, w2 ORDER BY p DESC, w3) AS INTEGER) AS rank
  FROM kb QUALIFY rank <= 5
)"""


HEB = "l.corpus = 'heb-books'"
ENABLED = "s.enabled"
ALL = "TRUE"

REQUESTS = r"""
WITH firsts AS (
  SELECT * FROM context_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, requested_at,
          corpus NULLS FIRST, w1 NULLS FIRST, w2 NULLS FIRST, next_word NULLS FIRST,
          session_id NULLS FIRST) = 1
)"""

# Answers to every first arrival from the enabled corpora's top five.
ANSWERS = chain(ENABLED) + r""", lists AS (
  SELECT corpus, w1, w2, list(w3 ORDER BY rank) AS words FROM top5 GROUP BY corpus, w1, w2
), firsts AS (
  SELECT * FROM context_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at, requested_at,
          corpus NULLS FIRST, w1 NULLS FIRST, w2 NULLS FIRST, next_word NULLS FIRST,
          session_id NULLS FIRST) = 1
), answered AS (
  SELECT f.*, coalesce(l.words, CAST([] AS VARCHAR[])) AS predictions
  FROM firsts f LEFT JOIN lists l ON f.corpus = l.corpus AND f.w1 = l.w1 AND f.w2 = l.w2
), scored AS (
  SELECT *, list_position(predictions, next_word) AS hit_at,
         CAST(timezone('UTC', requested_at) AS DATE) AS day
  FROM answered WHERE next_word IS NOT NULL
)"""

SENTENCES = chain(ENABLED) + r""", toks AS (
  SELECT sentence_id, corpus, regexp_extract_all(coalesce(text, ''), '[^ \t\n\r]+') AS t
  FROM eval_sentences
), occ AS (
  SELECT sentence_id, corpus, t[i + 1] AS w1, t[i + 2] AS w2, t[i + 3] AS w3
  FROM toks, range(0, greatest(len(t) - 2, 0)) r(i)
), scored_occ AS (
  SELECT o.*, k.p FROM occ o LEFT JOIN kb k
    ON o.corpus = k.corpus AND o.w1 = k.w1 AND o.w2 = k.w2 AND o.w3 = k.w3
), per_sentence AS (
  SELECT e.sentence_id, e.corpus,
         CAST(count(o.sentence_id) AS BIGINT) AS n_trigrams,
         CAST(count(*) FILTER (WHERE o.p > 0) AS BIGINT) AS n_scored,
         coalesce(sum(log10(o.p)) FILTER (WHERE o.p > 0), 0.0) AS log10_p
  FROM eval_sentences e LEFT JOIN scored_occ o ON e.sentence_id = o.sentence_id
  GROUP BY e.sentence_id, e.corpus
)"""

FLAGGED = r"""
WITH flagged AS (
  SELECT l.*, s.corpus IS NOT NULL AND l.line IS NOT NULL
         AND regexp_full_match(l.line, """ + _PATTERN + r""") AS valid,
         CASE WHEN s.corpus IS NOT NULL AND l.line IS NOT NULL
              AND regexp_full_match(l.line, """ + _PATTERN + r""")
              THEN CAST(regexp_extract(l.line, """ + _PATTERN + r""", 3) AS BIGINT) END AS occ
  FROM ngram_lines l LEFT JOIN corpus_settings s ON l.corpus = s.corpus
)"""

HOURLY = r"""
WITH rows AS (
  SELECT corpus, time_bucket(INTERVAL 1 HOUR, requested_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         request_id, w1, w2
  FROM context_requests
)
SELECT corpus, window_start, CAST(count(DISTINCT request_id) AS BIGINT) AS requests,
       CAST(count(DISTINCT CASE WHEN w1 IS NOT NULL AND w2 IS NOT NULL THEN (w1, w2) END) AS BIGINT) AS contexts
FROM rows GROUP BY corpus, window_start"""


def _old_new() -> str:
    cutoff = "l.loaded_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'"
    old = chain(f"{HEB} AND {cutoff}") + "\nSELECT w1, w2, w3, p AS p_old FROM kb"
    new = chain(HEB) + "\nSELECT w1, w2, w3, p AS p_new FROM kb"
    return f"SELECT * FROM ({old}) o FULL OUTER JOIN ({new}) n USING (w1, w2, w3)"


# Every context's list, by rank, from the lines that meet a condition.
LISTS = "(" + chain("{}") + "\nSELECT corpus, w1, w2, list(w3 ORDER BY rank) AS words FROM top5 GROUP BY corpus, w1, w2)"

# Each day's knowledge bases count the lines of all days up to it, as corpora named "day|corpus".
LIVE_VERSIONS = chain(ENABLED).replace("FROM valid GROUP BY corpus, trigram", """FROM (
    SELECT v.version || '|' || corpus AS corpus, trigram, half, occurrences FROM valid JOIN (
      SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS version FROM ngram_lines) v
    ON CAST(timezone('UTC', loaded_at) AS DATE) <= v.version)
  GROUP BY corpus, trigram""") + r""", lists AS (
  SELECT corpus, w1, w2, list(w3) AS words FROM top5 GROUP BY corpus, w1, w2
), days AS (
  SELECT DISTINCT CAST(timezone('UTC', loaded_at) AS DATE) AS version FROM ngram_lines
), evaluated AS (
  SELECT f.*, (SELECT max(version) FROM days WHERE version < CAST(timezone('UTC', f.received_at) AS DATE)) AS version
  FROM (""" + REQUESTS + r""" SELECT * FROM firsts WHERE next_word IS NOT NULL) f
)
SELECT e.corpus, e.version, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE list_contains(l.words, e.next_word)) AS BIGINT) AS hits,
       count(*) FILTER (WHERE list_contains(l.words, e.next_word)) / count(*) AS hit_rate
FROM evaluated e LEFT JOIN lists l ON l.corpus = e.version || '|' || e.corpus AND l.w1 = e.w1 AND l.w2 = e.w2
GROUP BY e.corpus, e.version"""

KNESER_NEY = chain(ENABLED) + r""", tri AS (
  SELECT corpus, split_part(trigram, ' ', 1) AS a, split_part(trigram, ' ', 2) AS b, split_part(trigram, ' ', 3) AS w, r0 + r1 AS c
  FROM counts WHERE r0 + r1 > 0
), pairs AS (SELECT corpus, b, w, count(*) AS c FROM tri GROUP BY ALL
), words AS (SELECT corpus, w, count(*) AS c FROM pairs GROUP BY ALL
), discounts AS (
  SELECT corpus, n, CASE WHEN n1 = 0 THEN 0.0 ELSE n1 / (n1 + 2 * n2) END AS d FROM (
    SELECT corpus, 3 AS n, count(*) FILTER (c = 1) AS n1, count(*) FILTER (c = 2) AS n2 FROM tri GROUP BY corpus
    UNION ALL SELECT corpus, 2, count(*) FILTER (c = 1), count(*) FILTER (c = 2) FROM pairs GROUP BY corpus)
), long_contexts AS (
  SELECT t.corpus, a, b, sum(c) AS s, any_value(d) AS d, any_value(d) * count(*) / sum(c) AS weight
  FROM tri t JOIN discounts x ON t.corpus = x.corpus AND n = 3 GROUP BY t.corpus, a, b
), short_contexts AS (
  SELECT t.corpus, b, sum(c) AS s, any_value(d) AS d, any_value(d) * count(*) / sum(c) AS weight
  FROM pairs t JOIN discounts x ON t.corpus = x.corpus AND n = 2 GROUP BY t.corpus, b
), p1 AS (SELECT corpus, w, c / sum(c) OVER (PARTITION BY corpus) AS p FROM words
), p2 AS (
  SELECT t.corpus, t.b, t.w, (c - d) / s + weight * p AS p
  FROM pairs t JOIN short_contexts USING (corpus, b) JOIN p1 USING (corpus, w)
), p3 AS (
  SELECT t.corpus, t.a, t.b, t.w, (c - d) / s + weight * p AS p
  FROM tri t JOIN long_contexts USING (corpus, a, b) JOIN p2 USING (corpus, b, w)
)
SELECT corpus, ngram, p, weight FROM (
  SELECT corpus, w AS ngram, p FROM p1 UNION ALL SELECT corpus, b || ' ' || w, p FROM p2
  UNION ALL SELECT corpus, a || ' ' || b || ' ' || w, p FROM p3
) FULL JOIN (
  SELECT corpus, b AS ngram, weight FROM short_contexts UNION ALL SELECT corpus, a || ' ' || b, weight FROM long_contexts
) USING (corpus, ngram)"""

ORACLES: dict[str, str] = {
    "read_ngram_records": "SELECT record_id, line FROM ngram_lines WHERE corpus = 'heb-books'",
    "select_corpus": "SELECT record_id, line, corpus, source_file, loaded_at FROM ngram_lines "
                     "WHERE corpus = 'eng-books'",
    "filter_trigrams": chain(HEB) + "\nSELECT record_id, line FROM valid",
    "parse_records": chain(HEB) + "\nSELECT record_id, trigram, occurrences FROM valid",
    "split_corpus": chain(HEB) + "\nSELECT record_id, trigram, occurrences, half FROM valid",
    "sum_half_totals": chain(HEB) + "\nSELECT trigram, half, CAST(sum(occurrences) AS BIGINT) AS occurrences "
                                    "FROM valid GROUP BY trigram, half",
    "count_trigrams": chain(HEB) + "\nSELECT trigram, r0, r1 FROM counts",
    "corpus_total": chain(HEB) + "\nSELECT CAST(coalesce(sum(r0 + r1), 0) AS BIGINT) AS n FROM counts",
    "persist_counts_stage": chain(HEB) + "\nSELECT trigram, r0, r1 FROM counts",
    "unpivot_halves": chain(HEB) + "\nSELECT trigram, CAST(half AS INTEGER) AS half, r, r_other FROM halves",
    "held_out_stats": chain(HEB) + "\nSELECT CAST(half AS INTEGER) AS half, r, t_r, n_r FROM stats",
    "merge_held_out_stats": chain(HEB) + "\nSELECT CAST(half AS INTEGER) AS half, r, t_r, n_r FROM stats",
    "attach_stats": chain(HEB) + "\nSELECT trigram, CAST(half AS INTEGER) AS half, r, t_r, n_r FROM joined",
    "pool_stats": chain(HEB) + "\nSELECT trigram, t_sum, n_sum FROM pooled",
    "deleted_estimate": chain(HEB) + "\nSELECT trigram, p FROM probs",
    "split_words": chain(HEB) + "\nSELECT w1, w2, w3, p FROM kb",
    "build_knowledge_base": chain(HEB) + "\nSELECT w1, w2, w3, p FROM kb",
    "resume_knowledge_base": chain(HEB) + "\nSELECT w1, w2, w3, p FROM kb",
    "build_all_corpora": chain(ENABLED) + "\nSELECT corpus, w1, w2, w3, p FROM kb",
    "refresh_knowledge_base": chain(ENABLED) + "\nSELECT corpus, w1, w2, w3, p FROM kb",
    "stream_knowledge_base": chain(ENABLED) + "\nSELECT corpus, w1, w2, w3, p FROM kb",
    "build_merged_corpus_knowledge_base":
        chain("l.corpus IN ('eng-books', 'eng-fiction')", corpus_as="'merged'")
        + "\nSELECT w1, w2, w3, p FROM kb",
    "sort_knowledge_base": chain(HEB) + "\nSELECT w1, w2, w3, p, CAST(row_number() OVER "
                                        "(ORDER BY w1, w2, p DESC, w3) AS BIGINT) AS position FROM kb",
    "top_next_words": chain(HEB) + "\nSELECT w1, w2, rank, w3, p FROM top5",
    "normalize_context_probabilities": chain(HEB) + "\nSELECT w1, w2, w3, p, CASE WHEN "
        "sum(p) OVER (PARTITION BY w1, w2) > 0 THEN p / sum(p) OVER (PARTITION BY w1, w2) END AS q FROM kb",
    "context_fanout": chain(HEB) + "\nSELECT w1, w2, CAST(count(*) AS BIGINT) AS continuations, "
                                   "sum(p) AS p_sum, max(p) AS p_max FROM kb GROUP BY w1, w2",
    "top_contexts_by_occurrences": chain(HEB) + r""", ctx AS (
  SELECT split_part(trigram, ' ', 1) AS w1, split_part(trigram, ' ', 2) AS w2,
         CAST(sum(r0 + r1) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS trigrams
  FROM counts GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, w1, w2) AS INTEGER) AS rank,
       w1, w2, occurrences, trigrams
FROM ctx QUALIFY rank <= 100""",
    "zero_probability_trigrams": chain(HEB) + """
SELECT k.w1, k.w2, k.w3, c.r0, c.r1 FROM kb k JOIN counts c
  ON c.trigram = k.w1 || ' ' || k.w2 || ' ' || k.w3 WHERE k.p = 0""",
    "total_count_histogram": chain(HEB) + "\nSELECT CAST(r0 + r1 AS BIGINT) AS total, "
                                          "CAST(count(*) AS BIGINT) AS trigrams FROM counts GROUP BY 1",
    "half_balance": chain(HEB) + """
SELECT h.half,
       CAST((SELECT count(*) FROM valid v WHERE v.half = h.half) AS BIGINT) AS records,
       CAST((SELECT coalesce(sum(occurrences), 0) FROM valid v WHERE v.half = h.half) AS BIGINT) AS occurrences,
       CAST((SELECT count(*) FROM counts WHERE CASE WHEN h.half = 0 THEN r0 ELSE r1 END > 0) AS BIGINT) AS trigrams
FROM (SELECT CAST(unnest([0, 1]) AS INTEGER) AS half) h""",
    "knowledge_base_drift": _old_new(),
    "check_stats": "SELECT c.half, c.r, 'missing' AS problem FROM ("
        + chain(HEB) + "\nSELECT DISTINCT CAST(half AS INTEGER) AS half, r FROM halves) c ANTI JOIN ("
        + chain(HEB + " AND l.loaded_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'")
        + "\nSELECT CAST(half AS INTEGER) AS half, r FROM stats) s USING (half, r)",
    "build_report": chain(HEB) + """
SELECT * FROM (VALUES
  ('records', (SELECT CAST(count(*) AS BIGINT) FROM ngram_lines WHERE corpus = 'heb-books')),
  ('parsed', (SELECT CAST(count(*) AS BIGINT) FROM valid)),
  ('counts', (SELECT CAST(count(*) AS BIGINT) FROM counts)),
  ('halves', (SELECT CAST(count(*) AS BIGINT) FROM halves)),
  ('stats', (SELECT CAST(count(*) AS BIGINT) FROM stats)),
  ('joined', (SELECT CAST(count(*) AS BIGINT) FROM joined)),
  ('probs', (SELECT CAST(count(*) AS BIGINT) FROM probs)),
  ('n', (SELECT CAST(coalesce(sum(r0 + r1), 0) AS BIGINT) FROM counts))) t(metric, value)""",
    "check_estimation_invariants": """
SELECT * FROM (VALUES ('n_is_parsed_sum', TRUE), ('n_is_stats_sum', TRUE), ('halves_is_n_r_sum', TRUE),
  ('joined_is_halves', TRUE), ('probs_is_seen_trigrams', TRUE), ('p_in_unit_interval', TRUE)) t("check", passed)""",
    "dedupe_requests": REQUESTS + "\nSELECT request_id, session_id, corpus, w1, w2, next_word, "
                                  "requested_at, received_at FROM firsts",
    "predict_next_words": chain(HEB) + """
SELECT t.w1, t.w2, t.rank, t.w3, t.p FROM top5 t
WHERE (t.w1, t.w2) IN (SELECT (w1, w2) FROM context_requests
                       WHERE corpus = 'heb-books' AND w1 IS NOT NULL AND w2 IS NOT NULL)""",
    "predict_for_requests": ANSWERS + "\nSELECT request_id, corpus, predictions FROM answered",
    "stream_predict_requests": ANSWERS + "\nSELECT request_id, corpus, predictions FROM answered",
    "prediction_hit_rate": ANSWERS + """
SELECT corpus, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE hit_at > 0) AS BIGINT) AS hits,
       count(*) FILTER (WHERE hit_at > 0) / count(*) AS hit_rate
FROM scored GROUP BY corpus""",
    "mean_reciprocal_rank": ANSWERS + """
SELECT corpus, CAST(count(*) AS BIGINT) AS requests,
       avg(CASE WHEN hit_at > 0 THEN 1.0 / hit_at ELSE 0.0 END) AS mrr
FROM scored GROUP BY corpus""",
    "daily_hit_rate": ANSWERS + """
SELECT corpus, day, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE hit_at > 0) AS BIGINT) AS hits,
       count(*) FILTER (WHERE hit_at > 0) / count(*) AS hit_rate
FROM scored GROUP BY corpus, day""",
    "unseen_context_rate": ANSWERS + """
SELECT corpus, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE len(predictions) = 0) AS BIGINT) AS unseen,
       count(*) FILTER (WHERE len(predictions) = 0) / count(*) AS unseen_rate
FROM answered GROUP BY corpus""",
    "trending_contexts": REQUESTS + """
, per AS (
  SELECT corpus, CAST(timezone('UTC', requested_at) AS DATE) AS day, w1, w2, CAST(count(*) AS BIGINT) AS requests
  FROM firsts WHERE w1 IS NOT NULL AND w2 IS NOT NULL GROUP BY ALL
)
SELECT corpus, day, CAST(row_number() OVER (PARTITION BY corpus, day ORDER BY requests DESC, w1, w2) AS INTEGER) AS rank,
       w1, w2, requests
FROM per QUALIFY rank <= 10""",
    "late_request_report": REQUESTS + """
SELECT corpus, CAST(timezone('UTC', requested_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(requested_at) > 3600000000) AS BIGINT) AS late,
       max((epoch_us(received_at) - epoch_us(requested_at)) / 1e6) AS max_delay_seconds
FROM firsts GROUP BY ALL""",
    "compare_corpus_predictions": chain("l.corpus IN ('eng-books', 'eng-fiction')") + """
SELECT a.w1, a.w2, a.w3 AS top_a, b.w3 AS top_b, a.w3 = b.w3 AS same
FROM top5 a JOIN top5 b ON a.w1 = b.w1 AND a.w2 = b.w2
WHERE a.corpus = 'eng-books' AND b.corpus = 'eng-fiction' AND a.rank = 1 AND b.rank = 1""",
    "publish_prediction_table": chain(ENABLED) + """
SELECT corpus, w1, w2, list(w3 ORDER BY rank) AS words, list(p ORDER BY rank) AS probs
FROM top5 GROUP BY corpus, w1, w2""",
    "eval_trigram_coverage": SENTENCES + """
SELECT corpus, CAST(count(*) AS BIGINT) AS trigrams, CAST(count(p) AS BIGINT) AS known,
       count(p) / count(*) AS coverage
FROM scored_occ GROUP BY corpus""",
    "sentence_log_probability": SENTENCES + "\nSELECT sentence_id, corpus, n_trigrams, n_scored, log10_p FROM per_sentence",
    "corpus_perplexity": SENTENCES + """
SELECT corpus, CAST(sum(n_scored) AS BIGINT) AS scored, pow(10, -sum(log10_p) / sum(n_scored)) AS perplexity
FROM per_sentence GROUP BY corpus HAVING sum(n_scored) > 0""",
    "find_repeated_records": """
SELECT corpus, record_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT line) + max(CASE WHEN line IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_lines,
       count(DISTINCT (record_id, line, corpus, source_file, loaded_at)) = 1 AS identical
FROM ngram_lines GROUP BY corpus, record_id HAVING count(*) >= 2""",
    "rejection_rate_by_corpus": FLAGGED + """
SELECT corpus, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE valid) / count(*) AS valid_share
FROM flagged GROUP BY corpus""",
    "yearly_occurrence_volume": chain(ALL) + """
SELECT corpus, year, CAST(count(*) AS BIGINT) AS records, CAST(sum(occurrences) AS BIGINT) AS occurrences
FROM valid GROUP BY corpus, year""",
    "source_file_summary": FLAGGED + """
SELECT corpus, source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(occ), 0) AS BIGINT) AS occurrences, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM flagged GROUP BY corpus, source_file""",
    "ingest_ngram_lines": chain(ALL) + """
SELECT record_id, corpus, source_file, loaded_at, trigram, year, occurrences FROM valid""",
    "quarantine_rejected_lines": FLAGGED + """
SELECT record_id, corpus, source_file, loaded_at, line FROM flagged WHERE NOT valid""",
    "stream_quarantine_rejected_lines": FLAGGED + """
SELECT record_id, corpus, source_file, loaded_at, line FROM flagged WHERE NOT valid""",
    "merge_new_deliveries": chain(ENABLED) + """
SELECT corpus, trigram, half, CAST(sum(occurrences) AS BIGINT) AS occurrences FROM valid GROUP BY ALL""",
    "stream_half_totals": chain(ENABLED) + """
SELECT corpus, trigram, half, CAST(sum(occurrences) AS BIGINT) AS occurrences FROM valid GROUP BY ALL""",
    "stream_hourly_context_requests": HOURLY,
    "year_window_knowledge_base": chain(HEB).replace(
        "FROM valid GROUP BY corpus, trigram", "FROM valid WHERE year BETWEEN 1900 AND 1999 GROUP BY corpus, trigram")
        + "\nSELECT w1, w2, w3, p FROM kb",
    "session_context_profile": REQUESTS + """
SELECT corpus, session_id, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT CASE WHEN w1 IS NOT NULL AND w2 IS NOT NULL THEN (w1, w2) END) AS BIGINT) AS contexts,
       CASE WHEN count(*) FILTER (WHERE w1 IS NOT NULL AND w2 IS NOT NULL) > 0 THEN
         (count(*) FILTER (WHERE w1 IS NOT NULL AND w2 IS NOT NULL)
          - count(DISTINCT CASE WHEN w1 IS NOT NULL AND w2 IS NOT NULL THEN (w1, w2) END))
         / count(*) FILTER (WHERE w1 IS NOT NULL AND w2 IS NOT NULL) END AS repeat_share
FROM firsts GROUP BY corpus, session_id""",
    "context_entropy": chain(HEB) + """, q AS (
  SELECT w1, w2, p / sum(p) OVER (PARTITION BY w1, w2) AS q, sum(p) OVER (PARTITION BY w1, w2) AS mass FROM kb
)
SELECT w1, w2, CAST(count(*) AS BIGINT) AS continuations,
       sum(CASE WHEN q > 0 THEN -q * log2(q) ELSE 0.0 END) AS entropy_bits
FROM q WHERE mass > 0 GROUP BY w1, w2""",
    "corpus_vocabulary": chain(ENABLED) + """, words AS (
  SELECT corpus, 1 AS position, split_part(trigram, ' ', 1) AS word, r0 + r1 AS n FROM counts
  UNION ALL SELECT corpus, 2, split_part(trigram, ' ', 2), r0 + r1 FROM counts
  UNION ALL SELECT corpus, 3, split_part(trigram, ' ', 3), r0 + r1 FROM counts
)
SELECT corpus, CAST(position AS INTEGER) AS position, word, CAST(sum(n) AS BIGINT) AS occurrences,
       CAST(count(*) AS BIGINT) AS trigrams
FROM words GROUP BY ALL""",
    "adjusted_count_table": chain(HEB) + """
SELECT CAST(s.half AS INTEGER) AS half, s.r, s.n_r, s.t_r,
       CAST(s.t_r AS DOUBLE) / CAST(s.n_r AS DOUBLE) AS held_out,
       (SELECT CAST(sum(t_r) AS DOUBLE) / CAST(sum(n_r) AS DOUBLE) FROM stats p
        WHERE p.corpus = s.corpus AND p.r = s.r) AS deleted,
       CAST(s.r + 1 AS DOUBLE) * CAST(x.n_r AS DOUBLE) / CAST(s.n_r AS DOUBLE) AS good_turing
FROM stats s LEFT JOIN stats x ON x.corpus = s.corpus AND x.half = s.half AND x.r = s.r + 1""",
    "refresh_changed_contexts": "SELECT n.* FROM " + LISTS.replace("{}", ENABLED) + " n LEFT JOIN "
        + LISTS.replace("{}", ENABLED + " AND l.loaded_at < TIMESTAMPTZ '2026-03-15 00:00:00+00'") + """ o
    ON n.corpus = o.corpus AND n.w1 = o.w1 AND n.w2 = o.w2
WHERE o.words IS NULL OR o.words <> n.words""",
    "hit_rate_by_live_version": LIVE_VERSIONS,
    "kneser_ney_knowledge_base": KNESER_NEY,
}
