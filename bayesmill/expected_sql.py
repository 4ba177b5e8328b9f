"""DuckDB statements of what the default jobs return, used as independent checks.

Each constant is plain SQL over the input tables registered as views under
their names (mail_files, stop_lists).  They restate the rules brute-force:
every lap's model is fitted from its own training rows instead of from
per-fold differences, so agreement with the Spark jobs tests the algebra too.
Defaults: root mailcorpus/bare, stop list 'short', test fold part1, hash sizes
100, 300, 1000, 3000, 10000, signed hashing, smoothing 1.
"""

from __future__ import annotations

ROOT = "mailcorpus/bare"
STOP = "short"
TEST = "part1"
SIZES = "[100, 300, 1000, 3000, 10000]"


def corpus_ctes(stop: str | None = STOP) -> str:
    """Documents, stop words, kept occurrences and term counts (``stop`` None: no stop words)."""
    stop_rows = ("SELECT NULL::VARCHAR AS word WHERE false" if stop is None else
                 f"SELECT DISTINCT unnest(regexp_split_to_array(line, '[^A-Za-z0-9_]+')) AS word "
                 f"FROM stop_lists WHERE list_name = '{stop}'")
    return f"""
files AS (
  SELECT path, modified_at, body, string_split(substr(path, {len(ROOT) + 2}), '/') AS parts
  FROM mail_files WHERE starts_with(path, '{ROOT}/')
),
docs AS (
  SELECT path AS doc_id, parts[1] AS fold, parts[2] AS name,
         CASE WHEN contains(parts[2], 'spmsg') THEN 1 ELSE 0 END AS label,
         body AS text, modified_at
  FROM files
  WHERE len(parts) = 2 AND NOT starts_with(parts[2], '_') AND NOT starts_with(parts[2], '.')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1
),
stop AS ({stop_rows}),
toks AS (
  SELECT doc_id, fold, label, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS token FROM docs
),
occ AS (SELECT *, regexp_replace(lower(token), 's$', '') AS term FROM toks),
kept AS (
  SELECT * FROM occ
  WHERE token NOT IN (SELECT word FROM stop) AND term NOT IN (SELECT word FROM stop)
),
counts AS (SELECT doc_id, fold, label, term, count(*)::BIGINT AS n FROM kept GROUP BY ALL),
doclist AS (SELECT DISTINCT doc_id, fold, label FROM counts)
"""


CORPUS_CTES = corpus_ctes()


def cells_ctes(sizes: str = SIZES, source: str = "counts") -> str:
    """Signed hashed cells (zero buckets kept) at every size."""
    return f"""
sizes AS (SELECT unnest({sizes}) AS nf),
hashed AS (
  SELECT doc_id, fold, label, ('0x' || substr(md5(term), 1, 15))::BIGINT AS h, n,
         CASE WHEN length(term) % 2 = 1 THEN 1 ELSE -1 END AS sgn
  FROM {source}
),
cells AS (
  SELECT doc_id, fold, label, nf::INTEGER AS num_features, (h % nf)::BIGINT AS idx,
         abs(sum(n * sgn))::BIGINT AS value, sum(n)::BIGINT AS uvalue
  FROM hashed CROSS JOIN sizes GROUP BY ALL
)
"""


CELLS_CTES = cells_ctes()


def model_ctes(test: str = TEST, value: str = "value") -> str:
    """One model per lap (and '/' for all non-test folds), each fitted from its own rows."""
    return f"""
laps AS (SELECT DISTINCT fold AS lap FROM doclist WHERE fold <> '{test}'),
specs AS (SELECT lap AS model, lap AS excl FROM laps UNION ALL SELECT '/' AS model, NULL AS excl),
mdocs AS (
  SELECT s.model, sum((d.label = 0)::INT)::BIGINT AS d0, sum((d.label = 1)::INT)::BIGINT AS d1
  FROM specs s JOIN doclist d ON d.fold <> '{test}' AND (s.excl IS NULL OR d.fold <> s.excl)
  GROUP BY s.model
),
mmass AS (
  SELECT s.model, c.num_features, c.idx,
         sum(CASE WHEN c.label = 0 THEN c.{value} ELSE 0 END)::BIGINT AS m0,
         sum(CASE WHEN c.label = 1 THEN c.{value} ELSE 0 END)::BIGINT AS m1
  FROM specs s JOIN cells c ON c.fold <> '{test}' AND (s.excl IS NULL OR c.fold <> s.excl)
  GROUP BY ALL
),
mtot AS (SELECT model, num_features, sum(m0) AS tot0, sum(m1) AS tot1 FROM mmass GROUP BY ALL),
grid AS (
  SELECT d.model, s.nf::INTEGER AS num_features, unnest(generate_series(0, s.nf - 1))::BIGINT AS idx
  FROM mdocs d CROSS JOIN sizes s
),
model AS (
  SELECT g.model, g.num_features, g.idx, d.d0, d.d1,
         coalesce(m.m0, 0) AS mass0, coalesce(m.m1, 0) AS mass1,
         CASE WHEN d.d0 > 0 THEN ln((d.d0 + 1.0) / (d.d0 + d.d1 + (d.d0 > 0)::INT + (d.d1 > 0)::INT)) END AS p0,
         CASE WHEN d.d1 > 0 THEN ln((d.d1 + 1.0) / (d.d0 + d.d1 + (d.d0 > 0)::INT + (d.d1 > 0)::INT)) END AS p1,
         CASE WHEN d.d0 > 0 THEN ln((coalesce(m.m0, 0) + 1.0) / (t.tot0 + g.num_features)) END AS t0,
         CASE WHEN d.d1 > 0 THEN ln((coalesce(m.m1, 0) + 1.0) / (t.tot1 + g.num_features)) END AS t1
  FROM grid g JOIN mdocs d USING (model) JOIN mtot t USING (model, num_features)
  LEFT JOIN mmass m USING (model, num_features, idx)
),
assigned AS (
  SELECT doc_id, fold, label, fold AS model, 'lap' AS phase FROM doclist WHERE fold <> '{test}'
  UNION ALL
  SELECT doc_id, fold, label, (SELECT max(lap) FROM laps) AS model, 'holdout' FROM doclist WHERE fold = '{test}'
  UNION ALL
  SELECT doc_id, fold, label, '/' AS model, 'refit' FROM doclist WHERE fold = '{test}'
),
scores AS (
  SELECT a.phase, a.model, a.doc_id, a.fold, a.label, c.num_features,
         max(m.p0) + sum(c.{value} * m.t0) AS score_0, max(m.p1) + sum(c.{value} * m.t1) AS score_1
  FROM assigned a JOIN cells c USING (doc_id)
  JOIN model m ON m.model = a.model AND m.num_features = c.num_features AND m.idx = c.idx
  GROUP BY ALL
),
pred AS (
  SELECT *, CASE WHEN score_0 IS NULL THEN 1 WHEN score_1 IS NULL THEN 0
                 WHEN score_1 > score_0 THEN 1 ELSE 0 END AS prediction
  FROM scores
)
"""


MODEL_CTES = model_ctes()


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _summary(source: str, keys: str) -> str:
    """Confusion counts and the four summary ratios of ``source`` grouped by ``keys``."""
    return f"""
SELECT {keys}, tp, fp, fn, tn, tp + fp + fn + tn AS n,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy
FROM (
  SELECT {keys},
         count_if(label = 1 AND prediction = 1)::BIGINT AS tp, count_if(label = 0 AND prediction = 1)::BIGINT AS fp,
         count_if(label = 1 AND prediction = 0)::BIGINT AS fn, count_if(label = 0 AND prediction = 0)::BIGINT AS tn
  FROM {source} GROUP BY ALL
)"""


SCAN_CORPUS_SQL = _with(CORPUS_CTES) + " SELECT doc_id, fold, name, label, text, modified_at FROM docs"

SCAN_STOPWORDS_SQL = _with(CORPUS_CTES) + " SELECT word FROM stop"

LABEL_FROM_NAME_SQL = """
SELECT path, name, CASE WHEN contains(name, 'spmsg') THEN 1 ELSE 0 END AS label
FROM (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM mail_files)
"""

TOKENIZE_SQL = _with(CORPUS_CTES) + """
SELECT doc_id, unnest(generate_series(0, len(t) - 1))::INTEGER AS pos, unnest(t) AS token
FROM (SELECT doc_id, regexp_extract_all(text, '[A-Za-z0-9_]+') AS t FROM docs WHERE text IS NOT NULL)
"""

NORMALIZE_TERMS_SQL = f"SELECT doc_id, pos, token, regexp_replace(lower(token), 's$', '') AS term FROM ({TOKENIZE_SQL})"

REMOVE_STOPWORDS_SQL = _with(CORPUS_CTES) + f"""
SELECT * FROM ({NORMALIZE_TERMS_SQL}) x
WHERE token NOT IN (SELECT word FROM stop) AND term NOT IN (SELECT word FROM stop)
"""

TERM_COUNTS_SQL = _with(CORPUS_CTES) + " SELECT doc_id, fold, label, term, n FROM counts"

CORPUS_STATS_SQL = _with(CORPUS_CTES) + """
SELECT sum(n)::BIGINT AS n_tokens, count(DISTINCT term)::BIGINT AS n_terms, count(DISTINCT doc_id)::BIGINT AS n_docs
FROM counts
"""

BUILD_VOCABULARY_SQL = _with(CORPUS_CTES) + f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS idx
FROM (SELECT DISTINCT term FROM counts WHERE fold <> '{TEST}')
"""

HOLDOUT_SPLIT_SQL = _with(CORPUS_CTES) + f"""
SELECT doc_id, fold, label, CASE WHEN fold = '{TEST}' THEN 'test' ELSE 'train' END AS role FROM doclist
"""

HASH_FEATURES_SIGNED_SQL = _with(CORPUS_CTES, CELLS_CTES) + """
SELECT doc_id, fold, label, num_features, idx, value FROM cells WHERE num_features = 1000 AND value <> 0
"""

HASH_FEATURES_UNSIGNED_SQL = _with(CORPUS_CTES, CELLS_CTES) + """
SELECT doc_id, fold, label, num_features, idx, uvalue AS value FROM cells WHERE num_features = 1000 AND uvalue <> 0
"""

HASH_FEATURE_GRID_SQL = _with(CORPUS_CTES, CELLS_CTES) + """
SELECT doc_id, fold, label, num_features, idx, value FROM cells WHERE value <> 0
"""

UNION_FOLDS_SQL = _with(CORPUS_CTES, CELLS_CTES) + f"""
SELECT doc_id, fold, label, num_features, idx, value FROM cells WHERE value <> 0 AND fold <> '{TEST}'
"""

LEXICON_FEATURES_SQL = _with(CORPUS_CTES) + f""",
vocab AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS idx
  FROM (SELECT DISTINCT term FROM counts WHERE fold <> '{TEST}')
)
SELECT c.doc_id, c.fold, c.label, (SELECT count(*) FROM vocab)::INTEGER AS num_features, v.idx, c.n AS value
FROM counts c JOIN vocab v USING (term)
"""

FOLD_TRAINING_SETS_SQL = _with(CORPUS_CTES) + f"""
SELECT l.lap, d.doc_id, d.fold, d.label
FROM (SELECT DISTINCT fold AS lap FROM doclist WHERE fold <> '{TEST}') l
JOIN doclist d ON d.fold <> '{TEST}' AND d.fold <> l.lap
"""

TRAIN_NAIVE_BAYES_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + """
SELECT num_features, 0 AS label, idx, d0 AS n_docs, mass0 AS mass, p0 AS log_prior, t0 AS log_theta
FROM model WHERE model = '/' AND d0 > 0
UNION ALL
SELECT num_features, 1 AS label, idx, d1 AS n_docs, mass1 AS mass, p1 AS log_prior, t1 AS log_theta
FROM model WHERE model = '/' AND d1 > 0
"""

DOCUMENT_SCORES_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + """
SELECT doc_id, num_features, label, score_0, score_1, score_1 - score_0 AS margin, prediction
FROM pred WHERE phase = 'refit'
"""

PREDICT_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + """
SELECT doc_id, num_features, label, prediction FROM pred WHERE phase = 'refit'
"""

CONFUSION_MATRIX_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + """
SELECT num_features,
       count_if(label = 0 AND prediction = 0)::BIGINT AS tn, count_if(label = 0 AND prediction = 1)::BIGINT AS fp,
       count_if(label = 1 AND prediction = 0)::BIGINT AS fn, count_if(label = 1 AND prediction = 1)::BIGINT AS tp
FROM pred WHERE phase = 'refit' GROUP BY num_features
"""

CV_PREDICTIONS_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + """
SELECT model AS lap, doc_id, num_features, label, prediction FROM pred WHERE phase = 'lap'
"""

MISCLASSIFIED_DOCUMENTS_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + """
SELECT model AS lap, doc_id, num_features, label, CASE WHEN label = 0 THEN 'fp' ELSE 'fn' END AS error,
       score_1 - score_0 AS margin
FROM pred WHERE phase = 'lap' AND prediction <> label
"""

CROSS_VALIDATE_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + _summary(
    "(SELECT model AS lap, num_features, label, prediction FROM pred WHERE phase = 'lap')", "lap, num_features")

POOLED_CV_SUMMARY_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + _summary(
    "(SELECT num_features, label, prediction FROM pred WHERE phase = 'lap')", "num_features")

HOLDOUT_EVALUATION_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + _summary(
    "(SELECT num_features, label, prediction FROM pred WHERE phase = 'holdout')", "num_features")

MEAN_CV_SUMMARY_SQL = f"""
SELECT num_features, count(*)::BIGINT AS n_laps, avg(recall) AS mean_recall, avg(precision) AS mean_precision,
       avg(f1) AS mean_f1, avg(accuracy) AS mean_accuracy
FROM ({CROSS_VALIDATE_SQL}) GROUP BY num_features
"""

RESULTS_REPORT_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + f""",
lap_rows AS ({_summary("(SELECT model AS lap, num_features, label, prediction FROM pred WHERE phase = 'lap')",
                       "lap, num_features")}),
pooled_rows AS ({_summary("(SELECT num_features, label, prediction FROM pred WHERE phase = 'lap')", "num_features")}),
hold_rows AS ({_summary("(SELECT num_features, label, prediction FROM pred WHERE phase = 'holdout')", "num_features")})
SELECT phase, lap, num_features, true AS signed, tp, fp, fn, tn,
       round(recall, 3) AS recall, round(precision, 3) AS precision, round(f1, 3) AS f1,
       round(accuracy, 3) AS accuracy
FROM (
  SELECT 'lap' AS phase, lap, num_features, tp, fp, fn, tn, recall, precision, f1, accuracy FROM lap_rows
  UNION ALL
  SELECT 'pooled', NULL, num_features, tp, fp, fn, tn, recall, precision, f1, accuracy FROM pooled_rows
  UNION ALL
  SELECT 'holdout', NULL, num_features, tp, fp, fn, tn, recall, precision, f1, accuracy FROM hold_rows
)
"""

TERM_CLASS_FREQUENCIES_SQL = _with(CORPUS_CTES) + """
SELECT term, count_if(label = 1)::BIGINT AS df_spam, count_if(label = 0)::BIGINT AS df_ham,
       sum(CASE WHEN label = 1 THEN n ELSE 0 END)::BIGINT AS n_spam,
       sum(CASE WHEN label = 0 THEN n ELSE 0 END)::BIGINT AS n_ham
FROM counts GROUP BY term
"""

TOP_CLASS_TERMS_SQL = _with(CORPUS_CTES) + """
SELECT label, rank, term, df, n_total FROM (
  SELECT label, term, df, n_total,
         row_number() OVER (PARTITION BY label ORDER BY df DESC, n_total DESC, term)::INTEGER AS rank
  FROM (SELECT label, term, count(*)::BIGINT AS df, sum(n)::BIGINT AS n_total FROM counts GROUP BY ALL)
) WHERE rank <= 20
"""

HASH_COLLISION_PROFILE_SQL = _with(CORPUS_CTES) + f"""
SELECT num_features, sum(k)::BIGINT AS n_terms, count(*)::BIGINT AS buckets_used, max(k)::BIGINT AS max_terms,
       sum(CASE WHEN k > 1 THEN k ELSE 0 END)::BIGINT AS colliding_terms
FROM (
  SELECT nf::INTEGER AS num_features, h % nf AS idx, count(*) AS k
  FROM (SELECT DISTINCT ('0x' || substr(md5(term), 1, 15))::BIGINT AS h, term FROM counts)
  CROSS JOIN (SELECT unnest({SIZES}) AS nf) GROUP BY ALL
) GROUP BY num_features
"""

ALL_ZERO_DOCUMENTS_SQL = _with(CORPUS_CTES, CELLS_CTES) + """
SELECT z.doc_id, z.num_features, z.fold, z.label, s.n_terms, s.n_tokens
FROM (SELECT doc_id, fold, label, num_features FROM cells GROUP BY ALL HAVING max(value) = 0) z
JOIN (SELECT doc_id, count(*)::BIGINT AS n_terms, sum(n)::BIGINT AS n_tokens FROM counts GROUP BY doc_id) s
USING (doc_id)
"""

FOLD_PROFILE_SQL = _with(CORPUS_CTES) + """
SELECT f.fold, f.n_files, coalesce(s.n_docs, 0)::BIGINT AS n_docs, coalesce(s.n_spam, 0)::BIGINT AS n_spam,
       coalesce(s.n_ham, 0)::BIGINT AS n_ham, coalesce(s.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(t.n_terms, 0)::BIGINT AS n_terms, f.n_non_ascii, f.n_null
FROM (
  SELECT fold, count(*)::BIGINT AS n_files,
         count_if(regexp_matches(text, '[^\\x00-\\x7F]'))::BIGINT AS n_non_ascii,
         count_if(text IS NULL)::BIGINT AS n_null
  FROM docs GROUP BY fold
) f
LEFT JOIN (
  SELECT fold, count(*) AS n_docs, count_if(label = 1) AS n_spam, count_if(label = 0) AS n_ham, sum(n) AS n_tokens
  FROM (SELECT doc_id, fold, label, sum(n) AS n FROM counts GROUP BY ALL) GROUP BY fold
) s USING (fold)
LEFT JOIN (SELECT fold, count(DISTINCT term) AS n_terms FROM counts GROUP BY fold) t USING (fold)
"""

STOPWORD_HITS_SQL = _with(CORPUS_CTES) + """
SELECT s.word, (SELECT count(*) FROM occ WHERE token = s.word)::BIGINT AS token_hits,
       (SELECT count(*) FROM occ WHERE term = s.word)::BIGINT AS term_hits
FROM stop s
"""

DUPLICATE_TEXTS_SQL = _with(CORPUS_CTES) + """
SELECT min(doc_id) AS first_doc, count(*)::BIGINT AS n_docs, list_sort(list(DISTINCT doc_id)) AS doc_ids,
       list_sort(list(DISTINCT fold)) AS folds, count(DISTINCT label)::INTEGER AS n_labels,
       length(text)::BIGINT AS text_chars
FROM docs WHERE text IS NOT NULL GROUP BY text HAVING count(*) > 1
"""

LEAKAGE_CHECK_SQL = _with(CORPUS_CTES) + f"""
SELECT t.doc_id AS test_doc, r.doc_id AS train_doc, r.fold AS train_fold, t.label = r.label AS same_label
FROM docs t JOIN docs r ON t.text = r.text
WHERE t.fold = '{TEST}' AND r.fold <> '{TEST}'
"""


def _lexicon_ctes(test: str = TEST) -> str:
    """Per-lap exact vocabularies, fitted from each lap's own training rows."""
    return f"""
laps AS (SELECT DISTINCT fold AS lap FROM doclist WHERE fold <> '{test}'),
lex_vocab AS (
  SELECT s.lap, c.term, sum(CASE WHEN c.label = 0 THEN c.n ELSE 0 END) AS m0,
         sum(CASE WHEN c.label = 1 THEN c.n ELSE 0 END) AS m1
  FROM laps s JOIN counts c ON c.fold <> '{test}' AND c.fold <> s.lap GROUP BY ALL
),
lex_size AS (SELECT lap, count(*) AS v, sum(m0) AS tot0, sum(m1) AS tot1 FROM lex_vocab GROUP BY lap),
lex_docs AS (
  SELECT s.lap, count_if(d.label = 0) AS d0, count_if(d.label = 1) AS d1
  FROM laps s JOIN doclist d ON d.fold <> '{test}' AND d.fold <> s.lap GROUP BY s.lap
),
lex_rows AS (
  SELECT d.doc_id, d.fold AS lap, d.label, c.n, v.term IS NOT NULL AS in_vocab,
         ln((coalesce(v.m0, 0) + 1.0) / (z.tot0 + z.v)) AS w0, ln((coalesce(v.m1, 0) + 1.0) / (z.tot1 + z.v)) AS w1
  FROM doclist d JOIN counts c USING (doc_id) JOIN lex_size z ON z.lap = d.fold
  LEFT JOIN lex_vocab v ON v.lap = d.fold AND v.term = c.term
  WHERE d.fold <> '{test}'
),
lex_scores AS (
  SELECT r.doc_id, r.lap, r.label, z.v AS num_features,
         CASE WHEN k.d0 > 0 THEN ln((k.d0 + 1.0) / (k.d0 + k.d1 + (k.d0 > 0)::INT + (k.d1 > 0)::INT))
              + sum(CASE WHEN r.in_vocab THEN r.n * r.w0 ELSE 0 END) END AS score_0,
         CASE WHEN k.d1 > 0 THEN ln((k.d1 + 1.0) / (k.d0 + k.d1 + (k.d0 > 0)::INT + (k.d1 > 0)::INT))
              + sum(CASE WHEN r.in_vocab THEN r.n * r.w1 ELSE 0 END) END AS score_1,
         sum(r.n) AS tokens, sum(CASE WHEN r.in_vocab THEN 0 ELSE r.n END) AS oov, count_if(r.in_vocab) AS n_vocab
  FROM lex_rows r JOIN lex_size z USING (lap) JOIN lex_docs k USING (lap)
  WHERE k.d0 + k.d1 > 0
  GROUP BY r.doc_id, r.lap, r.label, z.v, k.d0, k.d1
),
lex_pred AS (
  SELECT *, CASE WHEN score_0 IS NULL THEN 1 WHEN score_1 IS NULL THEN 0
                 WHEN score_1 > score_0 THEN 1 ELSE 0 END AS prediction
  FROM lex_scores
)
"""


LEXICON_CROSS_VALIDATE_SQL = _with(CORPUS_CTES, _lexicon_ctes()) + f"""
SELECT 'lap' AS phase, lap, num_features::INTEGER AS num_features, tp, fp, fn, tn, recall, precision, f1, accuracy
FROM ({_summary("(SELECT lap, num_features, label, prediction FROM lex_pred)", "lap, num_features")})
UNION ALL
SELECT 'pooled', NULL, NULL, tp, fp, fn, tn, recall, precision, f1, accuracy
FROM ({_summary("(SELECT 1 AS k, label, prediction FROM lex_pred)", "k")})
"""

LAP_VOCABULARY_COVERAGE_SQL = _with(CORPUS_CTES, _lexicon_ctes()) + """
SELECT lap, max(num_features)::BIGINT AS vocab_size, count(*)::BIGINT AS val_docs, sum(tokens)::BIGINT AS val_tokens,
       sum(oov)::BIGINT AS oov_tokens, count_if(n_vocab = 0)::BIGINT AS zero_docs
FROM lex_pred GROUP BY lap
"""

SPAM_INDICATIVE_TERMS_SQL = _with(CORPUS_CTES) + f""",
vocab AS (
  SELECT term, sum(CASE WHEN label = 0 THEN n ELSE 0 END) AS m0, sum(CASE WHEN label = 1 THEN n ELSE 0 END) AS m1
  FROM counts WHERE fold <> '{TEST}' GROUP BY term
),
size AS (SELECT count(*) AS v, sum(m0) AS tot0, sum(m1) AS tot1 FROM vocab),
odds AS (
  SELECT term, ln((m1 + 1.0) / (tot1 + v)) - ln((m0 + 1.0) / (tot0 + v)) AS log_odds FROM vocab, size
)
SELECT direction, rank::INTEGER AS rank, term, log_odds FROM (
  SELECT 'spam' AS direction, term, log_odds, row_number() OVER (ORDER BY log_odds DESC, term) AS rank FROM odds
  UNION ALL
  SELECT 'ham', term, log_odds, row_number() OVER (ORDER BY log_odds ASC, term) FROM odds
) WHERE rank <= 20
"""

UNICODE_TERM_COUNTS_SQL = _with(CORPUS_CTES) + """,
utoks AS (
  SELECT doc_id, fold, label, unnest(regexp_extract_all(text, '[\\p{L}\\p{M}\\p{Nd}_]+')) AS token FROM docs
),
uterms AS (SELECT *, regexp_replace(lower(token), 's$', '') AS term FROM utoks)
SELECT doc_id, fold, label, term, count(*)::BIGINT AS n
FROM uterms WHERE token NOT IN (SELECT word FROM stop) AND term NOT IN (SELECT word FROM stop)
GROUP BY ALL
"""


def inbox_ctes(size: str = "1000") -> str:
    """First delivery of each message, scored by the production model (every fold) at ``size``."""
    return f"""
first_delivery AS (
  SELECT * FROM inbox_events
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, event_id) = 1
),
mtoks AS (
  SELECT message_id, unnest(regexp_extract_all(body, '[A-Za-z0-9_]+')) AS token FROM first_delivery
),
mocc AS (SELECT *, regexp_replace(lower(token), 's$', '') AS term FROM mtoks),
mcounts AS (
  SELECT message_id, term, count(*)::BIGINT AS n FROM mocc
  WHERE token NOT IN (SELECT word FROM stop) AND term NOT IN (SELECT word FROM stop) GROUP BY ALL
),
mcells AS (
  SELECT message_id, (('0x' || substr(md5(term), 1, 15))::BIGINT % {size})::BIGINT AS idx,
         abs(sum(n * CASE WHEN length(term) % 2 = 1 THEN 1 ELSE -1 END)) AS value
  FROM mcounts GROUP BY ALL
),
prod AS (SELECT * FROM model WHERE model = '/' AND num_features = {size}),
prior AS (SELECT max(p0) AS p0, max(p1) AS p1 FROM prod),
mscores AS (
  SELECT c.message_id, sum(c.value * m.t0) AS s0, sum(c.value * m.t1) AS s1
  FROM mcells c JOIN prod m USING (idx) GROUP BY c.message_id
),
classified AS (
  SELECT f.message_id, f.event_id, f.mailbox, f.received_at, f.sender,
         coalesce((SELECT sum(n) FROM mcounts k WHERE k.message_id = f.message_id), 0)::BIGINT AS n_terms,
         p.p0 + coalesce(s.s0, 0) AS score_0, p.p1 + coalesce(s.s1, 0) AS score_1
  FROM first_delivery f CROSS JOIN prior p LEFT JOIN mscores s USING (message_id)
),
inbox_pred AS (
  SELECT *, CASE WHEN score_0 IS NULL THEN 1 WHEN score_1 IS NULL THEN 0
                 WHEN score_1 > score_0 THEN 1 ELSE 0 END AS prediction
  FROM classified
)
"""


_INBOX_CTES = inbox_ctes()

CLASSIFY_INBOX_SQL = _with(CORPUS_CTES, cells_ctes("[1000]"), model_ctes("/"), _INBOX_CTES) + """
SELECT message_id, event_id, mailbox, received_at, n_terms, prediction FROM inbox_pred
"""

INBOX_SENDER_SUMMARY_SQL = _with(CORPUS_CTES, cells_ctes("[1000]"), model_ctes("/"), _INBOX_CTES) + """
SELECT sender, count(*)::BIGINT AS n_messages, count_if(prediction = 1)::BIGINT AS n_spam,
       count(DISTINCT mailbox)::BIGINT AS n_mailboxes, min(received_at) AS first_seen
FROM inbox_pred GROUP BY sender
"""

INBOX_MAILBOX_SUMMARY_SQL = _with(CORPUS_CTES, cells_ctes("[1000]"), model_ctes("/"), _INBOX_CTES) + """
SELECT mailbox, count(*)::BIGINT AS n_messages, count_if(prediction = 1)::BIGINT AS n_spam,
       count(DISTINCT sender)::BIGINT AS n_senders
FROM inbox_pred GROUP BY mailbox
"""

HOLDOUT_REFIT_COMPARISON_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + f"""
SELECT refit, num_features, tp, fp, fn, tn, recall, precision, f1, accuracy FROM ({_summary(
    "(SELECT phase = 'refit' AS refit, num_features, label, prediction FROM pred WHERE phase <> 'lap')",
    "refit, num_features")})
"""

BEST_HASH_SIZE_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + f""",
pooled AS ({_summary("(SELECT num_features, label, prediction FROM pred WHERE phase = 'lap')", "num_features")}),
hold AS ({_summary("(SELECT num_features, label, prediction FROM pred WHERE phase = 'holdout')", "num_features")}),
best AS (SELECT num_features, f1 AS cv_f1 FROM pooled ORDER BY f1 DESC, num_features LIMIT 1)
SELECT b.num_features, b.cv_f1, h.tp AS holdout_tp, h.fp AS holdout_fp, h.fn AS holdout_fn, h.tn AS holdout_tn,
       h.f1 AS holdout_f1
FROM best b LEFT JOIN hold h USING (num_features)
"""


def _pooled_with(value: str) -> str:
    return "(" + _with(CORPUS_CTES, CELLS_CTES, model_ctes(TEST, value)) + _summary(
        "(SELECT num_features, label, prediction FROM pred WHERE phase = 'lap')", "num_features") + ")"


SIGNED_UNSIGNED_COMPARISON_SQL = f"""
SELECT true AS signed, num_features, tp, fp, fn, tn, recall, precision, f1, accuracy FROM {_pooled_with("value")}
UNION ALL
SELECT false, num_features, tp, fp, fn, tn, recall, precision, f1, accuracy FROM {_pooled_with("uvalue")}
"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT num_features, tp, fp, fn, tn, actual_pos, actual_neg, n, predicted_pos, predicted_neg, n_correct, n_errors,
       recall, precision, tp_share, tn_share, error_rate, accuracy, f1,
       CASE WHEN precision > 0 AND recall > 0 THEN 1.0 / (1.0 / precision + 1.0 / recall) ELSE 0.0 END AS half_f1,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1_from_pr
FROM (
  SELECT *, tp + fn AS actual_pos, tn + fp AS actual_neg, tp + fp + fn + tn AS n, tp + fp AS predicted_pos,
         tn + fn AS predicted_neg, tp + tn AS n_correct, fn + fp AS n_errors,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE tp / (tp + fp + fn + tn) END AS tp_share,
         CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE tn / (tp + fp + fn + tn) END AS tn_share,
         CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (fn + fp) / (tp + fp + fn + tn) END AS error_rate,
         CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM ({CONFUSION_MATRIX_SQL})
)
"""

# Test documents scored by the exact-vocabulary model of all non-test folds, and by
# the hashed model of all non-test folds at size 1000.
TRAIN_AND_TEST_SQL = _with(CORPUS_CTES, cells_ctes("[1000]"), MODEL_CTES) + f""",
vocab AS (
  SELECT term, sum(CASE WHEN label = 0 THEN n ELSE 0 END) AS m0, sum(CASE WHEN label = 1 THEN n ELSE 0 END) AS m1
  FROM counts WHERE fold <> '{TEST}' GROUP BY term
),
size AS (SELECT count(*) AS v, sum(m0) AS tot0, sum(m1) AS tot1 FROM vocab),
tdocs AS (SELECT count_if(label = 0) AS d0, count_if(label = 1) AS d1 FROM doclist WHERE fold <> '{TEST}'),
lex AS (
  SELECT d.doc_id, d.label, z.v,
         CASE WHEN k.d0 > 0 THEN ln((k.d0 + 1.0) / (k.d0 + k.d1 + (k.d0 > 0)::INT + (k.d1 > 0)::INT))
              + sum(CASE WHEN w.term IS NULL THEN 0 ELSE c.n * ln((w.m0 + 1.0) / (z.tot0 + z.v)) END) END AS s0,
         CASE WHEN k.d1 > 0 THEN ln((k.d1 + 1.0) / (k.d0 + k.d1 + (k.d0 > 0)::INT + (k.d1 > 0)::INT))
              + sum(CASE WHEN w.term IS NULL THEN 0 ELSE c.n * ln((w.m1 + 1.0) / (z.tot1 + z.v)) END) END AS s1
  FROM doclist d JOIN counts c USING (doc_id) LEFT JOIN vocab w ON w.term = c.term CROSS JOIN size z CROSS JOIN tdocs k
  WHERE d.fold = '{TEST}'
  GROUP BY d.doc_id, d.label, z.v, k.d0, k.d1
)
SELECT doc_id, 'lexicon' AS featurizer, v::INTEGER AS num_features, label,
       CASE WHEN s0 IS NULL THEN 1 WHEN s1 IS NULL THEN 0 WHEN s1 > s0 THEN 1 ELSE 0 END AS prediction
FROM lex
UNION ALL
SELECT doc_id, 'hash', num_features, label, prediction FROM pred WHERE phase = 'refit'
"""


def _pooled_for_stop(stop: str | None) -> str:
    return "(" + _with(corpus_ctes(stop), CELLS_CTES, MODEL_CTES) + _summary(
        "(SELECT num_features, label, prediction FROM pred WHERE phase = 'lap')", "num_features") + ")"


# One block per stop list stored in the test tables, plus no stop words.
STOPWORD_ABLATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{label}' AS stop_list, num_features, tp, fp, fn, tn, recall, precision, f1, accuracy "
    f"FROM {_pooled_for_stop(stop)}"
    for label, stop in (("none", None), ("blank", "blank"), ("common", "common"), ("mixed_case", "mixed_case"),
                        ("short", "short")))

SENDER_SPAM_RATES_SQL = f"""
SELECT sender, count(*)::BIGINT AS n_docs, count_if(label = 1)::BIGINT AS n_spam,
       count_if(label = 1) / count(*) AS spam_share, count(DISTINCT fold)::BIGINT AS n_folds
FROM (
  SELECT path, parts[1] AS fold, CASE WHEN contains(parts[2], 'spmsg') THEN 1 ELSE 0 END AS label, sender
  FROM (SELECT *, string_split(substr(path, {len(ROOT) + 2}), '/') AS parts
        FROM mail_files WHERE starts_with(path, '{ROOT}/'))
  WHERE len(parts) = 2 AND NOT starts_with(parts[2], '_') AND NOT starts_with(parts[2], '.')
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1
) GROUP BY sender
"""

# The production model: every fold trains it (no fold is named '/').
MODEL_STORE_BUILD_SQL = _with(CORPUS_CTES, CELLS_CTES, model_ctes("/")) + """
SELECT num_features, 0 AS label, idx, d0 AS n_docs, mass0 AS mass, p0 AS log_prior, t0 AS log_theta
FROM model WHERE model = '/' AND d0 > 0
UNION ALL
SELECT num_features, 1 AS label, idx, d1 AS n_docs, mass1 AS mass, p1 AS log_prior, t1 AS log_theta
FROM model WHERE model = '/' AND d1 > 0
"""

FEATURE_STORE_BUILD_SQL = _with(CORPUS_CTES, CELLS_CTES) + """
SELECT doc_id, fold, label, num_features, idx, value FROM cells WHERE value <> 0
UNION ALL
SELECT doc_id, fold, label, num_features, NULL::BIGINT, NULL::BIGINT
FROM cells GROUP BY doc_id, fold, label, num_features HAVING max(value) = 0
"""

RESUMABLE_CROSS_VALIDATE_SQL = f"""
SELECT lap, num_features, tp, fp, fn, tn, recall, precision, f1, accuracy FROM ({CROSS_VALIDATE_SQL})
"""

WRITE_RESULTS_SQL = f"SELECT 'run-1' AS run_id, * FROM ({RESULTS_REPORT_SQL})"

CORPUS_INGEST_SQL = """
WITH latest AS (
  SELECT path, modified_at, body FROM mail_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1
),
placed AS (
  SELECT *, CASE WHEN starts_with(path, 'mailcorpus/lemm/') THEN 'mailcorpus/lemm'
                 WHEN starts_with(path, 'mailcorpus/bare/') THEN 'mailcorpus/bare' END AS r
  FROM latest
),
parts AS (SELECT *, string_split(substr(path, len(r) + 2), '/') AS p FROM placed),
shaped AS (SELECT *, r IS NOT NULL AND len(p) = 2 AS exact FROM parts)
SELECT path AS doc_id,
       CASE WHEN r IS NULL THEN 'unknown_root' WHEN NOT exact THEN 'outside_fold'
            WHEN starts_with(p[2], '_') OR starts_with(p[2], '.') THEN 'hidden_name'
            WHEN body IS NULL THEN 'unreadable'
            WHEN NOT regexp_matches(body, '[A-Za-z0-9_]') THEN 'no_tokens' ELSE 'ok' END AS status,
       CASE WHEN exact THEN r END AS root, CASE WHEN exact THEN p[1] END AS fold,
       CASE WHEN exact THEN p[2] END AS name,
       CASE WHEN exact THEN CASE WHEN contains(p[2], 'spmsg') THEN 1 ELSE 0 END END AS label,
       modified_at, body AS text
FROM shaped
"""

SPAM_INDICATIVE_BUCKETS_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + """,
odds AS (
  SELECT num_features, idx, t1 - t0 AS log_odds FROM model
  WHERE model = '/' AND t0 IS NOT NULL AND t1 IS NOT NULL
),
top AS (
  SELECT * FROM (
    SELECT num_features, idx, log_odds,
           row_number() OVER (PARTITION BY num_features ORDER BY log_odds DESC, idx)::INTEGER AS rank
    FROM odds
  ) WHERE rank <= 10
),
bucket_terms AS (
  SELECT s.nf::INTEGER AS num_features, (('0x' || substr(md5(t.term), 1, 15))::BIGINT % s.nf)::BIGINT AS idx, t.term
  FROM (SELECT DISTINCT term FROM counts) t CROSS JOIN sizes s
)
SELECT p.num_features, p.rank, p.idx, p.log_odds,
       coalesce((SELECT list_sort(list(DISTINCT b.term)) FROM bucket_terms b
                 WHERE b.num_features = p.num_features AND b.idx = p.idx), []::VARCHAR[]) AS terms
FROM top p
"""

# Every fold in turn as the test fold: models keyed by (test fold, lap), each fitted
# from its own training rows.
TEST_FOLD_ROTATION_SQL = _with(CORPUS_CTES, CELLS_CTES) + f""",
tfolds AS (SELECT DISTINCT fold AS t FROM doclist),
rlaps AS (SELECT a.t, b.t AS lap FROM tfolds a JOIN tfolds b ON b.t <> a.t),
rlast AS (SELECT t, max(lap) AS last FROM rlaps GROUP BY t),
rdocs AS (
  SELECT s.t, s.lap, count_if(d.label = 0) AS d0, count_if(d.label = 1) AS d1
  FROM rlaps s JOIN doclist d ON d.fold <> s.t AND d.fold <> s.lap GROUP BY ALL
),
rmass AS (
  SELECT s.t, s.lap, c.num_features, c.idx,
         sum(CASE WHEN c.label = 0 THEN c.value ELSE 0 END) AS m0, sum(CASE WHEN c.label = 1 THEN c.value ELSE 0 END) AS m1
  FROM rlaps s JOIN cells c ON c.fold <> s.t AND c.fold <> s.lap GROUP BY ALL
),
rtot AS (SELECT t, lap, num_features, sum(m0) AS tot0, sum(m1) AS tot1 FROM rmass GROUP BY ALL),
rgrid AS (
  SELECT d.t, d.lap, s.nf::INTEGER AS num_features, unnest(generate_series(0, s.nf - 1))::BIGINT AS idx
  FROM rdocs d CROSS JOIN sizes s
),
rmodel AS (
  SELECT g.t, g.lap, g.num_features, g.idx,
         CASE WHEN d.d0 > 0 THEN ln((d.d0 + 1.0) / (d.d0 + d.d1 + (d.d0 > 0)::INT + (d.d1 > 0)::INT)) END AS p0,
         CASE WHEN d.d1 > 0 THEN ln((d.d1 + 1.0) / (d.d0 + d.d1 + (d.d0 > 0)::INT + (d.d1 > 0)::INT)) END AS p1,
         CASE WHEN d.d0 > 0 THEN ln((coalesce(m.m0, 0) + 1.0) / (r.tot0 + g.num_features)) END AS t0,
         CASE WHEN d.d1 > 0 THEN ln((coalesce(m.m1, 0) + 1.0) / (r.tot1 + g.num_features)) END AS t1
  FROM rgrid g JOIN rdocs d USING (t, lap) JOIN rtot r USING (t, lap, num_features)
  LEFT JOIN rmass m USING (t, lap, num_features, idx)
),
rassigned AS (
  SELECT l.t, d.doc_id, d.label, CASE WHEN d.fold = l.t THEN l.last ELSE d.fold END AS lap,
         CASE WHEN d.fold = l.t THEN 'holdout' ELSE 'lap' END AS phase
  FROM rlast l CROSS JOIN doclist d
),
rscores AS (
  SELECT a.t, a.phase, a.doc_id, a.label, c.num_features,
         max(m.p0) + sum(c.value * m.t0) AS s0, max(m.p1) + sum(c.value * m.t1) AS s1
  FROM rassigned a JOIN cells c USING (doc_id)
  JOIN rmodel m ON m.t = a.t AND m.lap = a.lap AND m.num_features = c.num_features AND m.idx = c.idx
  GROUP BY ALL
),
rpred AS (
  SELECT t, CASE WHEN phase = 'lap' THEN 'pooled' ELSE phase END AS phase, num_features, label,
         CASE WHEN s0 IS NULL THEN 1 WHEN s1 IS NULL THEN 0 WHEN s1 > s0 THEN 1 ELSE 0 END AS prediction
  FROM rscores
)
SELECT t AS test_fold, phase, num_features, tp, fp, fn, tn, recall, precision, f1, accuracy
FROM ({_summary("rpred", "t, phase, num_features")})
"""

# Query name -> statement, for the jobs whose defaults these statements follow.
HASH_SIZE_COMPARISON_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + """,
judged AS (SELECT doc_id, num_features, prediction = label AS ok FROM pred WHERE phase = 'lap'),
pairs AS (
  SELECT a.num_features AS size_a, b.num_features AS size_b, count_if(a.ok AND b.ok)::BIGINT AS both_right,
         count_if(a.ok AND NOT b.ok)::BIGINT AS only_a_right, count_if(b.ok AND NOT a.ok)::BIGINT AS only_b_right,
         count_if(NOT a.ok AND NOT b.ok)::BIGINT AS both_wrong
  FROM judged a JOIN judged b ON a.doc_id = b.doc_id AND a.num_features < b.num_features GROUP BY ALL
),
tested AS (
  SELECT *, CASE WHEN only_a_right + only_b_right = 0 THEN 0.0
                 ELSE (only_a_right - only_b_right) ** 2 / (only_a_right + only_b_right) END AS statistic
  FROM pairs
)
SELECT *, statistic > 3.841 AS differs FROM tested
"""

SPAM_THRESHOLD_CHOICE_SQL = _with(CORPUS_CTES, CELLS_CTES, MODEL_CTES) + """,
margins AS (
  SELECT num_features, CASE phase WHEN 'lap' THEN 'validation' ELSE phase END AS phase, label,
         round(score_1 - score_0, 6) AS margin
  FROM pred WHERE phase <> 'refit' AND score_0 IS NOT NULL AND score_1 IS NOT NULL
),
ham AS (SELECT num_features, margin FROM margins WHERE phase = 'validation' AND label = 0),
thresholds AS (
  SELECT a.num_features, min(a.margin) AS threshold FROM ham a
  WHERE 100 * (SELECT count(*) FROM ham b WHERE b.num_features = a.num_features AND b.margin > a.margin)
        <= (SELECT count(*) FROM ham c WHERE c.num_features = a.num_features)
  GROUP BY a.num_features
),
tallied AS (
  SELECT t.num_features, p.phase, t.threshold, count_if(label = 1 AND margin > threshold)::BIGINT AS tp,
         count_if(label = 0 AND margin > threshold)::BIGINT AS fp, count_if(label = 1 AND margin <= threshold)::BIGINT AS fn,
         count_if(label = 0 AND margin <= threshold)::BIGINT AS tn
  FROM thresholds t CROSS JOIN (SELECT unnest(['validation', 'holdout']) AS phase) p
  LEFT JOIN margins m ON m.num_features = t.num_features AND m.phase = p.phase GROUP BY ALL
)
SELECT *, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS ham_flagged
FROM tallied
"""

RELEASE_SPAM_FILTER_SQL = _with(CORPUS_CTES, CELLS_CTES, model_ctes("/"), f"""
best AS (
  SELECT num_features AS size, threshold FROM ({SPAM_THRESHOLD_CHOICE_SQL}) WHERE phase = 'validation'
  ORDER BY recall DESC, num_features LIMIT 1
)""", inbox_ctes("(SELECT size FROM best)")) + """
SELECT message_id, event_id, mailbox, received_at, size AS num_features, round(score_1 - score_0, 6) AS margin,
       CASE WHEN round(score_1 - score_0, 6) > threshold THEN 'spam' ELSE 'inbox' END AS folder
FROM inbox_pred CROSS JOIN best
"""

EXPLAIN_FLAGGED_MESSAGES_SQL = _with(CORPUS_CTES, cells_ctes("[1000]"), model_ctes("/"), _INBOX_CTES) + """,
reasons AS (
  SELECT c.message_id, c.idx, c.value::BIGINT AS value, round(c.value * (m.t1 - m.t0), 6) AS contribution
  FROM mcells c JOIN prod m USING (idx) JOIN inbox_pred p USING (message_id) WHERE p.prediction = 1 AND c.value <> 0
),
top AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY contribution DESC, idx)::INTEGER AS rank
  FROM reasons WHERE contribution > 0
)
SELECT t.message_id, t.rank, t.idx, t.value, t.contribution, list_sort(list(k.term)) AS terms
FROM top t JOIN mcounts k ON k.message_id = t.message_id
     AND ('0x' || substr(md5(k.term), 1, 15))::BIGINT % 1000 = t.idx
WHERE t.rank <= 5 GROUP BY ALL
"""

DISGUISED_SPAM_TERMS_SQL = _with(CORPUS_CTES, cells_ctes("[1000]"), model_ctes("/"), _INBOX_CTES) + """,
sizes_by_label AS (SELECT count_if(label = 1) AS spam, count_if(label = 0) AS ham FROM doclist),
shares AS (
  SELECT term, count_if(label = 1) / any_value(spam) AS in_spam, coalesce(count_if(label = 0) / nullif(any_value(ham), 0), 0) AS in_ham
  FROM counts CROSS JOIN sizes_by_label WHERE spam > 0 GROUP BY term
),
spam_words AS (
  SELECT term FROM shares
  WHERE length(term) >= 4 AND NOT regexp_matches(term, '[0-9]') AND in_spam >= 0.01::DOUBLE AND in_spam >= 2 * in_ham
)
SELECT m.term AS disguise, s.term AS spam_term, count(*)::BIGINT AS n_messages, sum(p.prediction)::BIGINT AS n_flagged
FROM mcounts m JOIN inbox_pred p USING (message_id) JOIN spam_words s ON levenshtein(m.term, s.term) = 1
WHERE m.term NOT IN (SELECT term FROM counts) GROUP BY ALL
"""

# Every month's training and test documents are picked from all versions anew.
FORWARD_IN_TIME_EVALUATION_SQL = _with(CORPUS_CTES) + """,
versions AS (
  SELECT DISTINCT path, modified_at, date_trunc('month', modified_at AT TIME ZONE 'UTC')::DATE AS month, body,
         CASE WHEN contains(parts[2], 'spmsg') THEN 1 ELSE 0 END AS label
  FROM files WHERE len(parts) = 2 AND NOT starts_with(parts[2], '_') AND NOT starts_with(parts[2], '.')
),
known AS (
  SELECT m.month AS period, v.month < m.month AS train, v.path, v.modified_at, v.label
  FROM (SELECT DISTINCT month FROM versions) m JOIN versions v ON v.month <= m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, v.month < m.month, v.path ORDER BY v.modified_at DESC) = 1
),
picked AS (
  SELECT * FROM known k
  WHERE train OR NOT EXISTS (SELECT 1 FROM known e WHERE e.train AND e.period = k.period AND e.path = k.path)
),
vtoks AS (SELECT path, modified_at, unnest(regexp_extract_all(body, '[A-Za-z0-9_]+')) AS token FROM versions),
vcounts AS (
  SELECT path || modified_at::VARCHAR AS doc_id, '' AS fold, 0 AS label, term, count(*) AS n
  FROM (SELECT *, regexp_replace(lower(token), 's$', '') AS term FROM vtoks)
  WHERE token NOT IN (SELECT word FROM stop) AND term NOT IN (SELECT word FROM stop) GROUP BY ALL
),""" + cells_ctes(source="vcounts") + """,
used AS (
  SELECT k.period, k.train, k.path, k.label, c.num_features, c.idx, c.value
  FROM picked k JOIN cells c ON c.doc_id = k.path || k.modified_at::VARCHAR
),
seen AS (
  SELECT period, count(DISTINCT path) AS n, count(DISTINCT path) FILTER (WHERE label = 0) AS d0,
         count(DISTINCT path) FILTER (WHERE label = 1) AS d1
  FROM used WHERE train GROUP BY period
),
mass AS (
  SELECT period, num_features, idx, sum(value * (1 - label)) AS m0, sum(value * label) AS m1 FROM used WHERE train GROUP BY ALL
),
total AS (SELECT period, num_features, sum(m0) AS t0, sum(m1) AS t1 FROM mass GROUP BY ALL),
scores AS (
  SELECT u.period, u.path, u.label, u.num_features, s.n, s.d0, s.d1,
         max(ln((s.d0 + 1) / (s.n + 2))) + sum(u.value * ln((coalesce(m.m0, 0) + 1) / (t.t0 + u.num_features))) AS score_0,
         max(ln((s.d1 + 1) / (s.n + 2))) + sum(u.value * ln((coalesce(m.m1, 0) + 1) / (t.t1 + u.num_features))) AS score_1
  FROM used u JOIN seen s USING (period) JOIN total t USING (period, num_features) LEFT JOIN mass m USING (period, num_features, idx)
  WHERE NOT u.train GROUP BY ALL
),
judged AS (
  SELECT *, CASE WHEN d0 = 0 THEN 1 WHEN d1 = 0 THEN 0 WHEN score_1 > score_0 THEN 1 ELSE 0 END AS prediction FROM scores
)
SELECT period AS month, num_features, n_train, tp, fp, fn, tn, recall, precision, f1, accuracy FROM (
""" + _summary("(SELECT period, num_features, n AS n_train, label, prediction FROM judged)", "period, num_features, n_train") + ")"

STATEMENTS = {
    "scan_corpus": SCAN_CORPUS_SQL,
    "scan_stopwords": SCAN_STOPWORDS_SQL,
    "label_from_name": LABEL_FROM_NAME_SQL,
    "tokenize": TOKENIZE_SQL,
    "normalize_terms": NORMALIZE_TERMS_SQL,
    "remove_stopwords": REMOVE_STOPWORDS_SQL,
    "term_counts": TERM_COUNTS_SQL,
    "corpus_stats": CORPUS_STATS_SQL,
    "build_vocabulary": BUILD_VOCABULARY_SQL,
    "holdout_split": HOLDOUT_SPLIT_SQL,
    "hash_features_signed": HASH_FEATURES_SIGNED_SQL,
    "hash_features_unsigned": HASH_FEATURES_UNSIGNED_SQL,
    "hash_feature_grid": HASH_FEATURE_GRID_SQL,
    "union_folds": UNION_FOLDS_SQL,
    "lexicon_features": LEXICON_FEATURES_SQL,
    "fold_training_sets": FOLD_TRAINING_SETS_SQL,
    "train_naive_bayes": TRAIN_NAIVE_BAYES_SQL,
    "document_scores": DOCUMENT_SCORES_SQL,
    "predict": PREDICT_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "cv_predictions": CV_PREDICTIONS_SQL,
    "misclassified_documents": MISCLASSIFIED_DOCUMENTS_SQL,
    "cross_validate": CROSS_VALIDATE_SQL,
    "pooled_cv_summary": POOLED_CV_SUMMARY_SQL,
    "holdout_evaluation": HOLDOUT_EVALUATION_SQL,
    "mean_cv_summary": MEAN_CV_SUMMARY_SQL,
    "results_report": RESULTS_REPORT_SQL,
    "term_class_frequencies": TERM_CLASS_FREQUENCIES_SQL,
    "top_class_terms": TOP_CLASS_TERMS_SQL,
    "hash_collision_profile": HASH_COLLISION_PROFILE_SQL,
    "all_zero_documents": ALL_ZERO_DOCUMENTS_SQL,
    "fold_profile": FOLD_PROFILE_SQL,
    "stopword_hits": STOPWORD_HITS_SQL,
    "duplicate_texts": DUPLICATE_TEXTS_SQL,
    "leakage_check": LEAKAGE_CHECK_SQL,
    "lexicon_cross_validate": LEXICON_CROSS_VALIDATE_SQL,
    "lap_vocabulary_coverage": LAP_VOCABULARY_COVERAGE_SQL,
    "spam_indicative_terms": SPAM_INDICATIVE_TERMS_SQL,
    "unicode_term_counts": UNICODE_TERM_COUNTS_SQL,
    "classify_inbox": CLASSIFY_INBOX_SQL,
    "inbox_sender_summary": INBOX_SENDER_SUMMARY_SQL,
    "holdout_refit_comparison": HOLDOUT_REFIT_COMPARISON_SQL,
    "best_hash_size": BEST_HASH_SIZE_SQL,
    "signed_unsigned_comparison": SIGNED_UNSIGNED_COMPARISON_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "train_and_test": TRAIN_AND_TEST_SQL,
    "stopword_ablation": STOPWORD_ABLATION_SQL,
    "sender_spam_rates": SENDER_SPAM_RATES_SQL,
    "model_store_build": MODEL_STORE_BUILD_SQL,
    "model_incremental_update": MODEL_STORE_BUILD_SQL,
    "feature_store_build": FEATURE_STORE_BUILD_SQL,
    "resumable_cross_validate": RESUMABLE_CROSS_VALIDATE_SQL,
    "bayes_spam_experiment": RESULTS_REPORT_SQL,
    "write_results": WRITE_RESULTS_SQL,
    "corpus_ingest": CORPUS_INGEST_SQL,
    "corpus_upsert": SCAN_CORPUS_SQL,
    "stream_corpus_ingest": SCAN_CORPUS_SQL,
    "stream_term_counts": TERM_COUNTS_SQL,
    "stream_corpus_stats": CORPUS_STATS_SQL,
    "spam_indicative_buckets": SPAM_INDICATIVE_BUCKETS_SQL,
    "test_fold_rotation": TEST_FOLD_ROTATION_SQL,
    "inbox_mailbox_summary": INBOX_MAILBOX_SUMMARY_SQL,
    "hash_size_comparison": HASH_SIZE_COMPARISON_SQL,
    "spam_threshold_choice": SPAM_THRESHOLD_CHOICE_SQL,
    "release_spam_filter": RELEASE_SPAM_FILTER_SQL,
    "explain_flagged_messages": EXPLAIN_FLAGGED_MESSAGES_SQL,
    "disguised_spam_terms": DISGUISED_SPAM_TERMS_SQL,
    "forward_in_time_evaluation": FORWARD_IN_TIME_EVALUATION_SQL,
}
