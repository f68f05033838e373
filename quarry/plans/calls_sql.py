"""Reference SQL (DuckDB dialect) for call, shop and vector jobs; used by the tests."""

CALL_HISTORY_SQL = """
SELECT number, CAST(row_number() OVER (PARTITION BY number ORDER BY ts DESC, call_id DESC) AS INTEGER) AS pos,
       call_id, other, cell, ts, length, type
FROM call_records
WHERE ts > TIMESTAMPTZ '2026-12-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2027-01-07 00:00:00+00'"""

LATEST_CALLS_SQL = """
SELECT * FROM (
  SELECT number, CAST(row_number() OVER (PARTITION BY number ORDER BY ts DESC, call_id DESC) AS INTEGER) AS pos,
         call_id, other, ts FROM call_records) WHERE pos <= 3"""

CELL_DROP_RATE_SQL = """
WITH c AS (SELECT cell, count(*) AS calls, count(*) FILTER (WHERE type IN (1, 2)) AS dropped FROM call_records GROUP BY cell)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY dropped / calls DESC, calls DESC, cell) AS INTEGER) AS rank,
         cell, calls, dropped, dropped / calls AS drop_rate FROM c) WHERE rank <= 10"""

ACTIVE_CALL_DAYS_SQL = """
SELECT number, CAST(count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) AS INTEGER) AS active_days,
       count(DISTINCT CAST(timezone('UTC', ts) AS DATE)) = 7 AS every_day
FROM call_records WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2026-12-28' AND DATE '2027-01-03'
GROUP BY number"""

CONTACT_FEED_SQL = """
WITH f AS (SELECT DISTINCT number AS follower, other AS author FROM call_records WHERE number <> other),
c AS (SELECT f.follower, r.call_id, r.number AS author, r.ts FROM f JOIN call_records r ON r.number = f.author)
SELECT * FROM (
  SELECT follower, CAST(row_number() OVER (PARTITION BY follower ORDER BY ts DESC, call_id DESC) AS INTEGER) AS pos,
         call_id, author, ts FROM c) WHERE pos <= 5"""

MASK_NUMBERS_SQL = """
SELECT call_id, CASE WHEN number IS NULL THEN NULL ELSE substr(number, 1, 3) || '***' END AS number_masked,
       CASE WHEN other IS NULL THEN NULL ELSE substr(other, 1, 3) || '***' END AS other_masked,
       cell, length, type, ts FROM call_records"""

BUCKET_SAMPLE_CALLS_SQL = "SELECT * FROM call_records WHERE call_id % 4 = 1"

MUTUAL_CONTACTS_SQL = """
WITH subs AS (SELECT DISTINCT number AS s FROM call_records),
und AS (SELECT DISTINCT a, b FROM (SELECT number AS a, other AS b FROM call_records
                                   UNION ALL SELECT other, number FROM call_records) WHERE a <> b),
se AS (SELECT a, b FROM und WHERE a IN (SELECT s FROM subs) AND b IN (SELECT s FROM subs)),
pairs AS (SELECT x.a AS u, y.a AS v, count(*) AS mutual FROM se x JOIN se y ON x.b = y.b WHERE x.a < y.a GROUP BY 1, 2)
SELECT u AS a, v AS b, mutual FROM pairs WHERE NOT EXISTS (SELECT 1 FROM und WHERE und.a = pairs.u AND und.b = pairs.v)"""

CLEAN_ACTIONS_CTE = r"""
WITH d AS (SELECT DISTINCT * FROM item_actions),
a AS (SELECT item_id, user_id, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, vtime FROM d),
k AS (SELECT * FROM a WHERE action IN ('click', 'collect', 'cart', 'alipay'))
"""

ITEM_PREFERENCES_SQL = CLEAN_ACTIONS_CTE + """
SELECT user_id, item_id, CAST(sum(CASE action WHEN 'click' THEN 1 WHEN 'collect' THEN 2 WHEN 'cart' THEN 3 ELSE 4 END) AS BIGINT) AS score
FROM k GROUP BY user_id, item_id"""

ITEM_COOCCURRENCE_SQL = CLEAN_ACTIONS_CTE + """,
p AS (SELECT DISTINCT user_id, item_id FROM k)
SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS users FROM p x JOIN p y ON x.user_id = y.user_id GROUP BY 1, 2"""

ITEM_CF_RECOMMEND_SQL = CLEAN_ACTIONS_CTE + """,
pref AS (SELECT user_id, item_id, sum(CASE action WHEN 'click' THEN 1 WHEN 'collect' THEN 2 WHEN 'cart' THEN 3 ELSE 4 END) AS score
         FROM k GROUP BY ALL),
p AS (SELECT DISTINCT user_id, item_id FROM k),
co AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS users FROM p x JOIN p y ON x.user_id = y.user_id GROUP BY 1, 2),
s AS (SELECT pref.user_id, co.item_b AS item_id, CAST(sum(co.users * pref.score) AS BIGINT) AS score
      FROM pref JOIN co ON pref.item_id = co.item_a GROUP BY 1, 2 HAVING sum(co.users * pref.score) > 0)
SELECT * FROM (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank,
                      item_id, score FROM s) WHERE rank <= 10"""

ITEM_TOP_USERS_SQL = """
SELECT * FROM (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank,
         user_id, count(*) AS actions FROM item_actions GROUP BY item_id, user_id) WHERE rank <= 3"""

ITEM_LEADERBOARD_SQL = CLEAN_ACTIONS_CTE + """,
b AS (SELECT item_id, count(*) FILTER (WHERE action = 'click') AS b1, count(*) FILTER (WHERE action = 'alipay') AS b2
      FROM k GROUP BY item_id HAVING b1 > 0 OR b2 > 0)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY b1 + 5 * b2 DESC, item_id) AS INTEGER) AS rank, item_id,
         CAST(b1 + 5 * b2 AS BIGINT) AS score, CAST((b1 > 0)::INT + (b2 > 0)::INT AS INTEGER) AS boards FROM b)
WHERE rank <= 20"""

ACTION_COGROUP_SQL = CLEAN_ACTIONS_CTE + """
SELECT user_id, coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE action = 'click')), []) AS clicked,
       coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE action = 'alipay')), []) AS paid
FROM k WHERE action IN ('click', 'alipay') GROUP BY user_id"""

DISCRETIZE_SIZES_SQL = """
SELECT hitop_id, max(file_size) AS file_size,
       CAST(CASE WHEN max(file_size) / 1000000 <= 10 THEN 0 WHEN max(file_size) / 1000000 <= 50 THEN 1
                 WHEN max(file_size) / 1000000 <= 200 THEN 2 ELSE 3 END AS INTEGER) AS band
FROM app_impressions GROUP BY hitop_id"""

INTERACTION_FEATURES_SQL = """
SELECT device_id, hitop_id, label,
       [CAST(icon_count AS DOUBLE), file_size / 1000000, download_count / 1000000,
        icon_count * (file_size / 1000000), icon_count * (download_count / 1000000), (file_size / 1000000) * (download_count / 1000000),
        CAST(icon_count AS DOUBLE) * icon_count, (file_size / 1000000) * (file_size / 1000000),
        (download_count / 1000000) * (download_count / 1000000)] AS features
FROM app_impressions"""

TOKENS_CTE = r"""
WITH toks AS (SELECT doc_id, lower(unnest(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{Nd}]+'))) AS term FROM documents),
tc AS (SELECT doc_id, term, count(*) AS c FROM toks GROUP BY ALL)
"""

WORD_COUNT_SQL = TOKENS_CTE + """
SELECT term AS token, CAST(sum(c) AS BIGINT) AS count, count(*) AS docs FROM tc GROUP BY term"""

TF_IDF_SQL = TOKENS_CTE + """,
len AS (SELECT doc_id, sum(c) AS n FROM tc GROUP BY doc_id),
df AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
n AS (SELECT count(DISTINCT doc_id) AS n FROM documents)
SELECT tc.doc_id, tc.term, tc.c / len.n AS tf, df.df, round(tc.c / len.n * ln((SELECT n FROM n) / df.df), 5) AS tfidf
FROM tc JOIN len USING (doc_id) JOIN df USING (term)"""

SEARCH_BOOL_SQL = r"""
WITH t AS (SELECT doc_id, n_chars, list_transform(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS tok FROM documents)
SELECT doc_id, CAST(list_contains(tok, 'quality')::INT + list_contains(tok, 'model')::INT + list_contains(tok, 'search')::INT AS INTEGER) AS should_hits
FROM t WHERE list_contains(tok, 'data') AND NOT list_contains(tok, 'error') AND n_chars BETWEEN 100 AND 5000"""

EMB_CTE = """
WITH x AS (SELECT vec_id, label, i, CAST(embedding[i] AS DOUBLE) AS v FROM embeddings, unnest(range(1, len(embedding) + 1)) AS t(i))
"""

MIN_MAX_SCALE_SQL = EMB_CTE + """,
s AS (SELECT i, min(v) AS lo, max(v) AS hi FROM x GROUP BY i)
SELECT e.vec_id, g.scaled FROM embeddings e LEFT JOIN (
  SELECT vec_id, list(CASE WHEN hi = lo THEN 0.5 ELSE (v - lo) / (hi - lo) END ORDER BY i) AS scaled
  FROM x JOIN s USING (i) GROUP BY vec_id) g USING (vec_id)"""

STANDARD_SCALE_SQL = EMB_CTE + """,
s AS (SELECT i, avg(v) AS mu, stddev_samp(v) AS sd FROM x GROUP BY i)
SELECT e.vec_id, g.scaled FROM embeddings e LEFT JOIN (
  SELECT vec_id, list(CASE WHEN coalesce(sd, 0) = 0 THEN 0.0 ELSE (v - mu) / sd END ORDER BY i) AS scaled
  FROM x JOIN s USING (i) GROUP BY vec_id) g USING (vec_id)"""

ASSIGN_CENTROIDS_SQL = EMB_CTE + """,
c AS (SELECT label AS centre, i, avg(v) AS m FROM x WHERE label IS NOT NULL GROUP BY label, i),
d AS (SELECT x.vec_id, c.centre, sum((x.v - c.m) * (x.v - c.m)) AS d2 FROM x JOIN c USING (i) GROUP BY x.vec_id, c.centre)
SELECT e.vec_id, g.centre, g.distance FROM embeddings e LEFT JOIN (
  SELECT vec_id, CAST(arg_min(centre, (d2, centre)) AS INTEGER) AS centre, sqrt(min(d2)) AS distance FROM d GROUP BY vec_id) g
USING (vec_id)"""

ROC_AUC_SQL = """
WITH per AS (SELECT icon_count AS s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
             FROM app_impressions GROUP BY icon_count),
tot AS (SELECT sum(pos) AS tp, sum(neg) AS tn FROM per),
cum AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS cp, sum(neg) OVER (ORDER BY s DESC) AS cn FROM per),
auc AS (SELECT sum(neg * ((cp - pos) + pos * 0.5)) / ((SELECT tp FROM tot) * (SELECT tn FROM tot)) AS auc FROM cum)
SELECT s AS threshold, CASE WHEN tp > 0 THEN cp / tp END AS tpr, CASE WHEN tn > 0 THEN cn / tn END AS fpr,
       CASE WHEN tp > 0 AND tn > 0 THEN (SELECT auc FROM auc) END AS auc
FROM cum, tot"""
