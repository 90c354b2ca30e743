WITH pairs AS (
  SELECT DISTINCT user_id_hashed, content_id_hashed FROM (
    SELECT user_id_hashed, content_id_hashed FROM train_sessions
    UNION ALL SELECT user_id_hashed, content_id_hashed FROM test_sessions)
),
cctr AS (
  SELECT content_id_hashed,
         coalesce(sum(total_search_click), 0) / (CAST(coalesce(sum(total_search_impression), 0) AS DOUBLE) + 1e-6) AS content_ctr
  FROM content_search_log GROUP BY 1
),
ccvr AS (
  SELECT content_id_hashed,
         coalesce(sum(total_order), 0) / (CAST(coalesce(sum(total_click), 0) AS DOUBLE) + 1e-6) AS content_cvr
  FROM content_sitewide_log GROUP BY 1
),
tcctr AS (
  SELECT content_id_hashed, search_term_normalized,
         coalesce(sum(total_search_click), 0) / (CAST(coalesce(sum(total_search_impression), 0) AS DOUBLE) + 1e-6) AS term_content_ctr
  FROM content_term_log GROUP BY 1, 2
),
ucvr AS (
  SELECT user_id_hashed,
         coalesce(sum(total_order), 0) / (CAST(coalesce(sum(total_click), 0) AS DOUBLE) + 1e-6) AS user_cvr
  FROM user_sitewide_log GROUP BY 1
),
usctr AS (
  SELECT user_id_hashed,
         coalesce(sum(total_search_click), 0) / (CAST(coalesce(sum(total_search_impression), 0) AS DOUBLE) + 1e-6) AS user_search_ctr
  FROM user_search_log GROUP BY 1
),
ucctr AS (
  SELECT l.user_id_hashed, l.content_id_hashed,
         coalesce(sum(total_search_click), 0) / (CAST(coalesce(sum(total_search_impression), 0) AS DOUBLE) + 1e-6) AS user_content_ctr
  FROM user_content_search_log l
  JOIN pairs p ON p.user_id_hashed = l.user_id_hashed AND p.content_id_hashed = l.content_id_hashed
  GROUP BY 1, 2
),
funnel AS (
  SELECT user_id_hashed, content_id_hashed,
         coalesce(sum(total_order), 0) / (CAST(coalesce(sum(total_click), 0) AS DOUBLE) + 1e-6) AS user_content_cvr
  FROM user_content_sitewide_log GROUP BY 1, 2
)
SELECT t.session_id, t.user_id_hashed, t.content_id_hashed, t.search_term_normalized, t.ts_hour,
       cctr.content_ctr, ccvr.content_cvr, tcctr.term_content_ctr, ucvr.user_cvr,
       usctr.user_search_ctr, ucctr.user_content_ctr, funnel.user_content_cvr
FROM test_sessions t
LEFT JOIN cctr ON t.content_id_hashed = cctr.content_id_hashed
LEFT JOIN ccvr ON t.content_id_hashed = ccvr.content_id_hashed
LEFT JOIN tcctr ON t.content_id_hashed = tcctr.content_id_hashed
               AND t.search_term_normalized = tcctr.search_term_normalized
LEFT JOIN ucvr ON t.user_id_hashed = ucvr.user_id_hashed
LEFT JOIN usctr ON t.user_id_hashed = usctr.user_id_hashed
LEFT JOIN ucctr ON t.user_id_hashed = ucctr.user_id_hashed AND t.content_id_hashed = ucctr.content_id_hashed
LEFT JOIN funnel ON t.user_id_hashed = funnel.user_id_hashed AND t.content_id_hashed = funnel.content_id_hashed
