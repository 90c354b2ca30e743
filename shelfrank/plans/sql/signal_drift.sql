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
),
shown AS (
  SELECT user_id_hashed, content_id_hashed, search_term_normalized, ts_hour, false AS is_test FROM train_sessions
  UNION ALL
  SELECT user_id_hashed, content_id_hashed, search_term_normalized, ts_hour, true FROM test_sessions
),
rated AS (
  SELECT t.is_test, content_ctr, content_cvr, term_content_ctr, user_cvr, user_search_ctr, user_content_ctr, user_content_cvr
  FROM shown t
  LEFT JOIN cctr ON t.content_id_hashed = cctr.content_id_hashed
  LEFT JOIN ccvr ON t.content_id_hashed = ccvr.content_id_hashed
  LEFT JOIN tcctr ON t.content_id_hashed = tcctr.content_id_hashed
                 AND t.search_term_normalized = tcctr.search_term_normalized
  LEFT JOIN ucvr ON t.user_id_hashed = ucvr.user_id_hashed
  LEFT JOIN usctr ON t.user_id_hashed = usctr.user_id_hashed
  LEFT JOIN ucctr ON t.user_id_hashed = ucctr.user_id_hashed AND t.content_id_hashed = ucctr.content_id_hashed
  LEFT JOIN funnel ON t.user_id_hashed = funnel.user_id_hashed AND t.content_id_hashed = funnel.content_id_hashed
),
priced AS (
  SELECT t.is_test, CAST(p.selling_price AS DOUBLE) AS selling_price, CAST(p.original_price AS DOUBLE) AS original_price, CAST(p.content_review_count AS DOUBLE) AS content_review_count, CAST(p.content_rate_avg AS DOUBLE) AS content_rate_avg
  FROM shown t
  LEFT JOIN content_prices p
    ON t.content_id_hashed = p.content_id_hashed AND CAST(t.ts_hour AS DATE) = CAST(p.update_date AS DATE)
),
long AS (
  SELECT signal, x, is_test FROM rated UNPIVOT INCLUDE NULLS (x FOR signal IN (COLUMNS(* EXCLUDE is_test)))
  UNION ALL
  SELECT signal, x, is_test FROM priced UNPIVOT INCLUDE NULLS (x FOR signal IN (COLUMNS(* EXCLUDE is_test)))
),
counted AS (
  SELECT signal, x, count(*) FILTER (NOT is_test) AS a, count(*) FILTER (is_test) AS b FROM long GROUP BY ALL
),
reached AS (
  SELECT signal, sum(a) OVER upto / sum(a) OVER whole - sum(b) OVER upto / sum(b) OVER whole AS gap
  FROM counted
  WHERE x IS NOT NULL
  WINDOW whole AS (PARTITION BY signal), upto AS (PARTITION BY signal ORDER BY x)
)
SELECT signal, CAST(sum(a) AS BIGINT) AS train_rows, CAST(sum(b) AS BIGINT) AS test_rows,
       coalesce(sum(a) FILTER (x IS NULL), 0) / sum(a) AS train_null_share,
       coalesce(sum(b) FILTER (x IS NULL), 0) / sum(b) AS test_null_share,
       any_value(ks) AS ks
FROM counted LEFT JOIN (SELECT signal, max(abs(gap)) AS ks FROM reached GROUP BY signal) USING (signal)
GROUP BY signal
