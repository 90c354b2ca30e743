WITH ctr AS (
  SELECT content_id_hashed,
         CAST(coalesce(sum(total_search_impression), 0) AS BIGINT) AS content_impr,
         CAST(coalesce(sum(total_search_click), 0) AS BIGINT) AS content_click
  FROM content_search_log GROUP BY content_id_hashed
)
SELECT t.session_id, t.user_id_hashed, t.content_id_hashed, t.search_term_normalized, t.ts_hour,
       c.content_impr, c.content_click,
       CAST(c.content_click AS DOUBLE) / (CAST(c.content_impr AS DOUBLE) + 1e-6) AS content_ctr
FROM test_sessions t LEFT JOIN ctr c ON t.content_id_hashed = c.content_id_hashed
