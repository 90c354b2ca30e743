WITH ctr AS (
  SELECT content_id_hashed,
         coalesce(sum(total_search_click), 0) / (CAST(coalesce(sum(total_search_impression), 0) AS DOUBLE) + 1e-6) AS content_ctr
  FROM content_search_log GROUP BY content_id_hashed
)
SELECT t.session_id,
       string_agg(t.content_id_hashed, ' ' ORDER BY coalesce(c.content_ctr, 0.0) DESC, t.content_id_hashed) AS prediction
FROM test_sessions t LEFT JOIN ctr c ON t.content_id_hashed = c.content_id_hashed
GROUP BY t.session_id
