SELECT session_id, content_id_hashed, content_freshness_days,
       CAST(content_freshness_days <= 30 AS TINYINT) AS is_new_product
FROM (
  SELECT t.session_id, t.content_id_hashed,
         CAST(CAST(t.ts_hour AS DATE) - CAST(m.content_creation_date AS DATE) AS INTEGER) AS content_freshness_days
  FROM test_sessions t LEFT JOIN content_metadata m ON t.content_id_hashed = m.content_id_hashed
)
