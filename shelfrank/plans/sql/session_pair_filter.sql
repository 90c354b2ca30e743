SELECT l.user_id_hashed, l.content_id_hashed, l.ts_hour, l.total_search_impression, l.total_search_click
FROM user_content_search_log l
WHERE EXISTS (
  SELECT 1 FROM (
    SELECT user_id_hashed, content_id_hashed FROM train_sessions
    UNION ALL SELECT user_id_hashed, content_id_hashed FROM test_sessions) p
  WHERE p.user_id_hashed = l.user_id_hashed AND p.content_id_hashed = l.content_id_hashed)
