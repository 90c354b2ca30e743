SELECT DISTINCT user_id_hashed, content_id_hashed FROM (
  SELECT user_id_hashed, content_id_hashed FROM train_sessions
  UNION ALL
  SELECT user_id_hashed, content_id_hashed FROM test_sessions)
