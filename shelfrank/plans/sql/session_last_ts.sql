SELECT session_id, max(ts_hour) AS last_ts FROM train_sessions GROUP BY session_id
