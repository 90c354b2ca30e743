SELECT session_id, content_id_hashed, ts_hour,
       CAST(hour(ts_hour) AS INTEGER) AS hour_of_day,
       CAST(isodow(ts_hour) AS INTEGER) AS day_of_week,
       CAST(ts_hour AS DATE) AS ts_date
FROM test_sessions
