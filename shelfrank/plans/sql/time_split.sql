WITH s AS (SELECT session_id, max(ts_hour) AS last_ts FROM train_sessions GROUP BY session_id),
h AS (
  SELECT CASE WHEN count(*) >= 10 THEN greatest(1, CAST(floor(0.05 * count(*)) AS BIGINT)) ELSE 0 END AS h
  FROM s
),
r AS (SELECT session_id, last_ts, row_number() OVER (ORDER BY last_ts DESC, session_id DESC) AS rn FROM s)
SELECT session_id, last_ts, rn <= (SELECT h FROM h) AS is_validation FROM r
