WITH s AS (SELECT session_id, max(ts_hour) AS last_ts FROM train_sessions GROUP BY session_id),
h AS (
  SELECT CASE WHEN count(*) >= 10 THEN greatest(1, CAST(floor(0.05 * count(*)) AS BIGINT)) ELSE 0 END AS h
  FROM s
),
r AS (SELECT session_id, row_number() OVER (ORDER BY last_ts DESC, session_id DESC) AS rn FROM s)
SELECT t.session_id, t.content_id_hashed, t.clicked, t.ordered, t.added_to_cart, t.added_to_fav,
       CASE WHEN r.rn <= (SELECT h FROM h) THEN 'validation' ELSE 'train' END AS split
FROM train_sessions t JOIN r ON t.session_id = r.session_id
