WITH s AS (SELECT session_id, max(ts_hour) AS last_ts FROM train_sessions GROUP BY session_id),
h AS (
  SELECT CASE WHEN count(*) >= 10 THEN greatest(1, CAST(floor(0.05 * count(*)) AS BIGINT)) ELSE 0 END AS h
  FROM s
),
r AS (SELECT session_id, row_number() OVER (ORDER BY last_ts DESC, session_id DESC) AS rn FROM s),
train AS (
  SELECT t.* FROM train_sessions t JOIN r ON t.session_id = r.session_id
  WHERE r.rn > (SELECT h FROM h)
),
c AS (
  SELECT session_id, content_id_hashed, CAST(max(clicked) AS DOUBLE) AS y
  FROM train GROUP BY session_id, content_id_hashed
),
rk AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY content_id_hashed) AS r FROM c),
ideal AS (
  SELECT session_id, sum((pow(2, y) - 1) / log2(ir + 1)) AS idcg FROM (
    SELECT session_id, y, row_number() OVER (PARTITION BY session_id ORDER BY y DESC) AS ir FROM c)
  WHERE ir <= 30 GROUP BY session_id
),
pairs AS (
  SELECT a.session_id,
         CASE WHEN a.y > b.y THEN a.content_id_hashed ELSE b.content_id_hashed END AS i,
         CASE WHEN a.y > b.y THEN b.content_id_hashed ELSE a.content_id_hashed END AS j,
         greatest(a.y, b.y) AS yi, least(a.y, b.y) AS yj,
         CASE WHEN a.y > b.y THEN a.r ELSE b.r END AS ri,
         CASE WHEN a.y > b.y THEN b.r ELSE a.r END AS rj
  FROM rk a JOIN rk b
    ON a.session_id = b.session_id AND a.r < b.r AND a.r <= 30 AND a.y <> b.y
),
d AS (
  SELECT p.session_id, p.i, p.j,
         abs((pow(2, yi) - pow(2, yj)) * (1 / log2(1 + ri) - 1 / log2(1 + rj))) / ideal.idcg AS d
  FROM pairs p JOIN ideal ON p.session_id = ideal.session_id
),
contrib AS (
  SELECT session_id, i AS content_id_hashed, 0.5 * d AS g, 0.25 * d AS h FROM d
  UNION ALL
  SELECT session_id, j, -0.5 * d, 0.25 * d FROM d
)
SELECT c.session_id, c.content_id_hashed,
       CAST(coalesce(sum(contrib.g), 0.0) AS DOUBLE) AS g,
       CAST(coalesce(sum(contrib.h), 0.0) AS DOUBLE) AS h
FROM c LEFT JOIN contrib
  ON c.session_id = contrib.session_id AND c.content_id_hashed = contrib.content_id_hashed
GROUP BY c.session_id, c.content_id_hashed
