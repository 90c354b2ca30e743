WITH ctr AS (
  SELECT content_id_hashed,
         coalesce(sum(total_search_click), 0) / (CAST(coalesce(sum(total_search_impression), 0) AS DOUBLE) + 1e-6) AS content_ctr
  FROM content_search_log GROUP BY content_id_hashed
),
s AS (SELECT session_id, max(ts_hour) AS last_ts FROM train_sessions GROUP BY session_id),
h AS (
  SELECT CASE WHEN count(*) >= 10 THEN greatest(1, CAST(floor(0.05 * count(*)) AS BIGINT)) ELSE 0 END AS h
  FROM s
),
val AS (
  SELECT session_id FROM (
    SELECT session_id, row_number() OVER (ORDER BY last_ts DESC, session_id DESC) AS rn FROM s)
  WHERE rn <= (SELECT h FROM h)
),
scored AS (
  SELECT t.*, coalesce(c.content_ctr, 0.0) AS score
  FROM train_sessions t
  JOIN val v ON t.session_id = v.session_id
  LEFT JOIN ctr c ON t.content_id_hashed = c.content_id_hashed
),
long AS (
  SELECT 'clicked' AS label, session_id, score, CAST(clicked AS DOUBLE) AS y FROM scored
  UNION ALL SELECT 'ordered', session_id, score, CAST(ordered AS DOUBLE) FROM scored
),
g AS (
  SELECT label, session_id, score, count(*) AS c, sum(y) AS s FROM long GROUP BY ALL
),
gr AS (
  SELECT *, coalesce(sum(c) OVER (PARTITION BY label, session_id ORDER BY score DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM g
),
positions AS (SELECT range AS r FROM range(1, 11)),
dcg AS (
  SELECT label, session_id, sum((s / c) / log2(r + 1)) AS dcg
  FROM gr JOIN positions ON r > before AND r <= before + c GROUP BY ALL
),
ideal AS (
  SELECT label, session_id, sum(y / log2(r + 1)) AS idcg FROM (
    SELECT label, session_id, y,
           row_number() OVER (PARTITION BY label, session_id ORDER BY y DESC) AS r FROM long)
  WHERE r <= 10 GROUP BY ALL
),
stats AS (SELECT label, session_id, count(*) AS n, sum(y) AS ysum FROM long GROUP BY ALL),
per_ndcg AS (
  SELECT st.label, st.session_id, d.dcg / i.idcg AS ndcg
  FROM stats st JOIN dcg d USING (label, session_id) JOIN ideal i USING (label, session_id)
  WHERE st.ysum <> 0 AND st.n > 1 AND i.idcg > 0
),
ranked AS (
  SELECT label, session_id, y,
         rank() OVER (PARTITION BY label, session_id ORDER BY score)
           + (count(*) OVER (PARTITION BY label, session_id, score) - 1) / 2.0 AS midrank
  FROM long
),
per_auc AS (
  SELECT label, session_id,
         (sum(CASE WHEN y > 0 THEN midrank ELSE 0 END) - count_if(y > 0) * (count_if(y > 0) + 1) / 2.0)
           / (count_if(y > 0) * (count(*) - count_if(y > 0))) AS auc
  FROM ranked GROUP BY ALL
  HAVING count_if(y > 0) > 0 AND count(*) - count_if(y > 0) > 0
),
labels AS (SELECT unnest(['clicked', 'ordered']) AS label),
n AS (SELECT l.label, coalesce(avg(p.ndcg), 0.0) AS ndcg_at_10, CAST(count(p.ndcg) AS BIGINT) AS ndcg_sessions
      FROM labels l LEFT JOIN per_ndcg p ON l.label = p.label GROUP BY l.label),
a AS (SELECT l.label, coalesce(avg(p.auc), 0.0) AS mean_auc, CAST(count(p.auc) AS BIGINT) AS auc_sessions
      FROM labels l LEFT JOIN per_auc p ON l.label = p.label GROUP BY l.label)
SELECT n.label, n.ndcg_at_10, n.ndcg_sessions, a.mean_auc, a.auc_sessions FROM n JOIN a USING (label)
