WITH ctr AS (
  SELECT content_id_hashed,
         coalesce(sum(total_search_click), 0) / (CAST(coalesce(sum(total_search_impression), 0) AS DOUBLE) + 1e-6) AS content_ctr
  FROM content_search_log GROUP BY content_id_hashed
),
scored AS (
  SELECT t.*, coalesce(c.content_ctr, 0.0) AS score
  FROM train_sessions t LEFT JOIN ctr c ON t.content_id_hashed = c.content_id_hashed
),
long AS (
  SELECT 'clicked' AS label, session_id, score, CAST(clicked AS DOUBLE) AS y FROM scored
  UNION ALL SELECT 'ordered', session_id, score, CAST(ordered AS DOUBLE) FROM scored
  UNION ALL SELECT 'added_to_cart', session_id, score, CAST(added_to_cart AS DOUBLE) FROM scored
  UNION ALL SELECT 'added_to_fav', session_id, score, CAST(added_to_fav AS DOUBLE) FROM scored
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
labels AS (SELECT unnest(['clicked', 'ordered', 'added_to_cart', 'added_to_fav']) AS label)
SELECT l.label, coalesce(avg(p.ndcg), 0.0) AS ndcg, CAST(count(p.ndcg) AS BIGINT) AS sessions
FROM labels l LEFT JOIN per_ndcg p ON l.label = p.label
GROUP BY l.label
