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
labels AS (SELECT unnest(['clicked', 'ordered', 'added_to_cart', 'added_to_fav']) AS label)
SELECT l.label, coalesce(avg(p.auc), 0.0) AS mean_auc, CAST(count(p.auc) AS BIGINT) AS sessions
FROM labels l LEFT JOIN per_auc p ON l.label = p.label
GROUP BY l.label
