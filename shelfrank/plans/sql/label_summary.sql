WITH long AS (
  SELECT 'clicked' AS label, session_id, clicked AS y FROM train_sessions
  UNION ALL SELECT 'ordered', session_id, ordered FROM train_sessions
  UNION ALL SELECT 'added_to_cart', session_id, added_to_cart FROM train_sessions
  UNION ALL SELECT 'added_to_fav', session_id, added_to_fav FROM train_sessions
),
per AS (
  SELECT label, session_id, count(*) AS n, count_if(y = 1) AS pos, count_if(y = 0) AS zero
  FROM long GROUP BY label, session_id
)
SELECT label,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(pos) AS BIGINT) AS positives,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count_if(pos > 0) AS BIGINT) AS sessions_with_positive,
       CAST(count_if(pos > 0 AND zero > 0) AS BIGINT) AS sessions_with_both
FROM per GROUP BY label
