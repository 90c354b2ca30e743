WITH ctr AS (
  SELECT content_id_hashed,
         coalesce(sum(total_search_click), 0) / (CAST(coalesce(sum(total_search_impression), 0) AS DOUBLE) + 1e-6) AS content_ctr
  FROM content_search_log GROUP BY content_id_hashed
),
long AS (
  SELECT t.search_term_normalized AS term, t.session_id, coalesce(c.content_ctr, 0.0) AS score,
         CAST(t.clicked AS DOUBLE) AS y
  FROM train_sessions t LEFT JOIN ctr c ON t.content_id_hashed = c.content_id_hashed
),
g AS (SELECT term, session_id, score, count(*) AS c, sum(y) AS s FROM long GROUP BY ALL),
gr AS (
  SELECT *, coalesce(sum(c) OVER (PARTITION BY term, session_id ORDER BY score DESC
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM g
),
positions AS (SELECT range AS r FROM range(1, 11)),
dcg AS (
  SELECT term, session_id, sum((s / c) / log2(r + 1)) AS dcg
  FROM gr JOIN positions ON r > before AND r <= before + c GROUP BY ALL
),
ideal AS (
  SELECT term, session_id, sum(y / log2(r + 1)) AS idcg FROM (
    SELECT term, session_id, y,
           row_number() OVER (PARTITION BY term, session_id ORDER BY y DESC) AS r FROM long)
  WHERE r <= 10 GROUP BY ALL
),
stats AS (SELECT term, session_id, count(*) AS n, sum(y) AS ysum FROM long GROUP BY ALL),
per AS (
  SELECT st.term, d.dcg / i.idcg AS ndcg
  FROM stats st
  JOIN dcg d ON st.term IS NOT DISTINCT FROM d.term AND st.session_id = d.session_id
  JOIN ideal i ON st.term IS NOT DISTINCT FROM i.term AND st.session_id = i.session_id
  WHERE st.ysum <> 0 AND st.n > 1 AND i.idcg > 0
),
agg AS (SELECT term, avg(ndcg) AS ndcg, count(ndcg) AS sessions FROM per GROUP BY term),
terms AS (SELECT DISTINCT search_term_normalized AS term FROM train_sessions)
SELECT t.term AS search_term_normalized, coalesce(a.ndcg, 0.0) AS ndcg,
       CAST(coalesce(a.sessions, 0) AS BIGINT) AS sessions
FROM terms t LEFT JOIN agg a ON t.term IS NOT DISTINCT FROM a.term
