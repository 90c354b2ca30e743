WITH terms AS (
  SELECT search_term_normalized t FROM term_search_log
  UNION SELECT search_term_normalized FROM user_term_log
  UNION SELECT search_term_normalized FROM train_sessions
), a AS (
  SELECT search_term_normalized t, coalesce(sum(total_search_impression), 0) i, coalesce(sum(total_search_click), 0) c
  FROM term_search_log GROUP BY 1
), b AS (
  SELECT search_term_normalized t, count(DISTINCT user_id_hashed) n FROM user_term_log GROUP BY 1
), s AS (
  SELECT search_term_normalized t, count(DISTINCT session_id) n,
         count(DISTINCT CASE WHEN clicked = 1 THEN session_id END) c,
         count(DISTINCT CASE WHEN ordered = 1 THEN session_id END) o,
         count(DISTINCT content_id_hashed) p
  FROM train_sessions GROUP BY 1
)
SELECT terms.t AS search_term_normalized,
       CAST(coalesce(a.i, 0) AS BIGINT) AS term_impr, CAST(coalesce(a.c, 0) AS BIGINT) AS term_click,
       coalesce(a.c, 0) / (coalesce(a.i, 0) + 0.000001) AS term_ctr,
       coalesce(b.n, 0) AS searchers, coalesce(s.n, 0) AS sessions, coalesce(s.c, 0) AS clicked_sessions,
       coalesce(s.o, 0) AS ordered_sessions, coalesce(s.p, 0) AS products_shown
FROM terms LEFT JOIN a ON a.t = terms.t LEFT JOIN b ON b.t = terms.t LEFT JOIN s ON s.t = terms.t
WHERE terms.t IS NOT NULL
