SELECT content_id_hashed, content_impr, content_click,
       CAST(content_click AS DOUBLE) / (CAST(content_impr AS DOUBLE) + 1e-6) AS content_ctr
FROM (
  SELECT content_id_hashed,
         CAST(coalesce(sum(total_search_impression), 0) AS BIGINT) AS content_impr,
         CAST(coalesce(sum(total_search_click), 0) AS BIGINT) AS content_click
  FROM content_search_log
  GROUP BY content_id_hashed
)
