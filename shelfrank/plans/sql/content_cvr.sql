SELECT content_id_hashed, content_total_click, content_total_order,
       CAST(content_total_order AS DOUBLE) / (CAST(content_total_click AS DOUBLE) + 1e-6) AS content_cvr
FROM (
  SELECT content_id_hashed,
         CAST(coalesce(sum(total_click), 0) AS BIGINT) AS content_total_click,
         CAST(coalesce(sum(total_order), 0) AS BIGINT) AS content_total_order
  FROM content_sitewide_log
  GROUP BY content_id_hashed
)
