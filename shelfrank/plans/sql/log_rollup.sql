SELECT content_id_hashed,
       CAST(coalesce(sum(total_click), 0) AS BIGINT) AS total_click,
       CAST(coalesce(sum(total_cart), 0) AS BIGINT) AS total_cart,
       CAST(coalesce(sum(total_fav), 0) AS BIGINT) AS total_fav,
       CAST(coalesce(sum(total_order), 0) AS BIGINT) AS total_order
FROM content_sitewide_log
GROUP BY content_id_hashed
