SELECT user_id_hashed, content_id_hashed,
       user_content_total_click, user_content_total_order, user_content_total_cart, user_content_total_fav,
       CAST(user_content_total_order AS DOUBLE) / (CAST(user_content_total_click AS DOUBLE) + 1e-6) AS user_content_cvr,
       CAST(user_content_total_cart AS DOUBLE) / (CAST(user_content_total_click AS DOUBLE) + 1e-6) AS user_content_cart_ratio,
       CAST(user_content_total_fav AS DOUBLE) / (CAST(user_content_total_click AS DOUBLE) + 1e-6) AS user_content_fav_ratio,
       CAST(user_content_total_click > 0 AS TINYINT) AS has_user_content_interaction
FROM (
  SELECT user_id_hashed, content_id_hashed,
         CAST(coalesce(sum(total_click), 0) AS BIGINT) AS user_content_total_click,
         CAST(coalesce(sum(total_order), 0) AS BIGINT) AS user_content_total_order,
         CAST(coalesce(sum(total_cart), 0) AS BIGINT) AS user_content_total_cart,
         CAST(coalesce(sum(total_fav), 0) AS BIGINT) AS user_content_total_fav
  FROM user_content_sitewide_log
  GROUP BY user_id_hashed, content_id_hashed
)
