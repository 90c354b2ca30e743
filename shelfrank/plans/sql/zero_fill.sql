WITH f AS (
  SELECT user_id_hashed, content_id_hashed,
         CAST(coalesce(sum(total_click), 0) AS BIGINT) AS clicks,
         CAST(coalesce(sum(total_order), 0) AS BIGINT) AS orders,
         CAST(coalesce(sum(total_cart), 0) AS BIGINT) AS carts,
         CAST(coalesce(sum(total_fav), 0) AS BIGINT) AS favs
  FROM user_content_sitewide_log GROUP BY 1, 2
)
SELECT t.session_id, t.user_id_hashed, t.content_id_hashed,
       coalesce(f.clicks, 0) AS user_content_total_click,
       coalesce(f.orders, 0) AS user_content_total_order,
       coalesce(f.carts, 0) AS user_content_total_cart,
       coalesce(f.favs, 0) AS user_content_total_fav,
       coalesce(CAST(f.orders AS DOUBLE) / (CAST(f.clicks AS DOUBLE) + 1e-6), 0.0) AS user_content_cvr,
       coalesce(CAST(f.carts AS DOUBLE) / (CAST(f.clicks AS DOUBLE) + 1e-6), 0.0) AS user_content_cart_ratio,
       coalesce(CAST(f.favs AS DOUBLE) / (CAST(f.clicks AS DOUBLE) + 1e-6), 0.0) AS user_content_fav_ratio,
       CAST(coalesce(f.clicks > 0, false) AS TINYINT) AS has_user_content_interaction
FROM test_sessions t
LEFT JOIN f ON t.user_id_hashed = f.user_id_hashed AND t.content_id_hashed = f.content_id_hashed
