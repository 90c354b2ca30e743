WITH ctr AS (
  SELECT content_id_hashed,
         coalesce(sum(total_search_click), 0) / (CAST(coalesce(sum(total_search_impression), 0) AS DOUBLE) + 1e-6) AS content_ctr
  FROM content_search_log GROUP BY content_id_hashed
),
cvr AS (
  SELECT content_id_hashed,
         coalesce(sum(total_order), 0) / (CAST(coalesce(sum(total_click), 0) AS DOUBLE) + 1e-6) AS content_cvr
  FROM content_sitewide_log GROUP BY content_id_hashed
),
funnel AS (
  SELECT user_id_hashed, content_id_hashed,
         coalesce(sum(total_cart), 0) / (CAST(coalesce(sum(total_click), 0) AS DOUBLE) + 1e-6) AS cart_ratio,
         coalesce(sum(total_fav), 0) / (CAST(coalesce(sum(total_click), 0) AS DOUBLE) + 1e-6) AS fav_ratio
  FROM user_content_sitewide_log GROUP BY user_id_hashed, content_id_hashed
),
blended AS (
  SELECT t.session_id, t.content_id_hashed,
         0.25::DOUBLE * coalesce(ctr.content_ctr, 0.0) + 0.45::DOUBLE * coalesce(cvr.content_cvr, 0.0)
           + 0.2::DOUBLE * coalesce(f.cart_ratio, 0.0) + 0.1::DOUBLE * coalesce(f.fav_ratio, 0.0) AS final_score
  FROM test_sessions t
  LEFT JOIN ctr ON t.content_id_hashed = ctr.content_id_hashed
  LEFT JOIN cvr ON t.content_id_hashed = cvr.content_id_hashed
  LEFT JOIN funnel f ON t.user_id_hashed = f.user_id_hashed AND t.content_id_hashed = f.content_id_hashed
)
SELECT session_id, content_id_hashed, final_score FROM blended
