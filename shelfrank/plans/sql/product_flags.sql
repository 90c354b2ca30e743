SELECT t.session_id, t.content_id_hashed,
       CAST(p.content_review_count > 0 AS TINYINT) AS has_reviews,
       CAST(p.content_rate_avg > 4.0 AS TINYINT) AS high_rating,
       CAST(m.merchant_count > 1 AS TINYINT) AS multi_merchant
FROM train_sessions t
LEFT JOIN content_metadata m ON t.content_id_hashed = m.content_id_hashed
LEFT JOIN content_prices p
  ON t.content_id_hashed = p.content_id_hashed
 AND CAST(t.ts_hour AS DATE) = CAST(p.update_date AS DATE)
