SELECT t.session_id, t.user_id_hashed, t.content_id_hashed, t.search_term_normalized, t.ts_hour,
       CAST(t.ts_hour AS DATE) AS ts_date, p.update_date,
       p.original_price, p.selling_price, p.discounted_price, p.content_review_count,
       p.content_review_wth_media_count, p.content_rate_count, p.content_rate_avg
FROM test_sessions t
LEFT JOIN content_prices p
  ON t.content_id_hashed = p.content_id_hashed
 AND CAST(t.ts_hour AS DATE) = CAST(p.update_date AS DATE)
