WITH rows AS (
  SELECT s.split, s.session_id, s.content_id_hashed,
         CAST(p.selling_price AS DOUBLE) AS selling_price,
         CAST(p.original_price AS DOUBLE) AS original_price,
         CAST(p.content_review_count AS DOUBLE) AS content_review_count,
         CAST(p.content_rate_avg AS DOUBLE) AS content_rate_avg
  FROM (SELECT 'train' AS split, session_id, content_id_hashed, ts_hour FROM train_sessions
        UNION ALL SELECT 'test', session_id, content_id_hashed, ts_hour FROM test_sessions) s
  LEFT JOIN content_prices p
    ON s.content_id_hashed = p.content_id_hashed
   AND CAST(s.ts_hour AS DATE) = CAST(p.update_date AS DATE)
),
med AS (
  SELECT quantile_cont(selling_price, 0.5) AS sp, quantile_cont(original_price, 0.5) AS op,
         quantile_cont(content_review_count, 0.5) AS rc, quantile_cont(content_rate_avg, 0.5) AS ra
  FROM rows WHERE split = 'train'
)
SELECT split, session_id, content_id_hashed,
       coalesce(selling_price, med.sp) AS selling_price,
       coalesce(original_price, med.op) AS original_price,
       coalesce(content_review_count, med.rc) AS content_review_count,
       coalesce(content_rate_avg, med.ra) AS content_rate_avg
FROM rows, med
