WITH u AS (
  SELECT user_id_hashed, user_birth_year, user_tenure_in_days, user_gender,
         CAST(2025 - user_birth_year AS BIGINT) AS user_age
  FROM user_metadata
)
SELECT t.session_id, t.user_id_hashed, t.content_id_hashed, t.search_term_normalized, t.ts_hour,
       u.user_birth_year, u.user_tenure_in_days, u.user_gender, u.user_age,
       CAST(u.user_age < 25 AS TINYINT) AS user_is_young,
       CAST(u.user_age >= 25 AND u.user_age <= 45 AS TINYINT) AS user_is_adult,
       CAST(u.user_age > 45 AS TINYINT) AS user_is_senior,
       CAST(u.user_tenure_in_days < 180 AS TINYINT) AS user_new,
       CAST(u.user_tenure_in_days >= 180 AND u.user_tenure_in_days < 720 AS TINYINT) AS user_mid,
       CAST(u.user_tenure_in_days >= 720 AS TINYINT) AS user_old,
       CAST(u.user_gender = 'female' AS TINYINT) AS user_is_female,
       CAST(u.user_gender = 'male' AS TINYINT) AS user_is_male
FROM test_sessions t LEFT JOIN u ON t.user_id_hashed = u.user_id_hashed
