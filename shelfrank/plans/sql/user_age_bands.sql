SELECT user_id_hashed, user_age,
       CAST(user_age < 25 AS TINYINT) AS user_is_young,
       CAST(user_age >= 25 AND user_age <= 45 AS TINYINT) AS user_is_adult,
       CAST(user_age > 45 AS TINYINT) AS user_is_senior
FROM (SELECT user_id_hashed, CAST(2025 - user_birth_year AS BIGINT) AS user_age FROM user_metadata)
