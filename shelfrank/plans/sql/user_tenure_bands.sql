SELECT user_id_hashed,
       CAST(user_tenure_in_days < 180 AS TINYINT) AS user_new,
       CAST(user_tenure_in_days >= 180 AND user_tenure_in_days < 720 AS TINYINT) AS user_mid,
       CAST(user_tenure_in_days >= 720 AS TINYINT) AS user_old
FROM user_metadata
