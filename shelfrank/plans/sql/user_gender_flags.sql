SELECT user_id_hashed,
       CAST(user_gender = 'female' AS TINYINT) AS user_is_female,
       CAST(user_gender = 'male' AS TINYINT) AS user_is_male
FROM user_metadata
