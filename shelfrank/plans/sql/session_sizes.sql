SELECT 'train' AS split, session_id, CAST(count(*) AS BIGINT) AS candidates FROM train_sessions GROUP BY session_id
UNION ALL
SELECT 'test', session_id, count(*) FROM test_sessions GROUP BY session_id
