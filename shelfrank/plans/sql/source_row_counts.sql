SELECT 'train_sessions' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM train_sessions
UNION ALL SELECT 'test_sessions', count(*) FROM test_sessions
UNION ALL SELECT 'content_metadata', count(*) FROM content_metadata
UNION ALL SELECT 'content_prices', count(*) FROM content_prices
UNION ALL SELECT 'user_metadata', count(*) FROM user_metadata
UNION ALL SELECT 'content_search_log', count(*) FROM content_search_log
UNION ALL SELECT 'content_sitewide_log', count(*) FROM content_sitewide_log
UNION ALL SELECT 'content_term_log', count(*) FROM content_term_log
UNION ALL SELECT 'user_sitewide_log', count(*) FROM user_sitewide_log
UNION ALL SELECT 'user_search_log', count(*) FROM user_search_log
UNION ALL SELECT 'user_content_search_log', count(*) FROM user_content_search_log
UNION ALL SELECT 'user_content_sitewide_log', count(*) FROM user_content_sitewide_log
