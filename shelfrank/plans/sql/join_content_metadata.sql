SELECT t.session_id, t.user_id_hashed, t.content_id_hashed, t.search_term_normalized, t.ts_hour,
       m.level1_category_name, m.level2_category_name, m.leaf_category_name,
       m.attribute_type_count, m.total_attribute_option_count, m.merchant_count,
       m.filterable_label_count, m.content_creation_date, m.cv_tags
FROM test_sessions t LEFT JOIN content_metadata m ON t.content_id_hashed = m.content_id_hashed
