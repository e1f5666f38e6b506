SELECT 'products.product_name' AS "column", 'length_overflow' AS risk,
       CAST(COUNT(*) FILTER (WHERE octet_length(encode(product_name)) > 50) AS BIGINT) AS rows FROM products
UNION ALL SELECT 'members.user_name', 'length_overflow', COUNT(*) FILTER (WHERE octet_length(encode(user_name)) > 12) FROM members
UNION ALL SELECT 'members.user_name', 'charset_semantics', COUNT(*) FILTER (WHERE regexp_matches(user_name, '[^\x00-\x7F]')) FROM members
UNION ALL SELECT 'members.phone', 'type_incompatible', COUNT(*) FILTER (WHERE phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]+')) FROM members
UNION ALL SELECT 'contract_metrics.rpt_value_usd', 'precision_loss', COUNT(*) FILTER (WHERE ROUND(rpt_value_usd, 2) <> rpt_value_usd) FROM contract_metrics
