SELECT action_id, user_id, action_type, action_time, ingest_time, product_id, amount, session_id, props
FROM user_actions WHERE action_time >= TIMESTAMP '2024-12-01' AND action_time < TIMESTAMP '2024-12-15'
