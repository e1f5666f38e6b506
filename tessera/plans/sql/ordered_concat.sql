SELECT user_id, string_agg(action_type, ',' ORDER BY action_type COLLATE "C") AS action_types,
       CAST(COUNT(*) AS BIGINT) AS type_count
FROM (SELECT DISTINCT user_id, action_type FROM user_actions
      WHERE action_time >= TIMESTAMP '2024-12-01' AND action_time < TIMESTAMP '2025-01-01') d
GROUP BY user_id
