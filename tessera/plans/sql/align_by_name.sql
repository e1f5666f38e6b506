SELECT user_id, user_name, level_cd, CAST(NULL AS DATE) AS vip_since, update_time FROM members
