WITH lv AS (
  SELECT code, code_name FROM (
    SELECT code, code_name, ROW_NUMBER() OVER (PARTITION BY code ORDER BY sort_no, code_name) AS rn
    FROM code_dict WHERE code_type = 'member_level') x WHERE rn = 1
)
SELECT m.user_id, m.user_name,
       LEFT(m.phone, 3) || '****' || RIGHT(m.phone, 4) AS phone_masked,
       CASE WHEN m.email IS NULL THEN NULL
            WHEN POSITION('@' IN m.email) > 0 THEN LEFT(m.email, 2) || '***@' || SPLIT_PART(m.email, '@', -1)
            ELSE LEFT(m.email, 2) || '***@' END AS email_masked,
       LEFT(m.id_no, 4) || '**********' || RIGHT(m.id_no, 4) AS id_masked,
       m.birth_date,
       CASE WHEN m.gender_code = '1' THEN 'male' WHEN m.gender_code = '2' THEN 'female' ELSE 'unknown' END AS gender_name,
       m.level_cd, COALESCE(lv.code_name, 'unknown') AS level_name, m.home_region, m.reg_time
FROM members m LEFT JOIN lv ON lv.code = m.level_cd
