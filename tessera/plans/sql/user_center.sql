WITH r AS (
  SELECT code, code_name FROM (
    SELECT code, code_name, ROW_NUMBER() OVER (PARTITION BY code ORDER BY sort_no, code_name) AS rn
    FROM code_dict WHERE code_type = 'region') x WHERE rn = 1
)
SELECT m.user_id, m.user_name,
       LEFT(m.phone, 3) || '****' || RIGHT(m.phone, 4) AS phone_masked,
       CASE WHEN m.gender_code = '1' THEN 'male' WHEN m.gender_code = '2' THEN 'female' ELSE 'unknown' END AS gender_name,
       CAST(2025 - YEAR(m.birth_date)
            - CASE WHEN 101 < MONTH(m.birth_date) * 100 + DAY(m.birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age,
       CAST(DATE '2025-01-01' - CAST(m.reg_time AS DATE) AS INTEGER) AS tenure_days,
       h.code_name AS home_region_name, w.code_name AS work_region_name
FROM members m
LEFT JOIN r h ON h.code = m.home_region
LEFT JOIN r w ON w.code = m.work_region
