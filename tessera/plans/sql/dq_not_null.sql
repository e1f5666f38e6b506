WITH cells AS (
  SELECT user_id, c.column_name, c.pos, c.is_null FROM members,
  LATERAL (VALUES ('user_id', 1, user_id IS NULL), ('user_name', 2, user_name IS NULL), ('phone', 3, phone IS NULL),
                  ('email', 4, email IS NULL), ('id_no', 5, id_no IS NULL), ('birth_date', 6, birth_date IS NULL),
                  ('gender_code', 7, gender_code IS NULL), ('level_cd', 8, level_cd IS NULL),
                  ('home_region', 9, home_region IS NULL), ('work_region', 10, work_region IS NULL),
                  ('reg_time', 11, reg_time IS NULL), ('update_time', 12, update_time IS NULL)) c(column_name, pos, is_null)
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name, is_null ORDER BY user_id) AS rn FROM cells
), total AS (SELECT COUNT(*) AS n FROM members)
SELECT column_name, CAST(SUM(CASE WHEN is_null THEN 1 ELSE 0 END) AS BIGINT) AS null_rows,
       CAST(CASE WHEN MAX(total.n) = 0 THEN NULL
                 ELSE ROUND(CAST(SUM(CASE WHEN is_null THEN 1 ELSE 0 END) AS DECIMAL(20,0)) / MAX(total.n), 4) END
            AS DECIMAL(10,4)) AS null_rate,
       COALESCE(string_agg(CASE WHEN is_null AND rn <= 3 THEN CAST(user_id AS VARCHAR) END, ',' ORDER BY user_id), '') AS samples
FROM ranked, total GROUP BY column_name
