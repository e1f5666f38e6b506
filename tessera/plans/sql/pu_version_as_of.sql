WITH d AS (SELECT * FROM (VALUES (DATE '2023-06-30'), (DATE '2024-06-30'), (DATE '2025-01-01')) t(as_of)),
c AS (
  SELECT d.as_of, v.*,
         ROW_NUMBER() OVER (PARTITION BY d.as_of, v.pu_id ORDER BY v.scd_active_begin_date DESC, v.pu_key DESC) AS rn,
         COUNT(*) OVER (PARTITION BY d.as_of, v.pu_id) AS n
  FROM pu_versions v JOIN d ON v.scd_active_begin_date <= d.as_of AND v.scd_active_end_date >= d.as_of
  WHERE v.del_flag = 'N'
)
SELECT as_of, pu_id, pu_key, pu_name, region_code, version_num, CAST(n AS BIGINT) AS candidates FROM c WHERE rn = 1
