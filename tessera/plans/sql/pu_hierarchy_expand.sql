WITH RECURSIVE p AS (
  SELECT pu_id, parent_pu_id FROM (
    SELECT pu_id, parent_pu_id, ROW_NUMBER() OVER (PARTITION BY pu_id ORDER BY version_num DESC, pu_key DESC) AS rn
    FROM pu_versions) x WHERE rn = 1
), t(pu_id, parent_pu_id, level, root_pu_id, path) AS (
  SELECT pu_id, parent_pu_id, 1, pu_id, CAST(pu_id AS VARCHAR) FROM p WHERE parent_pu_id IS NULL
  UNION ALL
  SELECT p.pu_id, p.parent_pu_id, t.level + 1, t.root_pu_id, t.path || '/' || CAST(p.pu_id AS VARCHAR)
  FROM p JOIN t ON p.parent_pu_id = t.pu_id WHERE t.level < 10
)
SELECT pu_id, parent_pu_id, CAST(level AS INTEGER) AS level, root_pu_id, path FROM t
