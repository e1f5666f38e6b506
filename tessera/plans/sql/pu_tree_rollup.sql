WITH RECURSIVE p AS (
  SELECT pu_id, parent_pu_id FROM (
    SELECT pu_id, parent_pu_id, ROW_NUMBER() OVER (PARTITION BY pu_id ORDER BY version_num DESC, pu_key DESC) AS rn
    FROM pu_versions) x WHERE rn = 1
), t(pu_id, anc, depth) AS (
  SELECT pu_id, pu_id, 1 FROM p
  WHERE parent_pu_id IS NULL OR parent_pu_id NOT IN (SELECT pu_id FROM p)
  UNION ALL
  SELECT p.pu_id, NULL, t.depth + 1 FROM p JOIN t ON p.parent_pu_id = t.pu_id
), up(pu_id, anc) AS (
  SELECT pu_id, pu_id FROM p
  UNION ALL
  SELECT up.pu_id, p.parent_pu_id FROM up JOIN p ON p.pu_id = up.anc WHERE p.parent_pu_id IN (SELECT pu_id FROM p)
), own AS (
  SELECT pu_id, SUM(COALESCE(rpt_value_usd, 0)) AS own_usd FROM contract_metrics WHERE del_flag = 'N' GROUP BY pu_id
), sub AS (
  SELECT up.anc AS pu_id, SUM(COALESCE(own.own_usd, 0)) AS subtree_usd FROM up LEFT JOIN own ON own.pu_id = up.pu_id
  GROUP BY up.anc
)
SELECT t.pu_id, CAST(COALESCE(own.own_usd, 0) AS DECIMAL(38,10)) AS own_usd,
       CAST(COALESCE(sub.subtree_usd, 0) AS DECIMAL(38,10)) AS subtree_usd, CAST(t.depth AS INTEGER) AS depth
FROM t LEFT JOIN own ON own.pu_id = t.pu_id LEFT JOIN sub ON sub.pu_id = t.pu_id
