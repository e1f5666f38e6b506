WITH runs(run_time, rule, mode, window_start, status, held_to) AS (VALUES
  (TIMESTAMP '2024-09-01', 'current', 'merge_into', NULL, 'PASS', TIMESTAMP '2024-09-01'),
  (TIMESTAMP '2024-09-01', 'feed', 'no_delete', NULL, 'PASS', TIMESTAMP '2024-09-01'),
  (TIMESTAMP '2024-09-01', 'month', 'truncate_partition', NULL, 'PASS', TIMESTAMP '2024-09-01'),
  (TIMESTAMP '2024-10-01', 'current', 'merge_into', TIMESTAMP '2024-08-31', 'PASS', TIMESTAMP '2024-10-01'),
  (TIMESTAMP '2024-10-01', 'feed', 'no_delete', TIMESTAMP '2024-09-01', 'PASS', TIMESTAMP '2024-10-01'),
  (TIMESTAMP '2024-10-01', 'month', 'truncate_partition', TIMESTAMP '2024-09-01', 'PASS', TIMESTAMP '2024-10-01'),
  (TIMESTAMP '2024-11-01', 'current', 'merge_into', TIMESTAMP '2024-09-30', 'PASS', TIMESTAMP '2024-11-01'),
  (TIMESTAMP '2024-11-01', 'feed', 'no_delete', TIMESTAMP '2024-10-01', 'FAIL', TIMESTAMP '2024-10-01'),
  (TIMESTAMP '2024-11-01', 'month', 'truncate_partition', TIMESTAMP '2024-10-01', 'SKIP', TIMESTAMP '2024-10-01'),
  (TIMESTAMP '2024-12-01', 'current', 'merge_into', TIMESTAMP '2024-10-31', 'PASS', TIMESTAMP '2024-12-01'),
  (TIMESTAMP '2024-12-01', 'feed', 'no_delete', TIMESTAMP '2024-10-01', 'PASS', TIMESTAMP '2024-12-01'),
  (TIMESTAMP '2024-12-01', 'month', 'truncate_partition', TIMESTAMP '2024-10-01', 'PASS', TIMESTAMP '2024-12-01'),
  (TIMESTAMP '2025-01-01', 'current', 'merge_into', TIMESTAMP '2024-11-30', 'PASS', TIMESTAMP '2025-01-01'),
  (TIMESTAMP '2025-01-01', 'feed', 'no_delete', TIMESTAMP '2024-12-01', 'PASS', TIMESTAMP '2025-01-01'),
  (TIMESTAMP '2025-01-01', 'month', 'truncate_partition', TIMESTAMP '2024-12-01', 'PASS', TIMESTAMP '2025-01-01'))
SELECT run_time, rule, mode, window_start, status,
       CASE WHEN status = 'PASS' THEN (
         SELECT count(*) FROM payments p
         WHERE p.update_time < run_time AND (window_start IS NULL OR p.update_time >= window_start)) END AS rows_in,
       (SELECT count(*) FROM payments p WHERE p.update_time < held_to) AS target_rows
FROM runs
