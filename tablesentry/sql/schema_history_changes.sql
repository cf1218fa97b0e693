-- Column names added or removed between consecutive distinct captures of each table.
WITH snaps AS (SELECT DISTINCT dataset, table_name, captured_at, column_name FROM schema_snapshots),
caps AS (
    SELECT dataset, table_name, captured_at,
           lag(captured_at) OVER (PARTITION BY dataset, table_name ORDER BY captured_at) AS prev_captured_at
    FROM (SELECT DISTINCT dataset, table_name, captured_at FROM snaps)
),
pairs AS (SELECT * FROM caps WHERE prev_captured_at IS NOT NULL)
SELECT p.dataset, p.table_name, p.captured_at, p.prev_captured_at, s.column_name, 'added' AS change
FROM pairs p JOIN snaps s ON s.dataset = p.dataset AND s.table_name = p.table_name AND s.captured_at = p.captured_at
WHERE NOT EXISTS (SELECT 1 FROM snaps o WHERE o.dataset = p.dataset AND o.table_name = p.table_name
                  AND o.captured_at = p.prev_captured_at AND o.column_name = s.column_name)
UNION ALL
SELECT p.dataset, p.table_name, p.captured_at, p.prev_captured_at, s.column_name, 'removed'
FROM pairs p JOIN snaps s ON s.dataset = p.dataset AND s.table_name = p.table_name AND s.captured_at = p.prev_captured_at
WHERE NOT EXISTS (SELECT 1 FROM snaps o WHERE o.dataset = p.dataset AND o.table_name = p.table_name
                  AND o.captured_at = p.captured_at AND o.column_name = s.column_name)
