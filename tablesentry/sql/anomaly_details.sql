-- One row per finding of each distinct audit run, numbered in detection order.
WITH runs AS (SELECT DISTINCT * FROM dq_audit_log),
parsed AS (
    SELECT dataset, table_name, run_id, created_at::TIMESTAMPTZ AS created_at,
           from_json(anomaly_details, '[{"type":"VARCHAR","col":"VARCHAR","desc":"VARCHAR","severity":"VARCHAR"}]') AS f
    FROM runs
)
SELECT dataset, table_name, run_id, created_at, i::INTEGER AS position,
       f[i].type AS anomaly_type, f[i].col AS column_name, f[i].desc AS description, f[i].severity AS severity
FROM parsed, range(1, len(f) + 1) t(i)
