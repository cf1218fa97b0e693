-- Per distinct audit run: findings and critical findings counted from the JSON details.
WITH runs AS (SELECT DISTINCT * FROM dq_audit_log),
parsed AS (
    SELECT dataset, table_name, run_id, created_at::TIMESTAMPTZ AS created_at,
           from_json(anomaly_details, '[{"severity":"VARCHAR"}]') AS f
    FROM runs
)
SELECT dataset, table_name, run_id, created_at,
       len(f)::BIGINT AS anomaly_count,
       len(list_filter(f, lambda x: x.severity = 'critical'))::BIGINT AS critical_count,
       len(f) > 0 AS has_anomalies
FROM parsed
