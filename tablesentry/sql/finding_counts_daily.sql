-- Findings and distinct runs per table, UTC day of the run, finding type and severity.
WITH runs AS (SELECT DISTINCT * FROM dq_audit_log),
parsed AS (
    SELECT *, CAST(created_at::TIMESTAMPTZ AT TIME ZONE 'UTC' AS DATE) AS dt,
           from_json(anomaly_details, '[{"type":"VARCHAR","severity":"VARCHAR"}]') AS f
    FROM runs
),
flat AS (
    SELECT dataset, table_name, dt, f[i].type AS anomaly_type, f[i].severity AS severity,
           run_id, anomaly_count, critical_count, anomaly_details, llm_explanation, created_at
    FROM parsed, range(1, len(f) + 1) t(i)
)
SELECT dataset, table_name, dt, anomaly_type, severity, count(*)::BIGINT AS findings,
       count(DISTINCT (run_id, anomaly_count, critical_count, anomaly_details, llm_explanation, created_at))::BIGINT AS runs
FROM flat
GROUP BY ALL
