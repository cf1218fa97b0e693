-- Findings of the same type and column in consecutive runs of a table, joined into incidents.
WITH parsed AS (
    SELECT dataset, table_name, run_id, created_at::TIMESTAMPTZ AS created_at,
           from_json(anomaly_details, '[{"type":"VARCHAR","col":"VARCHAR","desc":"VARCHAR","severity":"VARCHAR"}]') AS f
    FROM dq_audit_log
),
runs AS (
    SELECT *, row_number() OVER w AS nth, lead(created_at) OVER w AS next_at
    FROM (SELECT DISTINCT dataset, table_name, run_id, created_at FROM parsed)
    WINDOW w AS (PARTITION BY dataset, table_name ORDER BY created_at, run_id)
),
found AS (
    SELECT dataset, table_name, run_id, created_at, x.type AS anomaly_type, x.col AS column_name,
           bool_or(x.severity = 'critical') AS critical
    FROM (SELECT dataset, table_name, run_id, created_at, unnest(f) AS x FROM parsed)
    GROUP BY ALL
),
series AS (
    SELECT *, nth - row_number() OVER (
        PARTITION BY dataset, table_name, anomaly_type, column_name ORDER BY nth) AS s
    FROM found JOIN runs USING (dataset, table_name, run_id, created_at)
)
SELECT dataset, table_name, anomaly_type, column_name, arg_min(run_id, nth) AS first_run_id,
       min(created_at) AS opened_at, max(created_at) AS last_seen_at, count(*) AS runs, bool_or(critical) AS critical,
       arg_max_null(next_at, nth) AS resolved_at
FROM series
GROUP BY dataset, table_name, anomaly_type, column_name, s
