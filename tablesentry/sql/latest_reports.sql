-- Newest distinct audit run of every table (latest instant, then greatest run id) and the table's run count.
WITH runs AS (SELECT DISTINCT *, created_at::TIMESTAMPTZ AS ts FROM dq_audit_log),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, table_name ORDER BY ts DESC, run_id DESC,
                                 anomaly_count DESC, critical_count DESC) AS rn,
           count(*) OVER (PARTITION BY dataset, table_name) AS runs
    FROM runs
)
SELECT dataset, table_name, run_id, anomaly_count, critical_count, ts AS created_at, runs::BIGINT AS runs
FROM ranked WHERE rn = 1
