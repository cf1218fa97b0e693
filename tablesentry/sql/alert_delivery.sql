-- Alerts of the two channels with the outcome of all their attempts: one success delivers an alert.
WITH alerts AS (
    SELECT dataset, table_name, run_id, created_at::TIMESTAMPTZ AS created_at, unnest(['slack', 'email']) AS channel
    FROM (SELECT DISTINCT * FROM dq_audit_log) WHERE anomaly_count > 0
),
outcomes AS (
    SELECT dataset, table_name, run_id, run_created_at AS created_at, channel, bool_or(delivered) AS delivered
    FROM alert_attempts GROUP BY ALL
)
SELECT channel, count(*) AS alerts, count(*) FILTER (delivered) AS delivered_alerts,
       count(*) FILTER (NOT delivered) AS failed_alerts, count(*) FILTER (delivered IS NULL) AS open_alerts,
       count(*) FILTER (delivered) / count(*) AS delivery_rate
FROM alerts LEFT JOIN outcomes USING (dataset, table_name, run_id, created_at, channel)
GROUP BY channel
