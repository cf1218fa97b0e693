-- The audit log without exact repeats.
SELECT DISTINCT run_id, dataset, table_name, anomaly_count, critical_count, anomaly_details, llm_explanation, created_at
FROM dq_audit_log
