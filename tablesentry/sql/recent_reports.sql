-- The 10 newest stored audit rows of ecommerce.shop_orders, ranked from 1.
SELECT row_number() OVER (ORDER BY created_at::TIMESTAMPTZ DESC, run_id DESC, anomaly_count DESC,
                                   critical_count DESC, llm_explanation)::INTEGER AS rank,
       run_id, anomaly_count, critical_count, llm_explanation, created_at::TIMESTAMPTZ AS created_at
FROM dq_audit_log
WHERE dataset = 'ecommerce' AND table_name = 'shop_orders'
ORDER BY rank
LIMIT 10
