-- Orders per UTC day of created_at from 2026-12-25 00:00 UTC on (as_of 2027-01-01, lookback 7).
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS dt, count(*)::BIGINT AS row_count
FROM shop_orders
WHERE created_at >= TIMESTAMPTZ '2026-12-25 00:00:00+00'
GROUP BY 1
ORDER BY 1
