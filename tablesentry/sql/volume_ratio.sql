-- Whole orders table against its mean daily count since 2026-12-25 00:00 UTC (as_of 2027-01-01, lookback 7).
WITH daily AS (
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS n
    FROM shop_orders WHERE created_at >= TIMESTAMPTZ '2026-12-25 00:00:00+00' GROUP BY 1
)
SELECT 'ecommerce' AS dataset, 'shop_orders' AS table_name,
       (SELECT count(*) FROM shop_orders)::BIGINT AS current_rows,
       count(*)::BIGINT AS days,
       avg(n) AS mean_daily,
       CASE WHEN count(*) >= 3 AND avg(n) > 0 THEN (SELECT count(*) FROM shop_orders) / avg(n) END AS ratio
FROM daily
