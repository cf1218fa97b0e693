-- Days of the orders table through 2026-12-31 whose count left 0.70..2.0 times the mean of the
-- non-empty days among the 7 before (judged with at least 3 such days); empty days count 0.
WITH counts AS (
    SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS n
    FROM shop_orders WHERE created_at IS NOT NULL GROUP BY 1
),
bounded AS (SELECT * FROM counts WHERE dt <= DATE '2026-12-31'),
calendar AS (
    SELECT CAST(d AS DATE) AS dt
    FROM generate_series((SELECT min(dt) FROM bounded)::TIMESTAMP, TIMESTAMP '2026-12-31', INTERVAL 1 DAY) t(d)
),
filled AS (
    SELECT c.dt, coalesce(b.n, 0)::BIGINT AS day_rows FROM calendar c LEFT JOIN bounded b USING (dt)
),
judged AS (
    SELECT dt, day_rows,
           count(CASE WHEN day_rows > 0 THEN day_rows END) OVER w AS baseline_days,
           avg(CASE WHEN day_rows > 0 THEN day_rows END) OVER w AS baseline_mean
    FROM filled
    WINDOW w AS (ORDER BY dt RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT dt, day_rows, baseline_days::INTEGER AS baseline_days, baseline_mean, day_rows / baseline_mean AS ratio,
       CASE WHEN day_rows / baseline_mean < 0.7 THEN 'critical' ELSE 'high' END AS severity,
       CASE WHEN day_rows / baseline_mean < 0.7 THEN 0.7 ELSE 2.0 END AS threshold
FROM judged
WHERE baseline_days >= 3 AND baseline_mean > 0
  AND (day_rows / baseline_mean < 0.7 OR day_rows / baseline_mean > 2.0)
