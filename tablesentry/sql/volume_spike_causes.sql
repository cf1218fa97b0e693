-- Days above twice the mean of the preceding week, judged again with equal rows counted once.
WITH counts AS (
    SELECT a.dt, a.n AS stored, b.n AS singles
    FROM (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS dt, count(*) AS n FROM shop_orders GROUP BY 1) a
    JOIN (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS dt, count(*) AS n
          FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1) b ON a.dt = b.dt
    WHERE a.dt <= DATE '2026-12-31'
),
judged AS (
    SELECT dt, stored, singles, count(*) OVER w AS days, avg(stored) OVER w AS stored_mean, avg(singles) OVER w AS singles_mean
    FROM counts
    WINDOW w AS (ORDER BY dt RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT dt, stored AS day_rows, stored / stored_mean AS ratio, singles AS distinct_rows,
       singles / singles_mean AS distinct_ratio,
       CASE WHEN singles / singles_mean > 2 THEN 'growth' ELSE 'duplication' END AS cause
FROM judged WHERE days >= 3 AND stored / stored_mean > 2
