-- Each column's statistics minus those of the table's previous profiled run; NaN counts as missing.
WITH s AS (
    SELECT DISTINCT dataset, table_name, run_id, column_name, profiled_at, cardinality,
           CASE WHEN NOT isnan(mean) THEN mean END AS mean, CASE WHEN NOT isnan(std) THEN std END AS std,
           CASE WHEN NOT isnan(null_rate) THEN null_rate END AS null_rate
    FROM column_profiles
),
runs AS (
    SELECT dataset, table_name, run_id,
           lag(run_id) OVER (PARTITION BY dataset, table_name ORDER BY max(profiled_at), run_id) AS prev_run_id
    FROM s GROUP BY dataset, table_name, run_id
)
SELECT s.dataset, s.table_name, s.run_id, s.column_name, r.prev_run_id, s.mean - p.mean AS mean_change,
       (s.mean - p.mean) / nullif(p.std, 0) AS mean_shift, s.cardinality - p.cardinality AS cardinality_change,
       s.null_rate - p.null_rate AS null_rate_change
FROM s
JOIN runs r USING (dataset, table_name, run_id)
JOIN s p ON p.dataset = s.dataset AND p.table_name = s.table_name AND p.run_id = r.prev_run_id
        AND p.column_name = s.column_name
