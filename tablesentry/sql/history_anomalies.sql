-- Missing shares and means far from the median of the column's values in the table's ten runs before.
WITH s AS (SELECT DISTINCT dataset, table_name, run_id, profiled_at, column_name, null_rate, mean FROM column_profiles),
runs AS (
    SELECT dataset, table_name, run_id,
           row_number() OVER (PARTITION BY dataset, table_name ORDER BY max(profiled_at), run_id) AS nth
    FROM s GROUP BY dataset, table_name, run_id
),
v AS (
    SELECT dataset, table_name, run_id, column_name, 'null_rate' AS statistic, null_rate AS value FROM s
    UNION ALL SELECT dataset, table_name, run_id, column_name, 'mean', mean FROM s
),
n AS (SELECT * FROM v JOIN runs USING (dataset, table_name, run_id) WHERE value IS NOT NULL AND NOT isnan(value)),
c AS (
    SELECT a.dataset, a.table_name, a.run_id, a.column_name, a.statistic, a.value,
           median(b.value) AS centre, list(b.value) AS history
    FROM n a JOIN n b ON a.dataset = b.dataset AND a.table_name = b.table_name AND a.column_name = b.column_name
         AND a.statistic = b.statistic AND b.nth BETWEEN a.nth - 10 AND a.nth - 1
    GROUP BY ALL HAVING count(*) >= 5
),
d AS (SELECT *, list_median(list_transform(history, lambda x: abs(x - centre))) AS spread FROM c)
SELECT dataset, table_name, run_id, column_name, statistic, value, centre, spread
FROM d
WHERE abs(value - centre) > 6 * spread
  AND abs(value - centre) > CASE statistic WHEN 'null_rate' THEN 0.05 ELSE 0.05 * abs(centre) END
