-- Distinct registry entries (a non-null date column wins), whether the table is stored and its date column exists.
WITH entries AS (SELECT dataset, table_name, min(date_col) AS date_col FROM monitored_tables GROUP BY 1, 2),
stored AS (
    SELECT * FROM (VALUES ('ecommerce', 'shop_orders'), ('ecommerce', 'shop_customers'),
                          ('ecommerce', 'shop_products'), ('marketing', 'ad_campaigns')) t(dataset, table_name)
)
SELECT e.dataset, e.table_name, e.date_col, s.table_name IS NOT NULL AS table_exists,
       coalesce(s.table_name IS NOT NULL AND e.date_col IS NOT NULL AND EXISTS (
           SELECT 1 FROM information_schema.columns c
           WHERE c.table_name = e.table_name AND c.column_name = e.date_col), false) AS date_col_usable
FROM entries e LEFT JOIN stored s ON s.dataset = e.dataset AND s.table_name = e.table_name
