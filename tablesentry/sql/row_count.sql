-- Exact row count of each monitored table.
SELECT 'ecommerce' AS dataset, 'shop_orders' AS table_name, count(*)::BIGINT AS row_count FROM shop_orders
UNION ALL SELECT 'ecommerce', 'shop_customers', count(*)::BIGINT FROM shop_customers
UNION ALL SELECT 'ecommerce', 'shop_products', count(*)::BIGINT FROM shop_products
UNION ALL SELECT 'marketing', 'ad_campaigns', count(*)::BIGINT FROM ad_campaigns
