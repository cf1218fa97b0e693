-- Exact linear-interpolated quartiles of every numeric orders column, rounded; NULL for other columns.
SELECT 1 AS ordinal, 'order_id' AS column_name, printf('%.4f', quantile_cont(order_id::DOUBLE, 0.25))::DOUBLE AS p25, printf('%.4f', quantile_cont(order_id::DOUBLE, 0.75))::DOUBLE AS p75 FROM shop_orders
UNION ALL SELECT 2 AS ordinal, 'customer_id' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 3 AS ordinal, 'email' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 4 AS ordinal, 'status' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 5 AS ordinal, 'amount' AS column_name, printf('%.4f', quantile_cont(CASE WHEN NOT isnan(amount) THEN amount::DOUBLE END, 0.25))::DOUBLE AS p25, printf('%.4f', quantile_cont(CASE WHEN NOT isnan(amount) THEN amount::DOUBLE END, 0.75))::DOUBLE AS p75 FROM shop_orders
UNION ALL SELECT 6 AS ordinal, 'currency' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 7 AS ordinal, 'discount' AS column_name, printf('%.4f', quantile_cont(discount::DOUBLE, 0.25))::DOUBLE AS p25, printf('%.4f', quantile_cont(discount::DOUBLE, 0.75))::DOUBLE AS p75 FROM shop_orders
UNION ALL SELECT 8 AS ordinal, 'items_count' AS column_name, printf('%.4f', quantile_cont(items_count::DOUBLE, 0.25))::DOUBLE AS p25, printf('%.4f', quantile_cont(items_count::DOUBLE, 0.75))::DOUBLE AS p75 FROM shop_orders
UNION ALL SELECT 9 AS ordinal, 'is_gift' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 10 AS ordinal, 'coupon_code' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 11 AS ordinal, 'shipping' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 12 AS ordinal, 'tags' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 13 AS ordinal, 'notes' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 14 AS ordinal, 'created_at' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
UNION ALL SELECT 15 AS ordinal, 'ingested_at' AS column_name, NULL::DOUBLE AS p25, NULL::DOUBLE AS p75
