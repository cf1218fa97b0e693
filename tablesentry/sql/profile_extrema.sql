-- Least and greatest value of every numeric orders column, rounded; NULL for other columns.
SELECT 1 AS ordinal, 'order_id' AS column_name, printf('%.4f', min(order_id::DOUBLE))::DOUBLE AS min_val, printf('%.4f', max(order_id::DOUBLE))::DOUBLE AS max_val FROM shop_orders
UNION ALL SELECT 2 AS ordinal, 'customer_id' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 3 AS ordinal, 'email' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 4 AS ordinal, 'status' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 5 AS ordinal, 'amount' AS column_name, printf('%.4f', min(CASE WHEN NOT isnan(amount) THEN amount::DOUBLE END))::DOUBLE AS min_val, printf('%.4f', max(CASE WHEN NOT isnan(amount) THEN amount::DOUBLE END))::DOUBLE AS max_val FROM shop_orders
UNION ALL SELECT 6 AS ordinal, 'currency' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 7 AS ordinal, 'discount' AS column_name, printf('%.4f', min(discount::DOUBLE))::DOUBLE AS min_val, printf('%.4f', max(discount::DOUBLE))::DOUBLE AS max_val FROM shop_orders
UNION ALL SELECT 8 AS ordinal, 'items_count' AS column_name, printf('%.4f', min(items_count::DOUBLE))::DOUBLE AS min_val, printf('%.4f', max(items_count::DOUBLE))::DOUBLE AS max_val FROM shop_orders
UNION ALL SELECT 9 AS ordinal, 'is_gift' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 10 AS ordinal, 'coupon_code' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 11 AS ordinal, 'shipping' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 12 AS ordinal, 'tags' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 13 AS ordinal, 'notes' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 14 AS ordinal, 'created_at' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
UNION ALL SELECT 15 AS ordinal, 'ingested_at' AS column_name, NULL::DOUBLE AS min_val, NULL::DOUBLE AS max_val
