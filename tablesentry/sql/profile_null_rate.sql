-- Missing share of every orders column (NULL, or NaN in floating columns), rounded to 4 decimals.
SELECT 1 AS ordinal, 'order_id' AS column_name, printf('%.4f', count_if(order_id IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 2 AS ordinal, 'customer_id' AS column_name, printf('%.4f', count_if(customer_id IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 3 AS ordinal, 'email' AS column_name, printf('%.4f', count_if(email IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 4 AS ordinal, 'status' AS column_name, printf('%.4f', count_if(status IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 5 AS ordinal, 'amount' AS column_name, printf('%.4f', count_if(amount IS NULL OR isnan(amount)) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 6 AS ordinal, 'currency' AS column_name, printf('%.4f', count_if(currency IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 7 AS ordinal, 'discount' AS column_name, printf('%.4f', count_if(discount IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 8 AS ordinal, 'items_count' AS column_name, printf('%.4f', count_if(items_count IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 9 AS ordinal, 'is_gift' AS column_name, printf('%.4f', count_if(is_gift IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 10 AS ordinal, 'coupon_code' AS column_name, printf('%.4f', count_if(coupon_code IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 11 AS ordinal, 'shipping' AS column_name, printf('%.4f', count_if(shipping IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 12 AS ordinal, 'tags' AS column_name, printf('%.4f', count_if(tags IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 13 AS ordinal, 'notes' AS column_name, printf('%.4f', count_if(notes IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 14 AS ordinal, 'created_at' AS column_name, printf('%.4f', count_if(created_at IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
UNION ALL SELECT 15 AS ordinal, 'ingested_at' AS column_name, printf('%.4f', count_if(ingested_at IS NULL) / count(*))::DOUBLE AS null_rate FROM shop_orders
