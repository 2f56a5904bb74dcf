SELECT 'product_raw' AS staging_table, COUNT(*) AS rows_written FROM product_raw
UNION ALL SELECT 'customer_raw', COUNT(*) FROM customer_raw
UNION ALL SELECT 'territory_raw', COUNT(*) FROM territory_raw
UNION ALL SELECT 'sales_raw', COUNT(*) FROM sales_raw
UNION ALL SELECT 'date_raw', COUNT(*) FROM date_raw
