SELECT 'product_raw' AS staging_table, CAST(productid AS VARCHAR) AS key_value, COUNT(*) AS occurrences
FROM product_raw GROUP BY 1, 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'customer_raw', CAST(CAST(customerid AS INTEGER) AS VARCHAR), COUNT(*)
FROM customer_raw GROUP BY 1, 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'territory_raw', CAST(territoryid AS VARCHAR), COUNT(*)
FROM territory_raw GROUP BY 1, 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'sales_raw', CAST(salesorderdetailid AS VARCHAR), COUNT(*)
FROM sales_raw GROUP BY 1, 2 HAVING COUNT(*) > 1
UNION ALL
SELECT 'date_raw', strftime(full_date, '%Y-%m-%d'), COUNT(*)
FROM date_raw GROUP BY 1, 2 HAVING COUNT(*) > 1
