SELECT COALESCE(pr.categoryname, 'UNKNOWN') AS categoryname,
       COALESCE(pr.subcategoryname, 'UNKNOWN') AS subcategoryname,
       COUNT(*) AS lines, CAST(SUM(f.orderqty) AS BIGINT) AS total_orderqty, SUM(f.linetotal) AS total_linetotal
FROM factsales f
JOIN dimproduct dp ON f.productkey = dp.productkey
LEFT JOIN product_raw pr ON dp.productid = pr.productid
GROUP BY ROLLUP (1, 2)
