WITH p AS (SELECT CASE WHEN t.productid IS NULL THEN 'inserted'
                  WHEN s.productid IS NULL THEN 'retained'
                  WHEN t.productname IS NOT DISTINCT FROM s.productname
                   AND t.productnumber IS NOT DISTINCT FROM s.productnumber
                   AND t.listprice IS NOT DISTINCT FROM s.listprice THEN 'unchanged'
                  ELSE 'changed' END AS change
      FROM prior_dim_product t FULL OUTER JOIN product_raw s ON t.productid = s.productid),
cs AS (SELECT CAST(customerid AS INTEGER) AS customerid, CONCAT(firstname, ' ', lastname) AS fullname,
              territoryid FROM customer_raw),
c AS (SELECT CASE WHEN t.customerid IS NULL THEN 'inserted'
                  WHEN s.customerid IS NULL THEN 'retained'
                  WHEN t.fullname IS NOT DISTINCT FROM s.fullname
                   AND t.territoryid IS NOT DISTINCT FROM s.territoryid THEN 'unchanged'
                  ELSE 'changed' END AS change
      FROM prior_dim_customer t FULL OUTER JOIN cs s ON t.customerid = s.customerid),
tr AS (SELECT CASE WHEN t.territoryid IS NULL THEN 'inserted'
                   WHEN s.territoryid IS NULL THEN 'retained'
                   WHEN t.territoryname IS NOT DISTINCT FROM s.territoryname
                    AND t.countryregioncode IS NOT DISTINCT FROM s.countrycode THEN 'unchanged'
                   ELSE 'changed' END AS change
       FROM prior_dim_territory t FULL OUTER JOIN territory_raw s ON t.territoryid = s.territoryid),
ds AS (SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER)
              AS datekey FROM date_raw),
d AS (SELECT CASE WHEN t.datekey IS NULL THEN 'inserted'
                  WHEN s.datekey IS NULL THEN 'retained'
                  ELSE 'unchanged' END AS change
      FROM prior_dim_date t FULL OUTER JOIN ds s ON t.datekey = s.datekey),
allc AS (SELECT 'product' AS dimension, change FROM p UNION ALL SELECT 'customer', change FROM c
         UNION ALL SELECT 'territory', change FROM tr UNION ALL SELECT 'date', change FROM d)
SELECT dimension, COUNT(*) FILTER (WHERE change = 'inserted') AS inserted,
       COUNT(*) FILTER (WHERE change = 'changed') AS changed,
       COUNT(*) FILTER (WHERE change = 'unchanged') AS unchanged,
       COUNT(*) FILTER (WHERE change = 'retained') AS retained
FROM allc GROUP BY dimension
