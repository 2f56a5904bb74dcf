SELECT reason, COUNT(*) AS lines, CAST(COALESCE(SUM(orderqty), 0) AS BIGINT) AS total_orderqty,
       COALESCE(SUM(linetotal), 0) AS total_linetotal
FROM (
  SELECT s.orderqty, s.linetotal,
         CASE WHEN s.orderdate IS NULL THEN 'no_order_date'
              WHEN s.productid NOT IN (SELECT productid FROM dimproduct) THEN 'unknown_product'
              WHEN s.customerid NOT IN (SELECT customerid FROM dimcustomer) THEN 'unknown_customer'
              WHEN s.territoryid IS NULL
                   OR s.territoryid NOT IN (SELECT territoryid FROM dimsalesterritory)
                THEN 'unknown_territory'
         END AS reason
  FROM sales_raw s) t
WHERE reason IS NOT NULL
GROUP BY reason
