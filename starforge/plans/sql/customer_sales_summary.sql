SELECT dc.customerid, dc.fullname, COUNT(DISTINCT f.salesorderid) AS orders, COUNT(*) AS lines,
       SUM(f.linetotal) AS revenue, MIN(dd.full_date) AS first_order_date,
       MAX(dd.full_date) AS last_order_date
FROM factsales f
JOIN dimcustomer dc ON f.customerkey = dc.customerkey
JOIN dimdate dd ON f.datekey = dd.datekey
GROUP BY dc.customerid, dc.fullname
