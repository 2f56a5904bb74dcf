SELECT dt.territoryid AS order_territoryid, dc.territoryid AS customer_territoryid,
       COUNT(*) AS lines, SUM(f.linetotal) AS total_linetotal
FROM factsales f
JOIN dimsalesterritory dt ON f.territorykey = dt.territorykey
JOIN dimcustomer dc ON f.customerkey = dc.customerkey
WHERE dt.territoryid IS DISTINCT FROM dc.territoryid
GROUP BY 1, 2
