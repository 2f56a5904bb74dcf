SELECT 'dimproduct' AS dimension, (SELECT COUNT(*) FROM dimproduct) AS row_count,
       (SELECT COUNT(*) FROM (SELECT productkey FROM dimproduct GROUP BY 1 HAVING COUNT(*) > 1)) AS duplicate_keys,
       (SELECT COUNT(*) FROM (SELECT productid FROM dimproduct GROUP BY 1 HAVING COUNT(*) > 1)) AS duplicate_ids,
       (SELECT COUNT(*) FROM factsales f WHERE f.productkey NOT IN (SELECT productkey FROM dimproduct)) AS unresolved_fact_rows
UNION ALL
SELECT 'dimcustomer', (SELECT COUNT(*) FROM dimcustomer),
       (SELECT COUNT(*) FROM (SELECT customerkey FROM dimcustomer GROUP BY 1 HAVING COUNT(*) > 1)),
       (SELECT COUNT(*) FROM (SELECT customerid FROM dimcustomer GROUP BY 1 HAVING COUNT(*) > 1)),
       (SELECT COUNT(*) FROM factsales f WHERE f.customerkey NOT IN (SELECT customerkey FROM dimcustomer))
UNION ALL
SELECT 'dimsalesterritory', (SELECT COUNT(*) FROM dimsalesterritory),
       (SELECT COUNT(*) FROM (SELECT territorykey FROM dimsalesterritory GROUP BY 1 HAVING COUNT(*) > 1)),
       (SELECT COUNT(*) FROM (SELECT territoryid FROM dimsalesterritory GROUP BY 1 HAVING COUNT(*) > 1)),
       (SELECT COUNT(*) FROM factsales f WHERE f.territorykey NOT IN (SELECT territorykey FROM dimsalesterritory))
UNION ALL
SELECT 'dimdate', (SELECT COUNT(*) FROM dimdate),
       (SELECT COUNT(*) FROM (SELECT datekey FROM dimdate GROUP BY 1 HAVING COUNT(*) > 1)),
       (SELECT COUNT(*) FROM (SELECT full_date FROM dimdate GROUP BY 1 HAVING COUNT(*) > 1)),
       (SELECT COUNT(*) FROM factsales f WHERE f.datekey NOT IN (SELECT datekey FROM dimdate))
