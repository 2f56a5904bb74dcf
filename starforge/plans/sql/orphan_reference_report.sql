SELECT 'product.productsubcategoryid>product_subcategory.productsubcategoryid' AS relation,
       COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE c.productsubcategoryid IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE c.productsubcategoryid IS NOT NULL AND c.productsubcategoryid NOT IN
                        (SELECT productsubcategoryid FROM product_subcategory)) AS unmatched_refs
FROM product c
UNION ALL
SELECT 'product_subcategory.productcategoryid>product_category.productcategoryid', COUNT(*),
       COUNT(*) FILTER (WHERE c.productcategoryid IS NULL),
       COUNT(*) FILTER (WHERE c.productcategoryid IS NOT NULL AND c.productcategoryid NOT IN
                        (SELECT productcategoryid FROM product_category))
FROM product_subcategory c
UNION ALL
SELECT 'sales_customer.personid>person.businessentityid', COUNT(*),
       COUNT(*) FILTER (WHERE c.personid IS NULL),
       COUNT(*) FILTER (WHERE c.personid IS NOT NULL AND c.personid NOT IN
                        (SELECT businessentityid FROM person))
FROM sales_customer c
UNION ALL
SELECT 'sales_customer.territoryid>sales_territory.territoryid', COUNT(*),
       COUNT(*) FILTER (WHERE c.territoryid IS NULL),
       COUNT(*) FILTER (WHERE c.territoryid IS NOT NULL AND c.territoryid NOT IN
                        (SELECT territoryid FROM sales_territory))
FROM sales_customer c
UNION ALL
SELECT 'order_header.customerid>sales_customer.customerid', COUNT(*),
       COUNT(*) FILTER (WHERE c.customerid IS NULL),
       COUNT(*) FILTER (WHERE c.customerid IS NOT NULL AND c.customerid NOT IN
                        (SELECT customerid FROM sales_customer))
FROM order_header c
UNION ALL
SELECT 'order_header.territoryid>sales_territory.territoryid', COUNT(*),
       COUNT(*) FILTER (WHERE c.territoryid IS NULL),
       COUNT(*) FILTER (WHERE c.territoryid IS NOT NULL AND c.territoryid NOT IN
                        (SELECT territoryid FROM sales_territory))
FROM order_header c
UNION ALL
SELECT 'order_detail.salesorderid>order_header.salesorderid', COUNT(*),
       COUNT(*) FILTER (WHERE c.salesorderid IS NULL),
       COUNT(*) FILTER (WHERE c.salesorderid IS NOT NULL AND c.salesorderid NOT IN
                        (SELECT salesorderid FROM order_header))
FROM order_detail c
UNION ALL
SELECT 'order_detail.productid>product.productid', COUNT(*),
       COUNT(*) FILTER (WHERE c.productid IS NULL),
       COUNT(*) FILTER (WHERE c.productid IS NOT NULL AND c.productid NOT IN
                        (SELECT productid FROM product))
FROM order_detail c
