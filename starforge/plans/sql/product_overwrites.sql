SELECT t.productid, t.productkey, t.productname AS old_productname,
       s.productname AS new_productname, t.productnumber AS old_productnumber,
       s.productnumber AS new_productnumber, t.listprice AS old_listprice,
       s.listprice AS new_listprice
FROM prior_dim_product t JOIN product_raw s ON t.productid = s.productid
WHERE t.productname IS DISTINCT FROM s.productname
   OR t.productnumber IS DISTINCT FROM s.productnumber
   OR t.listprice IS DISTINCT FROM s.listprice
