SELECT salesorderid, salesorderdetailid, carriertrackingnumber, orderqty, productid, unitprice,
       unitpricediscount, linetotal, modifieddate
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY salesorderdetailid) AS rn FROM order_detail) d
WHERE rn = 1
