-- Lines whose line or header changed after the default mark, 2024-07-01 00:00:00.
SELECT h.salesorderid, d.salesorderdetailid, h.orderdate, h.customerid, h.territoryid,
       d.productid, d.orderqty, d.unitprice, d.linetotal
FROM order_header h JOIN order_detail d ON h.salesorderid = d.salesorderid
WHERE h.modifieddate > TIMESTAMP '2024-07-01 00:00:00'
   OR d.modifieddate > TIMESTAMP '2024-07-01 00:00:00'
