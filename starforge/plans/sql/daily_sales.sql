-- Daily totals by the calendar date of the order, over all header-line pairs.
SELECT CAST(h.orderdate AS DATE) AS order_date, COUNT(*) AS lines,
       CAST(SUM(d.orderqty) AS BIGINT) AS total_orderqty, SUM(d.linetotal) AS total_linetotal
FROM order_detail d JOIN order_header h ON d.salesorderid = h.salesorderid
WHERE h.orderdate IS NOT NULL
GROUP BY 1
