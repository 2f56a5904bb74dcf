-- Lines late when their modifieddate is 20 or more days after the order date.
SELECT CAST(year(h.orderdate) AS INTEGER) AS calendar_year,
       CAST(month(h.orderdate) AS INTEGER) AS month_number_of_year,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE date_diff('day', CAST(h.orderdate AS DATE),
                                        CAST(d.modifieddate AS DATE)) >= 20) AS late_lines,
       COALESCE(SUM(d.linetotal) FILTER (WHERE date_diff('day', CAST(h.orderdate AS DATE),
                                        CAST(d.modifieddate AS DATE)) >= 20), 0) AS late_linetotal,
       CAST(MAX(date_diff('day', CAST(h.orderdate AS DATE), CAST(d.modifieddate AS DATE)))
            FILTER (WHERE date_diff('day', CAST(h.orderdate AS DATE),
                                    CAST(d.modifieddate AS DATE)) >= 20) AS INTEGER) AS max_delay_days
FROM order_header h JOIN order_detail d ON h.salesorderid = d.salesorderid
WHERE h.orderdate IS NOT NULL
GROUP BY 1, 2
