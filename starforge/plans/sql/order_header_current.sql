SELECT salesorderid, revisionnumber, orderdate, duedate, shipdate, status, customerid,
       territoryid, modifieddate
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY salesorderid ORDER BY revisionnumber DESC) AS rn
      FROM order_header) h
WHERE rn = 1
