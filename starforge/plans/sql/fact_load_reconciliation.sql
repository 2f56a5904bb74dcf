SELECT s.n AS staged_lines, f.n AS loaded_lines, s.n - f.n AS dropped_lines,
       s.q AS staged_orderqty, f.q AS loaded_orderqty, s.t AS staged_linetotal,
       f.t AS loaded_linetotal
FROM (SELECT COUNT(*) AS n, CAST(COALESCE(SUM(orderqty), 0) AS BIGINT) AS q,
             COALESCE(SUM(linetotal), 0) AS t FROM sales_raw) s,
     (SELECT COUNT(*) AS n, CAST(COALESCE(SUM(orderqty), 0) AS BIGINT) AS q,
             COALESCE(SUM(linetotal), 0) AS t FROM factsales) f
