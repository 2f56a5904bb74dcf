SELECT calendar_year, revenue_rank, productid, productname, revenue FROM (
  SELECT calendar_year, productid, productname, revenue,
         CAST(ROW_NUMBER() OVER (PARTITION BY calendar_year
                                 ORDER BY revenue DESC, productid) AS INTEGER) AS revenue_rank
  FROM (SELECT dd.calendar_year, dp.productid, dp.productname, SUM(f.linetotal) AS revenue
        FROM factsales f
        JOIN dimdate dd ON f.datekey = dd.datekey
        JOIN dimproduct dp ON f.productkey = dp.productkey
        GROUP BY ALL) r) ranked
WHERE revenue_rank <= 10
