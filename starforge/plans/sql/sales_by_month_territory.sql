SELECT dd.calendar_year, dd.month_number_of_year, dt.territoryid, dt.territoryname,
       COUNT(*) AS lines, CAST(SUM(f.orderqty) AS BIGINT) AS total_orderqty, SUM(f.linetotal) AS total_linetotal
FROM factsales f
JOIN dimdate dd ON f.datekey = dd.datekey
JOIN dimsalesterritory dt ON f.territorykey = dt.territorykey
GROUP BY ALL
