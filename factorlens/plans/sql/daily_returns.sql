SELECT security_id, date,
       CAST(adj_close AS DOUBLE) / NULLIF(lag(CAST(adj_close AS DOUBLE)) OVER (
           PARTITION BY security_id ORDER BY date), 0) - 1 AS daily_return
FROM daily_prices
