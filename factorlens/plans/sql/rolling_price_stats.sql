SELECT security_id, date,
       avg(CAST(adj_close AS DOUBLE)) OVER w AS rolling_mean,
       stddev_samp(CAST(adj_close AS DOUBLE)) OVER w AS rolling_stddev,
       CAST(count(adj_close) OVER w AS INTEGER) AS values_used
FROM daily_prices
WINDOW w AS (PARTITION BY security_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
