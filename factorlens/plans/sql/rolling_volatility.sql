SELECT s.ticker,
       p.date,
       CAST(round(CAST(stddev_samp(CAST(p.adj_close AS DOUBLE)) OVER w
                       / NULLIF(avg(CAST(p.adj_close AS DOUBLE)) OVER w, 0)
                       * sqrt(252) * 100 AS DECIMAL(30, 10)), 2) AS DOUBLE) AS annualised_vol_pct
FROM daily_prices p
JOIN securities s USING (security_id)
WINDOW w AS (PARTITION BY p.security_id ORDER BY p.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
ORDER BY s.ticker, p.date
