WITH watch AS (
    SELECT security_id, ticker FROM securities ORDER BY ticker LIMIT 5
),
kept AS (
    SELECT w.ticker, p.security_id, p.date, p.adj_close
    FROM daily_prices p JOIN watch w USING (security_id)
    WHERE p.date >= DATE '2026-09-30' - INTERVAL 12 MONTH
)
SELECT ticker, date,
       CAST(round(CAST(stddev_samp(CAST(adj_close AS DOUBLE)) OVER w
                       / NULLIF(avg(CAST(adj_close AS DOUBLE)) OVER w, 0)
                       * sqrt(252) * 100 AS DECIMAL(30, 10)), 2) AS DOUBLE) AS vol_pct
FROM kept
WINDOW w AS (PARTITION BY security_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
ORDER BY ticker, date
