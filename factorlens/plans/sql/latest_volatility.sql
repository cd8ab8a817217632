WITH vol AS (
    SELECT security_id, date,
           CAST(round(CAST(stddev_samp(CAST(adj_close AS DOUBLE)) OVER w
                           / NULLIF(avg(CAST(adj_close AS DOUBLE)) OVER w, 0)
                           * sqrt(252) * 100 AS DECIMAL(30, 10)), 2) AS DOUBLE) AS v
    FROM daily_prices
    WINDOW w AS (PARTITION BY security_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
latest AS (
    SELECT security_id, max(date) AS date, arg_max_null(v, date) AS annualised_vol_pct FROM vol GROUP BY 1
)
SELECT s.ticker, l.date, l.annualised_vol_pct
FROM latest l JOIN securities s USING (security_id)
ORDER BY l.annualised_vol_pct DESC NULLS LAST, s.ticker
