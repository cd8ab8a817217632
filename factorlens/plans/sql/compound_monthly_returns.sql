WITH daily AS (
    SELECT security_id, date,
           CAST(adj_close AS DOUBLE) / NULLIF(lag(CAST(adj_close AS DOUBLE)) OVER (
               PARTITION BY security_id ORDER BY date), 0) - 1 AS r
    FROM daily_prices
)
SELECT security_id, CAST(date_trunc('month', date) AS DATE) AS month,
       exp(sum(ln(greatest(1 + r, 0.01)))) - 1 AS monthly_return
FROM daily
WHERE r IS NOT NULL
GROUP BY 1, 2
