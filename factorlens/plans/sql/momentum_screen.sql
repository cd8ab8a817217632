WITH month_end AS (
    SELECT security_id,
           CAST(date_trunc('month', date) AS DATE) AS month,
           arg_max_null(adj_close, date) AS eom_price
    FROM daily_prices
    GROUP BY 1, 2
),
lagged AS (
    SELECT security_id, month,
           lag(eom_price, 1) OVER (PARTITION BY security_id ORDER BY month) AS p1,
           lag(eom_price, 12) OVER (PARTITION BY security_id ORDER BY month) AS p12
    FROM month_end
),
latest AS (
    SELECT security_id, p1 / NULLIF(p12, 0) - 1 AS momentum
    FROM lagged
    WHERE month = (SELECT CAST(date_trunc('month', max(date)) AS DATE) FROM daily_prices)
)
SELECT s.ticker,
       s.company_name,
       sec.sector_name,
       CAST(round(CAST(l.momentum * 100 AS DECIMAL(30, 10)), 2) AS DOUBLE) AS momentum_pct,
       rank() OVER (PARTITION BY s.sector_id ORDER BY l.momentum DESC NULLS FIRST) AS sector_rank,
       rank() OVER (ORDER BY l.momentum DESC NULLS FIRST) AS universe_rank
FROM latest l
JOIN securities s USING (security_id)
JOIN sectors sec USING (sector_id)
ORDER BY universe_rank, s.ticker
