WITH month_end AS (
    SELECT security_id, CAST(date_trunc('month', date) AS DATE) AS month,
           arg_max_null(adj_close, date) AS eom_price
    FROM daily_prices GROUP BY 1, 2
),
lagged AS (
    SELECT security_id, month,
           lag(eom_price, 1) OVER (PARTITION BY security_id ORDER BY month) AS price_1m_ago,
           lag(eom_price, 12) OVER (PARTITION BY security_id ORDER BY month) AS price_12m_ago
    FROM month_end
)
SELECT security_id, month, price_1m_ago, price_12m_ago,
       CAST(price_1m_ago AS DOUBLE) / NULLIF(CAST(price_12m_ago AS DOUBLE), 0) - 1 AS momentum_12_1
FROM lagged
