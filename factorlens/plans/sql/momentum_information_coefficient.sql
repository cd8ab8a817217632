WITH month_end AS (
    SELECT security_id, CAST(date_trunc('month', date) AS DATE) AS month,
           arg_max_null(adj_close, date) AS eom_price
    FROM daily_prices GROUP BY 1, 2
),
series AS (
    SELECT security_id, month,
           CAST(lag(eom_price, 1) OVER w AS DOUBLE) / NULLIF(CAST(lag(eom_price, 12) OVER w AS DOUBLE), 0) - 1
               AS momentum,
           CASE WHEN lead(month) OVER w = CAST(month + INTERVAL 1 MONTH AS DATE)
                THEN CAST(lead(eom_price) OVER w AS DOUBLE) / NULLIF(CAST(eom_price AS DOUBLE), 0) - 1 END
               AS forward_return
    FROM month_end
    WINDOW w AS (PARTITION BY security_id ORDER BY month)
),
pairs AS (
    SELECT * FROM series WHERE momentum IS NOT NULL AND forward_return IS NOT NULL
),
ranked AS (
    SELECT month,
           (rank() OVER (PARTITION BY month ORDER BY momentum)
              + count(*) OVER (PARTITION BY month) + 1
              - rank() OVER (PARTITION BY month ORDER BY momentum DESC)) / 2.0 AS momentum_rank,
           (rank() OVER (PARTITION BY month ORDER BY forward_return)
              + count(*) OVER (PARTITION BY month) + 1
              - rank() OVER (PARTITION BY month ORDER BY forward_return DESC)) / 2.0 AS return_rank
    FROM pairs
)
SELECT month, count(*) AS securities, corr(momentum_rank, return_rank) AS information_coefficient
FROM ranked
GROUP BY month
ORDER BY month
