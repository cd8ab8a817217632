WITH monthly AS (
    SELECT security_id,
           CAST(date_trunc('month', date) AS DATE) AS month,
           arg_max_null(adj_close, date) / NULLIF(arg_min_null(adj_close, date), 0) - 1 AS ret
    FROM daily_prices GROUP BY 1, 2
),
sector_monthly AS (
    SELECT sec.sector_name, m.month, avg(m.ret) AS sector_return
    FROM monthly m
    JOIN securities s USING (security_id)
    JOIN sectors sec USING (sector_id)
    GROUP BY 1, 2
),
signals AS (
    SELECT sector_name, month,
           exp(sum(ln(1 + sector_return)) OVER (PARTITION BY sector_name ORDER BY month
                                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) - 1 AS trailing_growth,
           CASE WHEN lead(month) OVER (PARTITION BY sector_name ORDER BY month)
                     = CAST(month + INTERVAL 1 MONTH AS DATE)
                THEN lead(sector_return) OVER (PARTITION BY sector_name ORDER BY month) END AS next_return
    FROM sector_monthly
)
SELECT month, sector_name,
       CAST(round(CAST(trailing_growth * 100 AS DECIMAL(30, 10)), 3) AS DOUBLE) AS trailing_return_pct,
       rank() OVER (PARTITION BY month ORDER BY trailing_growth DESC NULLS LAST) AS signal_rank,
       CAST(round(CAST(next_return * 100 AS DECIMAL(30, 10)), 3) AS DOUBLE) AS next_month_return_pct
FROM signals
ORDER BY month, signal_rank, sector_name
