WITH cumulative AS (
    WITH monthly AS (
        WITH daily AS (
            SELECT security_id, date,
                   CAST(adj_close AS DOUBLE) / NULLIF(lag(CAST(adj_close AS DOUBLE)) OVER (
                       PARTITION BY security_id ORDER BY date), 0) - 1 AS r
            FROM daily_prices
            WHERE date >= DATE '2026-09-30' - INTERVAL 14 MONTH
        ),
        monthly AS (
            SELECT security_id, CAST(date_trunc('month', date) AS DATE) AS month,
                   exp(sum(ln(greatest(1 + r, 0.01)))) - 1 AS monthly
            FROM daily WHERE r IS NOT NULL GROUP BY 1, 2
        )
        SELECT sec.sector_name, m.month, avg(m.monthly) * 100 AS monthly_return_pct
        FROM monthly m
        JOIN securities s USING (security_id)
        JOIN sectors sec USING (sector_id)
        WHERE m.month >= DATE '2026-09-30' - INTERVAL 13 MONTH
        GROUP BY 1, 2
        ORDER BY 1, 2
    ),
    full_months AS (
        SELECT month FROM monthly GROUP BY month
        HAVING count(DISTINCT sector_name) = (SELECT count(DISTINCT sector_name) FROM monthly)
    ),
    kept AS (
        SELECT * FROM monthly WHERE month IN (SELECT month FROM full_months)
    )
    SELECT sector_name, month, monthly_return_pct,
           (exp(sum(ln(1 + monthly_return_pct / 100)) OVER (
                PARTITION BY sector_name ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1) * 100
               AS cumulative_return_pct
    FROM kept
    ORDER BY month, sector_name
)
SELECT sector_name, month, cumulative_return_pct
FROM cumulative
WHERE month IN (SELECT DISTINCT month FROM cumulative ORDER BY month DESC LIMIT 5)
ORDER BY month, sector_name
