WITH bands AS (
    SELECT security_id,
           max(adj_close) FILTER (WHERE date BETWEEN DATE '2026-09-30' - INTERVAL 1 MONTH AND DATE '2026-09-30')
               AS recent_high,
           max(adj_close) FILTER (WHERE date BETWEEN DATE '2026-09-30' - INTERVAL 12 MONTH
                                                 AND DATE '2026-09-30' - INTERVAL 11 MONTH) AS base_high
    FROM daily_prices GROUP BY 1
),
ranked AS (
    SELECT s.ticker, sec.sector_name, b.recent_high / NULLIF(b.base_high, 0) - 1 AS ratio,
           rank() OVER (ORDER BY b.recent_high / NULLIF(b.base_high, 0) - 1 DESC NULLS FIRST) AS universe_rank,
           rank() OVER (PARTITION BY s.sector_id
                        ORDER BY b.recent_high / NULLIF(b.base_high, 0) - 1 DESC NULLS FIRST) AS sector_rank
    FROM bands b
    JOIN securities s USING (security_id)
    JOIN sectors sec ON sec.sector_id = s.sector_id
    WHERE b.recent_high IS NOT NULL AND b.base_high IS NOT NULL
)
SELECT ticker, sector_name,
       CAST(round(CAST(ratio * 100 AS DECIMAL(30, 10)), 2) AS DOUBLE) AS momentum_pct,
       universe_rank, sector_rank
FROM ranked
WHERE ratio IS NOT NULL
ORDER BY momentum_pct DESC, ticker
