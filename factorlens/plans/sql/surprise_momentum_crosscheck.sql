SELECT s.ticker, s.sector_name, s.fiscal_quarter, s.surprise_pct, s.outcome, m.momentum_pct, m.universe_rank
FROM (
    WITH latest AS (
        SELECT security_id,
               max(fiscal_quarter) AS fiscal_quarter,
               arg_max(eps_estimate, fiscal_quarter) AS est,
               arg_max(eps_actual, fiscal_quarter) AS act
        FROM analyst_estimates
        WHERE eps_estimate IS NOT NULL AND eps_actual IS NOT NULL
        GROUP BY 1
    ),
    scored AS (
        SELECT security_id, fiscal_quarter,
               CAST((act - est) / NULLIF(abs(est), 0) AS DECIMAL(30, 10)) AS fraction
        FROM latest
    )
    SELECT s.ticker, sec.sector_name, c.fiscal_quarter,
           CAST(round(CAST(c.fraction * 100 AS DECIMAL(30, 10)), 1) AS DOUBLE) AS surprise_pct,
           CASE WHEN c.fraction > 0.05 THEN 'large beat'
                WHEN c.fraction > 0 THEN 'beat'
                WHEN c.fraction > -0.05 THEN 'miss'
                ELSE 'large miss' END AS outcome
    FROM scored c
    JOIN securities s USING (security_id)
    JOIN sectors sec USING (sector_id)
    WHERE c.fraction IS NOT NULL
    ORDER BY surprise_pct, s.ticker
) AS s
JOIN (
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
) AS m ON m.ticker = s.ticker
ORDER BY s.outcome, m.momentum_pct DESC, s.ticker
