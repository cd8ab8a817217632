WITH composite AS (
    WITH month_end AS (
        SELECT security_id, CAST(date_trunc('month', date) AS DATE) AS month,
               arg_max_null(adj_close, date) AS eom_price
        FROM daily_prices GROUP BY 1, 2
    ),
    lagged AS (
        SELECT security_id, month,
               lag(eom_price, 1) OVER (PARTITION BY security_id ORDER BY month) AS p1,
               lag(eom_price, 12) OVER (PARTITION BY security_id ORDER BY month) AS p12
        FROM month_end
    ),
    momentum AS (
        SELECT security_id, p1 / NULLIF(p12, 0) - 1 AS momentum
        FROM lagged
        WHERE month = (SELECT CAST(date_trunc('month', max(date)) AS DATE) FROM daily_prices)
          AND p1 / NULLIF(p12, 0) - 1 IS NOT NULL
    ),
    latest_price AS (
        SELECT security_id, arg_max_null(adj_close, date) AS current_price FROM daily_prices GROUP BY 1
    ),
    positive_eps AS (
        SELECT security_id, arg_max_null(eps, fiscal_quarter) AS eps
        FROM fundamentals WHERE eps > 0 GROUP BY 1
    ),
    value AS (
        SELECT security_id, round(CAST(p.current_price / NULLIF(e.eps, 0) AS DECIMAL(30, 10)), 2) AS pe_ratio
        FROM latest_price p JOIN positive_eps e USING (security_id)
    ),
    surprise_rows AS (
        SELECT security_id, fiscal_quarter,
               round(CAST(avg(eps_actual - eps_estimate) OVER (
                     PARTITION BY security_id ORDER BY fiscal_quarter
                     ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS DECIMAL(30, 10)), 4) AS trailing_avg
        FROM analyst_estimates
        WHERE eps_estimate IS NOT NULL AND eps_actual IS NOT NULL
    ),
    earnings AS (
        SELECT security_id, arg_max(trailing_avg, fiscal_quarter) AS trailing_avg FROM surprise_rows GROUP BY 1
    ),
    ranked AS (
        SELECT m.security_id, m.momentum, v.pe_ratio, e.trailing_avg,
               rank() OVER (ORDER BY m.momentum DESC NULLS FIRST) AS momentum_rank,
               rank() OVER (ORDER BY v.pe_ratio ASC NULLS LAST) AS value_rank,
               rank() OVER (ORDER BY e.trailing_avg DESC NULLS FIRST) AS earnings_rank
        FROM momentum m JOIN value v USING (security_id) JOIN earnings e USING (security_id)
    ),
    named AS (
        SELECT s.ticker, s.company_name, sec.sector_name, r.*,
               r.momentum_rank + r.value_rank + r.earnings_rank AS composite_score
        FROM ranked r JOIN securities s USING (security_id) JOIN sectors sec ON sec.sector_id = s.sector_id
    )
    SELECT ticker, company_name, sector_name,
           CAST(round(CAST(momentum * 100 AS DECIMAL(30, 10)), 2) AS DOUBLE) AS momentum_pct,
           CAST(pe_ratio AS DOUBLE) AS pe_ratio,
           CAST(trailing_avg AS DOUBLE) AS trailing_4q_surprise,
           momentum_rank, value_rank, earnings_rank,
           CAST(composite_score AS BIGINT) AS composite_score,
           rank() OVER (ORDER BY composite_score ASC) AS composite_rank
    FROM named
    ORDER BY composite_rank, ticker
)
SELECT c.sector_name, s.market_cap_tier, count(*) AS securities,
       avg(c.composite_rank) AS mean_composite_rank, min(c.composite_rank) AS best_composite_rank
FROM composite c JOIN securities s ON s.ticker = c.ticker
GROUP BY 1, 2
ORDER BY 1, 2 NULLS LAST
