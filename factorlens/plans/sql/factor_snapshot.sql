WITH vol_rows AS (
    SELECT security_id, date,
           round(CAST(stddev_samp(CAST(adj_close AS DOUBLE)) OVER w
                      / NULLIF(avg(CAST(adj_close AS DOUBLE)) OVER w, 0)
                      * sqrt(252) * 100 AS DECIMAL(30, 10)), 2) AS v
    FROM daily_prices
    WINDOW w AS (PARTITION BY security_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
vol AS (
    SELECT security_id, arg_max_null(v, date) AS annualised_vol_pct FROM vol_rows GROUP BY 1
),
month_end AS (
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
mom AS (
    SELECT security_id, round(CAST((p1 / NULLIF(p12, 0) - 1) * 100 AS DECIMAL(30, 10)), 2) AS momentum_pct
    FROM lagged
    WHERE month = (SELECT CAST(date_trunc('month', max(date)) AS DATE) FROM daily_prices)
),
latest_price AS (
    SELECT security_id, arg_max_null(adj_close, date) AS current_price FROM daily_prices GROUP BY 1
),
latest_fundamentals AS (
    SELECT security_id, arg_max_null(eps, fiscal_quarter) AS eps,
           arg_max_null(book_value_per_share, fiscal_quarter) AS bvps
    FROM fundamentals WHERE eps IS NOT NULL GROUP BY 1
),
val AS (
    SELECT p.security_id,
           round(CAST(p.current_price / NULLIF(f.eps, 0) AS DECIMAL(30, 10)), 2) AS pe_ratio,
           round(CAST(p.current_price / NULLIF(f.bvps, 0) AS DECIMAL(30, 10)), 2) AS pb_ratio
    FROM latest_price p JOIN latest_fundamentals f USING (security_id)
),
surprise_rows AS (
    SELECT security_id, fiscal_quarter,
           round(CAST(avg(eps_actual - eps_estimate) OVER (
                 PARTITION BY security_id ORDER BY fiscal_quarter
                 ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS DECIMAL(30, 10)), 4) AS trailing_avg
    FROM analyst_estimates
    WHERE eps_estimate IS NOT NULL AND eps_actual IS NOT NULL
),
earn AS (
    SELECT security_id, arg_max(trailing_avg, fiscal_quarter) AS trailing_avg FROM surprise_rows GROUP BY 1
)
SELECT s.ticker, sec.sector_name, s.market_cap_tier,
       CAST(vol.annualised_vol_pct AS DOUBLE) AS annualised_vol_pct,
       CAST(mom.momentum_pct AS DOUBLE) AS momentum_pct,
       CAST(val.pe_ratio AS DOUBLE) AS pe_ratio,
       CAST(val.pb_ratio AS DOUBLE) AS pb_ratio,
       CAST(earn.trailing_avg AS DOUBLE) AS trailing_4q_surprise
FROM securities s
LEFT JOIN sectors sec ON sec.sector_id = s.sector_id
LEFT JOIN vol USING (security_id)
LEFT JOIN mom USING (security_id)
LEFT JOIN val USING (security_id)
LEFT JOIN earn USING (security_id)
