WITH latest_price AS (
    SELECT security_id, arg_max_null(adj_close, date) AS current_price FROM daily_prices GROUP BY 1
),
latest_fundamentals AS (
    SELECT security_id,
           arg_max_null(eps, fiscal_quarter) AS eps,
           arg_max_null(book_value_per_share, fiscal_quarter) AS bvps
    FROM fundamentals WHERE eps IS NOT NULL GROUP BY 1
),
kept AS (
    SELECT s.ticker, sec.sector_name, p.current_price, f.bvps,
           CAST(p.current_price AS DECIMAL(30, 10)) / NULLIF(f.eps, 0) AS pe
    FROM latest_price p
    JOIN latest_fundamentals f USING (security_id)
    JOIN securities s USING (security_id)
    JOIN sectors sec ON sec.sector_id = s.sector_id
),
bucketed AS (
    SELECT *, ntile(5) OVER (ORDER BY pe ASC, ticker) AS pe_quintile
    FROM kept WHERE pe BETWEEN 0 AND 100
)
SELECT ticker, sector_name,
       CAST(round(CAST(pe AS DECIMAL(30, 10)), 1) AS DOUBLE) AS pe_ratio,
       CAST(round(CAST(current_price / NULLIF(bvps, 0) AS DECIMAL(30, 10)), 2) AS DOUBLE) AS pb_ratio,
       pe_quintile
FROM bucketed
WHERE current_price / NULLIF(bvps, 0) IS NOT NULL
ORDER BY pe_ratio, ticker
