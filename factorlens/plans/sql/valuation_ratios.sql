WITH latest_price AS (
    SELECT security_id, arg_max_null(adj_close, date) AS current_price FROM daily_prices GROUP BY 1
),
latest_fundamentals AS (
    SELECT security_id, max(fiscal_quarter) AS fiscal_quarter,
           arg_max_null(eps, fiscal_quarter) AS eps,
           arg_max_null(book_value_per_share, fiscal_quarter) AS bvps
    FROM fundamentals WHERE eps IS NOT NULL GROUP BY 1
)
SELECT p.security_id, f.fiscal_quarter, p.current_price,
       CAST(round(CAST(p.current_price / NULLIF(f.eps, 0) AS DECIMAL(30, 10)), 2) AS DOUBLE) AS pe_ratio,
       CAST(round(CAST(p.current_price / NULLIF(f.bvps, 0) AS DECIMAL(30, 10)), 2) AS DOUBLE) AS pb_ratio
FROM latest_price p JOIN latest_fundamentals f USING (security_id)
