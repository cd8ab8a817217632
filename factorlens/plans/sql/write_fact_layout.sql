SELECT 'daily_prices' AS table_name, CAST(year(date) AS INTEGER) AS year, count(*) AS row_count
FROM daily_prices GROUP BY 2
UNION ALL
SELECT 'fundamentals', CAST(year(fiscal_quarter) AS INTEGER), count(*) FROM fundamentals GROUP BY 2
UNION ALL
SELECT 'analyst_estimates', CAST(year(fiscal_quarter) AS INTEGER), count(*) FROM analyst_estimates GROUP BY 2
ORDER BY 1, 2
