WITH rows_ AS (
    SELECT security_id, fiscal_quarter,
           round(CAST(avg(eps_actual - eps_estimate) OVER w AS DECIMAL(30, 10)), 4) AS trailing_avg,
           count(*) OVER w AS used
    FROM analyst_estimates
    WHERE eps_estimate IS NOT NULL AND eps_actual IS NOT NULL
    WINDOW w AS (PARTITION BY security_id ORDER BY fiscal_quarter ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT security_id, max(fiscal_quarter) AS fiscal_quarter,
       CAST(arg_max(trailing_avg, fiscal_quarter) AS DOUBLE) AS trailing_4q_surprise,
       CAST(arg_max(used, fiscal_quarter) AS INTEGER) AS quarters_used
FROM rows_
GROUP BY 1
