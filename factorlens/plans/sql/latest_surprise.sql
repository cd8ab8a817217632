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
