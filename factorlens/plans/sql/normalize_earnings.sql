WITH parsed AS (
    SELECT DISTINCT symbol, quarter, eps_estimate, eps_actual,
           CASE WHEN regexp_full_match(quarter, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(quarter, '%Y-%m-%d') END AS q
    FROM earnings
    WHERE symbol IS NOT NULL
),
valued AS (
    SELECT symbol, CAST(q AS DATE) AS fiscal_quarter,
           round(TRY_CAST(CAST(eps_estimate AS VARCHAR) AS DECIMAL(38, 20)), 4) AS est,
           round(TRY_CAST(CAST(eps_actual AS VARCHAR) AS DECIMAL(38, 20)), 4) AS act
    FROM parsed
    WHERE q IS NOT NULL
),
bad AS (
    SELECT DISTINCT symbol FROM valued WHERE abs(est) >= 1e6 OR abs(act) >= 1e6
)
SELECT symbol, fiscal_quarter,
       CAST(est AS DECIMAL(10, 4)) AS eps_estimate,
       CAST(act AS DECIMAL(10, 4)) AS eps_actual
FROM valued
WHERE symbol NOT IN (SELECT symbol FROM bad)
