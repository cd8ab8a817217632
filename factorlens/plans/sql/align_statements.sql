WITH cells AS (
    SELECT symbol, period_end, statement, line_item,
           CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS v
    FROM statements
    WHERE symbol IS NOT NULL AND period_end IS NOT NULL
),
pivoted AS (
    SELECT symbol, period_end,
           max(v) FILTER (WHERE statement = 'income' AND line_item = 'Total Revenue') AS revenue,
           max(v) FILTER (WHERE statement = 'income' AND line_item = 'Net Income') AS net_income,
           max(v) FILTER (WHERE statement = 'income' AND line_item = 'Basic EPS') AS eps,
           max(v) FILTER (WHERE statement = 'balance' AND line_item = 'Total Assets') AS total_assets,
           max(v) FILTER (WHERE statement = 'balance' AND line_item = 'Stockholders Equity') AS equity,
           max(v) FILTER (WHERE statement = 'balance' AND line_item = 'Ordinary Shares Number') AS shares,
           coalesce(bool_or(statement = 'income'), false) AS has_income,
           coalesce(bool_or(statement = 'balance'), false) AS has_balance
    FROM cells GROUP BY symbol, period_end
),
flags AS (
    SELECT symbol, bool_or(line_item = 'Ordinary Shares Number') AS has_share_item
    FROM statements
    WHERE symbol IS NOT NULL AND statement = 'balance'
      AND line_item IN ('Total Assets', 'Stockholders Equity', 'Ordinary Shares Number')
    GROUP BY symbol
),
kept AS (
    SELECT p.*, TRY_CAST(trunc(p.shares) AS BIGINT) AS shares_int
    FROM pivoted p LEFT JOIN flags f USING (symbol)
    WHERE p.has_income
      AND NOT (f.symbol IS NOT NULL AND NOT p.has_balance)
      AND NOT (coalesce(f.has_share_item, false) AND p.shares IS NULL)
),
valued AS (
    SELECT symbol, period_end AS fiscal_quarter,
           round(TRY_CAST(CAST(revenue AS VARCHAR) AS DECIMAL(38, 20)), 2) AS revenue,
           round(TRY_CAST(CAST(net_income AS VARCHAR) AS DECIMAL(38, 20)), 2) AS net_income,
           round(TRY_CAST(CAST(total_assets AS VARCHAR) AS DECIMAL(38, 20)), 2) AS total_assets,
           round(TRY_CAST(CAST(equity AS VARCHAR) AS DECIMAL(38, 20)), 2) AS total_equity,
           shares_int AS shares_outstanding,
           round(TRY_CAST(CAST(eps AS VARCHAR) AS DECIMAL(38, 20)), 4) AS eps,
           round(TRY_CAST(CAST(CASE WHEN equity <> 0 AND shares_int <> 0 THEN equity / shares_int END AS VARCHAR) AS DECIMAL(38, 20)), 4)
               AS book_value_per_share
    FROM kept
),
bad AS (
    SELECT DISTINCT symbol FROM valued
    WHERE abs(revenue) >= 1e16 OR abs(net_income) >= 1e16 OR abs(total_assets) >= 1e16
       OR abs(total_equity) >= 1e16 OR abs(eps) >= 1e6 OR abs(book_value_per_share) >= 1e6
)
SELECT symbol, fiscal_quarter,
       CAST(revenue AS DECIMAL(18, 2)) AS revenue,
       CAST(net_income AS DECIMAL(18, 2)) AS net_income,
       CAST(total_assets AS DECIMAL(18, 2)) AS total_assets,
       CAST(total_equity AS DECIMAL(18, 2)) AS total_equity,
       shares_outstanding,
       CAST(eps AS DECIMAL(10, 4)) AS eps,
       CAST(book_value_per_share AS DECIMAL(10, 4)) AS book_value_per_share
FROM valued
WHERE symbol NOT IN (SELECT symbol FROM bad)
