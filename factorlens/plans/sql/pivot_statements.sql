WITH cells AS (
    SELECT symbol, period_end, statement, line_item,
           CASE WHEN lower(CAST(value AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE value END AS v
    FROM statements
    WHERE symbol IS NOT NULL AND period_end IS NOT NULL
)
SELECT symbol, period_end,
       max(v) FILTER (WHERE statement = 'income' AND line_item = 'Total Revenue') AS total_revenue,
       max(v) FILTER (WHERE statement = 'income' AND line_item = 'Net Income') AS net_income,
       max(v) FILTER (WHERE statement = 'income' AND line_item = 'Basic EPS') AS basic_eps,
       max(v) FILTER (WHERE statement = 'balance' AND line_item = 'Total Assets') AS total_assets,
       max(v) FILTER (WHERE statement = 'balance' AND line_item = 'Stockholders Equity') AS stockholders_equity,
       max(v) FILTER (WHERE statement = 'balance' AND line_item = 'Ordinary Shares Number') AS ordinary_shares,
       bool_or(statement = 'income') AS has_income,
       bool_or(statement = 'balance') AS has_balance
FROM cells
GROUP BY symbol, period_end
HAVING bool_or(statement = 'income') OR bool_or(statement = 'balance')
